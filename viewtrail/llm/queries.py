"""Entry points that run the corpus operators on the tables in a data directory."""

from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from viewtrail.llm import (
    chat,
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    pieces,
    quality,
    toxicity,
    vector_codes,
    warc,
    whitening,
)
from viewtrail.llm.common import broadcast_if_small, read_table
from viewtrail.llm.piece_model import read_model
from viewtrail.llm.tokens import count_tokens
from viewtrail.session import scratch_folder

FOLDS = 5
CAPTURED_AT = datetime(2024, 1, 31, tzinfo=UTC)

# Distinct offending word counts at which a flagged text goes from mild to moderate, then severe.
SEVERITY_STEPS = (4, 8)

# Upweight curated sources and less common languages relative to their share of the corpus.
DEFAULT_RECIPE = mixing.Recipe(
    domain_of_source={
        **dict.fromkeys(["src1", "src2", "src3", "src4", "src5", "src6"], "curated"),
        **dict.fromkeys(["src7", "src8", "src9"], "books"),
    },
    default_domain="web",
    domain_weights={"web": 0.5, "curated": 0.3, "books": 0.2},
    language_weights={"en": 2},
    max_epochs=2,
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split; false for a null `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    recipe: mixing.Recipe = DEFAULT_RECIPE,
    vocabulary: str | None = None,
) -> DataFrame:
    """Plan a training mix with token-exact recipe weights, with one row per document occurrence."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(documents, count_tokens("text", vocabulary), recipe).drop(
        "document"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.find_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.measure_contamination(documents, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.find_groups(documents, threshold).drop("document")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    n_chars = length("text").cast("long").alias("n_chars")
    texts = html_extraction.extract_text(pages, html_extraction.fit_labeller(pages))
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_main_blocks")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    profiles = language_id.fit_profiles(documents.filter(~is_held_out()))
    return language_id.identify(documents, profiles).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its failed quality rules."""
    return quality.apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = CAPTURED_AT,
) -> DataFrame:
    """Write the pages to WARC archives in a new `output_dir` and read back each page's record."""
    output_dir = output_dir or scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir, captured_at)
    return warc.read_archives(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a transcript in reply order, with quoted text removed."""
    messages = read_table(spark, data_dir, "conversations")
    return chat.format_conversations(chat.link_replies(messages))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity (0 to 3) with a model fitted on training labels."""
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    grades = train_labels.select("doc_id", col("toxic").alias("grade"))
    model = toxicity.fit_severity(documents, grades, SEVERITY_STEPS)
    return toxicity.score_severity(documents, model).select(
        "doc_id", "toxic", "expected_severity", "grade", "p_toxic"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier line."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings to eight-byte codes, with the error per vector and in total per label."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    encoded, codebooks = vector_codes.compress(embeddings)
    encoded = encoded.withColumn("label", struct("label"))
    label_errors = broadcast_if_small(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
    return encoded.join(label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
        "n_compared",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened value on each of the top four principal components.

    `deviation` is n² times the squared distance from the mean, or null on 64-bit overflow.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings)
    n = lit(model.n).cast("long")
    scaled_diffs = zip_with(
        model.grid.integers(),
        lit(model.sums).cast("array<bigint>"),
        lambda x, total: try_subtract(try_multiply(n, x), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    explained_variance = get(lit(model.explained).cast("array<double>"), col("index"))
    return (
        whitening.whiten(embeddings.withColumn("deviation", deviation), model)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
        )
        .select(
            "vec_id",
            (col("index") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            explained_variance.alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = read_model(model_path)
    return pieces.encode(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(pieces.as_bytes("ids"), 256).alias("ids_sha256"),
        sha2(pieces.decode("ids", model), 256).alias("decoded_sha256"),
    )
