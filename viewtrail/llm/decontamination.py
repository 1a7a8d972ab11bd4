"""Benchmark decontamination using a positional inverted index of the training documents.

The index stores a posting (term, document, position) for every word, in Parquet files that are each
sorted by term. It is sharded by document, so it is built without a shuffle and frequent terms are
spread across all files. A search reads the posting lists of each benchmark window's rarest terms,
shifts them by the terms' offsets in the window and intersects them. Candidates are then verified
against the actual words, so neither term hashing nor the choice of lists can affect the result.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from viewtrail.llm.common import (
    bind,
    document_key,
    broadcast_if_small,
    checkpoint_and_cleanup,
    temporary_folder,
    exclude_documents,
)
from viewtrail.operators.joins import join_aggregate

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
POSTINGS_SCHEMA = "term bigint, doc_hash bigint, position int"
POSITIONS_PER_BLOCK = 64
# Verify candidates by position range, so no single row collects all candidates of a long document.
POSITIONS_PER_STRETCH = 2**16


class Matches(NamedTuple):
    """Phrase locations in the documents and in the benchmark.

    `occurrences` has the `document` key, `phrase_id`, the `start` and `end` of the shortest match
    from that word (zero-based, end exclusive), and `gaps`: the number of extra words inside the
    match, 0 if it is exact. `windows` has the `item_id` and `item_start` of each phrase.
    They are stored separately because repeated phrases would cause a many-to-many join explosion.
    """

    occurrences: DataFrame
    windows: DataFrame

    def by_window(self) -> DataFrame:
        """Join each occurrence to every window with the same phrase, and add its `doc_id`."""
        locations = self.windows.select("phrase_id", "item_id", "item_start").distinct()
        return join_aggregate(self.occurrences, locations, "phrase_id").select(
            "*", "document.doc_id"
        )


def write_index(documents: DataFrame, path: str) -> DataFrame:
    """Write the postings of `documents` to the new directory `path` and read them back."""
    postings = documents.select(_document_hash(), "text").select(
        "doc_hash", posexplode(_tokenize(col("text"))).alias("position", "word")
    )
    postings = postings.select(xxhash64("word").alias("term"), "doc_hash", "position")
    postings.sortWithinPartitions("term").write.parquet(path)
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings written by `write_index`, for reuse with another benchmark."""
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path)


def search(
    index: DataFrame,
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    lists: int = 2,
) -> Matches:
    """Find all occurrences of `benchmark` (item_id, text) windows in the indexed `documents`.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. It
    matches where its words appear in order, with at most `slop` other words among them. `lists` is
    the number of posting lists to intersect, rarest terms first; it only affects performance.

    Duplicate rows match once. Null text or text without words, on either side, matches nothing.
    """
    if window < 1 or slop < 0 or lists < 1:
        raise ValueError(
            "window and lists must be positive, and slop must not be negative"
        )
    windows = broadcast_if_small(_build_windows(benchmark, window))
    probes = broadcast_if_small(_rarest_terms(index, windows, lists))
    phrases = broadcast_if_small(windows.select("phrase_id", "phrase").distinct())
    candidates = _intersect_postings(index, probes, lists, slop)
    return Matches(_confirm(candidates, documents, phrases, window, slop), windows)


def find_matches(documents: DataFrame, benchmark: DataFrame, **options: int) -> Matches:
    """Build a temporary index and run `search` on it with the given `options`."""
    with temporary_folder(documents.sparkSession) as index_dir:
        matches = search(
            write_index(documents, index_dir), documents, benchmark, **options
        )
        return Matches(checkpoint_and_cleanup(matches.occurrences), matches.windows)


def measure_contamination(documents: DataFrame, matches: Matches) -> DataFrame:
    """Measure how much of each document is covered by `matches`; null text has zero words.

    Returns `doc_id`, `n_words`, `n_hit` (words in exact matches), `n_near` (additional words in
    matches with gaps), `items` (non-null item IDs with an exact match, as sorted strings) and
    `contaminated` (whether `n_hit` is positive). Rows are keyed by ID and text, so rows with null
    or duplicate IDs get the result for their own text. Other columns are ignored.
    """
    word_counts = documents.select(
        document_key().alias("document"),
        zeroifnull(regexp_count("text", lit(WORD))).cast("long").alias("n_words"),
    )
    return join_aggregate(
        word_counts, _compute_coverage(matches), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        zeroifnull("n_near").alias("n_near"),
        coalesce("items", array()).alias("items"),
        (zeroifnull("n_hit") > 0).alias("contaminated"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents containing an exact `benchmark` window, leaving other rows unchanged."""
    matches = find_matches(documents, benchmark, window=window, slop=0)
    return exclude_documents(
        documents, matches.occurrences.select("document").distinct()
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD), 0
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", "text").alias("doc_hash")


def _build_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize(col("text")).alias("words"))
    starts = sequence(lit(0), greatest(size("words") - window, lit(0)))
    phrase = F.slice("words", col("item_start") + 1, window)
    return (
        items.filter(size("words") > 0)
        .withColumn("item_start", explode(starts))
        .select(
            "item_id",
            "item_start",
            phrase.alias("phrase"),
            xxhash64(phrase).alias("phrase_id"),
        )
    )


def _rarest_terms(index: DataFrame, windows: DataFrame, lists: int) -> DataFrame:
    """Return `term_<rank>` and `offset_<rank>` for each distinct phrase, rarest term first."""
    terms = (
        windows.select("phrase_id", posexplode("phrase").alias("offset", "word"))
        .select("phrase_id", "offset", xxhash64("word").alias("term"))
        .distinct()
    )
    vocabulary = broadcast_if_small(terms.select("term").distinct())
    term_counts = index.join(vocabulary, "term", "left_semi").groupBy("term").count()
    entry = struct(zeroifnull("count").alias("length"), "term", "offset")
    ranked = (
        join_aggregate(terms, term_counts, "term", "left")
        .groupBy("phrase_id")
        .agg(sort_array(collect_list(entry)).alias("terms"))
        .filter(get("terms", 0)["length"] > 0)
    )
    probe_cols = (
        get("terms", least(lit(rank), size("terms") - 1))[field].alias(
            f"{field}_{rank}"
        )
        for rank in range(lists)
        for field in ("term", "offset")
    )
    return ranked.select("phrase_id", *probe_cols)


def _intersect_postings(
    index: DataFrame, probes: DataFrame, lists: int, slop: int
) -> DataFrame:
    """Find candidate phrase starts (`origin`) where the posting lists align within `slop`.

    The join is bucketed by position, so its cost stays linear when a document repeats a term.
    """

    def block_id(position: Column) -> Column:
        return floor(position / POSITIONS_PER_BLOCK)

    position = col("position")
    candidates = index.withColumnRenamed("term", "term_0").join(probes, "term_0")
    candidates = candidates.withColumn("origin", position - col("offset_0")).drop(
        "position"
    )
    for rank in range(1, lists):
        terms = probes.select(col(f"term_{rank}").alias("term"))
        postings = index.join(terms, "term", "left_semi").select(
            "term",
            col("doc_hash").alias("listed_hash"),
            position,
            explode(
                sequence(block_id(position - slop), block_id(position + slop))
            ).alias("block"),
        )
        expected_position = col("origin") + col(f"offset_{rank}")
        join_conditions = [
            col("doc_hash") == col("listed_hash"),
            col(f"term_{rank}") == col("term"),
            block_id(expected_position) == col("block"),
            F.abs(position - expected_position) <= slop,
        ]
        candidates = candidates.join(postings, join_conditions, "left_semi")
    return candidates.select("doc_hash", "phrase_id", "origin")


def _confirm(
    candidates: DataFrame,
    documents: DataFrame,
    phrases: DataFrame,
    window: int,
    slop: int,
) -> DataFrame:
    """Verify candidates against the document text and drop false positives."""
    grouped_candidates = checkpoint_and_cleanup(
        candidates.withColumn(
            "start", explode(sequence(col("origin") - slop, "origin"))
        )
        .filter("start >= 0")
        .groupBy("doc_hash", floor(col("start") / POSITIONS_PER_STRETCH))
        .agg(collect_set(struct("phrase_id", "start")).alias("places"))
    )

    def extract_passages(words: Column) -> Column:
        return transform(
            "places",
            lambda loc: loc.withField(
                "passage", F.slice(words, loc.start + 1, window + slop)
            ),
        )

    texts = documents.select(_document_hash(), document_key().alias("document"), "text")
    return (
        texts.join(grouped_candidates, "doc_hash")
        .select("document", inline(bind(_tokenize(col("text")), extract_passages)))
        .join(phrases, "phrase_id")
        .filter(get("passage", 0) == get("phrase", 0))
        .withColumn("length", _occurrence_length(col("passage"), col("phrase")))
        .filter(col("length") <= size("phrase") + slop)
        .selectExpr(
            "document",
            "phrase_id",
            "start",
            "start + length AS end",
            "length - size(phrase) AS gaps",
        )
        .distinct()
    )


def _occurrence_length(passage: Column, phrase: Column) -> Column:
    """Return the length of the shortest `passage` prefix with `phrase` as a subsequence, or null."""

    def make_state(n_matched: Column, n_read: Column) -> Column:
        return struct(n_matched.alias("met"), n_read.alias("read"))

    def update_state(state: Column, word: Column) -> Column:
        n_matched = state["met"] + (word == get(phrase, state["met"])).cast("int")
        return when(n_matched.isNull(), state).otherwise(
            make_state(n_matched, state["read"] + 1)
        )

    def finish(state: Column) -> Column:
        return when(state["met"] == size(phrase), state["read"])

    return aggregate(passage, make_state(lit(0), lit(0)), update_state, finish)


def _compute_coverage(matches: Matches) -> DataFrame:
    def count_covered_words(spans: Column) -> Column:
        positions = transform(
            spans, lambda span: sequence(span["start"], span["end"] - 1)
        )
        return size(array_distinct(flatten(positions))).cast("long")

    is_exact = col("gaps") == 0
    span = struct("start", "end")
    n_hit = count_covered_words(collect_set(when(is_exact, span)))
    coverage = matches.occurrences.groupBy("document").agg(
        n_hit.alias("n_hit"),
        (count_covered_words(collect_set(span)) - n_hit).alias("n_near"),
    )
    exact_matches = Matches(matches.occurrences.filter(is_exact), matches.windows)
    return coverage.join(_collect_matched_items(exact_matches), "document", "left")


def _collect_matched_items(matches: Matches) -> DataFrame:
    """Collect the sorted benchmark `items` matched by each document.

    Phrases that belong to the same set of items, such as those in a shared prompt, form a `family`.
    A document is joined to the items once per family, regardless of how many matches it has.
    """
    phrase_items = (
        matches.windows.selectExpr("phrase_id", "string(item_id) AS item")
        .dropna()
        .distinct()
    )
    families = phrase_items.groupBy("phrase_id").agg(
        bit_xor(xxhash64("item")).alias("family")
    )
    families = broadcast_if_small(families)

    def map_to_families(df: DataFrame, column: str) -> DataFrame:
        return df.join(families, "phrase_id").select(column, "family").distinct()

    return (
        map_to_families(matches.occurrences, "document")
        .join(broadcast_if_small(map_to_families(phrase_items, "item")), "family")
        .groupBy("document")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
