"""Build a training mix from raw documents in five stages, each of which writes a Parquet table.

Every stage processes texts of any length without truncation and returns an empty table for empty
input. Extra columns pass through, unless their names collide with those the mixing stage adds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from viewtrail.llm import decontamination, language_id, line_dedup, mixing, near_dedup
from viewtrail.llm.common import read_table, temporary_folder
from viewtrail.llm.queries import DEFAULT_RECIPE
from viewtrail.llm.tokens import count_tokens
from viewtrail.session import scratch_folder

# Below this score, most of a text's frequent n-grams are missing from every language profile.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no labelled language; fill null `lang`.

    Duplicate rows are kept. Raises ValueError if there are texts but none has a `lang`, since all
    of them would be dropped.
    """
    profiles = language_id.fit_profiles(docs)
    if not profiles.grams and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "no document has both a text and a lang to learn the languages from"
        )
    return language_id.filter_identified(docs, profiles, MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents with no lines.

    Null and blank texts have no lines. Duplicate rows count as one document and are all kept.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        return deduped_df.withColumn("n_chars", length("text").cast("long"))
    return deduped_df


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (shingle similarity 0.8).

    Line deduplication reduces a near duplicate to its edited lines, so shortened documents are also
    compared by their original text in the `documents` table. Rows with no id or no words never
    match. Exact duplicate rows are reduced to one.
    """
    originals_df = line_dedup.find_original_texts(
        docs, read_table(spark, sf_dir, "documents")
    )
    with temporary_folder(spark) as temp_dir:
        originals_df.write.parquet(temp_dir)
        materialized_df = spark.read.schema(originals_df.schema).parquet(temp_dir)
        return near_dedup.drop_near_duplicates(docs, originals=materialized_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Null texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the domain, language and source weights.

    A null language or source is treated as `unknown`. Duplicate rows count once, and empty texts
    are excluded.
    """
    return mixing.mix(docs, count_tokens("text"), DEFAULT_RECIPE)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`. Each stage writes `<output_dir>/<name>` for the next.

    `output_dir` is a new directory, by default under `spark.checkpoint.dir`. Empty input produces
    empty output.
    """
    output_dir = output_dir or scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
