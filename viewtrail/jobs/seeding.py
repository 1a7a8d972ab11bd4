"""Seeding: load channels from CSV files into the live channel table.

The jobs take records from `seed_csv.parse_records_by_position` or
`seed_csv.parse_records_by_header`.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs.common import JobResult, admit, quarantine, create_input_run
from viewtrail.jobs.merging import write_changes
from viewtrail.operators.grouping import count_by_label, last_per_key
from viewtrail.operators.merge import apply_defaults, merged_rows, upsert
from viewtrail.session import materialize
from viewtrail.sources.seed_csv import SEED_COLUMNS, clean_seeds, cast_raw_seeds
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import CHANNELS


def build_seed_updates(valid_seeds: DataFrame, as_of: datetime) -> DataFrame:
    """Build channel updates from the seeds, keeping the last record for each channel id."""
    return (
        last_per_key(
            valid_seeds.select("line_id", *SEED_COLUMNS), ["channel_id"], ["line_id"]
        )
        .drop("line_id")
        .withColumns(
            {"title": col("channel_title"), "processed_at": timestamp_literal(as_of)}
        )
    )


def with_seeds(
    channels: DataFrame, valid_seeds: DataFrame, as_of: datetime
) -> DataFrame:
    """Return `channels` with the seeds upserted."""
    return upsert(channels, build_seed_updates(valid_seeds, as_of), CHANNELS, as_of)


def count_records(seeds: DataFrame) -> dict[str, int]:
    label = when(col("problem").isNull(), "valid_records").otherwise("invalid_records")
    return count_by_label(seeds, label, ["valid_records", "invalid_records"])


def check_seeds(warehouse: Warehouse, records: DataFrame, as_of: datetime) -> JobResult:
    """Clean and cast all records and quarantine the invalid ones, without loading any channels."""
    seeds = materialize(clean_seeds(records))
    report = count_records(seeds)
    if report["invalid_records"]:
        invalid = seeds.filter(col("problem").isNotNull())
        quarantine(
            create_input_run(warehouse, "check_seeds", records, as_of),
            invalid,
            CHANNELS,
        )
    return JobResult(seeds.select("line_id", *SEED_COLUMNS, "problem"), report)


def upsert_seeds(
    warehouse: Warehouse, records: DataFrame, as_of: datetime, strict: bool = False
) -> JobResult:
    """Upsert cleaned records into the channel table, preserving API-only columns.

    Only the listed channels are written, so ingestion or extraction jobs can run concurrently.
    """
    run = create_input_run(warehouse, "upsert_seeds", records, as_of)
    validated = admit(run, clean_seeds(records), CHANNELS, strict)
    changes = materialize(build_seed_updates(validated.rows, as_of))
    write_changes(
        run, CHANNELS, changes, partial(merged_rows, table=CHANNELS, as_of=as_of)
    )
    report = {
        "valid_records": validated.accepted,
        "invalid_records": validated.rejected,
    }
    return JobResult(warehouse.read(CHANNELS), report)


def copy_seeds(
    warehouse: Warehouse, records: DataFrame, as_of: datetime, strict: bool = False
) -> JobResult:
    """Insert raw records as new channels, rejecting duplicate ids. Existing rows are unchanged."""
    run = create_input_run(warehouse, "copy_seeds", records, as_of)
    existing = run.read(CHANNELS, missing_ok=True)
    seeds = materialize(cast_raw_seeds(records))
    first_line_per_new_id = (
        seeds.filter(col("problem").isNull())
        .groupBy("channel_id")
        .agg(F.min("line_id").alias("line_id"))
        .join(existing, "channel_id", "left_anti")
        .select("line_id", lit(True).alias("_is_new"))
    )
    duplicate_error = when(col("_is_new").isNull(), "duplicate_key")
    flagged_seeds = (
        seeds.join(first_line_per_new_id, "line_id", "left")
        .withColumn("problem", coalesce("problem", duplicate_error))
        .drop("_is_new")
    )
    validated = admit(run, flagged_seeds, CHANNELS, strict)
    run.append(CHANNELS, apply_defaults(validated.rows, CHANNELS, as_of))
    report = {"inserted": validated.accepted, "rejected": validated.rejected}
    return JobResult(warehouse.read(CHANNELS), report)
