"""Shared batch job utilities: result types, idempotent writes, validation and quarantine."""

import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    from_json,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from viewtrail.operators.merge import assign_ids
from viewtrail.operators.ordered import SortOrder
from viewtrail.session import materialize, scratch_folder
from viewtrail.sources.layout import write_files
from viewtrail.sources.warehouse import Attempt, Run, Warehouse, empty
from viewtrail.tables import Table, build_quarantine_table

_RECORD_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class JobResult(NamedTuple):
    """A job's output rows and summary metrics."""

    rows: DataFrame
    report: dict


class ValidationResult(NamedTuple):
    """The rows that passed validation, with the accepted and rejected counts."""

    rows: DataFrame
    accepted: int
    rejected: int


class RejectedRowsError(ValueError):
    """Raised when rows fail validation in strict mode."""


def create_input_run(
    warehouse: Warehouse, job: str, input_rows: DataFrame, as_of: datetime
) -> Run:
    """Create a run keyed by a hash of the distinct `input_rows`, so new input is never a retry."""
    (digest,) = input_rows.agg(F.hex(bit_xor(xxhash64(*input_rows.columns)))).first()
    return warehouse.run(job, as_of, digest or "0")


def create_response_run(
    warehouse: Warehouse,
    job: str,
    responses: DataFrame,
    source_job: str,
    as_of: datetime,
) -> Run:
    """Create a run keyed by the request ids of `source_job`, so a late arrival starts a new run."""
    request_ids = (
        responses.filter(col("job") == source_job).select("request_id").distinct()
    )
    return create_input_run(warehouse, job, request_ids, as_of)


def append_idempotent(
    attempt: Attempt,
    table: Table,
    rows: DataFrame,
    dedup_key: str,
    order: SortOrder | None = None,
) -> DataFrame:
    """Append `rows` with new ids, skipping any whose `dedup_key` an earlier attempt has written.

    Returns the rows written by all attempts, read back from storage.
    """
    existing = attempt.written_so_far(table)
    if existing is not None:
        rows = materialize(rows.join(existing, dedup_key, "left_anti"))
        if rows.isEmpty():
            return existing
    attempt.append(table, assign_ids(rows, *table.key, attempt.last_id(table), order))
    return attempt.written_so_far(table)


def admit(
    run: Run, screened: DataFrame, table: Table, strict: bool = False
) -> ValidationResult:
    """Return the rows with no `problem` and quarantine the rest; if `strict`, raise instead.

    A single partitioned Parquet write to the shared scratch directory splits and counts valid and
    invalid rows. The input is parsed once, and later reads scan only the rows and columns needed.
    """
    spark = run.warehouse.spark
    observation = Observation()
    scratch_path = scratch_folder(spark)
    is_valid = col("problem").isNull()
    observed = screened.observe(
        observation,
        count_if(is_valid).alias("accepted"),
        count("problem").alias("rejected"),
    )
    status = when(is_valid, "accepted").otherwise("rejected")
    observed.withColumn("verdict", status).write.partitionBy("verdict").parquet(
        scratch_path
    )
    counts = observation.get

    def read_partition(name: str) -> DataFrame:
        if not counts[name]:
            return screened.limit(0)
        return spark.read.schema(screened.schema).parquet(
            f"{scratch_path}/verdict={name}"
        )

    if counts["rejected"]:
        if strict:
            raise RejectedRowsError(
                f"{counts['rejected']} rows may not enter {table.name}, "
                f"one because of: {read_partition('rejected').first().problem}"
            )
        quarantine(run, read_partition("rejected"), table)
    return ValidationResult(read_partition("accepted").drop("problem"), **counts)


def append_validated(attempt: Attempt, screened: DataFrame, table: Table) -> None:
    """Append valid rows as they are and quarantine the rest, without the staging write of `admit`.

    Valid rows go directly into the new write of `table`. Invalid rows go to a sibling directory
    that is never treated as a table write, and only they are read back, to be quarantined.
    """
    is_valid = col("problem").isNull()
    warehouse = attempt.warehouse
    rejected_partition = f"00000000-rejected-{uuid.uuid4().hex}"
    root = f"{warehouse.files.qualified(warehouse.output)}/{table.name}"

    def write_partitions(path: str) -> None:
        values = (
            when(is_valid, col(f.name).cast(f.type)).alias(f.name) for f in table.fields
        )
        partition = when(is_valid, path.removeprefix(f"{root}/write=")).otherwise(
            rejected_partition
        )
        raw_record = when(~is_valid, struct(*screened.columns))
        rows = screened.select(
            *values, raw_record.alias("rejected"), partition.alias("write")
        )
        write_files(rows, table, root, split_by=["write"])

    attempt.append(table, write_partitions)
    if warehouse.files.exists(f"{root}/write={rejected_partition}"):
        rejected = warehouse.spark.read.parquet(
            f"{root}/write={rejected_partition}"
        ).select("rejected.*")
        quarantine(attempt, rejected, table)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return `rows` with a count observation, and a function to get the count after the write."""
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def quarantine(
    run: Run, rejected: DataFrame, table: Table, across_runs: bool = False
) -> None:
    """Append rejected rows to the quarantine table for `table`, each with its `problem`.

    Skips rows already quarantined by an earlier run with the same job and `as_of`, or by any run
    if `across_runs` is set.
    """
    target = build_quarantine_table(table)
    record = struct(*(name for name in rejected.columns if name != "problem"))
    rows = rejected.select("problem", to_json(record, _RECORD_FORMAT).alias("record"))
    if across_runs:
        existing = run.warehouse.read(target, missing_ok=True)
    else:
        existing = run.written_so_far(target)
    if existing is not None:
        rows = rows.join(existing, rows.columns, "left_anti")
        if rows.isEmpty():
            return
    run.append(target, rows.withColumn("run", lit(run.occasion)))


def read_quarantined_rows(run: Run, table: Table) -> DataFrame:
    """Read the rows quarantined for this job and `as_of`, in `table`'s schema plus `problem`."""
    target = build_quarantine_table(table)
    quarantined = run.written_so_far(target) or empty(run.warehouse.spark, target)
    record = from_json("record", table.schema, _RECORD_FORMAT).alias("record")
    return quarantined.select(record, "problem").select("record.*", "problem")
