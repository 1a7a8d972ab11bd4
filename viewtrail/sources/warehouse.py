"""Tables stored as append-only directories of Parquet files.

A table's initial data is `<folder>/<table>.parquet`. Each write goes to a new directory, such as

    <folder>/<table>/write=00000007-append-poll_20240131T000000

and is committed by a `_SUCCESS` marker. An interrupted job leaves the previous version readable,
and a retried job finds its committed writes by name. Nothing is overwritten, renamed or deleted,
which suits object stores. If two jobs make conflicting writes to a table, the later one fails.
"""

import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import partial, reduce
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from viewtrail.functions.times import to_utc
from viewtrail.session import configure
from viewtrail.sources.files import HadoopFileSystem
from viewtrail.sources.layout import DATE_COLUMN, partition_date, write_files
from viewtrail.tables import Table

log = logging.getLogger(__name__)

FINISHED, LAST_ID = "_SUCCESS", "_LAST_ID-"

INITIAL = "initial"
REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
# Both supersede all earlier upserts: DATES rewrites date partitions, MERGED compacts only upserts.
DATES, MERGED = "dates", "merged"
COMPACTION = "fold"

Dates = Collection[date]
# Callback that writes a table's files to the given directory.
PathWriter = Callable[[str], None]


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to a table after this job read it. Rerun this job to resolve it."""


@dataclass(frozen=True)
class Write:
    """Metadata for a single write to a table."""

    path: str
    mode: str
    run: str = ""

    @classmethod
    def at(cls, path: str) -> "Write":
        _, mode, run = path.rpartition("/")[2].split("-", 2)
        return cls(path, mode, run)


class Warehouse:
    """Tables layered across folders. Later folders overlay earlier ones; writes go to the last.

    Pass one folder to update tables in place, or an input and an output folder to leave the input
    untouched.
    """

    def __init__(self, spark: SparkSession, *folders: str):
        self.spark = configure(spark)
        self.files = HadoopFileSystem(spark)
        self.folders = [str(folder).rstrip("/") for folder in folders]

    @property
    def output(self) -> str:
        return self.folders[-1]

    def run(self, job: str, as_of: datetime, digest: str = "") -> "Run":
        """Create or resume the run identified by `job`, `as_of` and the input's `digest`."""
        name = f"{job}_{to_utc(as_of):%Y%m%dT%H%M%S_%f}".removesuffix("_000000")
        return Run(self, f"{name}.{digest}" if digest else name)

    def attempt(self, job: str, as_of: datetime) -> "Attempt":
        """Create a new attempt of `job` for `as_of`."""
        return Attempt(self, self.run(job, as_of).name)

    def read(
        self, table: Table, missing_ok: bool = False, dates: Dates | None = None
    ) -> DataFrame:
        """Read the current version of the table. `dates` filters a date-partitioned table."""
        return self.combine(table, self.live(table), missing_ok, dates)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a derived table in a standalone run and read back the written rows."""
        return Run(self, uuid.uuid4().hex).replace(table, df)

    def read_stream(self, table: Table, writes: list[Write] | None = None) -> DataFrame:
        """Stream the committed `writes`, by default the current table, as one micro-batch.

        `streaming.runner.tail_table` streams each later append the same way once it is committed.
        """
        writes = self.live(table) if writes is None else writes
        if any(write.mode in (UPSERT, MERGED) for write in writes):
            raise ValueError(
                f"{table.name} has updated rows and cannot be read as a stream"
            )
        paths, rewritten_dates = self._paths(writes)
        streams = []
        # A checkpoint requires the same sources on every restart, so include empty ones too.
        for folder in map(self.files.qualified, self.folders):
            for is_initial, prefix in (
                (True, f"{table.name}.parquet"),
                (False, f"{table.name}/"),
            ):
                matches = (
                    p
                    for w in writes
                    for p in paths[w]
                    if p.startswith(f"{folder}/{prefix}")
                )
                subpaths = ",".join(path.removeprefix(f"{folder}/") for path in matches)
                df = stream_files(
                    self.spark, table, f"{folder}/{{{subpaths or '_nothing'}}}"
                )
                streams.append(
                    _exclude_dates(df, table, rewritten_dates) if is_initial else df
                )
        return reduce(DataFrame.union, streams)

    def writes(self, table: Table) -> list[Write]:
        """Return all of the table's committed writes, oldest first."""
        return list(filter(self.is_finished, self.listed(table)))

    def listed(self, table: Table) -> list[Write]:
        """List the table's writes from their paths, including uncommitted ones, oldest first."""
        writes = []
        for folder in self.folders:
            writes += [
                Write(p, INITIAL)
                for p in self.files.find(f"{folder}/{table.name}.parquet")
            ]
            writes += map(Write.at, self.files.find(f"{folder}/{table.name}/write=*"))
        return writes

    def is_finished(self, write: Write) -> bool:
        return write.mode == INITIAL or self.files.exists(f"{write.path}/{FINISHED}")

    def live(self, table: Table, writes: list[Write] | None = None) -> list[Write]:
        """Return the table's live writes, oldest first. Superseded writes are never opened."""
        live_writes, is_compacted = [], False
        for write in reversed(self.listed(table) if writes is None else writes):
            if (
                is_compacted
                and write.mode in (UPSERT, MERGED)
                or not self.is_finished(write)
            ):
                continue
            live_writes.append(write)
            is_compacted |= write.mode in (DATES, MERGED)
            if write.mode in (INITIAL, REPLACE):
                break
        return live_writes[::-1]

    def superseded(self, table: Table) -> list[str]:
        """Return the paths that the table no longer reads, for a retention policy to expire."""
        writes = self.writes(table)
        live_paths, _ = self._paths(self.live(table, writes))
        unused_paths = [write.path for write in writes if write not in live_paths]
        for write, paths in live_paths.items():
            if paths != [write.path]:
                unused_paths += sorted(
                    set(self.date_folders(write).values()) - set(paths)
                )
        return unused_paths

    def date_folders(self, write: Write) -> dict[date, str]:
        partition_paths = self.files.find(f"{write.path}/{DATE_COLUMN}=*-*")
        return {
            date.fromisoformat(path.rpartition("=")[2]): path
            for path in partition_paths
        }

    def combine(
        self,
        table: Table,
        writes: list[Write],
        missing_ok: bool = False,
        dates: Dates | None = None,
    ) -> DataFrame:
        """Merge `writes` into one DataFrame. Only the first may be a full table snapshot."""
        if not writes and not missing_ok:
            raise FileNotFoundError(
                f"no table {table.name} in {', '.join(self.folders)}"
            )
        upserts = [write for write in writes if write.mode in (UPSERT, MERGED)]
        base_df = self._scan(
            table, [w for w in writes if w not in upserts], dates
        ).drop("_write")
        if not upserts:
            return base_df
        changes = self._scan(table, upserts, dates)
        if len(upserts) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*table.key).orderBy(desc("_write"))
            )
            changes = changes.withColumn("_write", recency_rank).filter("_write = 1")
        changed_keys = self._scan(table, upserts, dates).select(*table.key)
        unchanged = base_df.join(changed_keys, list(table.key), "left_anti")
        return changes.drop("_write").unionByName(unchanged)

    def _paths(self, writes: list[Write]) -> tuple[dict[Write, list[str]], set[date]]:
        """Return each write's paths, minus partitions rewritten later, and the rewritten dates."""
        paths, rewritten_dates = {}, set()
        for write in reversed(writes):
            if write.mode == INITIAL or not rewritten_dates and write.mode != DATES:
                paths[write] = [write.path]
                continue
            partitions = self.date_folders(write)
            paths[write] = [
                path for day, path in partitions.items() if day not in rewritten_dates
            ]
            if write.mode == DATES:
                rewritten_dates |= partitions.keys()
        return paths, rewritten_dates

    def _scan(
        self, table: Table, writes: list[Write], dates: Dates | None
    ) -> DataFrame:
        """Read `writes`, adding a `_write` column that increases with write order."""
        paths_by_write, rewritten_dates = self._paths(writes)
        scans = []
        for base_path, group in groupby(
            writes, lambda write: write.path.rpartition("/")[0]
        ):
            group = list(group)
            paths = [path for write in group for path in paths_by_write[write]]
            if group[0].mode == INITIAL:
                df = self.spark.read.schema(table.schema).parquet(*paths)
                df = _exclude_dates(df, table, rewritten_dates).withColumn(
                    "write", lit("")
                )
                df = (
                    df if dates is None else df.filter(_build_date_filter(table, dates))
                )
            elif paths:
                partition_cols = {"write": "string"} | (
                    {DATE_COLUMN: "date"} if table.dated_by else {}
                )
                columns = {
                    field.name: field.type for field in table.fields
                } | partition_cols
                reader = self.spark.read.schema(
                    ", ".join(map(" ".join, columns.items()))
                )
                df = reader.option("basePath", base_path).parquet(*paths)
                df = (
                    df if dates is None else df.filter(_is_in_dates(DATE_COLUMN, dates))
                )
            else:
                continue
            write_order = (
                f"named_struct('folder', {len(scans)}, 'write', write) AS _write"
            )
            scans.append(df.selectExpr(*table.columns, write_order))
        return reduce(DataFrame.union, scans) if scans else empty(self.spark, table)


class Run:
    """An idempotent job run whose name identifies its input. It writes each table at most once.

    A resumed run reads every table as it was before the run wrote to it and skips committed
    writes. It therefore produces the same tables as an uninterrupted run, wherever it stopped.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self._seen: dict[str, set[Write]] = {}

    @property
    def occasion(self) -> str:
        """The job name and as-of time, shared by runs that differ only in their input digest."""
        return self.name.partition(".")[0]

    def read(
        self, table: Table, missing_ok: bool = False, dates: Dates | None = None
    ) -> DataFrame:
        """Read this run's snapshot of the table. Writing it fails if another job writes first."""
        return self.warehouse.combine(table, self._look_at(table), missing_ok, dates)

    def last_id(self, table: Table) -> int:
        """Return the table's maximum id before this run, including deleted rows, or 0 if none.

        Ids increase with every append and every rewrite records the high-water mark, so the search
        stops at the latest append or rewrite.
        """
        self._look_at(table)
        warehouse, max_id = self.warehouse, 0
        for write in filter(warehouse.is_finished, reversed(self._visible(table))):
            if write.mode in (REPLACE, DATES):
                for marker in warehouse.files.find(f"{write.path}/{LAST_ID}*"):
                    return max(max_id, int(marker.rpartition(LAST_ID)[2]))
            write_max_id = self._greatest_id(table, write)
            max_id = max(max_id, write_max_id or 0)
            if write_max_id is not None and write.mode == APPEND:
                break
        return max_id

    def has_written(self, table: Table) -> bool:
        return any(write.run == self.name for write in self.writes_so_far(table))

    def writes_so_far(self, table: Table) -> list[Write]:
        """Return the committed writes of all runs with this job and as-of time, oldest first."""
        writes = (
            w
            for w in self.warehouse.listed(table)
            if w.run.partition(".")[0] == self.occasion
        )
        return list(filter(self.warehouse.is_finished, writes))

    def written_so_far(self, table: Table) -> DataFrame | None:
        """Return the rows appended or upserted by `writes_so_far`, or None if it has no writes."""
        writes = self.writes_so_far(table)
        return self.warehouse.combine(table, writes) if writes else None

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read back the written rows."""
        return self._write(table, df, REPLACE)

    def append(self, table: Table, data: DataFrame | PathWriter) -> DataFrame:
        """Append `data` to the table and read back the written rows."""
        return self._write(table, data, APPEND)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert `df`, replacing all rows with a matching key, and read back the written rows.

        Only `df` is written; it is merged with the existing rows on read. In a date-partitioned
        table, the key must determine the partition date.
        """
        live_writes = self.warehouse.live(table, self._visible(table))
        if (
            sum(write.mode == UPSERT for write in live_writes)
            >= table.max_pending_upserts
        ):
            if not self._finished_write(table):
                self._fold_upserts(table)
        return self._write(table, df, UPSERT if live_writes else REPLACE)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows matching `keys`, rewriting only affected partitions if date-partitioned."""
        to_delete = self.read(table).join(keys, keys.columns, "left_semi")

        def read_remaining(dates: Dates | None) -> DataFrame:
            return self.read(table, dates=dates).join(keys, keys.columns, "left_anti")

        if not table.dated_by:
            if not to_delete.isEmpty():
                self.replace(table, read_remaining(None))
        elif dates := collect_partition_dates(to_delete, table):
            dates |= self._upserted_dates(table)
            self._write(table, read_remaining(dates), DATES, dates)

    def _visible(self, table: Table) -> list[Write]:
        def is_visible(write: Write) -> bool:
            return write.run != self.name or not self.warehouse.is_finished(write)

        return list(takewhile(is_visible, self.warehouse.listed(table)))

    def _finished_write(self, table: Table) -> Write | None:
        return next((w for w in self.writes_so_far(table) if w.run == self.name), None)

    def _look_at(self, table: Table) -> list[Write]:
        live_writes = self.warehouse.live(table, self._visible(table))
        self._seen.setdefault(table.name, set(live_writes))
        return live_writes

    def _greatest_id(self, table: Table, write: Write) -> int | None:
        return self.warehouse.combine(table, [write]).agg(F.max(*table.key)).first()[0]

    def _upserted_dates(self, table: Table) -> set[date]:
        upserts = (write for write in self._look_at(table) if write.mode == UPSERT)
        return {day for write in upserts for day in self.warehouse.date_folders(write)}

    def _fold_upserts(self, table: Table) -> None:
        """Compact upserts to keep reads cheap. Cost scales with affected data, not table size."""
        live_writes = self._look_at(table)
        if table.dated_by:
            dates = self._upserted_dates(table)
            self._commit(table, self.read(table, dates=dates), DATES, COMPACTION, dates)
            return
        upserts = [write for write in live_writes if write.mode in (UPSERT, MERGED)]
        sizes = {write: self.warehouse.files.size(write.path) for write in live_writes}
        if 2 * sum(map(sizes.get, upserts)) >= sum(sizes.values()):
            self._commit(table, self.read(table), REPLACE, COMPACTION)
        else:
            self._commit(
                table, self.warehouse.combine(table, upserts), MERGED, COMPACTION
            )

    def _write(
        self, table: Table, data: DataFrame | PathWriter, mode: str, dates: Dates = ()
    ) -> DataFrame:
        if write := self._finished_write(table):
            log.warning(
                "%s has already written %s; keeping that", self.name, table.name
            )
        else:
            write = self._commit(table, data, mode, self.name, dates)
        return self.warehouse.combine(table, [write])

    def _commit(
        self,
        table: Table,
        data: DataFrame | PathWriter,
        mode: str,
        run: str,
        dates: Dates = (),
    ) -> Write:
        warehouse = self.warehouse
        fs = self.warehouse.files
        writes = warehouse.listed(table)
        prefix = f"{fs.qualified(warehouse.output)}/{table.name}/write="
        versions = [
            int(w.path.removeprefix(prefix)[:8])
            for w in writes
            if w.path.startswith(prefix)
        ]
        write = Write.at(f"{prefix}{max(versions, default=0) + 1:08d}-{mode}-{run}")
        fs.make_folder(write.path)
        was_read = table.name in self._seen
        snapshot = (
            self._seen[table.name] if was_read else set(warehouse.live(table, writes))
        )

        def is_compatible(other: Write) -> bool:
            """Check that `other` is an append that does not conflict with this write.

            A later append stays in effect after a rewrite; appends must commit in order.
            """
            if other.mode != APPEND:
                return False
            is_later = other.path > write.path
            return not (is_later or was_read) if mode == APPEND else is_later

        def finalize_commit() -> None:
            for day in dates:
                fs.make_folder(f"{write.path}/{DATE_COLUMN}={day}")
            if table.has_running_ids and mode in (REPLACE, DATES):
                max_id = max(self.last_id(table), self._greatest_id(table, write) or 0)
                fs.touch(f"{write.path}/{LAST_ID}{max_id}")
            for other in set(warehouse.live(table)) - snapshot:
                if not is_compatible(other):
                    raise ConcurrentWriteError(
                        f"{other.run} wrote {table.name} while {self.name} ran; run it again"
                    )
            fs.touch(f"{write.path}/{FINISHED}")

        is_laid_out = mode == DATES and all(
            w.mode not in (INITIAL, UPSERT) for w in snapshot
        )
        if isinstance(data, DataFrame):
            data = partial(
                write_files,
                conform_to_schema(data, table),
                table,
                is_laid_out=is_laid_out,
            )
        _save(data, write.path, finalize_commit)
        snapshot.add(write)
        return write


class Attempt(Run):
    """A job run that derives its remaining work from the current state of the tables.

    It sees the writes of earlier attempts and never skips its own, so it picks up any data that
    arrived or changed after an interruption.
    """

    def _visible(self, table: Table) -> list[Write]:
        return self.warehouse.listed(table)

    def _finished_write(self, table: Table) -> None:
        return None


def stream_files(
    spark: SparkSession,
    table: Table,
    path: str,
    max_files: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that land under `path`, oldest first, at most `max_files` per trigger."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(file_format).load(path)


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    nulls = (f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields)
    return spark.range(0).selectExpr(*nulls).limit(0)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from `df` and cast them to the table's types."""
    casts = (
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in table.fields
    )
    return df.selectExpr(*casts)


def collect_partition_dates(df: DataFrame, table: Table) -> set[date]:
    """Collect the distinct partition dates in `df`. The result is small: one value per day."""
    return {
        day for (day,) in df.select(partition_date(table)).dropna().distinct().collect()
    }


def _is_in_dates(day: Column | str, dates: Dates) -> Column:
    return (col(day) if isinstance(day, str) else day).isin(sorted(dates))


def _build_date_filter(table: Table, dates: Dates) -> Column:
    """Build a date filter for unpartitioned files, with a time range for row group pruning."""
    if not dates or table.dated_by == DATE_COLUMN:
        return _is_in_dates(partition_date(table), dates)
    bounds = datetime.combine(min(dates), time.min, UTC), datetime.combine(
        max(dates), time.max, UTC
    )
    return col(table.dated_by).between(*bounds) & _is_in_dates(
        partition_date(table), dates
    )


def _exclude_dates(df: DataFrame, table: Table, dates: Dates) -> DataFrame:
    return (
        df.filter(~_is_in_dates(partition_date(table), dates).eqNullSafe(True))
        if dates
        else df
    )


def _save(fill: PathWriter, path: str, finish: Callable[[], None]) -> None:
    fill(path)
    finish()
