"""Access to the live snapshot history and two derived copies that analyses can read instead.

The *repaired* copy removes the false zeros caused by omitted counters. The *bucketed* copy is a
Spark table clustered by video and `lane` (a salt), so it joins to any number of videos without
being shuffled. Most videos have one salt value; hot videos are salted across many buckets and tasks
to reduce skew. Each copy reflects the history at the time it was written.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, count, pmod, xxhash64, zeroifnull

from viewtrail.sources.layout import build_bloom_filter_options, partition_date
from viewtrail.sources.warehouse import FINISHED, Dates, Warehouse
from viewtrail.tables import LANE, REPAIRED_SNAPSHOTS, SNAPSHOTS, Table

LIVE, REPAIRED, BUCKETED = HISTORIES = ("live", "repaired", "bucketed")
BUCKETED_FOLDER = f"{SNAPSHOTS.name}_bucketed"
LANES_PER_BUCKET = 8


class WarehouseWithHistory(Warehouse):
    """A warehouse that serves snapshot reads from the selected `history`.

    Jobs that modify snapshots read them through their run, so they always see the live table.
    """

    def __init__(self, spark: SparkSession, *folders: str, history: str = LIVE):
        if history not in HISTORIES:
            raise ValueError(f"history must be one of {', '.join(HISTORIES)}")
        super().__init__(spark, *folders)
        self.history = history

    def read(
        self, table: Table, missing_ok: bool = False, dates: Dates | None = None
    ) -> DataFrame:
        if table is not SNAPSHOTS or self.history == LIVE:
            return super().read(table, missing_ok, dates)
        if self.history == REPAIRED:
            return super().read(REPAIRED_SNAPSHOTS, dates=dates).select(*table.columns)
        df = read_bucketed(self)
        return (
            df
            if dates is None
            else df.filter(partition_date(table).isin(sorted(dates)))
        )


def write_bucketed(
    warehouse: Warehouse, snapshots: DataFrame, num_buckets: int
) -> DataFrame:
    """Write `snapshots` as a new bucketed version with one file per bucket, then read it back.

    This is the only shuffle the snapshots need. Readers use the previous version until the write
    completes.
    """
    root = f"{warehouse.files.qualified(warehouse.output)}/{BUCKETED_FOLDER}"
    versions = (
        _parse_version_and_buckets(path)[0]
        for path in warehouse.files.find(f"{root}/copy-*")
    )
    path = f"{root}/copy-{max(versions, default=0) + 1:08d}-{num_buckets}"

    # Fewer than `num_buckets * LANES_PER_BUCKET` videos can need salting, so the broadcast is small.
    num_salts = ceil(
        count("*") / max(snapshots.count() / (num_buckets * LANES_PER_BUCKET), 1)
    )
    hot_videos = (
        snapshots.groupBy("video_id").agg(num_salts.alias("lanes")).filter("lanes > 1")
    )
    salt = zeroifnull(pmod(xxhash64("id"), "lanes")).cast("int").alias(LANE)
    (
        snapshots.join(broadcast(hot_videos), "video_id", "left")
        .select(*SNAPSHOTS.columns, salt)
        .repartition(num_buckets, "video_id", LANE)
        .write.bucketBy(num_buckets, "video_id", LANE)
        .sortBy("video_id", LANE, "scraped_at")
        .options(path=path, **build_bloom_filter_options(SNAPSHOTS))
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .saveAsTable(_get_catalog_table_name(path), format="parquet", mode="append")
    )
    return read_bucketed(warehouse)


def read_bucketed(warehouse: Warehouse) -> DataFrame:
    """Read the latest completed bucketed version.

    Registers it in the catalog first, because that is where Spark gets bucketing metadata.
    """
    patterns = (
        f"{folder}/{BUCKETED_FOLDER}/copy-*/{FINISHED}" for folder in warehouse.folders
    )
    markers = [
        marker for pattern in patterns for marker in warehouse.files.find(pattern)
    ]
    if not markers:
        raise FileNotFoundError(
            f"no table {BUCKETED_FOLDER} in {', '.join(warehouse.folders)}"
        )
    path = markers[-1].removesuffix(f"/{FINISHED}")
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_get_catalog_table_name(path)} ({SNAPSHOTS.schema}, {LANE} int) "
        f"USING parquet CLUSTERED BY (video_id, {LANE}) SORTED BY (video_id, {LANE}, scraped_at) "
        f"INTO {_parse_version_and_buckets(path)[1]} BUCKETS LOCATION :path",
        {"path": path},
    )
    return warehouse.spark.table(_get_catalog_table_name(path))


def _parse_version_and_buckets(path: str) -> list[int]:
    return [int(part) for part in path.rsplit("-", 2)[1:]]


def _get_catalog_table_name(path: str) -> str:
    return f"{BUCKETED_FOLDER}_{sha256(path.encode()).hexdigest()[:16]}"
