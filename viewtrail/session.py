"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most joins here feed an aggregation on the join key. Without this setting, Spark would leave
    # a skewed key in a single task to avoid an extra shuffle for the aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys, so responses that contain them must not be treated as failed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Python workers hold several copies of a batch, and text or image data fills the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Per-video and per-channel streaming state would outgrow the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams materialize every micro-batch; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch can exceed the default cache size of 100 classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session for the tracker's jobs. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("viewtrail")
    if master:
        builder = builder.master(master)
    return builder.config(
        map=STARTUP_SETTINGS | SQL_SETTINGS | (settings or {})
    ).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` to an existing session without overriding values already set."""
    for name, value in SQL_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is required on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="viewtrail-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()
