"""Spark session defaults, the shared working directory, and reliable checkpoints."""

import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()


def build_spark_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the jobs. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("wayleave")
    if master:
        builder = builder.master(master)
    options = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A single compensation job exceeds the default codegen cache size of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the call site of every column expression doubles the calls into the JVM.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    return apply_default_settings(builder.config(map=options).getOrCreate())


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the defaults that the query plans rely on, without overriding existing settings."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # One owner can hold a third of all parcels; splitting that skewed partition is worth an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Nested geometry is slow to decode, so even small files are worth splitting.
        "spark.sql.files.openCostInBytes": "1m",
        # Small Arrow batches limit the memory overhead of Python workers outside the executor heap.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.shuffle.partitions": str(
            cores if _is_local(spark) else max(200, 3 * cores)
        ),
    }
    if not _is_local(spark):
        # Streaming state retains every change ID and would outgrow the executor heap.
        defaults["spark.sql.streaming.stateStore.providerClass"] = (
            _ROCKSDB_STATE_STORE_PROVIDER
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="wayleave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and have Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            # A DataFrame captures this setting at creation, so the session value can be restored immediately.
            df_with_cleanup = rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return materialize(df_with_cleanup)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Waits for all of them, even if one fails."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
