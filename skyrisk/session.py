"""Spark session utilities and shared storage for intermediate data."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming job runs more distinct plans per batch than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "skyrisk",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session in the UTC time zone. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    On a cluster, `spark.checkpoint.dir` is required. In local mode it is optional and defaults
    to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyrisk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disks for writing to multiple outputs, and unpersist on exit.

    Adaptive query execution is allowed to coalesce the partitions. By default Spark would keep
    every shuffle partition, however small, and write one file per partition to each output.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_ADAPTIVE_CACHE_SETTING)
    conf.set(_ADAPTIVE_CACHE_SETTING, "true")
    try:
        rows.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(_ADAPTIVE_CACHE_SETTING, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent actions concurrently so small Spark jobs do not queue behind each other.

    Actions inherit the caller's job group. Exceptions are raised only after all actions finish,
    so a restarted job never overlaps with an in-progress write from the failed run.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    Executors then need NumPy, pandas and PyArrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
