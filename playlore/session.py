"""Spark session configuration and a helper for running Spark actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Task = TypeVar("Task")
Result = TypeVar("Result")

# These determine the shuffle partition count on a cluster, unless the user has set it.
PARTITIONS_PER_CORE = 4
MIN_PARTITIONS = 200

# These can only be set at session creation.
STARTUP_SETTINGS = {
    # A comparison repeats several hundred distinct stages; cache the generated code for all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job runs in its own application, so generated code needs no per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    # Let adaptive execution split joins skewed by a popular song or a very active user.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Apply top-k window limits on the map side for any k.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2147483647",
    # Iterative fits repeat the same stages: reuse generated code and keep plan descriptions short.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    # Rows may be large, so limit the Arrow batches sent to Python workers by size in bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Request ids are retained indefinitely, so streaming state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` to a session without overriding values that are already set."""
    cores = spark.sparkContext.defaultParallelism
    partitions = (
        cores if is_local(spark) else max(PARTITIONS_PER_CORE * cores, MIN_PARTITIONS)
    )
    settings = RUNTIME_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "playlore") -> SparkSession:
    """Return a configured session. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one process and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write that completes within this context.

    The files would otherwise fill executor disks until the next garbage collection. Contexts may
    overlap across threads. If the user has configured the setting, it is left unchanged.
    """
    with _cleanup_lock:
        is_managed = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if is_managed:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if is_managed:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Task], Result],
    tasks: Iterable[Task],
    parallelism: int = 8,
) -> list[Result]:
    """Call ``func`` on each task in a thread pool, so that their Spark jobs run concurrently.

    Results preserve the order of ``tasks``. A failure cancels the tasks that have not started.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), task
            )
            for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
