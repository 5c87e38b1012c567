"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, ends the lineage of iterative plans and has a real size,
from which Spark decides what it may broadcast. Each application works in a folder of its own
making, which goes away when the application exits.
"""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playlore.session import dropping_shuffle_files, is_local
from playlore.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch tables are mostly numeric, so dictionary encoding costs more time than it saves.
_QUICK = {"parquet.enable.dictionary": "false"}
# The Parquet v2 writer uses delta encoding for integers and strings.
_COMPACT = _QUICK | {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_write_options: ContextVar[dict[str, str]] = ContextVar("write_options", default=_QUICK)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to the warehouse folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            folder = f"{get_shared_folder(spark)}/playlore-{uuid4().hex}"
            fs, path = files.resolve(spark, folder)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def get_current_folder(spark: SparkSession) -> str:
    """Return the innermost scope's scratch folder, or the application's if no scope is active."""
    return _scope_folder.get() or _get_application_folder(spark)


def new_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch location."""
    return f"{get_current_folder(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    return _write(spark, rows, new_location(spark, "table"))


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Materialize with delta encoding and zstd, for large tables with similar adjacent rows."""
    token = _write_options.set(_COMPACT)
    try:
        return materialize(rows)
    finally:
        _write_options.reset(token)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    location = new_location(spark, "table")
    with scratch_scope(spark):
        return _write(spark, compute(), location)


def process_in_passes(
    rows: DataFrame,
    key: str,
    load_factor: float,
    step: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``step`` to ``rows`` in sequential passes and union the materialized results.

    ``step`` must process each ``key`` independently. ``load_factor`` is the ratio of its shuffle
    size to the disk budget. Above 1, rows are hash-partitioned by ``key`` into
    ``ceil(load_factor)`` passes, each of which deletes its intermediate files before the next.
    """
    n_passes = max(math.ceil(load_factor), 1)
    bucket_dfs = [
        rows.filter(f"pmod(xxhash64({key}), {n_passes}) = {i}") for i in range(n_passes)
    ]
    result_dfs = [
        materialize_and_clean_up(rows.sparkSession, partial(step, df))
        for df in bucket_dfs
    ]
    return reduce(DataFrame.union, result_dfs)


class RollingTable:
    """A scratch table that is replaced on each iteration, keeping only the latest version."""

    def __init__(self, spark: SparkSession):
        self._spark, self._location = spark, None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may depend on the previous version, and return the new version."""
        previous_location, self._location = self._location, new_location(
            self._spark, "table"
        )
        materialized_df = _write(self._spark, rows, self._location)
        if previous_location:
            fs, path = files.resolve(self._spark, previous_location)
            fs.delete(path, True)
        return materialized_df


def _write(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    with dropping_shuffle_files(rows.sparkSession):
        rows.write.options(**_write_options.get()).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the context, then delete it and its tables on exit."""
    folder = new_location(spark, "scope")
    fs, path = files.resolve(spark, folder)
    fs.mkdirs(path)
    try:
        with working_in(folder):
            yield
    finally:
        fs.delete(path, True)


@contextmanager
def working_in(folder: str) -> Iterator[None]:
    """Write scratch tables to ``folder``, from ``get_current_folder``, within the context."""
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def frees_scratch(job: Callable) -> Callable:
    """Decorate ``job(spark, ...)`` to run in its own scratch scope.

    The return value must not depend on scratch tables, as they are deleted when the job exits.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
