"""Batch and streaming readers for Parquet inputs."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlore.session import configure
from playlore.sources import files, schemas
from playlore.sources.store import Store


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read Parquet files, or the main table of a job's output."""
    store = (
        None if files.is_file(configure(spark), location) else Store(spark, location)
    )
    return store.read() if store and store.exists else spark.read.parquet(location)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table with ``read_location`` and conform it to ``schema``."""
    return schemas.conform_to_schema(read_location(spark, location), schema, location)


def table_location(directory: str, name: str) -> str:
    """Return the path of the ``<name>.parquet`` table in a directory."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def read_named_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` table from a directory using its registered schema."""
    return read_table(
        spark, table_location(directory, name), schemas.BY_TABLE_NAME[name]
    )


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    reader = configure(spark).readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, location):
        # The file source only accepts directories and globs; "name[x]" matches just "namex".
        location = re.sub(r"(.)$", r"[\1]", location)
    return reader.parquet(location)
