"""Helpers for building small tables and comparing results."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlore.sources import schemas


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_ratings_df(
    spark: SparkSession, ratings: Mapping[tuple[str, str], float]
) -> DataFrame:
    return table(
        spark,
        [(*pair, float(value)) for pair, value in ratings.items()],
        schemas.RATINGS,
    )


def make_pairs_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return table(spark, pairs, "user_id string, item_id string")


def write_table(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_files(directory: Path, contents: Mapping[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float | None)]
    )


def assert_rows(actual, expected, tolerance: float = 1e-12) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, tolerance) if type(v) is float else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.BY_TABLE_NAME:
            if (path := Path(tables_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def get_reference_sql(query: Callable) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def submit_concurrently(tasks: Mapping[object, Callable]) -> dict[object, Future]:
    """Run small Spark jobs concurrently. A job's error is raised only when its result is read."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Inject a failure after the block writes its data but before the commit makes it visible."""

    def fail_commit(*args):
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("playlore.sources.files.create_text", fail_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
