from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playlore import scratch
from playlore.sources import store as store_module
from playlore.sources.store import Append, Bucketed, Store, StoreError, Upsert
from tests.support import assert_rows, stopped_before_commit, table


@pytest.fixture
def rows(spark):
    return lambda **values: table(spark, values.items(), "key string, value int")


def test_multi_table_commit_is_atomic(spark, rows, tmp_path):
    Store(spark, tmp_path).commit({"main": rows(a=1), "log": Append(rows(x=1))}, step=1)
    changes = {"main": rows(b=2), "log": Append(rows(y=2))}
    with stopped_before_commit():
        Store(spark, tmp_path).commit(changes, step=2)
    assert_rows(Store(spark, tmp_path).read(), [("a", 1)])

    Store(spark, tmp_path).commit(changes, step=2)
    reopened_store = Store(spark, tmp_path)
    assert reopened_store.properties == {"step": 2}
    assert_rows(reopened_store.read(), [("b", 2)])
    assert_rows(reopened_store.read("log"), [("x", 1), ("y", 2)])


def test_upsert_keeps_latest_value_per_key_before_and_after_compaction(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store, expected = Store(spark, tmp_path), {}
    for updates in (
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"c": 3},
        {"a": 4, "d": 4},
        {"b": 5},
    ):
        expected |= updates
        assert_rows(
            store.commit({"t": Upsert(rows(**updates), ["key"])}).read(),
            expected.items(),
        )
    assert len({Path(path).parent for path in store.read().inputFiles()}) == 2


def test_append_compaction_bounds_part_count_and_rarely_rewrites_first_part(
    spark, tmp_path
):
    store, first_parts = Store(spark, tmp_path), set()
    for batch in range(100):
        store.commit({"log": Append(spark.range(500 * batch, 500 * (batch + 1), 1, 1))})
        parts = {Path(path).parent for path in store.read().inputFiles()}
        first_parts.add(min(parts))
        assert len(parts) <= store_module.MAX_PARTS
    assert len(first_parts) <= 5
    assert_rows(store.read(), zip(range(50_000)))


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(
    spark, rows, tmp_path, monkeypatch
):
    def get_buckets(paths):
        return {Path(path).parent.name for path in paths}

    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    expected = {f"k{index}": 0 for index in range(40)}
    store = Store(spark, tmp_path).commit(
        {"t": Upsert(rows(**expected), ["key"], n_buckets=4)}
    )
    initial_files = set(store.read().inputFiles())
    for value in range(1, 5):
        store.commit({"t": Upsert(rows(k7=value), ["key"], n_buckets=4)})
        assert_rows(store.read(), (expected | {"k7": value}).items())
    scanned_files = store.read("t", near=rows(k7=0)).inputFiles()
    assert (
        len(get_buckets(initial_files)) == 4
        and len(get_buckets(scanned_files)) == 1
        and len(scanned_files) == 2
    )
    assert get_buckets(initial_files ^ set(store.read().inputFiles())) == get_buckets(
        scanned_files
    )


def test_commit_from_stale_writer_is_rejected(spark, rows, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    writer.commit({"t": rows(a=1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"t": rows(b=2)})
    assert_rows(Store(spark, tmp_path).read(), [("a", 1)])


def test_writer_discards_only_its_own_superseded_versions(spark, rows, tmp_path):
    Store(spark, tmp_path).commit({"t": rows(a=1)})
    store = Store(spark, tmp_path)
    for value in (2, 3, 4):
        store.commit(
            {"t": rows(a=value), "log": Append(rows(a=value))}
        ).discard_own_history(2)
    assert sorted(int(part.name[:8]) for part in (tmp_path / "t").iterdir()) == [
        1,
        3,
        4,
    ]
    assert_rows(Store(spark, tmp_path).read("log"), [("a", 2), ("a", 3), ("a", 4)])


def test_reading_uncommitted_store_raises_store_error(spark, tmp_path):
    with pytest.raises(StoreError, match="does not hold"):
        Store(spark, tmp_path / "nothing").read()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark, rows):
    unscoped_df = scratch.materialize(rows(a=1))
    with scratch.scratch_scope(spark):
        scoped_path = Path(
            urlparse(scratch.materialize(unscoped_df).inputFiles()[0]).path
        )
        assert scoped_path.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not scoped_path.exists()
    assert_rows(unscoped_df, [("a", 1)])


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_buckets_are_sorted_by_key_and_zstd_compressed(spark, tmp_path):
    unsorted_df = spark.range(300).selectExpr("id * 37 % 100 AS key", "id AS value")
    store = Store(spark, tmp_path).replace({"main": Bucketed(unsorted_df, "key", 2)})
    assert_rows(store.read(), unsorted_df)
    parts = [pq.ParquetFile(path) for path in tmp_path.rglob("*.parquet")]
    assert {part.metadata.row_group(0).column(0).compression for part in parts} == {
        "ZSTD"
    }
    for part in parts:
        keys = part.read()["key"].to_pylist()
        assert keys == sorted(keys)
