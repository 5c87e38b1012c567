"""Versioned Parquet storage for job outputs, with atomic multi-table commits.

Data is only written to new directories. A versioned manifest, written last, lists the directories
(parts) of each table, so an interrupted job leaves the previous state readable and can be rerun::

    <location>/<table>/<version>-<token>/part-*.parquet
    <location>/_commits/<version>.json

A location supports one writer at a time. Earlier versions are retained for existing readers.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from playlore.operators.ranking import first_per_key
from playlore.scratch import materialize
from playlore.session import run_concurrently, dropping_shuffle_files
from playlore.sources import files

# Maximum number of parts per table, or per bucket, before a write triggers compaction.
MAX_PARTS = 16

_BUCKET_FOLDER = "/_bucket="
# Old versions are retained on disk, so compression ratio matters more than speed.
_COMPRESSION = "zstd"
_EMPTY_MANIFEST = {"tables": {}, "properties": {}}


class StoreError(RuntimeError):
    """Raised when a stored table is missing or incomplete."""


@dataclass(frozen=True)
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Rows to upsert: each replaces the stored rows with the same non-null key, or is inserted.

    With ``n_buckets``, a new table is permanently hash-bucketed on the first key column. Reads
    and compaction then only access the affected buckets.
    """

    rows: DataFrame
    key: Sequence[str]
    n_buckets: int | None = None


@dataclass(frozen=True)
class Bucketed:
    """Rows that overwrite a table, hash-bucketed on a column that need not be unique."""

    rows: DataFrame
    column: str
    n_buckets: int


Change = DataFrame | Bucketed | Append | Upsert


class Store:
    """The tables at a location as of ``version``, by default the latest version when opened."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = str(location).rstrip("/")
        names = files.list_names(spark, f"{self.location}/_commits")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = version or max(versions, default=0)
        self._manifest = _EMPTY_MANIFEST
        # Maps each path written by this instance to the last version that references it.
        self._written: dict[str, int] = {}
        if self.exists:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_file(self.version))
            )

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        """The metadata committed along with the tables."""
        return self._manifest["properties"]

    @property
    def table_names(self) -> list[str]:
        """The names of the stored tables. The first is the job's main output."""
        return list(self._manifest["tables"])

    def read(self, name: str | None = None, near: DataFrame | None = None) -> DataFrame:
        """Read a table, by default the main one.

        For a bucketed table, ``near`` prunes the scan to the buckets that its rows hash to.
        """
        table = self._table(name or next(iter(self.table_names), "any"))
        if near is None or not table.get("n_buckets"):
            return self._read_parts(table, table["parts"])
        buckets = _get_bucket_ids(near, table)
        return self._read_parts(
            table, [p for p in table["parts"] if _bucket(p) in buckets]
        )

    def _read_parts(self, table: dict[str, Any], parts: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))

        def read_layer(layer: Collection[str | None]) -> DataFrame:
            return reader.parquet(
                *(f"{self.location}/{part}" for part in layer if part)
            )

        # Keys are disjoint across buckets, so the n-th parts of all buckets are read as one layer.
        layers = list(zip_longest(*_group_by_bucket(parts).values()))
        if not table["key"] or len(layers) <= 1:
            return read_layer(parts)
        base_df = read_layer(layers[0])
        upsert_dfs = [
            read_layer(layer).withColumn("_age", lit(age))
            for age, layer in enumerate(reversed(layers[1:]))
        ]
        latest_df = reduce(DataFrame.unionByName, upsert_dfs)
        if len(upsert_dfs) > 1:
            latest_df = first_per_key(latest_df, table["key"], ["_age"])
        unchanged_df = base_df.join(latest_df, table["key"], "left_anti")
        return unchanged_df.unionByName(latest_df.select(base_df.columns)).select(
            base_df.columns
        )

    def verify(self, name: str) -> None:
        """Raise ``StoreError`` if the size of any part of a table differs from the manifest."""
        for part, size in self._table(name)["parts"].items():
            if files.total_bytes(self.spark, f"{self.location}/{part}") != size:
                raise StoreError(
                    f"table {name} at {self.location} is incomplete: check {part}"
                )

    def commit(self, changes: Mapping[str, Change], **properties: Any) -> "Store":
        """Atomically commit table changes and properties.

        A plain DataFrame overwrites its table. Other tables and properties are left unchanged.
        """
        return self._commit(self._manifest, changes, properties)

    def replace(
        self, tables: Mapping[str, DataFrame | Bucketed], **properties: Any
    ) -> "Store":
        """Like ``commit``, but drop all other tables and properties from the new version."""
        return self._commit(_EMPTY_MANIFEST, tables, properties)

    def discard_own_history(self, keep_versions: int) -> None:
        """Delete files written by this instance and unused by the last ``keep_versions`` versions."""
        for location, last_used_version in list(self._written.items()):
            if last_used_version <= self.version - max(keep_versions, 1):
                fs, path = files.resolve(self.spark, location)
                fs.delete(path, True)
                del self._written[location]

    def _commit(
        self, kept: dict, changes: Mapping[str, Change], properties: dict
    ) -> "Store":
        with dropping_shuffle_files(self.spark):
            entries = run_concurrently(
                self.spark, lambda item: self._write(*item), changes.items()
            )
        manifest = {
            "tables": kept["tables"] | dict(zip(changes, entries)),
            "properties": kept["properties"] | properties,
        }
        manifest_json = json.dumps(manifest, indent=2)
        files.create_text(
            self.spark, self._manifest_file(self.version + 1), manifest_json
        )
        self.version, self._manifest = self.version + 1, json.loads(manifest_json)
        live_paths = {
            f"{self.location}/{part.partition(_BUCKET_FOLDER)[0]}"
            for table in manifest["tables"].values()
            for part in table["parts"]
        }
        for path in (
            self._manifest_file(self.version),
            *live_paths.intersection(self._written),
        ):
            self._written[path] = self.version
        return self

    def _write(self, name: str, change: Change) -> dict[str, Any]:
        df, table = change, {"key": [], "parts": {}}
        if isinstance(change, Append | Upsert):
            df, table = change.rows, dict(self._manifest["tables"].get(name, table))
        if isinstance(change, Upsert):
            n_buckets = table.get("n_buckets") if table["parts"] else change.n_buckets
            table |= {"key": list(change.key), "n_buckets": n_buckets}
        if isinstance(change, Bucketed):
            df = change.rows
            table |= {"key": [change.column], "n_buckets": change.n_buckets}
        table["schema"] = df.schema.jsonValue()
        df, compacted = (self._fold_upserts if table["key"] else self._fold_appends)(
            df, table
        )

        part = f"{name}/{self.version + 1:08d}-{uuid4().hex[:8]}"
        path, written = f"{self.location}/{part}", [part]
        if table.get("n_buckets"):
            bucketed_df = df.withColumn("_bucket", _bucket_number(table))
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")
            # The writer sorts by bucket anyway, and sorted keys compress better.
            sorted_df = bucketed_df.sortWithinPartitions("_bucket", *table["key"])
            sorted_df.write.parquet(
                path, partitionBy="_bucket", compression=_COMPRESSION
            )
            written = filter(
                _bucket, (f"{part}/{n}" for n in files.list_names(self.spark, path))
            )
        else:
            df.write.parquet(path, compression=_COMPRESSION)
        self._written[path] = self.version + 1
        retained = {
            part: size for part, size in table["parts"].items() if part not in compacted
        }
        sizes = {
            part: files.total_bytes(self.spark, f"{self.location}/{part}")
            for part in written
        }
        return table | {"parts": retained | sizes}

    def _fold_appends(
        self, df: DataFrame, table: dict[str, Any]
    ) -> tuple[DataFrame, list[str]]:
        """Compact the newest parts into ``df`` once the table has ``MAX_PARTS`` parts.

        Compaction starts at the first part no larger than all later parts combined, or else at the
        last part. A large part is thus rewritten only after the table has grown by that part's size.
        """
        parts = list(table["parts"])
        sizes = list(table["parts"].values())
        if len(parts) < MAX_PARTS:
            return df, []
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        compacted = parts[next(start_indices, -1) :]
        return (
            self._read_parts(table, compacted).unionByName(df).hint("rebalance"),
            compacted,
        )

    def _fold_upserts(
        self, df: DataFrame, table: dict[str, Any]
    ) -> tuple[DataFrame, list[str]]:
        """Compact into ``df`` each bucket that it writes to and that has ``MAX_PARTS`` parts."""
        buckets = _group_by_bucket(table["parts"])
        full = {
            bucket: parts
            for bucket, parts in buckets.items()
            if len(parts) >= MAX_PARTS
        }
        if not full:
            return df, []
        df = materialize(df)
        affected = _get_bucket_ids(df, table) if table.get("n_buckets") else full
        compacted = [
            part
            for bucket, parts in full.items()
            if bucket in affected
            for part in parts
        ]
        unchanged_df = self._read_parts(table, compacted).join(
            df, table["key"], "left_anti"
        )
        return df.unionByName(unchanged_df), compacted

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self._manifest["tables"]:
            raise StoreError(f"{self.location} does not hold a committed table: {name}")
        return self._manifest["tables"][name]

    def _manifest_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:08d}.json"


def _bucket_number(table: dict[str, Any]) -> Column:
    return pmod(xxhash64(table["key"][0]), lit(table["n_buckets"]))


def _get_bucket_ids(df: DataFrame, table: dict[str, Any]) -> set[str]:
    return {
        str(bucket)
        for [bucket] in df.select(_bucket_number(table)).distinct().collect()
    }


def _bucket(part: str) -> str:
    """Return a part's bucket id, or an empty string if its table is not bucketed."""
    return part.partition(_BUCKET_FOLDER)[2]


def _group_by_bucket(parts: Collection[str]) -> dict[str, list[str]]:
    grouped = {}
    for part in parts:
        grouped.setdefault(_bucket(part), []).append(part)
    return grouped


def publish(df: DataFrame, location: str, name: str) -> DataFrame:
    """Replace the contents of a store with a single table and read that table back."""
    return Store(df.sparkSession, location).replace({name: df}).read()
