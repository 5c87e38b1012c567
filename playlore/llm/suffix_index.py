"""An incremental index of sparse suffix arrays for finding repeated substrings in a corpus.

**Levels.** Each new batch of documents gets its own suffix array, built from the suffixes sampled
by ``anchors``. It is merge-joined with every existing level and then added as a level. Levels with
the same number of batches are merged (Bentley and Saxe, 1980). After n batches there are at most
log2(n) + 1 levels, and no suffix has been rewritten more than log2(n) times.

All levels use the same bucketing and sort order on prefix, so scans and merges need no shuffle.
Equal prefixes are deduplicated, so a passage found in most documents does not skew any bucket.

**Matches** are extended and stored as spans when their documents are added; see ``matches``. To
support this, the index stores the texts and a few representative occurrences (*witnesses*) of each
repeated prefix. New documents are compared only with earlier documents that matched in the scan.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, when, xxhash64

from playlore.llm import anchors
from playlore.llm.anchors import (
    PLACE,
    PLACE_SCHEMA,
    SAMPLE_SCHEMA,
    SLAB_KEY,
    SLAB_SCHEMA,
)
from playlore.llm.corpus import DOC_KEY
from playlore.llm.matches import SPAN_SCHEMA, merge_repeat_spans, extend_matches
from playlore.operators.joins import get_shuffle_partitions
from playlore.scratch import (
    materialize_and_clean_up,
    materialize,
    new_location,
    scratch_scope,
)
from playlore.session import configure, dropping_shuffle_files
from playlore.sources import files
from playlore.sources.store import Append, Store

# Up to this many matched documents are fetched with an id filter, which skips all other Parquet
# pages. Above this limit, the stored texts are scanned in place.
MAX_FETCHED_IDS = 10_000

# Schema and sort key for each kind of bucketed table.
_LAYOUTS = {
    "levels": (f"prefix binary, place struct<{PLACE_SCHEMA}>", ["prefix"]),
    "texts": (SLAB_SCHEMA, SLAB_KEY),
}
_SMALL_PAGES = {"parquet.page.row.count.limit": 64, "parquet.block.size": 16 << 20}


@dataclass(frozen=True)
class SuffixArrayLevel:
    """A suffix array over ``n_batches`` batches, with columns ``prefix, place``.

    ``place`` is null for a prefix known to repeat, which is represented by witnesses instead.
    """

    n_batches: int
    folder: str
    entries: DataFrame


class SuffixIndex:
    """Suffix array levels over all added documents, with their repeats for each of ``lengths``.

    If ``location`` is given, the index is persisted and reopened there; otherwise it uses scratch
    tables. ``depth`` and ``n_buckets`` are fixed at creation and do not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        lengths: Sequence[int],
        location: str | None = None,
        depth: int = 48,
        n_buckets: int | None = None,
    ):
        self.spark = configure(spark)
        self.lengths = sorted(set(lengths))
        if min(*self.lengths, depth) < 1:
            raise ValueError(
                f"lengths and depth must be positive, not {lengths}, {depth}"
            )
        self._no_spans = spark.createDataFrame([], SPAN_SCHEMA).limit(0)
        fs, path = files.resolve(spark, location or new_location(spark, "suffix-index"))
        self._store = Store(spark, fs.makeQualified(path).toString())
        if not self._store.exists:
            self._store.commit(
                {},
                lengths=self.lengths,
                depth=min(depth, (self.lengths[0] + 1) // 2),
                n_buckets=n_buckets or get_shuffle_partitions(self._no_spans),
                levels=[],
                texts={},
            )
        props = self._store.properties
        if props["lengths"] != self.lengths:
            raise ValueError(
                f"the index at {location} has the lengths {props['lengths']}"
            )
        self.depth = props["depth"]
        self._n_buckets = props["n_buckets"]
        self.levels = [
            SuffixArrayLevel(n, folder, self._open(folder))
            for n, folder in props["levels"]
        ]
        self._own_levels: set[str] = set()

    @property
    def spans(self) -> DataFrame:
        """Repeat spans (``SPAN_SCHEMA``) for all indexed documents. Spans may overlap.

        The spans for a given length and all greater lengths together cover exactly the repeated
        substrings of that length.
        """
        return self._store.read("spans") if self.levels else self._no_spans

    def add(
        self, docs: DataFrame, n_batches: int = 1, name: str | None = None
    ) -> "SuffixIndex":
        """Index new documents, sorted in ``n_batches`` equal batches, and record their repeats.

        The update is committed atomically, so an interrupted call can be retried. ``name`` is an
        idempotency key: reusing it is a no-op. Without it, documents added twice are duplicates.
        """
        texts = self._store.properties["texts"]
        if name in texts:
            return self
        with scratch_scope(self.spark):
            slabs = anchors.build_slabs(docs, self.lengths).repartition(
                self._n_buckets, *SLAB_KEY
            )
            folder = self._write("texts", slabs, **_SMALL_PAGES)
            levels = list(self.levels)
            slabs = self._open(folder)
            matches = materialize_and_clean_up(
                self.spark, partial(self._scan, slabs, n_batches, levels)
            )
            candidates = matches.filter("length = 0")
            earlier_slabs = self._earlier_texts(candidates.filter("is_earlier"))
            repeats, witnesses = extend_matches(
                candidates, [slabs, *earlier_slabs], self.lengths, self.depth
            )
            repeats = repeats.union(
                matches.filter("length > 0").select(repeats.columns)
            )
            self._store.commit(
                {
                    "spans": Append(merge_repeat_spans(repeats)),
                    "witnesses": Append(witnesses),
                },
                levels=[(level.n_batches, level.folder) for level in levels],
                texts=texts | {name or folder: folder},
            )
        self.levels = levels
        self._free_levels(levels)
        return self

    def _scan(
        self, slabs: DataFrame, n_batches: int, levels: list[SuffixArrayLevel]
    ) -> DataFrame:
        """Add the slabs to ``levels`` in batches and return ``PLACE, length, key`` plus two flags.

        Rows with length 0 are candidate positions to compare; the rest are repeats within a slab.
        """
        kwargs = dict(
            lengths=self.lengths, depth=self.depth, slab_bytes=anchors.SLAB_BYTES
        )
        sample = slabs.mapInArrow(
            partial(anchors.sample_slabs, **kwargs), SAMPLE_SCHEMA
        )
        batch_id = when(col("length") == 0, pmod(xxhash64(*DOC_KEY), lit(n_batches)))
        sample, location = sample.withColumn("batch", batch_id), new_location(
            self.spark, "suffixes"
        )
        sample.write.partitionBy("batch").parquet(location, compression="zstd")
        sample = self.spark.read.schema(sample.schema).parquet(location)

        batches = [sample.filter(col("batch") == i) for i in range(n_batches)]
        matched = reduce(
            DataFrame.union, [self._add_batch(batch, levels) for batch in batches]
        )
        suffixes = sample.filter("batch IS NOT NULL").selectExpr(
            *PLACE, "xxhash64(prefix) AS key"
        )

        def with_flags(
            positions: DataFrame, is_earlier: bool, is_stored: bool = False
        ) -> DataFrame:
            flags = (f"{is_earlier} AS is_earlier", f"{is_stored} AS is_stored")
            return positions.selectExpr(*PLACE, "0 AS length", "key", *flags)

        results = [
            with_flags(suffixes.join(matched, "key", "semi"), is_earlier=False),
            with_flags(
                matched.filter("place IS NOT NULL").select("place.*", "key"),
                is_earlier=True,
            ),
            sample.filter("batch IS NULL").select(*PLACE, "length"),
        ]
        if self.levels:
            witnesses = self._store.read("witnesses").join(matched, "key", "semi")
            results.append(with_flags(witnesses, is_earlier=True, is_stored=True))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)

    def _add_batch(
        self, suffixes: DataFrame, levels: list[SuffixArrayLevel]
    ) -> DataFrame:
        """Add a batch as a level and return ``key, place`` for the entries its suffixes match."""
        unique_position = when(
            count("*") == 1, struct(*(F.min(c).alias(c) for c in PLACE))
        )
        entries = suffixes.groupBy("prefix").agg(unique_position.alias("place"))
        new_level = self._new_level(entries.repartition(self._n_buckets, "prefix"), 1)

        matched = new_level.entries.filter("place IS NULL")
        for level in levels:
            level_matches = level.entries.join(
                new_level.entries.hint("merge"), "prefix", "semi"
            )
            matched = matched.union(level_matches)
        matched = materialize(matched.select(xxhash64("prefix").alias("key"), "place"))

        while levels and levels[-1].n_batches == new_level.n_batches:
            new_level = self._merge(levels.pop(), new_level)
            self._free_levels([*levels, new_level])
        levels.append(new_level)
        return matched

    def _merge(
        self, older: SuffixArrayLevel, newer: SuffixArrayLevel
    ) -> SuffixArrayLevel:
        left = older.entries.selectExpr("prefix", "struct(place) AS older")
        right = newer.entries.selectExpr("prefix", "struct(place) AS newer")
        merged = left.join(right.hint("merge"), "prefix", "full").selectExpr(
            "prefix",
            "if(older IS NULL OR newer IS NULL, nvl(older, newer).place, NULL) AS place",
        )
        return self._new_level(merged, older.n_batches + newer.n_batches)

    def _earlier_texts(self, positions: DataFrame) -> list[DataFrame]:
        """Return previously stored slabs, covering at least the documents in ``positions``."""
        texts = [
            self._open(folder) for folder in self._store.properties["texts"].values()
        ]
        ids = (
            positions.select("key_id").distinct().take(MAX_FETCHED_IDS + 1)
            if texts
            else []
        )
        if len(ids) > MAX_FETCHED_IDS:
            return texts
        id_filter = f"key_id IN ({', '.join(f'{key}L' for [key] in ids)})"
        return [slabs.filter(id_filter) for slabs in texts if ids]

    def _new_level(self, entries: DataFrame, n_batches: int) -> SuffixArrayLevel:
        folder = self._write("levels", entries)
        self._own_levels.add(folder)
        return SuffixArrayLevel(n_batches, folder, self._open(folder))

    def _free_levels(self, pending: list[SuffixArrayLevel]) -> None:
        """Delete levels written by this instance that are neither committed nor pending.

        Levels from earlier runs are kept because other readers may still be using them.
        """
        for folder in self._own_levels - {
            level.folder for level in self.levels + pending
        }:
            fs, path = files.resolve(self.spark, f"{self._store.location}/{folder}")
            fs.delete(path, True)
            self._own_levels.remove(folder)

    def _write(self, kind: str, df: DataFrame, **options: int) -> str:
        folder, (_, key) = f"{kind}/{uuid4().hex}", _LAYOUTS[kind]
        writer = df.write.bucketBy(self._n_buckets, key).sortBy(key).options(**options)
        with dropping_shuffle_files(self.spark), self._table_name() as name:
            path = f"{self._store.location}/{folder}"
            writer.saveAsTable(name, "parquet", path=path, compression="zstd")
        return folder

    def _open(self, folder: str) -> DataFrame:
        schema, key = _LAYOUTS[folder.partition("/")[0]]
        with self._table_name() as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({schema}) USING parquet
                    CLUSTERED BY ({", ".join(key)}) SORTED BY ({", ".join(key)})
                    INTO {self._n_buckets:d} BUCKETS LOCATION {{path}}""",
                path=f"{self._store.location}/{folder}",
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog, but a resolved plan no longer needs
        the catalog entry.
        """
        name = f"suffix_index_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
