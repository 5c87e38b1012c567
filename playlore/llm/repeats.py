"""Exact substring deduplication (Lee et al., 2022)."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    expr,
    isnotnull,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from playlore.llm.corpus import DOC_KEY, with_doc_key, unpack_row
from playlore.llm.suffix_index import SuffixIndex
from playlore.scratch import materialize_and_clean_up, materialize

# Lower bound on the size of a 50-word prose passage, at five bytes per word including spaces.
PASSAGE_BYTES = 250
# If at most this many documents have spans, broadcast their keys to avoid shuffling the rest.
MAX_BROADCAST_KEYS = 2_000_000

_COUNTS = ("n_removed", "n_spans", "n_repeated", "longest_repeat")
_CUT = pa.struct(
    {"kept": pa.binary(), "text": pa.string()} | dict.fromkeys(_COUNTS, pa.int64())
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    n_batches: int = 4,
    report_length: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Texts are compared as UTF-8. Occurrences may be in the same or different documents and may
    overlap; all of them are removed. Shorter repeats down to ``report_length`` are reported but not
    removed. See ``remove_spans`` for the output columns.

    Null and short texts are unchanged, duplicate rows count as repeats, and empty input gives empty
    output. Very long texts, including periodic ones, are searched in full in slabs of bounded size;
    only the final removal step holds a whole text in memory.
    """

    def find_spans() -> DataFrame:
        index = SuffixIndex(
            docs.sparkSession, [min_length, report_length or min_length]
        )
        return index.add(docs, n_batches).spans

    return remove_spans(
        docs, materialize_and_clean_up(docs.sparkSession, find_spans), min_length
    )


def remove_spans(docs: DataFrame, spans: DataFrame, min_length: int = 0) -> DataFrame:
    """Return all rows of ``docs`` with spans of at least ``min_length`` removed from ``text``.

    Adds ``n_bytes`` (original size), ``n_removed`` (bytes removed), ``n_spans`` (number of maximal
    removed ranges), ``n_repeated`` (bytes covered by spans of any length), ``longest_repeat``
    (longest contiguous range of those bytes) and ``kept`` (remaining bytes). ``kept`` may contain
    partial UTF-8 characters, which are dropped from ``text``.
    """

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                doc_spans and _remove_spans_from_text(data, doc_spans, min_length)
                for data, doc_spans in pairs
            ],
            _CUT,
        )

    joined_df = _with_spans(with_doc_key(docs).drop("text"), spans)
    text_bytes = expr("coalesce(binary(string(row.text)), X'')")
    result_col = arrow_udf(remove_from_batch, from_arrow_type(_CUT))(
        when(isnotnull("spans"), text_bytes), "spans"
    )
    return unpack_row(
        joined_df.withColumn("cut", result_col),
        {
            "text": expr("coalesce(cut.text, row.text)"),
            "n_bytes": octet_length(text_bytes).cast("bigint"),
            **{name: expr(f"coalesce(cut.{name}, 0)") for name in _COUNTS},
            "kept": coalesce("cut.kept", text_bytes),
        },
    )


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` array column, which is null for documents without spans."""
    # The index already merged adjacent spans, so a document's array is far smaller than its text.
    doc_spans = spans.groupBy(DOC_KEY).agg(
        expr("collect_set(array(start, stop, length)) AS spans")
    )
    doc_spans = materialize(doc_spans)
    join_key = xxhash64(*DOC_KEY).alias("key")
    if doc_spans.count() > MAX_BROADCAST_KEYS:
        return df.join(doc_spans, DOC_KEY, "left")
    keys = broadcast(doc_spans.select(join_key))
    matched_df, unmatched_df = (
        df.select("*", join_key).join(keys, "key", how) for how in ("semi", "anti")
    )
    return matched_df.join(doc_spans, DOC_KEY, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _remove_spans_from_text(
    data: bytes, spans: list[list[int]], min_length: int
) -> tuple:
    removed = _edges(span for span in spans if span[2] >= min_length)
    segments = [
        data[a:b] for a, b in zip([0, *removed[1::2]], [*removed[::2], len(data)])
    ]
    remaining = b"".join(segments)
    text = "".join(seg.decode(errors="ignore") for seg in segments)
    repeated = _edges(spans)
    sizes = [stop - start for start, stop in zip(repeated[::2], repeated[1::2])]
    return (
        remaining,
        text,
        len(data) - len(remaining),
        len(segments) - 1,
        sum(sizes),
        max(sizes),
    )


def _edges(spans: Iterable[list[int]]) -> list[int]:
    """Merge overlapping or adjacent spans into a flat, sorted list of start and stop offsets."""
    boundaries = []
    for start, stop, _ in sorted(spans):
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], stop)
        else:
            boundaries += [start, stop]
    return boundaries
