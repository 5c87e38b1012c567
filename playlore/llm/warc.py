"""Write pages to ``.warc.gz`` web archives and read them back, one file per task."""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playlore.llm.arrays import CHUNK_BYTES, flatten_bytes, iter_runs
from playlore.llm.corpus import unpack_row
from playlore.llm.warc_records import (
    StreamedFile,
    gzip_member,
    pack_record,
    read_records,
)
from playlore.operators.joins import lookup_join
from playlore.scratch import materialize
from playlore.session import run_concurrently, configure
from playlore.sources import files

# These options make Spark's text reader return the raw bytes of a ``.gz`` file, sequentially and
# in a single task. Splitting on zero bytes then streams an archive of any size in small chunks,
# from any storage backend.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The shaded Hadoop client bundled with Spark reads the setting from this key.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}

# WARC profile URI for a revisit record whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    records_per_file: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to archives in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the rest as revisit records. Null ids sort last, and rows tied
    for the lowest id are all responses. Null html becomes an empty payload, a null or empty URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded. Large
    pages are never split across records, and empty input produces a folder with no records.
    """
    spark = configure(pages.sparkSession)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(nullif("url", lit("")), lit("about:blank")).alias("url")
    rows = pages.select(
        struct(isnull("page_id").alias("is_unnamed"), "page_id", url).alias("page"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    groups = rows.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = groups.agg(
        F.min("page").alias("original"), count("*").alias("n")
    ).where("n > 1")
    rows = rows.join(materialize(originals.drop("n")), "digest", "left")

    is_revisit = expr("original IS NOT NULL AND NOT page.page_id <=> original.page_id")
    fields = struct(
        _with_record_id("page").alias("page"),
        when(is_revisit, _with_record_id("original")).alias("original"),
        when(~is_revisit, col("payload")).alias("payload"),
        length("payload").alias("size"),
        "digest",
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def serialize(records: pa.Array) -> pa.Array:
        members = (_build_page_record(date, **record) for record in records.to_pylist())
        return pa.array(map(_strip_trailing_zero, members), pa.binary())

    # Spark's text writer commits each task's file exactly once on any storage backend, and writes
    # the bytes unchanged.
    members = rows.select(arrow_udf(serialize, "binary")(fields).cast("string"))
    members.write.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    _rename_archives(spark, folder)


def read_warc(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """Read all ``.warc.gz`` files under a folder into one row per record, verifying digests.

    The columns are ``file, offset, record_type, record_id, url, page_id``, a ``headers`` map with
    lowercase keys, the raw ``payload`` with its ``payload_bytes`` and SHA-256 ``payload_digest``,
    and ``error``. A corrupt record has an ``error`` and no payload; later records are still read.
    Each task holds one payload in memory at a time, or only one chunk of it if ``keep_payload`` is
    false. A folder with no archives returns an empty DataFrame.
    """
    reader = configure(spark).read.options(**_PASSTHROUGH_CODEC_OPTIONS)
    scan = reader.text(
        folder, lineSep="\0", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    chunks = scan.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) AS piece"
    )
    read_partition = partial(_read_archives, keep_payload=keep_payload)
    return chunks.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).selectExpr(
        *("file", "offset", "headers['warc-type'] AS record_type"),
        *(
            "headers['warc-record-id'] AS record_id",
            "headers['warc-target-uri'] AS url",
        ),
        "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
        "* EXCEPT (file, offset)",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Set each revisit's ``payload_bytes`` and ``payload_digest`` from the response it references.

    ``refers_to`` is that response's ``page_id``. All three are null if the response is missing.
    All other columns are preserved, regardless of their names.
    """
    responses = records.where("record_type = 'response' AND error IS NULL")
    originals = responses.groupBy(col("record_id").alias("named")).agg(
        expr("min(struct(page_id, payload_bytes, payload_digest)) AS original")
    )
    key = "if(record_type = 'revisit', headers['warc-refers-to'], record_id) AS named"
    joined = lookup_join(
        records.selectExpr(key, "struct(*) AS row"), originals, ["named"], "left"
    )
    resolved = {
        name: expr(f"if(row.record_type = 'revisit', original.{source}, {default})")
        for name, source, default in (
            ("payload_bytes", "payload_bytes", "row.payload_bytes"),
            ("payload_digest", "payload_digest", "row.payload_digest"),
            ("refers_to", "page_id", "NULL"),
        )
    }
    return unpack_row(joined, resolved)


def _with_record_id(page_col: str) -> Column:
    """Add ``record_id`` to a page struct, as a name-based UUID that is stable across retries."""
    digest = md5(concat(to_json(page_col), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    record_id = regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
    return col(page_col).withField("record_id", record_id)


def _build_page_record(
    date: str,
    page: dict,
    original: dict | None,
    payload: bytes | None,
    size: int,
    digest: str,
) -> bytes:
    def encode_uri(target: dict) -> str:
        return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), target["url"])

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
        }
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return pack_record(headers, f"{head}\r\n\r\n".encode() + (payload or b""))


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the writer restores as the line separator.

    This is the most significant byte of the uncompressed size, so it can be nonzero for 16 MB or
    more of content. In that case, an empty member is appended to supply the zero byte.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the newly written part files to ``.warc.gz`` archives."""
    fs, _ = files.resolve(spark, folder)
    prefix = uuid4().hex[:12]

    def rename(indexed_name: tuple[int, str]) -> None:
        index, name = indexed_name
        names = (name, f"{prefix}-{index:06d}.warc.gz")
        if not fs.rename(
            *(files.resolve(spark, f"{folder}/{filename}")[1] for filename in names)
        ):
            raise OSError(f"cannot rename {name} in {folder}")

    part_files = [
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    ]
    run_concurrently(spark, rename, enumerate(part_files), parallelism=32)


def _read_archives(
    batches: Iterator[pa.RecordBatch], keep_payload: bool
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for path, stream in _iter_streamed_files(batches):
        for record in read_records(stream, keep_payload):
            rows.append({"file": path, **vars(record)})
            size += len(record.payload or b"") + len(str(record.headers)) + len(path)
            if size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_streamed_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, StreamedFile]]:
    """Yield ``(path, stream)`` per file, restoring the zero-byte delimiters between its chunks."""

    def join_chunks(batch: pa.RecordBatch) -> bytes:
        data, offsets = flatten_bytes(batch["piece"])
        return np.insert(data, offsets[1:], 0).tobytes()

    runs = (run for batch in batches for run in iter_runs(batch, "file_path"))
    for path, file_runs in groupby(runs, itemgetter(0)):
        file_batches = map(itemgetter(1), file_runs)
        first_batch = next(file_batches)
        content = map(join_chunks, chain([first_batch], file_batches))
        yield unquote(path), StreamedFile(content, first_batch["file_size"][0].as_py())
