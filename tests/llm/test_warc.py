"""Tests for writing and reading WARC files. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from playlore.llm import queries, warc_records
from playlore.llm.warc import read_warc, resolve_revisits, write_warc
from playlore.llm.warc_records import (
    StreamedFile,
    gzip_member,
    pack_record,
    read_records,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_rows, table, write_files

SCHEMA = "page_id bigint, url string, html string"
VALID_RECORD = pack_record({"WARC-Type": "resource"}, b"some content")


def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(spark, tmp_path):
    embedded_header = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        embedded_header,
        "z" * (17 << 20),
        generate_text(0, 20_000),
        "s" * 99,
        "s" * 99,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [(31, None, "é" * 50), (30, "a b\r\nX: y", "é" * 50), (None, "", "é" * 50)]
    rows += [(40, "u", "r" * 100), (40, "u", "r" * 100), (41, "v", "r" * 100)]
    output_dir = str(tmp_path / "two words")
    write_warc(
        with_clashing_columns(table(spark, rows, SCHEMA)),
        output_dir,
        records_per_file=4,
    )

    def expected_row(page_id, text):
        payload = (text or "").encode()
        refers_to = {31: 30, None: 30, 41: 40}.get(page_id)
        record_type, stored_payload = (
            ("revisit", b"") if refers_to else ("response", payload)
        )
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
            None,
        )

    columns = "page_id record_type refers_to payload_bytes payload_digest payload error".split()
    records_df = resolve_revisits(with_clashing_columns(read_warc(spark, output_dir)))
    assert_rows(
        records_df.select(columns),
        [expected_row(page_id, text) for page_id, _, text in rows],
    )
    assert_rows(
        records_df.select("row", "named", "original").distinct(), [("mine",) * 3]
    )
    urls_df = records_df.filter("page_id IN (30, 31)").select("url")
    assert_rows(urls_df, [("a%20b%0D%0AX:%20y",), ("about:blank",)])
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(rows)


def make_altered_record(old: bytes, new: bytes) -> bytes:
    return gzip_member(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize(
    "damaged, error",
    [
        (make_altered_record(b"some", b"same"), "block does not match"),
        (make_altered_record(b"Length: 12", b"Length: 11"), "longer than"),
        (make_altered_record(b"Length: 12", b"Length: 99"), "shorter than"),
        (make_altered_record(b"Length: 12", b"Length: -1"), "no valid Content-Length"),
        (make_altered_record(b"WARC/1.1", b"hello"), "does not start"),
        (
            pack_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "payload does not match",
        ),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"no gzip at all" * 3000, "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_remaining_records(
    damaged, error, monkeypatch
):
    monkeypatch.setattr(warc_records, "_LOOK_BACK_BYTES", 20_000)
    data = VALID_RECORD + damaged + VALID_RECORD
    chunks = (data[start : start + 7] for start in range(0, len(data), 7))
    records = list(read_records(StreamedFile(chunks, len(data))))
    assert records == list(read_records(io.BytesIO(data)))
    assert [record.offset for record in records] == [
        0,
        len(VALID_RECORD),
        len(VALID_RECORD) + len(damaged),
    ]
    assert [record.payload for record in records] == [
        b"some content",
        None,
        b"some content",
    ]
    assert error in records[1].error


def test_parses_third_party_headers_and_reports_truncated_archive():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "content-type": "application/http",
    }
    third_party_record = pack_record(
        headers | {"Note": "two\r\n lines"}, b"HTTP/1.0 200 OK\n\nbody"
    )
    first, truncated = read_records(io.BytesIO(third_party_record + VALID_RECORD[:-20]))
    assert (first.payload, first.error, first.headers["note"]) == (
        b"body",
        None,
        "two lines",
    )
    assert "ends within" in truncated.error


def test_reads_large_and_corrupt_archives_from_hadoop_filesystem(spark, tmp_path):
    payloads = [random.Random(seed).randbytes(35_000) for seed in range(3000)]
    large_archive = b"".join(
        pack_record({"WARC-Page-ID": n}, block) for n, block in enumerate(payloads)
    )
    assert len(large_archive) > 100e6
    contents = {
        "large": large_archive,
        "damaged": VALID_RECORD[:-8] + bytes(8) + VALID_RECORD + VALID_RECORD[:-1],
        "empty": b"",
    }
    write_files(tmp_path, {f"{name}.warc.gz": data for name, data in contents.items()})
    mount_key = "fs.viewfs.mounttable.archives.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())

    records_df = read_warc(spark, "viewfs://archives/in", keep_payload=False)
    expected = [
        (n, hashlib.sha256(block).hexdigest(), False)
        for n, block in enumerate(payloads)
    ]
    expected += [(None, hashlib.sha256(b"some content").hexdigest(), False)]
    expected += [(None, None, True)] * 2
    assert_rows(
        records_df.selectExpr("page_id", "payload_digest", "error IS NOT NULL"),
        expected,
    )


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    output_dir = str(tmp_path / "archives")
    empty_df = table(spark, [], SCHEMA)
    write_warc(empty_df, output_dir)
    assert read_warc(spark, output_dir).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_warc(empty_df, output_dir)


def test_archived_pages_query_matches_reference_sql(spark, tiny_tables):
    expected = run_reference_sql(tiny_tables, queries.ARCHIVED_PAGES_SQL)
    assert_rows(queries.archived_pages(spark, tiny_tables), expected)
