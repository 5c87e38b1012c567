"""Serialize and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_CRLF = b"\r\n"
_BLANK_LINE = 2 * _CRLF
_GZIP_START = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
# Corruption is detected within this many bytes, so resyncing never needs to seek further back.
_LOOK_BACK_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one complete, intact record."""


@dataclass
class WarcRecord:
    """A parsed record located at ``offset`` in its archive. Header names are lowercase.

    The payload is the raw content block without its HTTP headers. A corrupt record has ``error``
    set and retains any fields parsed before the failure.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


class StreamedFile:
    """File-like view of the first ``size`` bytes of a chunk stream, with limited backward seeks."""

    def __init__(self, pieces: Iterator[bytes], size: int):
        self._pieces, self._size = pieces, size
        self._held = bytearray()
        self._start = 0
        self._position = 0

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int) -> int:
        """Seek to ``offset``, clamped to the earliest buffered byte, and return the position."""
        self._position = max(offset, self._start)
        return self._position

    def read(self, size: int) -> bytes:
        bytes_to_evict = max(self._position - _LOOK_BACK_BYTES - self._start, 0)
        del self._held[:bytes_to_evict]
        self._start += bytes_to_evict
        stop = min(self._position + size, self._size) - self._start
        while len(self._held) < stop and (chunk := next(self._pieces, None)):
            self._held += chunk
        data = bytes(self._held[self._position - self._start : stop])
        self._position += len(data)
        return data


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member.

    Adds the block's length and digest to the headers, and omits headers whose value is None.
    """
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip_member(f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE)


def gzip_member(data: bytes) -> bytes:
    """Compress ``data`` into a single, deterministic gzip member (no timestamp)."""
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    return compressor.compress(data) + compressor.flush()


def read_records(stream: BinaryIO, keep_payload: bool = True) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding at most one payload in memory.

    After a corrupt record, reading resumes at the next gzip member that starts with WARC headers.
    """
    offset, pending, is_resyncing = 0, b"", False
    while pending or (pending := stream.read(_READ_BYTES)):
        member = _GzipMemberReader(stream, pending)
        record = WarcRecord(offset)
        try:
            if not member.is_exhausted():
                _read_record(member, record, keep_payload)
                yield record
            pending, is_resyncing = member.unused, False
            offset = stream.tell() - len(pending)
        except (CorruptRecordError, zlib.error) as error:
            if record.headers or not is_resyncing:
                record.error = str(error)
                yield record
            offset, pending, is_resyncing = (
                _seek_next_member(stream, offset + 1),
                b"",
                True,
            )


class _GzipMemberReader:
    """Streaming reader that decompresses one gzip member in chunks of bounded size."""

    def __init__(self, stream: BinaryIO, pending: bytes):
        self._stream, self._unread = stream, pending
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        self._buffer = bytearray()

    @property
    def unused(self) -> bytes:
        """Bytes read from the stream past the end of the member."""
        return self._inflater.unused_data

    def is_exhausted(self) -> bool:
        """Return whether all content has been read and the gzip checksum verified."""
        while not self._buffer and self._inflate():
            pass
        return not self._buffer

    def pieces(self, size: int) -> Iterator[bytes]:
        """Yield chunks totalling exactly ``size`` bytes."""
        while size:
            if self.is_exhausted():
                raise CorruptRecordError(
                    "the record is shorter than its Content-Length"
                )
            chunk = bytes(self._buffer[:size])
            del self._buffer[:size]
            size -= len(chunk)
            yield chunk

    def head(self, limit: int) -> bytes:
        """Read up to and including the next blank line, or at most ``limit`` bytes."""
        start = 0
        while not (
            match := re.compile(rb"\r?\n\r?\n").search(self._buffer, start, limit)
        ):
            start = max(len(self._buffer) - len(_BLANK_LINE), 0)
            if len(self._buffer) >= limit or not self._inflate():
                break
        return b"".join(
            self.pieces(match.end() if match else min(limit, len(self._buffer)))
        )

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._unread or self._stream.read(_READ_BYTES)
        inflated = self._inflater.decompress(compressed, _INFLATE_BYTES)
        if not compressed and not inflated and not self._inflater.eof:
            raise CorruptRecordError("the archive ends within a record")
        self._buffer += inflated
        self._unread = self._inflater.unconsumed_tail
        return True


class _DigestVerifier:
    """Verify an incremental hash against an ``algorithm:value`` header, in hex or base32.

    Verification is skipped if the header is missing or its algorithm is unsupported.
    """

    def __init__(self, header: str | None):
        name, _, self._promised = (header or "").partition(":")
        name = name.lower().replace("-", "")
        self._hash = (
            hashlib.new(name) if name in ("md5", "sha1", "sha256", "sha512") else None
        )

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def verify(self, label: str) -> None:
        if self._hash:
            base32 = base64.b32encode(self._hash.digest()).decode().rstrip("=").lower()
            if self._promised.rstrip("=").lower() not in (
                self._hash.hexdigest(),
                base32,
            ):
                raise CorruptRecordError(f"the {label} does not match its digest")


def _read_record(
    member: _GzipMemberReader, record: WarcRecord, keep_payload: bool
) -> None:
    version, _, lines = (
        member.head(_MAX_HEADER_BYTES).decode(errors="replace").partition("\n")
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("the member does not start with WARC headers")
    for line in re.sub(r"\r?\n[ \t]+", " ", lines).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            record.headers[name.lower()] = value.strip(" \t\r")
    headers = record.headers
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("the record has no valid Content-Length")
    length = int(headers["content-length"])

    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = member.head(min(length, _MAX_HEADER_BYTES)) if is_http else b""
    # Revisit and truncated records declare the digest of a payload they do not fully contain.
    is_partial = headers.get("warc-type") == "revisit" or "warc-truncated" in headers
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    payload_verifier = _DigestVerifier(
        None if is_partial else headers.get("warc-payload-digest")
    )
    block_verifier.update(http_head)
    sha256, payload_chunks = hashlib.sha256(), []
    for chunk in member.pieces(length - len(http_head)):
        for digest in (block_verifier, payload_verifier, sha256):
            digest.update(chunk)
        if keep_payload:
            payload_chunks.append(chunk)
    if (
        b"".join(member.pieces(len(_BLANK_LINE))) != _BLANK_LINE
        or not member.is_exhausted()
    ):
        raise CorruptRecordError("the record is longer than its Content-Length")
    block_verifier.verify("block")
    payload_verifier.verify("payload")
    record.payload = b"".join(payload_chunks) if keep_payload else None
    record.payload_bytes, record.payload_digest = (
        length - len(http_head),
        sha256.hexdigest(),
    )


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic bytes at or after ``offset``, or EOF, and return the position."""
    while True:
        offset = stream.seek(offset)
        data = stream.read(_READ_BYTES)
        index = data.find(_GZIP_START)
        if index >= 0 or len(data) < _READ_BYTES:
            offset += index if index >= 0 else len(data)
            stream.seek(offset)
            return offset
        offset += len(data) - len(_GZIP_START) + 1
