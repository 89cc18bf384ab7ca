"""Encode and parse WARC 1.1 archives (ISO 28500) with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 2**15


class WarcRecord(NamedTuple):
    """A parsed record. Field names are lowercase, and ``problem`` is None if every check passed."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes | None
    problem: str | None


def labelled_digest(data: bytes) -> str:
    """Return a digest field value in the form ``sha256:<hex>``."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header with its terminating blank line. Fields set to None are omitted."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode one record as a gzip member, adding its content length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        header("WARC/1.1", fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(
    stream: BinaryIO, chunk_size: int = _READ_BYTES
) -> Iterator[WarcRecord]:
    """Stream an archive sequentially, holding one record in memory at a time.

    A corrupt or truncated member yields a record with ``problem`` set, and reading resumes at the next gzip header.
    """
    offset, pending = 0, stream.read(chunk_size)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        consumed_bytes = 0
        try:
            while pending and not decompressor.eof:
                parts.append(decompressor.decompress(pending))
                consumed_bytes += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data or stream.read(chunk_size)
            error = None if decompressor.eof else "truncated gzip member"
        except zlib.error:
            error = "corrupt gzip member"
        if error:
            yield WarcRecord(offset, {}, {}, None, error)
            offset, pending = _next_gzip_header(stream, offset + 1, chunk_size)
        else:
            yield _parse_record(offset, b"".join(parts))
            offset += consumed_bytes


def _next_gzip_header(
    stream: BinaryIO, offset: int, chunk_size: int
) -> tuple[int, bytes]:
    """Return the position of the first gzip header at or after ``offset``, and the bytes already read from there."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(chunk_size):
        buffer += chunk
        if (magic_pos := buffer.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_pos, buffer[magic_pos:]
        skipped_bytes = max(0, len(buffer) - len(_GZIP_MAGIC) + 1)
        offset = offset + skipped_bytes
        buffer = buffer[skipped_bytes:]
    return offset, b""


def _parse_record(offset: int, member: bytes) -> WarcRecord:
    warc_header, separator, body = member.partition(_BLANK_LINE)
    if not separator or not warc_header.startswith(b"WARC/"):
        return WarcRecord(offset, {}, {}, None, "no WARC header")
    fields = _parse_fields(warc_header)
    length = parse_int64(fields.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        return WarcRecord(offset, fields, {}, None, "wrong content length")

    block = payload = body[:length]
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_fields(http_header)

    error = None
    if not _digest_matches(fields.get("warc-block-digest"), block):
        error = "wrong block digest"
    elif fields.get("warc-type") != "revisit" and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        error = "wrong payload digest"
    return WarcRecord(offset, fields, http_fields, payload, error)


def _parse_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def parse_int64(text: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing, malformed or out of range."""
    if not text or len(text) > 20 or not text.removeprefix("-").isdecimal():
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Verify a hex or Base32 digest. Digests are optional, so a missing one passes; an unknown algorithm fails."""
    if expected is None:
        return True
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip(
        "="
    ) == base64.b32encode(digest).decode().rstrip("=")
