"""Streaming serialization and parsing of WARC (ISO 28500) records, with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 2**16
# Content-Length must appear within this many bytes of the start of a record.
HEAD_BYTES = 2**20

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_STATED_LENGTH = re.compile(rb"\r\ncontent-length\s*:\s*0*(\d{1,18})", re.IGNORECASE)
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


class Record(NamedTuple):
    """A parsed record: WARC ``headers`` keyed by lowercase name, the HTTP header block if any, and the payload."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes


def labelled_digest(content: bytes) -> str:
    """Return the SHA-256 digest in WARC header format, ``sha256:<hex>``."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def compress_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member, adding its length and block digest and omitting ``None`` headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP,
    )


def _find_next_gzip_magic(stream: BinaryIO, start: int) -> int:
    """Return the offset of the first gzip magic bytes at or after ``start``, or the EOF offset if none are found."""
    while True:
        stream.seek(start)
        chunk = stream.read(READ_BYTES + len(_GZIP_MAGIC))
        if (index := chunk.find(_GZIP_MAGIC)) >= 0:
            return start + index
        if len(chunk) <= READ_BYTES:
            return start + len(chunk)
        start += READ_BYTES


def _exceeds_declared_length(content: bytearray) -> bool:
    """Check whether a partial member over ``HEAD_BYTES`` lacks a ``Content-Length`` or already exceeds it."""
    if len(content) <= HEAD_BYTES:
        return False
    header_end = max(content.find(_BLANK_LINE, 0, HEAD_BYTES), 0)
    length_match = _STATED_LENGTH.search(content[:header_end])
    return not length_match or len(content) > header_end + int(
        length_match[1]
    ) + 2 * len(_BLANK_LINE)


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield ``(offset, content)`` for each gzip member, and ``(offset, None)`` once per corrupt byte range.

    If a member exceeds its record's declared length, as when a whole file is gzipped as one member,
    only enough content is buffered to detect the mismatch.
    """
    offset, pending, in_corrupt_range = 0, b"", False
    while pending := pending or stream.read(READ_BYTES):
        start = offset
        decompressor = zlib.decompressobj(_GZIP)
        content = bytearray()
        try:
            while not decompressor.eof:
                if not (pending := pending or stream.read(READ_BYTES)):
                    raise zlib.error("the file ends inside a member")
                chunk = decompressor.decompress(pending)
                if not _exceeds_declared_length(content):
                    content += chunk
                offset += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
        except zlib.error:
            if not in_corrupt_range:
                yield start, None
            offset, pending, in_corrupt_range = (
                _find_next_gzip_magic(stream, start + 1),
                b"",
                True,
            )
            stream.seek(offset)
        else:
            in_corrupt_range = False
            yield start, bytes(content)


def _verify_digest(
    headers: Mapping[str, str], digest_type: str, content: bytes
) -> None:
    """Verify a hex or base32 digest. Missing digests and unsupported algorithms are skipped."""
    label, _, expected = (
        headers.get(f"warc-{digest_type}-digest", "").lower().partition(":")
    )
    if (algorithm := label.replace("-", "")) in _ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError(f"wrong {digest_type} digest")


def parse_record(member: bytes | None) -> Record:
    """Parse a decompressed gzip member as a WARC record, validating its ``Content-Length`` and digests."""
    if member is None:
        raise CorruptRecordError("broken gzip member")
    raw_headers, _, rest = member.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("no WARC header")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers.get("content-length", "?").lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptRecordError("wrong content length")
    _verify_digest(headers, "block", block)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload_start = _HTTP_HEAD_END.search(block).end() if is_http else 0
    record = Record(headers, block[:payload_start], block[payload_start:])
    # Revisits, truncated records and segments don't contain the full payload that their digest covers.
    if headers.get("warc-type") != "revisit" and headers.keys().isdisjoint(
        ["warc-truncated", "warc-segment-number"]
    ):
        _verify_digest(headers, "payload", record.payload)
    return record
