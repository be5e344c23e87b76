"""Serialization and stream parsing of individual WARC records."""

import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_ID = "<urn:page:{}>"
RECORD_ID_PATTERN = r"^<urn:page:(-?\d+)>$"

# The standard WARC profile for a revisit whose payload matches that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# URI characters that are not percent-encoded.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+[ \t]*\r?\n")
_MAX_HEADER_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - 1


class MalformedRecord(ValueError):
    """Raised when the next bytes in the stream are not a complete, valid record."""


class CorruptSpan(NamedTuple):
    """A span of bytes that could not be parsed as a record, with the reason."""

    reason: str
    n_bytes: int


class Record(NamedTuple):
    """A WARC record: raw header, header fields keyed by lowercase name, and content block."""

    head: bytes
    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record in WARC format."""
        return self.head + self.block + _BLANK_LINE

    @property
    def payload(self) -> bytes:
        """The content without its HTTP header, if it has one."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def build_page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Build a response record, or a revisit record with no payload if the page duplicates ``refers_to``."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": RECORD_ID.format(refers_to),
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed archive, raising :class:`MalformedRecord` on corrupt input."""
    for parsed in salvage_records(stream):
        if isinstance(parsed, CorruptSpan):
            raise MalformedRecord(parsed.reason)
        yield parsed


def salvage_records(stream: BinaryIO) -> Iterator[Record | CorruptSpan]:
    """Yield the valid records of a decompressed archive and the corrupt spans between them.

    Only ``Content-Length`` determines where a valid record ends. After corruption, parsing resumes at the
    next version line, even if that line falls within an incorrectly declared length.
    """
    reader, resyncing = _PushbackStream(stream), False
    while line := reader.readline(_MAX_HEADER_BYTES):
        if line.isspace() and not resyncing:
            continue
        version_match = _VERSION_LINE.search(line)
        if skipped_bytes := version_match.start() if version_match else len(line):
            resyncing = True
            yield CorruptSpan(
                "a record does not start with a WARC version", skipped_bytes
            )
        if version_match:
            parsed = _parse_record(version_match[0], reader)
            resyncing = isinstance(parsed, CorruptSpan)
            yield parsed


class _PushbackStream:
    """A stream with a pushback buffer, so bytes can be reread without decompressing them again."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._again = stream, io.BytesIO()

    def unread(self, data: bytes) -> None:
        self._again = io.BytesIO(data + self._again.read())

    def read(self, size: int) -> bytes:
        data = self._again.read(size)
        return data + self._stream.read(size - len(data))

    def readline(self, limit: int) -> bytes:
        line = self._again.readline(limit)
        return (
            line
            if line.endswith(b"\n")
            else line + self._stream.readline(limit - len(line))
        )


def _parse_record(version_line: bytes, reader: _PushbackStream) -> Record | CorruptSpan:
    """Parse one record. On failure, push back everything read after the version line."""
    header, block, next_line = bytearray(), b"", b""
    while (
        line := reader.readline(_MAX_HEADER_BYTES - len(header))
    ).strip() and not _VERSION_LINE.match(line):
        header += line
    fields = _parse_fields((version_line + header).decode(errors="replace"))
    length = fields.get("content-length", "")
    reason = "a header is cut short or has no usable length"
    if (
        line.isspace()
        and re.fullmatch("[0-9]{1,20}", length)
        and int(length) <= _MAX_BLOCK_BYTES
    ):
        block = reader.read(int(length))
        next_line = reader.readline(_MAX_HEADER_BYTES)
        if len(block) == int(length) and (
            not next_line.strip() or _VERSION_LINE.match(next_line)
        ):
            if next_line.strip():
                reader.unread(next_line)
            return Record(version_line + header + line, fields, block)
        reason = "a record does not end where its length says"
    reader.unread(header + line + block + next_line)
    return CorruptSpan(reason, len(version_line))


def _parse_fields(header: str) -> dict[str, str]:
    unfolded = header.replace("\r\n", "\n").replace("\n ", " ").replace("\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}
