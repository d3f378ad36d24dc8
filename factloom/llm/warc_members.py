"""Locate the records of a .warc.gz file (one gzip member each), starting from any byte offset."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 13

# Maximum size of a stored (uncompressed) deflate block, after which a new block header is inserted.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the data at an expected record offset is not a gzip member containing one WARC record."""


class WarcMember(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_member(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null headers and percent-encoding line breaks in values."""
    fields = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WINDOW_BITS,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str] | None:
    _, *lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return (
        headers
        if _REQUIRED_FIELDS <= headers.keys() and headers["content-length"].isdecimal()
        else None
    )


class WarcReader:
    """A record reader for an open .warc.gz file."""

    def __init__(self, name: str, file: BinaryIO, size: int) -> None:
        self._name = name
        self._file = file
        self._size = size

    def members(self, start: int, end: int, skip_corrupt: bool) -> Iterator[WarcMember]:
        """Yield the records that start in a byte range. Ranges that partition the file yield each record exactly once.

        Reading continues to the first boundary that a later range would accept. In a valid file, that is the first
        record past the range. Just before corrupt data, records whose boundaries cannot be verified are also included.
        """
        offset = (
            next(filter(self._is_boundary, self._candidates(start, end)), self._size)
            if start
            else 0
        )
        while offset < self._size and (offset < end or not self._is_boundary(offset)):
            if member := self._member_at(offset):
                yield member
                offset = member.end
            elif skip_corrupt:
                offset = next(
                    filter(self._member_at, self._candidates(offset + 1, self._size)),
                    self._size,
                )
            else:
                raise CorruptArchiveError(
                    f"{self._name} has no readable record at byte {offset}"
                )

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        """Yield each offset in the range where the gzip magic bytes start."""
        for chunk_start in range(start, end, _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Return whether ``offset`` starts a top-level record rather than one from an archive nested in a payload.

        A nested archive appears verbatim only within a single stored block of the outer member, so a sequence
        of records that is longer than a stored block, or that reaches the end of the file, must be top-level.
        """
        limit = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < limit:
            if not (member := self._member_at(offset)):
                return False
            offset = member.end
        return True

    def _member_at(self, offset: int) -> WarcMember | None:
        """Decode the record at ``offset``, or return None if its header, length or checksum is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
        content = bytearray()
        position = offset
        headers, block_start, block_end = None, 0, 0
        while not decompressor.eof:
            data = self._read(position, _READ_BYTES)
            position += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            if not headers and (header_end := content.find(_BLANK_LINE)) >= 0:
                if not (headers := _parse_headers(content[:header_end])):
                    return None
                block_start = header_end + len(_BLANK_LINE)
                block_end = block_start + int(headers["content-length"])
            if headers and content[block_end:].strip(b"\r\n"):
                return None
        if not headers or len(content) < block_end:
            return None
        return WarcMember(
            offset,
            position - len(decompressor.unused_data),
            headers,
            bytes(content[block_start:block_end]),
        )
