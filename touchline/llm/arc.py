"""Reader for the legacy ARC web archive format, versions 1 and 2.

A record is a header line ending in the content length, followed by that many bytes. The first
record describes the file. Its content starts with the version, which determines the header fields:

    1   URL IP-address Archive-date Content-type Archive-length
    2   URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from touchline.sources.task_files import open_file

FILEDESC_SCHEME = b"filedesc://"
MAX_LINE_BYTES = 2**20
# Records larger than this are loaded into memory only after their declared length is validated.
STEP_BYTES = 2**24
_GZIP_MAGIC = b"\x1f\x8b"
_DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
_SEPARATORS = (b"\n", b"\r", b"")

# Old crawlers left spaces in URLs and content types, and wrote dates with varying numbers of digits.
_LEADING_FIELDS = re.compile(
    rb"(?P<url>.*?) (?P<address>[0-9A-Fa-f.:]{1,45}|-) (?P<date>\d{8,17}) "
)
_DATE_FIELD = re.compile(rb" \d{8,17} ")
_TRAILING_FIELDS = {
    1: ("length",),
    2: ("status", "checksum", "location", "offset", "filename", "length"),
}

Header = tuple[bytes, str | None, datetime, bytes, int]


class ArcRecord(NamedTuple):
    """A parsed ARC record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    version: int
    url: bytes
    ip_address: str | None
    archived_at: datetime
    content_type: bytes
    block: bytes


class CorruptSegment(NamedTuple):
    """The start offset and error description of a byte range with no readable record."""

    offset: int
    problem: str


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped file as a stream of uncompressed bytes."""
    with io.BufferedReader(open_file(path), 2**20) as raw_stream:
        yield (
            gzip.GzipFile(fileobj=raw_stream)
            if raw_stream.peek(2).startswith(_GZIP_MAGIC)
            else raw_stream
        )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause a huge upfront allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, STEP_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _PushbackReader:
    """Stream reader with a pushback buffer, since seeking backward in a gzip stream restarts decompression."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._again = io.BytesIO()
        self.offset = 0

    def line(self) -> bytes:
        line = self._again.readline(MAX_LINE_BYTES)
        if not line.endswith(b"\n"):
            line += self._stream.readline(MAX_LINE_BYTES - len(line))
        self.offset += len(line)
        return line

    def read(self, length: int) -> bytes:
        data = self._again.read(length)
        data += read_block(self._stream, length - len(data))
        self.offset += len(data)
        return data

    def take_back(self, data: bytes) -> None:
        if data:
            self._again, self.offset = io.BytesIO(
                data + self._again.read()
            ), self.offset - len(data)

    def seek(self, offset: int) -> None:
        self._again, self.offset = io.BytesIO(), self._stream.seek(offset)

    def has_separator_after(self, length: int) -> bool:
        start = self.offset
        while length and (chunk := self.read(min(length, STEP_BYTES))):
            length -= len(chunk)
        found = not length and self.read(1) in _SEPARATORS
        self.seek(start)
        return found


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield the records of a seekable file, resuming at the next valid header line after corrupt data.

    The content of a record with an incorrect length is also scanned for headers, so only that record is lost.
    """
    reader = _PushbackReader(stream)
    version = 1
    resyncing = False
    try:
        while line := reader.line():
            start, header = reader.offset - len(line), _try_header_layouts(
                line, version
            )
            if header is None:
                if line.strip() and not resyncing:
                    resyncing = True
                    yield CorruptSegment(
                        start, f"not a header line of version {version}"
                    )
                continue
            *fields, length = header
            block = _read_content(reader, length, version)
            if resyncing := block is None:
                yield CorruptSegment(
                    start, "the record does not end where its declared length says"
                )
                continue
            if line.startswith(FILEDESC_SCHEME):
                version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
                if version is None:
                    yield CorruptSegment(start, "unknown version")
                    return
            yield ArcRecord(start, version, *fields, block)
    except _DECOMPRESSION_ERRORS as error:
        yield CorruptSegment(reader.offset, f"broken compression: {error}")


def _read_content(reader: _PushbackReader, length: int, version: int) -> bytes | None:
    """Read the next ``length`` bytes if they end at a record boundary. Otherwise rewind and return None.

    An incorrect length can land on a line break, so content containing a header must be followed by a header or EOF.
    """
    start, lookahead = reader.offset, []
    try:
        if length > STEP_BYTES and not reader.has_separator_after(length):
            return None
        block = reader.read(length)
        separator = reader.read(1)
        is_valid = len(block) == length and separator in _SEPARATORS
        if (
            is_valid
            and _DATE_FIELD.search(block)
            and any(_try_header_layouts(line, version) for line in io.BytesIO(block))
        ):
            while not lookahead or lookahead[-1].isspace():
                lookahead.append(reader.line())
            is_valid = (
                not lookahead[-1]
                or _try_header_layouts(lookahead[-1], version) is not None
            )
    except _DECOMPRESSION_ERRORS:
        reader.seek(start)
        return None
    reader.take_back(
        b"".join(lookahead if is_valid else [block, separator, *lookahead])
    )
    return block if is_valid else None


def _try_header_layouts(line: bytes, version: int) -> Header | None:
    layouts = (2, 1) if line.startswith(FILEDESC_SCHEME) else (version,)
    return next(filter(None, (_parse_header(line, layout) for layout in layouts)), None)


def _parse_header(line: bytes, version: int) -> Header | None:
    """Parse the URL, IP address, date, content type and length. Return None if the line is invalid for ``version``."""
    if not (leading := _LEADING_FIELDS.match(line)):
        return None
    content_type, *values = (
        line[leading.end() :]
        .rstrip(b"\r\n")
        .rsplit(b" ", len(_TRAILING_FIELDS[version]))
    )
    trailing = dict(zip(_TRAILING_FIELDS[version], values))
    if (
        not trailing.get("length", b"").isdigit()
        or not trailing.get("offset", b"0").isdigit()
    ):
        return None
    date = leading["date"].ljust(14, b"0").decode()
    address = leading["address"].decode()
    try:
        archived_at = datetime.fromisoformat(f"{date[:8]}T{date[8:14]}")
        length = int(trailing["length"])
    except ValueError:
        return None
    return (
        leading["url"],
        None if address in ("-", "0", "0.0.0.0") else address,
        archived_at,
        content_type,
        length,
    )
