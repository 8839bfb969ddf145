"""Parser for versions 1 and 2 of the ARC web archive format.

Each record has a header line ending in a content length, followed by that many bytes. A file starts
with a ``filedesc://`` record whose first token is the version, which determines the header fields.
Files may be concatenated, so the version can change mid-stream.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from worktrail.llm.archives.files import (
    CorruptArchiveError,
    read_nonblank_line,
    read_block,
)

DESCRIPTION_SCHEME = "filedesc:"

# Crawled URLs and content types can contain spaces, so fields are matched relative to the date.
_SHARED_FIELDS = (
    r"(?P<url>.+?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*?) ?"
)
_VERSION_2_FIELDS = r" (?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>.+?) (?P<offset>\d+|-) \S+"
_LENGTH_FIELD = r" (?P<length>\d{1,18})"
_HEADER_PATTERNS = {
    b"1": re.compile(_SHARED_FIELDS + _LENGTH_FIELD, re.ASCII),
    b"2": re.compile(_SHARED_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD, re.ASCII),
}
_DECLARED_LENGTH = re.compile(_LENGTH_FIELD.encode() + b"$")


class ArcRecord(NamedTuple):
    """An ARC record. ``date`` is in UTC, and missing fields (e.g. in version 1) are None."""

    block: bytes
    date: datetime
    url: str
    ip: str | None = None
    content_type: str | None = None
    result_code: str | None = None
    checksum: str | None = None
    location: str | None = None
    offset: str | None = None

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(DESCRIPTION_SCHEME)


def _parse_timestamp(digits: str) -> datetime:
    """Parse a YYYYMMDDhhmmss timestamp, zero-padding missing digits and truncating extra ones."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        raise CorruptArchiveError(f"{digits} is no date") from None


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records delimited only by declared length, so blocks may contain arbitrary bytes."""
    header_pattern = None
    while line := read_nonblank_line(stream):
        if not (length_match := _DECLARED_LENGTH.search(line)):
            raise CorruptArchiveError(f"no length in the header line {line[:80]!r}")
        block = read_block(stream, int(length_match["length"]))
        header_text = line.decode(errors="surrogateescape")
        if header_text.startswith(DESCRIPTION_SCHEME):
            header_pattern = _HEADER_PATTERNS.get(block.partition(b" ")[0])
        if header_pattern is None:
            raise CorruptArchiveError("no description of version 1 or 2")
        if not (header_match := header_pattern.fullmatch(header_text)):
            raise CorruptArchiveError(
                f"the header line {line[:80]!r} does not fit the version"
            )
        fields = header_match.groupdict()
        date = fields.pop("date")
        url = fields.pop("url")
        _ = fields.pop("length")
        optional_fields = {
            name: value for name, value in fields.items() if value not in ("", "-")
        }
        yield ArcRecord(block, _parse_timestamp(date), url, **optional_fields)
