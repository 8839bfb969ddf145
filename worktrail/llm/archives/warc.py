"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from worktrail.llm.archives.files import (
    CorruptArchiveError,
    list_archive_files,
    read_nonblank_line,
    read_block,
    split_http,
    map_partition_rows,
    streamed,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field that gives a revisit's payload size without looking up the original record.
PAYLOAD_LENGTH = "Payload-Length"

RECORD_COLUMNS = """
    file string, record_type string, record_id string, url string, date timestamp, ip string,
    content_type string, payload_digest string, payload_bytes long, refers_to_id string,
    refers_to_url string
"""

_GZIP_WBITS = 31


def sha1_label(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(errors="replace"), block)
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := read_nonblank_line(stream):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {version[:80]!r}")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        yield fields, read_block(stream, int(fields["content-length"]))


def _verify_digest(expected: str | None, content: bytes) -> None:
    """Verify a Base32 SHA-1 digest, by far the most common format. Other formats are skipped."""
    actual = sha1_label(content)
    if (
        expected
        and expected.startswith("sha1:")
        and len(expected) == len(actual)
        and expected != actual
    ):
        raise CorruptArchiveError(
            f"a block has the digest {actual} instead of {expected}"
        )


def _record_to_row(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    _verify_digest(fields.get("warc-block-digest"), block)
    record_type = fields.get("warc-type")
    date = fields.get("warc-date")
    payload = (
        None
        if record_type == "revisit"
        else split_http(block)[1] if record_type == "response" else block
    )
    payload_size = (
        fields.get(PAYLOAD_LENGTH.lower()) if payload is None else len(payload)
    )
    return {
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": datetime.fromisoformat(date) if date else None,
        "ip": fields.get("warc-ip-address"),
        "content_type": fields.get("content-type"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": None if payload_size is None else int(payload_size),
        "refers_to_id": fields.get("warc-refers-to"),
        "refers_to_url": fields.get("warc-refers-to-target-uri"),
        "payload": payload if with_payload else None,
    }


def _read_files(with_payload: bool, files: Iterator[dict]) -> Iterator[dict]:
    for file_row in files:
        with streamed(file_row["file"]) as stream:
            for fields, block in parse_records(stream):
                yield file_row | _record_to_row(fields, block, with_payload)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the WARC files under ``folder`` into a DataFrame with one row per record.

    The schema is ``RECORD_COLUMNS``, plus ``payload`` if ``with_payload`` is set. Revisit records
    have a null payload. A malformed record or a block digest mismatch fails the job.
    """
    schema = RECORD_COLUMNS + ", payload binary" * with_payload
    files_df = list_archive_files(spark, folder, "warc")
    return map_partition_rows(files_df, partial(_read_files, with_payload), schema)
