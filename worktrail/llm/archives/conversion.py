"""ARC to WARC conversion with payload deduplication.

The first pass computes the digest of every HTTP payload, and Spark groups by digest to select the
original capture. The second pass rewrites each file, merging in its sorted list of revisits.
Payloads are streamed from input to output within a single task and are never shuffled.

Files are identified by their path relative to the *root*, their deepest common directory. Crawls
reuse file names across subdirectories, and record IDs must not depend on where a crawl is stored.
"""

import re
import string
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import basename, commonprefix
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    struct,
    substr,
)

from worktrail.llm.archives.arc import ArcRecord, read_arc
from worktrail.llm.archives.files import (
    CORRUPTION_ERRORS,
    list_archive_files,
    split_http,
    map_partition_rows,
    streamed,
)
from worktrail.llm.archives.warc import (
    PAYLOAD_LENGTH,
    REVISIT_PROFILE,
    serialize_record,
    sha1_label,
)
from worktrail.llm.storage import created, create_folder
from worktrail.operators.skew import with_group_totals
from worktrail.sources.scratch import Relay, materialize, scratch_scope

_CAPTURES_SCHEMA = "file string, number long, url string, date string, digest string"
_REPORT_SCHEMA = (
    "file string, warc_file string, n_records long, n_revisits long, damage string"
)


class _ArcFileReader:
    """Yields ``(index, record)`` pairs up to the first corruption error, stored in ``damage``."""

    def __init__(self, uri: str):
        self._uri = uri
        self.damage: str | None = None

    def __iter__(self) -> Iterator[tuple[int, ArcRecord]]:
        with streamed(self._uri) as stream:
            try:
                yield from enumerate(read_arc(stream))
            except CORRUPTION_ERRORS as error:
                self.damage = str(error)


def _percent_encode(text: str | None, extra_safe_chars: str = "") -> str | None:
    return text and quote(
        text, string.punctuation + extra_safe_chars, errors="surrogateescape"
    )


def _build_capture(file: str, record_index: int, record: ArcRecord) -> dict:
    """Build the fields that identify a record, formatted for WARC."""
    date = record.date.isoformat() + "Z"
    return {
        "file": file,
        "number": record_index,
        "url": _percent_encode(record.url),
        "date": date,
    }


def _record_id(capture: dict) -> str:
    """Derive a deterministic record ID that is consistent across runs and referencing records."""
    name = f"{capture['file']} {capture['number']} {capture['date']} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _list_captures(root: str, min_bytes: int, files: Iterator[dict]) -> Iterator[dict]:
    for file in map(itemgetter("file"), files):
        for record_index, record in _ArcFileReader(f"{root}/{file}"):
            http_headers, payload = split_http(record.block)
            if http_headers and len(payload) >= min_bytes:
                yield _build_capture(file, record_index, record) | {
                    "digest": sha1_label(payload)
                }


def _build_warcinfo_record(record: ArcRecord, warc_name: str) -> tuple[dict, bytes]:
    version, *_, origin = (
        record.block.decode(errors="replace").partition("\n")[0].split(" ", 2)
    )
    info = {
        "format": "WARC File Format 1.1",
        "converted-from": _percent_encode(record.url),
        "arc-version": version,
        "arc-origin": origin.strip(),
    }
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": warc_name,
        "Content-Type": "application/warc-fields",
    }
    return (
        fields,
        "".join(f"{name}: {value}\r\n" for name, value in info.items()).encode(),
    )


def _build_content_record(
    record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    http_headers, payload = split_http(record.block)
    has_media_type = record.content_type and "/" in record.content_type
    media_type = (
        _percent_encode(record.content_type, " ")
        if has_media_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "response" if http_headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-IP-Address": None if record.ip == "0.0.0.0" else record.ip,
        "WARC-Payload-Digest": sha1_label(payload),
        "Content-Type": (
            "application/http; msgtype=response" if http_headers else media_type
        ),
        "ARC-Result-Code": record.result_code,
        "ARC-Checksum": record.checksum,
        "ARC-Location": _percent_encode(record.location),
        "ARC-Offset": record.offset,
    }
    if original is None:
        return fields, record.block
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
        PAYLOAD_LENGTH: len(payload),
    }
    return fields | revisit_fields, http_headers


def _convert_file(
    root: str, file: str, revisits: Iterator[dict], folder: str, level: int
) -> dict:
    """Convert one ARC file to WARC and return its report row.

    ``revisits`` must be sorted by ``number`` and end with a sentinel row whose ``number`` is null.
    """
    stem = re.sub(r"\.arc(\.gz)?$", "", file)
    warc_name = f"{stem}-{zlib.crc32(file.encode()):08x}.warc.gz"
    reader = _ArcFileReader(f"{root}/{file}")
    next_revisit = next(revisits)
    warcinfo_id = None
    type_counts = Counter()
    with created(f"{folder}/{warc_name}") as warc:
        for record_index, record in reader:
            capture, original = _build_capture(file, record_index, record), None
            if next_revisit["number"] == record_index:
                original, next_revisit = next_revisit["original"], next(revisits)
            id_fields = {
                "WARC-Record-ID": _record_id(capture),
                "WARC-Date": capture["date"],
            }
            if record.describes_file:
                fields, block = _build_warcinfo_record(record, basename(warc_name))
                warcinfo_id = id_fields["WARC-Record-ID"]
            else:
                fields, block = _build_content_record(record, original)
                id_fields |= {
                    "WARC-Target-URI": capture["url"],
                    "WARC-Warcinfo-ID": warcinfo_id,
                }
            warc.write(serialize_record(fields | id_fields, block, level))
            type_counts[fields["WARC-Type"]] += 1
    return {
        "file": f"{root}/{file}",
        "warc_file": f"{folder}/{warc_name}",
        "n_records": type_counts.total(),
        "n_revisits": type_counts["revisit"],
        "damage": reader.damage,
    }


def _convert_files(
    root: str, folder: str, level: int, plan: Iterator[dict]
) -> Iterator[dict]:
    for file, revisits in groupby(plan, itemgetter("file")):
        yield _convert_file(root, file, revisits, folder, level)


def convert_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to a ``.warc.gz`` file in a new directory.

    ``filedesc`` records become ``warcinfo`` records, HTTP and DNS responses become ``response``
    records, and the rest become ``resource`` records. HTTP payloads of at least
    ``min_revisit_bytes`` (including empty ones by default) are deduplicated: the first response is
    kept and the others become ``revisit`` records that refer to it. ``order_by``, an expression
    over ``url`` and ``date``, determines which is first. Nulls sort last, and ties are broken by
    file and record position.

    Subdirectories are converted recursively, and the output mirrors the input layout.

    Returns one row per ``file``, with ``warc_file``, ``n_records``, ``n_revisits`` and ``damage``.
    A corrupt file is converted up to its first error, which is reported in ``damage``.
    """
    uris_df = list_archive_files(spark, arc_folder, "arc")
    n_files, *uri_bounds = uris_df.agg(count("*"), F.min("file"), F.max("file")).first()
    root = commonprefix(uri_bounds).rpartition("/")[0] if n_files else ""
    files_df = uris_df.select(substr("file", lit(len(root) + 2)).alias("file"))
    convert_partition = partial(
        _convert_files, root, create_folder(spark, warc_folder), compression_level
    )
    capture_key = struct("file", "number", "url", "date")
    report = Relay()
    with scratch_scope():
        captures_df = map_partition_rows(
            files_df, partial(_list_captures, root, min_revisit_bytes), _CAPTURES_SCHEMA
        )
        sort_key = struct(isnull(order_by), order_by, capture_key.alias("original"))
        revisits_df = (
            with_group_totals(materialize(captures_df), "digest", first=F.min(sort_key))
            .where(col("first.original") != capture_key)
            .select("file", "number", "first.original")
        )
        plan_df = (
            revisits_df.unionByName(files_df, allowMissingColumns=True)
            .repartition(max(1, n_files), "file")
            .sortWithinPartitions("file", asc_nulls_last("number"))
        )
        return report.advance(
            map_partition_rows(plan_df, convert_partition, _REPORT_SCHEMA)
        )
