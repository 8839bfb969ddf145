"""Tests for ARC to WARC conversion. All crawl data, valid or corrupt, is synthetic."""

import gzip
import io
from datetime import UTC, datetime

import pytest

from tests.support import assert_rows_equal, collect_rows
from worktrail.llm.archives.arc import read_arc
from worktrail.llm.archives.conversion import convert_to_warc
from worktrail.llm.archives.files import CorruptArchiveError
from worktrail.llm.archives.warc import parse_records, read_warc

EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def entry(fields: str, block: bytes) -> bytes:
    return b"%b %d\n%b\n" % (fields.encode("latin-1"), len(block), block)


def make_filedesc_record(version: int) -> bytes:
    fields = "filedesc://a.arc 0.0.0.0 19960923142103 text/plain"
    fields += " 200 - - 0 a.arc" * (version - 1)
    return entry(fields, b"%d 0 Some Crawler\nURL IP-address ...\n" % version)


def page(url_path: str, year: int, payload: bytes) -> bytes:
    return entry(
        f"http://example.org/{url_path} 192.0.2.7 {year}0102030405 text/html",
        HTTP_HEADERS + payload,
    )


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files: dict[str, bytes], output_dir: str = "warc", **options):
        (tmp_path / "old crawls").mkdir(exist_ok=True)
        for relative_path, content in files.items():
            (tmp_path / "old crawls" / relative_path).parent.mkdir(
                parents=True, exist_ok=True
            )
            (tmp_path / "old crawls" / relative_path).write_bytes(content)
        report_df = convert_to_warc(
            spark, str(tmp_path / "old crawls"), str(tmp_path / output_dir), **options
        )
        return report_df, read_warc(spark, str(tmp_path / output_dir))

    return run_conversion


def test_parses_headers_by_version_and_blocks_by_length():
    embedded_record = b"\n" + page("inner", 2001, b"looks like a record")
    records = [
        make_filedesc_record(1),
        entry(
            "http://example.org/a b 192.0.2.7 200101020304 text/html; charset=x",
            embedded_record,
        ),
        make_filedesc_record(2),
        entry(
            "http://example.org/ - 20020102030405 no-type 302 ab12 http://to/ 209 a.arc",
            b"",
        ),
    ]
    _, v1_record, _, v2_record = read_arc(io.BytesIO(b"".join(records)))
    assert v1_record[:3] == (
        embedded_record,
        datetime(2001, 1, 2, 3, 4),
        "http://example.org/a b",
    )
    assert v1_record[3:] == (
        "192.0.2.7",
        "text/html; charset=x",
        None,
        None,
        None,
        None,
    )
    assert v2_record[3:] == (None, "no-type", "302", "ab12", "http://to/", "209")


@pytest.mark.parametrize(
    "content",
    [
        page("a", 2001, b"no description"),
        make_filedesc_record(3),
        make_filedesc_record(2) + page("a", 2001, b"wrong version"),
        make_filedesc_record(1) + page("a", 2001, b"cut off")[:-3],
        make_filedesc_record(1)
        + entry("http://a 192.0.2.7 20011340000000 text/html", b""),
        make_filedesc_record(1) + b"no header line\n",
    ],
)
def test_raises_on_corrupt_archive(content):
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(content)))


def test_records_get_types_dates_digests_and_stable_ids(convert, tmp_path):
    records = [
        make_filedesc_record(1),
        page("caf\xe9 x", 2001, bytes(range(256)) * 9_000),
        page("empty", 2002, b""),
        entry("dns:example.org 192.0.2.53 20030102030405 text/dns", b"answer"),
        entry("ftp://example.org/a 0.0.0.0 20040102030405 no-type", b"file"),
    ]
    files = {"a b.arc.gz": b"".join(map(gzip.compress, records))}
    report_df, warc_df = convert(files)
    assert_rows_equal(report_df, [(5, 0, None)], "n_records", "n_revisits", "damage")
    info, large, empty, dns, ftp = warc_df.toArrow().to_pylist()
    assert (
        info["record_type"] == "warcinfo"
        and b"arc-origin: Some Crawler" in info["payload"]
    )
    assert (large["url"], large["ip"]) == ("http://example.org/caf%E9%20x", "192.0.2.7")
    assert large["date"] == datetime(2001, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert large["payload"] == bytes(range(256)) * 9_000
    assert (empty["payload_digest"], empty["payload_bytes"]) == (EMPTY_DIGEST, 0)
    assert (dns["record_type"], dns["content_type"]) == ("response", "text/dns")
    assert (ftp["record_type"], ftp["ip"], ftp["payload"]) == (
        "resource",
        None,
        b"file",
    )
    convert(files, "again")
    (first,), (second,) = (
        (tmp_path / name).glob("*.warc.gz") for name in ("warc", "again")
    )
    assert first.read_bytes() == second.read_bytes()
    assert gzip.decompress(first.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )


def test_duplicate_payloads_become_revisits_of_earliest_capture(convert, either_route):
    later_arc = (
        make_filedesc_record(1)
        + page("later", 2005, b"same") * 30
        + page("other", 2005, b"") * 2
    )
    earlier_arc = make_filedesc_record(1) + page("first", 1999, b"same")
    report_df, warc_df = convert({"a.arc": later_arc, "b.arc": earlier_arc})
    assert_rows_equal(report_df, [(31,), (0,)], "n_revisits")
    assert len(set(collect_rows(warc_df, "record_id"))) == 35
    original = warc_df.where("url LIKE '%first' AND record_type = 'response'").first()
    assert_rows_equal(
        warc_df.where("url LIKE '%later'"),
        [
            (
                "revisit",
                original.record_id,
                original.url,
                original.payload_digest,
                4,
                None,
            )
        ]
        * 30,
        *("record_type", "refers_to_id", "refers_to_url"),
        *("payload_digest", "payload_bytes", "payload"),
    )
    report_df, _ = convert({}, "larger only", min_revisit_bytes=1)
    assert_rows_equal(report_df, [(30,), (0,)], "n_revisits")


@pytest.mark.parametrize(
    "folders", [("year=2001", "year=2002"), (".", "2001/first half", "50%")]
)
def test_converts_same_named_files_in_different_subdirectories(
    convert, tmp_path, folders
):
    content = make_filedesc_record(1) + page("a", 2001, b"same")
    report_df, warc_df = convert({f"{folder}/0.arc": content for folder in folders})
    assert_rows_equal(
        report_df, [(2, 0)] + [(2, 1)] * (len(folders) - 1), "n_records", "n_revisits"
    )
    assert len(set(collect_rows(warc_df, "record_id"))) == 2 * len(folders)
    original_ids = set(
        collect_rows(warc_df.where("record_type = 'revisit'"), "refers_to_id")
    )
    assert_rows_equal(
        warc_df.where("record_type = 'response'"), list(original_ids), "record_id"
    )
    assert all(
        any((tmp_path / "warc" / folder).glob("0-*.warc.gz")) for folder in folders
    )


def test_converts_corrupt_files_up_to_first_error(convert):
    valid_arc = make_filedesc_record(1) + page("a", 2001, b"kept")
    truncated_gzip = (
        gzip.compress(valid_arc) + gzip.compress(page("b", 2001, b"lost" * 99))[:30]
    )
    report_df, _ = convert(
        {
            "a.arc": valid_arc + b"junk",
            "b.arc.gz": truncated_gzip,
            "c.arc": valid_arc,
            "notes.txt": b"?",
        }
    )
    status_df = report_df.orderBy("file").selectExpr("n_records", "damage IS NOT NULL")
    assert collect_rows(status_df) == [(2, True), (2, True), (2, False)]


def test_empty_directory_returns_no_records(convert):
    assert all(df.isEmpty() for df in convert({}))


def test_reader_unfolds_headers_and_rejects_digest_mismatch(spark, tmp_path):
    header = f"WARC/1.0\r\nNote: two\r\n lines\r\nWARC-Block-Digest: {EMPTY_DIGEST}\r\n"
    record = f"{header}content-length: 1\r\n\r\nx\r\n\r\n".encode()
    ((fields, block),) = parse_records(io.BytesIO(record))
    assert (fields["note"], block) == ("two lines", b"x")
    (tmp_path / "a.warc").write_bytes(record)
    with pytest.raises(Exception, match="has the digest"):
        read_warc(spark, str(tmp_path)).collect()
