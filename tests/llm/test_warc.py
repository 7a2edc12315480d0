"""Tests for ARC parsing and WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import table
from touchline.llm import arc
from touchline.llm.arc import CorruptSegment, read_arc_records, open_archive
from touchline.llm.jobs import convert_archives
from touchline.llm.warc import convert_arc, list_archives, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
LARGE, SMALL = b"L" * 1000, b"s" * 999
RECORD_LIKE_PAYLOAD = b"\nhttp://x.example/ 10.0.0.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(
    version, url, block, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 crawl.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return make_arc_record(
        version, "filedesc://crawl.arc", f"{version} 0 Test\nURL and so on\n".encode()
    )


def parse_records(*parts):
    return list(read_arc_records(io.BytesIO(b"".join(parts))))


@pytest.mark.parametrize("version", [1, 2])
def test_parses_header_line_of_each_arc_version(version):
    irregular_record = make_arc_record(
        version,
        "http://a.example/a b",
        RECORD_LIKE_PAYLOAD,
        "199611041421",
        "text/html; charset=x",
    )
    first, second, third = parse_records(
        make_filedesc_record(version),
        irregular_record,
        make_arc_record(version, "dns:a.example", b""),
    )
    assert (first.version, second.offset, third.block) == (
        version,
        len(make_filedesc_record(version)),
        b"",
    )
    assert second[1:] == (
        version,
        b"http://a.example/a b",
        "192.0.2.7",
        datetime(1996, 11, 4, 14, 21),
        b"text/html; charset=x",
        RECORD_LIKE_PAYLOAD,
    )


def test_reader_recovers_from_corruption_and_handles_version_change():
    entries = parse_records(
        make_filedesc_record(2),
        make_arc_record(1, "http://wrong.example/version", b"lost\nlines"),
        make_arc_record(2, "http://a.example/", b"kept"),
        make_arc_record(2, "http://wrong.example/date", b"lost", "19961399000000"),
        make_filedesc_record(1),
        make_arc_record(1, "http://wrong.example/length", b"lost").replace(
            b" 4\n", b" 2\n"
        ),
        make_arc_record(1, "http://b.example/", b"also kept"),
        make_arc_record(1, "http://wrong.example/end", b"lost").replace(
            b" 4\n", b" 99999999999999\n"
        ),
    )
    blocks = [
        None if isinstance(entry, CorruptSegment) else entry.block[:9]
        for entry in entries
    ]
    assert blocks == [
        b"2 0 Test\n",
        None,
        b"kept",
        None,
        b"1 0 Test\n",
        None,
        b"also kept",
        None,
    ]
    assert parse_records(
        make_filedesc_record(3), make_arc_record(1, "http://a.example/", b"")
    ) == [CorruptSegment(0, "unknown version")]


def test_oversized_declared_length_invalidates_only_its_own_record():
    valid_records = [
        make_arc_record(1, f"http://{n}.example/", HTTP_HEADER + b"page\n%d" % n)
        for n in range(3)
    ]
    # Skip lengths that end exactly where a later record ends: these parse as one valid record containing the others.
    aligned_lengths = {
        len(b"lost") + len(valid_records[0]) * n + extra
        for n, extra in ((1, 0), (2, 0), (3, 0), (3, 1))
    }
    for length in set(range(5, 400)) - aligned_lengths:
        corrupt_record = make_arc_record(1, "http://bad.example/", b"lost").replace(
            b" 4\n", b" %d\n" % length
        )
        corrupt_segment, *records = parse_records(
            make_filedesc_record(1), corrupt_record, *valid_records
        )[1:]
        assert corrupt_segment == CorruptSegment(
            len(make_filedesc_record(1)),
            "the record does not end where its declared length says",
        )
        assert [entry.block for entry in records] == [
            HTTP_HEADER + b"page\n%d" % n for n in range(3)
        ]


@pytest.mark.parametrize("length", [700, 2000, 10**30])
@pytest.mark.parametrize("packing", ["plain", "gzip", "cut gzip"])
def test_recovers_all_records_after_invalid_length(
    tmp_path, monkeypatch, length, packing
):
    monkeypatch.setattr(arc, "STEP_BYTES", 900)
    blocks = [LARGE if n % 10 == 0 else b"page %d" % n for n in range(100)]
    parts = [
        make_filedesc_record(2),
        make_arc_record(2, "http://bad.example/", b"lost").replace(
            b" 4\n", b" %d\n" % length
        ),
    ]
    parts += [make_arc_record(2, "http://good.example/", block) for block in blocks]
    archive_bytes = b"".join(parts if packing == "plain" else map(gzip.compress, parts))
    (tmp_path / "crawl").write_bytes(
        archive_bytes + archive_bytes[:20] * (packing == "cut gzip")
    )
    with open_archive(str(tmp_path / "crawl")) as stream:
        actual = [
            (entry.offset, entry.block)
            for entry in read_arc_records(stream)
            if not isinstance(entry, CorruptSegment)
        ]
    assert actual[1:] == [
        (len(b"".join(parts[: n + 2])), block) for n, block in enumerate(blocks)
    ]


@pytest.fixture
def crawl(tmp_path):
    v1_records = [
        make_filedesc_record(1),
        make_arc_record(1, "http://a.example/ü", HTTP_HEADER + LARGE, "19970101000000"),
        make_arc_record(1, "http://small.example/1", HTTP_HEADER + SMALL),
        make_arc_record(
            1, "http://odd.example/", HTTP_HEADER + RECORD_LIKE_PAYLOAD * 50_000
        ),
        make_arc_record(1, "ftp://files.example/", LARGE, content_type="no-type"),
    ]
    v2_records = [
        make_filedesc_record(2),
        make_arc_record(2, "http://b.example/", HTTP_HEADER + LARGE, "19980101000000"),
        make_arc_record(2, "http://b.example/", HTTP_HEADER + LARGE, "19980101000000"),
        make_arc_record(2, "http://small.example/2", HTTP_HEADER + SMALL),
        make_arc_record(2, "http://empty.example/", HTTP_HEADER),
    ]
    (tmp_path / "in 100%" / "later").mkdir(parents=True)
    (tmp_path / "in 100%" / "crawl.arc").write_bytes(b"".join(v1_records))
    truncated_gzip = gzip.compress(
        make_arc_record(2, "http://lost.example/", HTTP_HEADER)
    )[:30]
    (tmp_path / "in 100%" / "later" / "crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records)) + truncated_gzip
    )
    return str(tmp_path / "in 100%")


def test_conversion_deduplicates_payloads_without_losing_any(spark, crawl, tmp_path):
    files_df = convert_archives(spark, crawl, output_dir=str(tmp_path / "out"))
    assert sorted(files_df.select("n_records", "n_revisits").collect()) == [
        (5, 0),
        (5, 2),
    ]
    records = read_warc(files_df).collect()
    assert all(
        row.intact and re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", row.record_id)
        for row in records
    )
    assert len({row.record_id for row in records}) == 10

    captures = sorted(
        (row for row in records if row.record_type != "warcinfo"),
        key=lambda row: row.target_uri,
    )
    assert [(row.target_uri, row.record_type, row.payload) for row in captures] == [
        ("ftp://files.example/", "resource", LARGE),
        ("http://a.example/%C3%BC", "response", LARGE),
        ("http://b.example/", "revisit", b""),
        ("http://b.example/", "revisit", b""),
        ("http://empty.example/", "response", b""),
        ("http://odd.example/", "response", RECORD_LIKE_PAYLOAD * 50_000),
        ("http://small.example/1", "response", SMALL),
        ("http://small.example/2", "response", SMALL),
    ]
    original, revisit = captures[1:3]
    assert (revisit.refers_to, revisit.date) == (
        original.record_id,
        "1998-01-01T00:00:00Z",
    )
    assert (
        revisit.declared_sha1
        == original.declared_sha1
        == hashlib.sha1(LARGE).hexdigest()
    )
    assert (
        revisit.http_head == HTTP_HEADER.decode()
        and "WARC-Refers-To-Date: 1997-01-01T00:00:00Z\r\n" in revisit.warc_head
    )
    (corrupt_segment,) = spark.read.parquet(
        str(tmp_path / "out/quarantine/arc_damage")
    ).collect()
    assert corrupt_segment.arc_path.endswith(
        "later/crawl.arc.gz"
    ) and corrupt_segment.problem.startswith("broken compression")


def test_precedence_selects_response_record_and_rerun_is_idempotent(
    spark, crawl, tmp_path
):
    def read_output_files():
        return {
            path.name: path.read_bytes()
            for path in Path(tmp_path, "out").glob("*.warc.gz")
        }

    files_df = list_archives(spark, crawl).withColumn("offset", lit("clashes"))
    convert_arc(files_df, str(tmp_path / "out"), precedence=col("date"))
    first_output = read_output_files()
    rerun_df = convert_arc(
        files_df.union(files_df), str(tmp_path / "out"), precedence=col("date")
    )
    assert [row.n_revisits for row in rerun_df.collect()] == [1, 1]
    assert read_output_files() == first_output
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in first_output.values()
    )


def test_warc_output_matches_reference_implementation(spark, tmp_path):
    payloads = [LARGE, SMALL, b"", LARGE + b"!", "é".encode() * 500]
    captures = [
        (f"http://{n}.example/", f"{1990 + n * 7 % 23}0101000000", payloads[n % 5])
        for n in range(23)
    ]
    (tmp_path / "in").mkdir()
    for version in (1, 2):
        records = (
            make_arc_record(version, url, HTTP_HEADER + payload, date)
            for url, date, payload in captures[version - 1 :: 2]
        )
        (tmp_path / "in" / f"{version}.arc").write_bytes(
            make_filedesc_record(version) + b"".join(records)
        )
    convert_arc(
        list_archives(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        precedence=col("date"),
    )

    records_by_url = {}
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        records_by_url[fields.get("WARC-Target-URI")], data = (
            fields,
            data[:length],
        ), data[length + 4 :]
    for url, date, payload in captures:
        _, latest_url = max(
            (other_date, other_url)
            for other_url, other_date, other_payload in captures
            if other_payload == payload
        )
        fields, block = records_by_url[url]
        assert fields["WARC-Date"] == f"{date[:4]}-01-01T00:00:00Z"
        if len(payload) < 1000 or url == latest_url:
            assert (fields["WARC-Type"], block) == ("response", HTTP_HEADER + payload)
        else:
            assert (fields["WARC-Type"], block) == ("revisit", HTTP_HEADER)
            assert (
                fields["WARC-Refers-To"]
                == records_by_url[latest_url][0]["WARC-Record-ID"]
            )


def test_corrupt_warc_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="Cannot read .*cut.warc"):
        read_warc(list_archives(spark, str(tmp_path), "*.warc")).collect()


@pytest.mark.parametrize("paths", [[], [(None,)]])
def test_empty_or_null_paths_return_no_records(spark, tmp_path, paths):
    assert (
        read_warc(
            convert_arc(table(spark, paths, path=pa.string()), str(tmp_path))
        ).collect()
        == []
    )
