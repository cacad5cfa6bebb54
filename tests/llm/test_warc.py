"""Test converting hand-written ARC files to WARC and reading them back. All captures are synthetic."""

import gzip
from io import BytesIO

import pytest

from ovenbird.llm import warc
from ovenbird.llm.archive_formats import parse_arc_records, serialize_warc_record
from tests.llm.support import LONG_TEXT, collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    version, url, content, date="20010203040506", content_type="text/html", length=None
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file(version, *records):
    return make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Example\nURL ...\n" % version
    ) + b"".join(records)


def convert_archives(spark, base_dir, archives, **options):
    (base_dir / "arc").mkdir(parents=True)
    for name, content in archives.items():
        (base_dir / "arc" / name).parent.mkdir(exist_ok=True)
        (base_dir / "arc" / name).write_bytes(content)
    report_df = warc.convert_arc_to_warc(
        spark, f"{base_dir}/arc", f"{base_dir}/warc", **options
    )
    return collect_rows(report_df), warc.read_warc(spark, f"{base_dir}/warc").collect()


@pytest.mark.parametrize("version", [1, 2])
def test_declared_lengths_determine_record_boundaries(version):
    embedded_record = b"\n" + make_arc_record(version, "http://decoy.example/", b"x")
    data = make_arc_file(
        version,
        make_arc_record(
            version,
            "http://a.example/a b é",
            embedded_record,
            "19961231",
            "text/html; charset=utf-8",
        ),
    )
    _, record = parse_arc_records([BytesIO(data)])
    assert record[1:4] == (
        "http://a.example/a%20b%20%C3%A9",
        "192.0.2.7",
        "1996-12-31T00:00:00Z",
    )
    assert record[4:] == ("text/html; charset=utf-8", embedded_record, False) and data[
        record.offset :
    ].startswith(b"http://a.")


def test_version_block_switches_header_format():
    data = make_arc_file(
        1, make_arc_record(1, "http://one.example/", b"1")
    ) + make_arc_file(2, make_arc_record(2, "http://two.example/", b"22"))
    assert [
        (record.content_type, record.content)
        for record in parse_arc_records([BytesIO(data)])
    ][1::2] == [
        ("text/html", b"1"),
        ("text/html", b"22"),
    ]


@pytest.mark.side_by_side
def test_payload_deduplication_keeps_earliest_capture(spark, tmp_path):
    v1_archive = make_arc_file(
        1,
        make_arc_record(
            1, "http://late.example/", HTTP_HEADER + b"abc", "20050101000000"
        ),
        make_arc_record(1, "dns:late.example", b"abc", content_type="text/dns"),
        make_arc_record(1, "http://empty.example/", HTTP_HEADER) * 2,
        make_arc_record(1, "http://long.example/", HTTP_HEADER + LONG_TEXT.encode()),
    )
    v2_records = [
        make_arc_file(2),
        *(
            make_arc_record(2, f"http://{host}.example/", HTTP_HEADER + b"abc")
            for host in ("early", "tie")
        ),
    ]
    archives = {
        "a b.arc": v1_archive,
        "deeper/b.arc.gz": b"".join(map(gzip.compress, v2_records)),
        "notes.txt": b"no archive",
    }
    report, records = convert_archives(spark, tmp_path, archives, min_revisit_bytes=1)
    assert report == [
        ("a b.arc.warc.gz", 7, 1, 0),
        ("deeper/b.arc.gz.warc.gz", 4, 1, 0),
    ]
    assert all(row.intact for row in records) and len(
        {row.record_id for row in records}
    ) == len(records)
    records_by_url = {row.url: row for row in records}
    early, late, tie = (
        records_by_url[f"http://{host}.example/"] for host in ("early", "late", "tie")
    )
    assert (early.record_type, early.date, early.payload) == (
        "response",
        "2001-02-03T04:05:06Z",
        b"abc",
    )
    assert (
        early.payload_digest
        == late.payload_digest
        == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    )
    for revisit in (late, tie):
        assert (revisit.record_type, revisit.refers_to) == ("revisit", early.record_id)
        assert (revisit.http_head, revisit.payload) == (HTTP_HEADER.decode(), b"")
    other_urls = None, "filedesc://old.arc", "dns:late.example", "http://empty.example/"
    assert [records_by_url[url].record_type for url in other_urls] == [
        "warcinfo",
        "metadata",
        "resource",
        "response",
    ]
    assert records_by_url["http://long.example/"].payload == LONG_TEXT.encode()


@pytest.mark.side_by_side
def test_malformed_data_is_preserved_without_affecting_other_records(spark, tmp_path):
    # Simulated corruption: unparseable lines, an invalid date, and a last record whose declared length runs past EOF.
    malformed = b"\xff\xfe no header\n" + make_arc_record(
        1, "http://bad.example/", b"x", "20011345000000"
    )
    truncated = make_arc_record(
        1, "http://cut.example/", HTTP_HEADER + b"a", length=10**15
    )
    data = make_arc_file(
        1,
        malformed,
        make_arc_record(1, "http://good.example/", HTTP_HEADER + b"a\n"),
        truncated,
    )
    report, records = convert_archives(spark, tmp_path, {"damaged.arc": data})
    assert report == [("damaged.arc.warc.gz", 5, 0, len(malformed))]
    assert [(row.record_type, row.payload, row.truncated) for row in records[2:]] == [
        ("metadata", malformed, None),
        ("response", b"a\n", None),
        ("response", b"a\n", "unspecified"),
    ]


@pytest.mark.side_by_side
def test_corrupt_gzip_members_do_not_affect_other_records(spark, tmp_path):
    # Simulated corruption: a gzip member with a checksum mismatch, and a download truncated within the last member.
    corrupt, valid, truncated = (
        gzip.compress(
            make_arc_record(2, f"http://{host}.example/", HTTP_HEADER + b"0123456789"),
            compresslevel=0,
            mtime=0,
        )
        for host in ("bad", "good", "cut")
    )
    corrupt = corrupt.replace(b"6789", b"9876")
    report, records = convert_archives(
        spark,
        tmp_path,
        {
            "x.arc.gz": gzip.compress(make_arc_file(2))
            + corrupt
            + valid
            + truncated[:-14]
        },
    )
    assert report == [("x.arc.gz.warc.gz", 5, 0, len(corrupt))]
    assert [
        (row.record_type, row.url, row.payload, row.truncated) for row in records[2:]
    ] == [
        ("metadata", None, corrupt, None),
        ("response", "http://good.example/", b"0123456789", None),
        ("response", "http://cut.example/", b"01234", "unspecified"),
    ]


@pytest.mark.side_by_side
def test_conversion_is_deterministic(spark, tmp_path):
    for run in "ab":
        convert_archives(
            spark,
            tmp_path / run,
            {
                "x.arc": make_arc_file(
                    2, make_arc_record(2, "http://a.example/", HTTP_HEADER) * 3
                )
            },
        )
    first_output, second_output = (
        (tmp_path / run / "warc/x.arc.warc.gz").read_bytes() for run in "ab"
    )
    assert first_output == second_output and gzip.decompress(first_output).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )


@pytest.mark.side_by_side
def test_modified_block_fails_integrity_check(spark, tmp_path):
    valid = serialize_warc_record({"WARC-Type": "resource"}, b"payload")
    (tmp_path / "x.warc").write_bytes(valid + valid.replace(b"payload", b"paylaod"))
    assert [row.intact for row in warc.read_warc(spark, str(tmp_path)).collect()] == [
        True,
        False,
    ]


@pytest.mark.side_by_side
def test_reader_recovers_after_malformed_data(spark, tmp_path):
    # Simulated corruption: text outside a record, a non-numeric Content-Length, and non-gzip bytes.
    valid = gzip.compress(serialize_warc_record({"WARC-Type": "resource"}, b"payload"))
    malformed = gzip.compress(b"stray\nWARC/1.1\r\nContent-Length: many\r\n\r\n")
    (tmp_path / "x.warc.gz").write_bytes(valid + malformed + valid + b"junk" + valid)
    assert [
        (row.payload, row.intact)
        for row in warc.read_warc(spark, str(tmp_path)).collect()
    ] == [
        (b"payload", True),
        (b"stray\n", False),
        (b"", False),
        (b"payload", True),
        (b"junk", False),
        (b"payload", True),
    ]


@pytest.mark.side_by_side
def test_no_archives(spark, tmp_path):
    assert convert_archives(spark, tmp_path, {}) == ([], [])
