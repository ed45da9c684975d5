"""Tests for ARC-to-WARC conversion and WARC reading, using hand-built synthetic ARC files."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PythonException

from cartlake.llm.archive_formats import DamagedArchiveError, read_arc, warc_member
from cartlake.llm.archives import (
    convert_arc_to_warc,
    read_warc_records,
    resolve_revisits,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old,\r\n  folded\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\n\nhttp://x/ 1.2.3.4 19990101000000 a/b 3\nWARC/1.1\r\n\r\n\xff\x00"
)


def record(
    version, url, block, date="19990102030405", kind="text/html", ip="192.0.2.7"
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} {ip} {date} {kind}{v2_fields} {len(block)}\n".encode("latin-1")
        + block
        + b"\n"
    )


def version_block(version):
    block = b"%d 0 Example Crawls\nURL IP-address Archive-date\n" % version
    return record(version, "filedesc://old.arc", block, kind="text/plain", ip="0.0.0.0")


def convert(spark, base_dir, arc_files, **options):
    (base_dir / "old files").mkdir()
    for name, content in arc_files.items():
        (base_dir / "old files" / name).write_bytes(content)
    manifest = convert_arc_to_warc(
        spark, f"{base_dir}/old files", f"{base_dir}/new files", **options
    )
    return manifest, read_warc_records(spark, f"{base_dir}/new files")


@pytest.mark.parametrize("version", [1, 2])
def test_records_are_delimited_only_by_declared_length(version):
    blocks = [RECORD_LIKE_PAYLOAD, b"", b"x" * 3_000_000]
    captures = [
        record(version, "http://a.example/b c", b, kind="text/html; x") for b in blocks
    ]
    _, *parsed = read_arc(io.BytesIO(version_block(version) + b"".join(captures)))
    assert [capture.block for capture in parsed] == blocks
    header = parsed[0].header
    assert (header["url"], header["content_type"]) == (
        "http://a.example/b c",
        "text/html; x",
    )
    assert header.get("status") == {1: None, 2: "200"}[version]


@pytest.mark.parametrize(
    "content",
    [b"<html>\n", version_block(3), version_block(2) + record(1, "http://a/", b"")],
)
def test_rejects_invalid_or_wrong_version_headers(content):
    with pytest.raises(ValueError, match="not an ARC header"):
        list(read_arc(io.BytesIO(content)))


def test_derives_record_types_dates_addresses_and_digests(spark, tmp_path):
    content = (
        version_block(1)
        + record(1, "http://a.example/é x", HTTP_HEADER + RECORD_LIKE_PAYLOAD)
        + record(
            1,
            "ftp://a.example/f",
            b"HTTP/ is text",
            "199901020304",
            "no-type",
            "0.0.0.0",
        )
        + record(
            1, "http://a.example/cut", HTTP_HEADER + b"0123456789", "19990102030405678"
        )[:-7]
    )
    manifest, records = convert(spark, tmp_path, {"old.arc": content, "empty.arc": b""})
    assert_same_rows(manifest.select("records", "revisits", "truncated"), [(4, 0, 1)])

    warcinfo, response, resource, truncated = rows = records.collect()
    assert [(row.record_type, row.url, row.date) for row in rows] == [
        ("warcinfo", None, "1999-01-02T03:04:05Z"),
        ("response", "http://a.example/%E9%20x", "1999-01-02T03:04:05Z"),
        ("resource", "ftp://a.example/f", "1999-01-02T03:04:00Z"),
        ("response", "http://a.example/cut", "1999-01-02T03:04:05.678Z"),
    ]
    assert [row.payload for row in rows[1:]] == [
        RECORD_LIKE_PAYLOAD,
        b"HTTP/ is text",
        b"0123",
    ]
    digest = base64.b32encode(hashlib.sha1(RECORD_LIKE_PAYLOAD).digest()).decode()
    assert response.payload_digest == f"sha1:{digest}"
    assert response.http_headers == {"server": "old, folded"}
    assert response.warc_headers["warc-warcinfo-id"] == warcinfo.record_id
    assert response.warc_headers["warc-ip-address"] == "192.0.2.7"
    assert "warc-ip-address" not in resource.warc_headers
    assert resource.warc_headers["content-type"] == "application/octet-stream"
    assert "warc-truncated" in truncated.warc_headers


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_duplicates_revisit_earliest_capture_across_files(
    spark, tmp_path, min_revisit_bytes
):
    def make_capture(version, name, payload, year):
        return record(
            version,
            f"http://a.example/{name}",
            HTTP_HEADER + payload,
            f"{year}0101000000",
        )

    duplicates = [make_capture(1, "hot", b"same", 2001)] * 300
    arc_v1 = [version_block(1), *duplicates, make_capture(1, "e1", b"", 2000)]
    arc_v2 = [
        version_block(2),
        make_capture(2, "earliest", b"same", 1998),
        make_capture(2, "e2", b"", 2000),
    ]
    arc_files = {
        "a.arc.gz": b"".join(map(gzip.compress, arc_v1)),
        "b.arc": b"".join(arc_v2),
    }
    _, records = convert(
        spark, tmp_path, arc_files, min_revisit_bytes=min_revisit_bytes
    )

    resolved = resolve_revisits(with_clashing_columns(records, "original")).filter(
        "url IS NOT NULL"
    )
    actual = [
        (
            row.url[17:],
            row.record_type,
            row.payload,
            row.original and row.original.url[17:],
        )
        for row in resolved.collect()
    ]
    expected = [("earliest", "response", b"same", None), ("e1", "response", b"", None)]
    expected += [("hot", "revisit", None, "earliest")] * 300
    second_empty = (
        ("response", b"", None) if min_revisit_bytes else ("revisit", None, "e1")
    )
    assert_same_rows(actual, [*expected, ("e2", *second_empty)])
    assert records.select("record_id").distinct().count() == 305


def test_conversion_is_idempotent_and_writes_one_gzip_member_per_record(
    spark, tmp_path
):
    convert(
        spark,
        tmp_path,
        {"a.arc": version_block(1) + record(1, "http://a.example", HTTP_HEADER)},
    )
    (warc_path,) = (tmp_path / "new files").iterdir()
    first_run_bytes = warc_path.read_bytes()
    convert_arc_to_warc(spark, f"{tmp_path}/old files", f"{tmp_path}/new files")
    assert [path.read_bytes() for path in (tmp_path / "new files").iterdir()] == [
        first_run_bytes
    ]
    assert (
        zlib.decompressobj(wbits=31).decompress(first_run_bytes).count(b"WARC/1.1\r\n")
        == 1
    )


def test_corrupt_files_are_partially_converted_unless_strict(spark, tmp_path):
    # The first two files are deliberately corrupted with trailing garbage.
    valid = version_block(1) + record(1, "http://a.example", HTTP_HEADER)
    arc_files = {
        "a.arc": valid + b"?\n",
        "b.arc.gz": gzip.compress(valid) + b"??",
        "c.arc": valid,
    }
    manifest, records = convert(spark, tmp_path, arc_files, strict=False)
    assert [bool(row.damage) for row in manifest.sort("arc_file").collect()] == [
        True,
        True,
        False,
    ]
    assert records.count() == 6
    with pytest.raises(DamagedArchiveError, match="old files/[ab].arc"):
        convert_arc_to_warc(spark, f"{tmp_path}/old files", f"{tmp_path}/new files")


def test_block_digest_mismatch_raises(spark, tmp_path):
    # Deliberately corrupt the block after its digest has been computed.
    content = gzip.decompress(warc_member({"WARC-Type": "resource"}, b"right"))
    (tmp_path / "a.warc").write_bytes(content.replace(b"right", b"wrong"))
    with pytest.raises(PythonException, match="a.warc.*wrong block digest"):
        read_warc_records(spark, str(tmp_path)).collect()


def test_empty_input_directory(spark, tmp_path):
    manifest, records = convert(spark, tmp_path, {})
    assert manifest.collect() == records.collect() == []
