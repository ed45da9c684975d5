"""Convert legacy ARC web archives to WARC, and read WARC files.

Files are streamed one record at a time, and payloads are never shuffled. The first pass indexes
payload digests, which Spark uses to select one original per set of duplicates. The second pass
writes one WARC file per ARC file, storing duplicate captures as revisit records.
"""

import hashlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import archive_formats as formats
from cartlake.llm.tasks import CHUNK_BYTES, map_batches
from cartlake.operators.joins import join_aggregate
from cartlake.sources import files
from cartlake.sources.scratch import materialize, release

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES_SCHEMA = (
    "arc_file string, position long, record_id string, url string, date string,"
    " http_headers map<string,string>, payload_digest string, payload_bytes long"
)
_RECORDS_SCHEMA = (
    "warc_file string, record_id string, record_type string, url string, date string,"
    " refers_to string, payload_digest string, warc_headers map<string,string>,"
    " http_headers map<string,string>, payload binary"
)
_MANIFEST_SCHEMA = "arc_file string, warc_file string, records long, revisits long, truncated long, damage string"
_ROW_BYTES = 1000


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_folder: str,
    *,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
    strict: bool = True,
) -> DataFrame:
    """Convert each ARC file under a path or glob to gzipped WARC and return a manifest.

    Version blocks become warcinfo records, HTTP captures become response records, and everything
    else becomes a resource record. Responses with identical payloads of at least
    `min_revisit_bytes` are deduplicated: the one with the lowest `precedence` keeps its payload
    and the rest become revisit records. `precedence` is an expression over url, date and
    http_headers, with ties broken by file and position. Record IDs are derived from file and
    position, so repeated captures have distinct IDs and reruns produce byte-identical output.

    The manifest contains arc_file, warc_file and counts of records, revisits and truncated
    records. It is empty if no files match. Empty payloads get no special treatment, and a block
    shorter than its declared length is marked as truncated. A corrupt file is converted up to the
    first error, which is reported in `damage`. If `strict` is set, DamagedArchiveError is then
    raised after the remaining files have been converted.
    """
    arc_files = files.list_data_files(spark, arc_path).select("path")
    captures = materialize(map_batches(arc_files, _index_captures, _CAPTURES_SCHEMA))
    revisits = _find_revisits(
        captures.filter(F.col("payload_bytes") >= min_revisit_bytes), precedence
    )
    files.make_folder(spark, warc_folder)
    output_dir = files.qualify_path(spark, warc_folder)

    def convert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows_by_file = groupby(_iter_rows(batches), itemgetter("arc_file"))
        return _to_columnar_batches(
            _convert_file(arc_file, rows, output_dir) for arc_file, rows in rows_by_file
        )

    # Sort each file's revisits so the task can stream them without loading them all into memory.
    conversion_plan = (
        arc_files.toDF("arc_file")
        .unionByName(revisits, allowMissingColumns=True)
        .repartition(max(arc_files.count(), 1), "arc_file")
        .sortWithinPartitions("arc_file", F.asc_nulls_last("position"))
    )
    manifest = materialize(
        map_batches(conversion_plan, convert_partition, _MANIFEST_SCHEMA)
    )
    release(captures)
    if strict and (
        damaged_file := manifest.filter(F.col("damage").isNotNull()).first()
    ):
        raise formats.DamagedArchiveError(damaged_file.damage)
    return manifest


def read_warc_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under a path or glob, returning one row per record.

    The payload is the content block without its HTTP header. Revisit records have a null payload,
    and `refers_to` holds the original's record_id. A SHA-1 block digest mismatch or an incomplete
    record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return _to_columnar_batches(
            record
            for row in _iter_rows(batches)
            for record in _read_warc_rows(row["path"])
        )

    return map_batches(
        files.list_data_files(spark, path).select("path"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` struct with the row each revisit refers to, or null if it is not found.

    Requires record_id and refers_to. The input is materialized once, so prune unused columns first.
    """
    records = materialize(records.drop("original"))
    non_revisits = records.filter(F.col("refers_to").isNull())
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    revisits = records.filter(F.col("refers_to").isNotNull()).join(
        originals, "refers_to", "left"
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _index_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return _to_columnar_batches(
        capture
        for row in _iter_rows(batches)
        for capture in _read_captures(row["path"])
    )


def _read_captures(arc_file: str) -> Iterator[dict]:
    """Yield metadata for non-truncated responses. Corruption is reported later, during conversion."""
    with suppress(formats.DamagedArchiveError):
        for position, (fields, http_header, payload) in enumerate(
            _convert_arc_records(arc_file)
        ):
            if fields["WARC-Type"] == "response" and not fields["WARC-Truncated"]:
                yield {
                    "arc_file": arc_file,
                    "position": position,
                    "record_id": fields["WARC-Record-ID"],
                    "url": fields["WARC-Target-URI"],
                    "date": fields["WARC-Date"],
                    "http_headers": formats.named_fields(http_header),
                    "payload_digest": fields["WARC-Payload-Digest"],
                    "payload_bytes": len(payload),
                }


def _find_revisits(captures: DataFrame, precedence: Column | str) -> DataFrame:
    """Return the file and position of each duplicate capture, with a reference to its original."""
    ranked = captures.withColumn("rank", F.struct(precedence, "arc_file", "position"))
    originals = ranked.groupBy("payload_digest").agg(
        F.min_by(F.struct("record_id", "url", "date"), "rank").alias("original"),
        F.count("*").alias("captures"),
    )
    return (
        join_aggregate(captures, originals.filter("captures > 1"), "payload_digest")
        .filter(F.col("record_id") != F.col("original.record_id"))
        .select("arc_file", "position", "original")
    )


def _convert_file(arc_file: str, revisits: Iterator[dict], output_dir: str) -> dict:
    """Write one WARC file. Its name includes a hash of the source path to avoid collisions."""
    stem = arc_file.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    file_name = f"{stem}-{hashlib.sha1(arc_file.encode()).hexdigest()[:12]}.warc.gz"
    stats = {"records": 0, "revisits": 0, "truncated": 0, "damage": None}
    with formats.create_archive(f"{output_dir}/{file_name}") as stream:
        try:
            for fields, block in _with_revisits(arc_file, revisits):
                if fields["WARC-Type"] == "warcinfo":
                    fields["WARC-Filename"] = file_name
                stream.write(formats.warc_member(fields, block))
                stats["records"] += 1
                stats["revisits"] += fields["WARC-Type"] == "revisit"
                stats["truncated"] += fields["WARC-Truncated"] is not None
        except formats.DamagedArchiveError as error:
            stats["damage"] = str(error)
    return {"arc_file": arc_file, "warc_file": f"{output_dir}/{file_name}", **stats}


def _with_revisits(
    arc_file: str, revisits: Iterator[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each record's WARC fields and block, replacing duplicates with revisit records.

    `revisits` must be sorted by position and end with a sentinel row whose position is null.
    """
    revisit = next(revisits)
    for position, (fields, http_header, payload) in enumerate(
        _convert_arc_records(arc_file)
    ):
        if position == revisit["position"]:
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": revisit["original"]["record_id"],
                "WARC-Refers-To-Target-URI": revisit["original"]["url"],
                "WARC-Refers-To-Date": revisit["original"]["date"],
            }
            payload, revisit = b"", next(revisits)
        yield fields, http_header + payload


def _convert_arc_records(arc_file: str) -> Iterator[tuple[dict, bytes, bytes]]:
    """Yield the WARC fields, HTTP header and payload for each record in an ARC file."""
    with formats.open_archive(arc_file) as stream:
        for position, record in enumerate(formats.read_arc(stream)):
            url, ip = record.header["url"], record.header["ip"]
            fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{arc_file}#{position}').urn}>",
                "WARC-Date": _to_warc_date(record.header["date"]),
                "WARC-Truncated": "unspecified" if record.truncated else None,
                "Content-Type": _media_type(record.header["content_type"]),
            }
            if url.startswith("filedesc:"):
                warcinfo_id = fields["WARC-Record-ID"]
                yield fields, b"", record.block
                continue

            is_http = url.lower().startswith(("http:", "https:"))
            http_header, payload = (
                formats.split_http(record.block) if is_http else (b"", record.block)
            )
            if http_header:
                fields["Content-Type"] = "application/http;msgtype=response"
            fields |= {
                "WARC-Type": "response" if http_header else "resource",
                "WARC-Warcinfo-ID": warcinfo_id,
                "WARC-Target-URI": quote(url, safe=punctuation, encoding="latin-1"),
                "WARC-IP-Address": None if ip in ("-", "0.0.0.0") else ip,
                "WARC-Payload-Digest": formats.sha1_label(payload),
            }
            yield fields, http_header, payload


def _to_warc_date(arc_date: str) -> str:
    """Convert YYYYMMDDhhmmss (GMT) to ISO 8601. Some crawlers omit the time or add milliseconds."""
    ts = arc_date.ljust(14, "0")
    fraction = f".{ts[14:]}" if ts[14:] else ""
    return f"{ts[:4]}-{ts[4:6]}-{ts[6:8]}T{ts[8:10]}:{ts[10:12]}:{ts[12:14]}{fraction}Z"


def _media_type(content_type: str) -> str:
    return content_type if "/" in content_type else "application/octet-stream"


def _read_warc_rows(warc_file: str) -> Iterator[dict]:
    with formats.open_archive(warc_file) as stream:
        for fields, block in formats.read_warc(stream):
            expected, actual = fields.get("warc-block-digest", ""), formats.sha1_label(
                block
            )
            if (
                expected.startswith("sha1:")
                and len(expected) == len(actual)
                and expected != actual
            ):
                raise ValueError(
                    f"record {fields.get('warc-record-id')} has a wrong block digest"
                )
            is_http = fields.get("content-type", "").startswith("application/http")
            http_header, payload = (
                formats.split_http(block) if is_http else (b"", block)
            )
            yield {
                "warc_file": warc_file,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "warc_headers": fields,
                "http_headers": formats.named_fields(http_header),
                "payload": None if fields.get("warc-type") == "revisit" else payload,
            }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_columnar_batches(rows: Iterator[dict]) -> Iterator[dict]:
    """Group rows into columnar batches of approximately `CHUNK_BYTES`."""
    total_bytes = 0

    def assign_batch_id(row: dict) -> int:
        nonlocal total_bytes
        total_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        return total_bytes // CHUNK_BYTES

    for _, group in groupby(rows, assign_batch_id):
        batch = list(group)
        yield {name: [row[name] for row in batch] for name in batch[0]}
