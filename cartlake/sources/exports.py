"""Read and write the marketplace's CSV exports: header row, doubled quotes and multi-line fields.

Columns are resolved from each file's header, so they may be in any order and extras are ignored.
Records end in LF or CRLF. A quote opens a quoted field only at the start of the field, and is a
literal inside an unquoted one. A missing column, a malformed record or a failed cast fails the
read, because substituting nulls would silently corrupt every downstream layer.
"""

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from cartlake.functions.csv_records import quoted_fields, unquote
from cartlake.sources import files
from cartlake.sources.csv_blocks import (
    MAX_RECORD_BYTES,
    pin_input_splits,
    scan_block_metadata,
    assemble_records,
)
from cartlake.sources.scratch import materialize

_log = logging.getLogger(__name__)

_WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one CSV file per partition, in the format that `read_export` reads."""
    string_df = df.select([F.col(name).cast("string") for name in df.columns])
    string_df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the CSV files under a path or glob. Strings are kept as is; empty ones become null."""
    if not files.matches_any(spark, path):
        raise FileNotFoundError(f"no CSV file matches {path}")
    lines = pin_input_splits(read_export_lines(spark.read, path))
    return parse_lines(lines, materialize(scan_block_metadata(lines)), schema)


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read lines as `text`, with their `file` and their block's `start` and `has_next` flag."""
    metadata = F.col("_metadata")
    return reader.text(path, lineSep="\n").select(
        F.col("value").alias("text"),
        metadata.file_path.alias("file"),
        metadata.file_block_start.alias("start"),
        (
            metadata.file_block_start + metadata.file_block_length < metadata.file_size
        ).alias("has_next"),
    )


def parse_lines(lines: DataFrame, blocks: DataFrame, schema: StructType) -> DataFrame:
    """Parse `read_export_lines` output into typed rows using its materialized block metadata."""
    header = F.regexp_replace("header", r"\A\x{FEFF}|\r\z", "")
    names = F.transform(quoted_fields(header, allow_stray_quotes=True), unquote)
    indices = F.transform(
        F.lit(schema.names), lambda name: F.array_position("names", name) - 1
    )
    blocks = blocks.withColumn("names", F.coalesce(names, F.array()))
    layouts = blocks.select(
        "block", "file", F.size("names").alias("width"), indices.alias("places")
    )

    missing = F.array_except(F.lit(schema.names), "names")
    summary = blocks.agg(
        F.min(F.when(F.size(missing) > 0, F.struct("file", missing))).alias(
            "incomplete"
        ),
        F.count_if(F.col("start") == 0).alias("files"),
        F.min("file").alias("first"),
        F.max("file").alias("last"),
        F.bool_or("has_open_lines").alias("spans_lines"),
        F.bool_or("starts_inside").alias("spans_blocks"),
    ).first()
    if summary.incomplete:
        file, missing_names = summary.incomplete
        raise ValueError(f"the header of {file} lacks {', '.join(missing_names)}")
    _log.info(
        "reading %d CSV files, from %s to %s",
        summary.files,
        summary.first,
        summary.last,
    )

    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    is_valid = (F.size("fields") == F.col("width")) & (
        F.octet_length(text) <= MAX_RECORD_BYTES
    )
    validated_fields = F.when(is_valid, F.col("fields")).otherwise(
        _raise_malformed_error("record")
    )
    return (
        assemble_records(lines, blocks, summary.spans_lines, summary.spans_blocks)
        .filter(~text.isin("", "\r"))
        .join(F.broadcast(layouts), "block")
        .withColumn("fields", quoted_fields(record, allow_stray_quotes=True))
        .withColumn("fields", validated_fields)
        .select([_value(index, field) for index, field in enumerate(schema)])
    )


def _value(index: int, field: StructField) -> Column:
    text = unquote(F.expr(f"fields[int(places[{index}])]"))
    if field.dataType == StringType():
        return text.alias(field.name)
    cast_error = F.when(text.isNotNull(), _raise_malformed_error(field.name))
    return F.coalesce(text.try_cast(field.dataType.simpleString()), cast_error).alias(
        field.name
    )


def _raise_malformed_error(label: str) -> Column:
    return F.expr(
        f"raise_error(concat('malformed {label} in ', file, ': ', left(text, 200)))"
    )
