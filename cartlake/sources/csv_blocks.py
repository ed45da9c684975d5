"""Record boundary detection for multi-line CSV files read in blocks (input splits).

Spark's multi-line reader assigns a whole file to one task, because the quote state at the start of
a block is unknown. Here a first pass computes that state, producing one metadata row per block. The
second pass assembles records locally and shuffles only fragments of those that span blocks.

The block metadata is broadcast. It has no more rows than the list of splits that Spark plans with.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.csv_records import ends_inside_quotes
from cartlake.functions.numbers import zero_if_null

# Larger records fail the read, so an unclosed quote cannot pull a whole file into one record.
MAX_RECORD_BYTES = 16 << 20


def pin_input_splits(lines: DataFrame) -> DataFrame:
    """Pin the input splits, which would otherwise change as the cluster scales up or down."""
    spark, jdf = lines.sparkSession, lines._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def scan_block_metadata(lines: DataFrame) -> DataFrame:
    """Return each pinned block's metadata: its file's `header` and whether it `starts_inside` quotes.

    A line either preserves the quote state, toggles it, or resets it to a fixed value. Only the last
    reset and the toggles after it matter, both within a block and across blocks.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    reset_marker = F.when(opens == stays_open, F.col("line") * 2 + opens.cast("int"))
    # Skip a file's last block: it propagates no state, and is the whole file when compressed.
    toggle_marker = F.when(F.col("has_next") & opens & ~stays_open, F.col("line") * 2)
    summaries = (
        _with_quote_states(lines)
        .groupBy("block")
        .agg(
            F.first("file").alias("file"),
            F.first("start").alias("start"),
            F.min("line").alias("first_line"),
            F.min_by("text", "line").alias("first_text"),
            F.bool_or(opens).alias("has_open_lines"),
            F.coalesce(F.max(reset_marker), F.lit(-1)).alias("settled"),
            F.collect_list(toggle_marker).alias("flips"),
        )
    )

    by_file = Window.partitionBy("file").orderBy("start")
    preceding = by_file.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.size(F.filter("flips", lambda marker: marker > F.col("settled")))
    reset = F.when(F.col("settled") >= 0, F.col("settled") % 2 + F.col("flips_before"))
    parity = (
        zero_if_null(F.last(reset, ignorenulls=True).over(preceding))
        + F.col("flips_before")
    ) % 2
    return (
        summaries.withColumn("flips", toggle_count)
        .withColumn("flips_before", zero_if_null(F.sum("flips").over(preceding)))
        .withColumns(
            {
                "starts_inside": parity == 1,
                "header": F.first("first_text").over(by_file),
            }
        )
        .withColumn("at_cut", F.max("starts_inside").over(by_file.rowsBetween(0, 1)))
        .drop("first_text", "settled", "flips", "flips_before")
    )


def assemble_records(
    lines: DataFrame, blocks: DataFrame, spans_lines: bool, spans_blocks: bool
) -> DataFrame:
    """Return (block, text) for every non-header record. The flags only skip unnecessary steps."""

    def join_block_metadata(df: DataFrame, *columns: str) -> DataFrame:
        return df.join(F.broadcast(blocks.select("block", *columns)), "block")

    is_first = F.col("line") == F.col("first_line")
    is_header = is_first & (F.col("start") == 0)
    lines = join_block_metadata(
        _with_quote_states(lines), "first_line", "starts_inside", "at_cut"
    )
    if not spans_lines:
        return lines.filter(~is_header).select("block", "text")

    is_continuation = is_first & F.col("starts_inside")
    lines = lines.select(
        "block",
        "text",
        "at_cut",
        "stays_open",
        F.when(is_continuation, F.col("stays_open"))
        .otherwise(F.col("opens"))
        .alias("opens"),
        is_first.alias("is_first"),
        is_header.alias("is_header"),
        is_continuation.alias("continues"),
    )
    is_fragment = F.col("at_cut") & (F.col("continues") | F.col("stays_open"))
    records = (
        _join_lines(lines)
        .filter(~F.col("is_header") & ~is_fragment)
        .select("block", "text")
    )
    if not spans_blocks:
        return records
    fragments = _join_lines(lines.filter("at_cut")).filter(is_fragment)
    return records.union(
        _merge_record_fragments(join_block_metadata(fragments, "file", "start"))
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add block and line IDs, and each line's ending quote state for both starting states."""
    text = F.col("text")
    return lines.withColumns(
        {
            "block": F.xxhash64("file", "start"),
            "line": F.monotonically_increasing_id(),
            "opens": ends_inside_quotes(text, starts_inside=False),
            "stays_open": ends_inside_quotes(text, starts_inside=True),
        }
    )


def _join_lines(lines: DataFrame) -> DataFrame:
    """Merge each record's lines within a block; `stays_open` then marks incomplete records."""

    def merge_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
        flags = (
            batch[name].to_numpy(False) for name in ("opens", "stays_open", "is_first")
        )
        opens, stays_open, is_first = flags
        is_reset = is_first | (opens == stays_open)
        last_reset = np.maximum.accumulate(np.arange(len(batch)) * is_reset)
        toggle_counts = np.cumsum(opens & ~stays_open)
        is_open = (
            opens[last_reset] + toggle_counts - toggle_counts[last_reset]
        ) % 2 == 1
        starts = np.flatnonzero(is_first | np.append(True, ~is_open[:-1]))
        offsets = np.append(starts, len(batch))
        columns = dict(zip(batch.column_names, batch.take(starts).columns))
        columns["text"] = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"]), "\n"
        )
        columns["stays_open"] = is_open[offsets[1:] - 1]
        return pa.record_batch(columns, schema=batch.schema), starts[-1]

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            records, last_start = merge_batch(batch)
            if pc.binary_length(records["text"][-1]).as_py() > MAX_RECORD_BYTES:
                raise ValueError(
                    f"malformed record: {records['text'][-1].as_py()[:200]}"
                )
            carryover = [batch[last_start:]]
            yield records[:-1]
        yield from (merge_batch(batch)[0] for batch in carryover)

    return lines.mapInArrow(merge_partition, lines.schema)


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    by_file = Window.partitionBy("file").orderBy("start", F.desc("continues"))
    sorted_texts = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
    return (
        fragments.withColumn("record", F.count_if(~F.col("continues")).over(by_file))
        .groupBy("file", "record")
        .agg(
            F.min("block").alias("block"),
            F.array_join(sorted_texts, "\n").alias("text"),
        )
        .select("block", "text")
    )
