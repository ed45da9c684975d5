"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block a unique
integer content id (the `name` column). Adjacent ids are then paired and assigned new ids in the
same way until each text has one. Bytes are compared, so hash collisions cannot cause false matches.

The text is shuffled once; each subsequent level processes half as many ids as the previous one.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.tasks import map_batches, returning_memory, utf8
from cartlake.operators.joins import join_aggregate
from cartlake.sources.scratch import materialize, materialize_result

# The digest is in the key only to distinguish blocks from rows that share a doc_id.
_ROW_KEY_COLUMNS = ("doc_id", "text_sha256")
_CONTENT_KEY_COLUMNS = ("level", "name")
_NO_PARTNER = -1


def exact_duplicates(
    docs: DataFrame, *, fold_ascii_case: bool = False, block_bytes: int = 4096
) -> DataFrame:
    """Group documents (doc_id, text) by identical text and mark each group's largest id as kept.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the normalized text) for every
    document. `fold_ascii_case` lowercases A-Z first. Null texts are treated as empty, and texts are
    not truncated. Rows with the same id and text count as one document, and null ids sort lowest.
    Other columns are ignored, and empty input produces empty output.
    """
    text = _fold_ascii_case(utf8("text")) if fold_ascii_case else utf8("text")
    normalized_df = docs.select("doc_id", text.alias("text"))
    content_keys_df = materialize_result(text_identities, normalized_df, block_bytes)
    groups_df = content_keys_df.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return join_aggregate(content_keys_df, groups_df, _CONTENT_KEY_COLUMNS).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def text_identities(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each (doc_id, binary text) a (level, name) key shared only by identical texts."""
    blocks_df = _split_into_blocks(docs, block_bytes)
    level_results = []
    while True:
        content_ids_df = _assign_content_ids(blocks_df)
        resolved_df = content_ids_df.filter(F.col("parts") == 1)
        level_results.append(
            resolved_df.select(
                *_ROW_KEY_COLUMNS, F.lit(len(level_results)).alias("level"), "name"
            )
        )
        pending_df = content_ids_df.filter(F.col("parts") > 1)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, level_results).distinct()
        blocks_df = _merge_adjacent_pairs(pending_df)


def _fold_ascii_case(text: Column) -> Column:
    # Spark's `lower` also lowercases non-ASCII letters, and `translate` is many times slower.
    @F.arrow_udf("binary")
    def fold(texts: pa.Array) -> pa.Array:
        with returning_memory():
            return pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(
                pa.binary()
            )

    return fold(text)


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    num_blocks = F.greatest(F.ceil(F.length("text") / block_bytes), F.lit(1)).cast(
        "int"
    )
    block = F.substring("text", F.col("position") * block_bytes + 1, block_bytes)
    return (
        docs.withColumns({"text_sha256": F.sha2("text", 256), "parts": num_blocks})
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*_ROW_KEY_COLUMNS, "parts", "position", block.alias("content"))
    )


def _merge_adjacent_pairs(content_ids_df: DataFrame) -> DataFrame:
    def get_id(parity: int) -> Column:
        return F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(
                _NO_PARTNER
            )
        )

    return content_ids_df.groupBy(
        *_ROW_KEY_COLUMNS,
        F.shiftright(F.col("parts") + 1, 1).alias("parts"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.concat_ws(",", get_id(0), get_id(1)).cast("binary").alias("content"))


def _assign_content_ids(blocks_df: DataFrame) -> DataFrame:
    """Replace `content` with `name`, the row id of that content's first occurrence in sort order.

    The hash is only used for partitioning and sorting. Range partitioning also splits heavily
    skewed content across partitions, so the ids of the few boundary runs are reconciled afterwards.
    """
    sorted_df = (
        blocks_df.withColumn("route", F.xxhash64("content"))
        .repartitionByRange("route", "doc_id", "position")
        .sortWithinPartitions("route", "content")
        .withColumn("name", F.monotonically_increasing_id())
    )
    runs_df = materialize(
        map_batches(
            sorted_df, _assign_run_ids, sorted_df.drop("route").schema.toNullable()
        )
    )
    boundary_df = runs_df.filter(F.col("content").isNotNull()).select("content", "name")
    canonical_df = boundary_df.groupBy("content").agg(F.min("name").alias("agreed"))
    id_mapping_df = join_aggregate(boundary_df, canonical_df, "content").filter(
        F.col("name") != F.col("agreed")
    )
    return (
        runs_df.join(id_mapping_df.select("name", "agreed"), "name", "left")
        .withColumn("name", F.coalesce("agreed", "name"))
        .drop("content", "agreed")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Give each run of equal content its first row's id; keep content only at batch boundaries."""
    for batch in batches:
        content = batch["content"]
        hashes = batch["route"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(True, content_changed)
        is_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "name": batch["name"].to_numpy()[is_run_start][np.cumsum(is_run_start) - 1],
            "content": content.take(
                pa.array(np.arange(len(hashes)), mask=~is_boundary)
            ),
        }
