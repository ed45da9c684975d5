"""Apply deduplication results to the source rows, whether or not their ids are unique.

Only rows that may be dropped or have a duplicate key are shuffled; the rest bypass the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import split_by_bloom_filter
from cartlake.sources.scratch import materialize


def deduplicate_documents(
    docs: DataFrame,
    find_duplicates: Callable[[DataFrame], DataFrame],
    *,
    keeps_largest: bool
) -> DataFrame:
    """Return one copy of each row that `find_duplicates` marks as kept, with all its columns.

    Distinct texts with a shared or null id are evaluated separately. `keeps_largest` indicates
    whether `find_duplicates` prefers the largest or smallest id; null ids get the lowest priority
    either way. Empty input produces empty output.
    """
    keyed_df = docs.select(
        _text_key(docs, keeps_largest).alias("key"), F.struct("*").alias("row")
    )
    decisions_df = find_duplicates(
        keyed_df.select(F.col("key").alias("doc_id"), "row.text")
    )
    dropped_keys = materialize(
        decisions_df.filter(~F.col("kept")).select(F.col("doc_id").alias("key"))
    )
    duplicate_keys = keyed_df.groupBy("key").count().filter("count > 1").select("key")
    candidates_df, passthrough_df = split_by_bloom_filter(
        keyed_df, dropped_keys.union(duplicate_keys), "key"
    )
    deduplicated_df = candidates_df.dropDuplicates(["key"]).join(
        dropped_keys, "key", "left_anti"
    )
    return passthrough_df.select("row.*").union(deduplicated_df.select("row.*"))


def _text_key(docs: DataFrame, keeps_largest: bool) -> Column:
    """Return doc_id if unique and non-null, else a per-text composite key that sorts like it."""
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return F.col("doc_id")
    sorts_last = (F.col("doc_id").isNull() != keeps_largest).alias("sorts_last")
    return F.struct(sorts_last, "doc_id", F.xxhash64("text").alias("text_hash"))
