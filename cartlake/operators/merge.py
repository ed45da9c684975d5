"""Key-based merges into a partitioned table that rewrite only the affected partitions.

All operations are idempotent and safe to retry after a failure at any point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import split_by_keys
from cartlake.operators.versions import latest_per_key
from cartlake.sources.scratch import materialized
from cartlake.sources.table import StoredTable

# Compact only when pending changes exceed both thresholds, to limit write amplification.
COMPACTION_THRESHOLD = 0.2
COMPACT_AT_BYTES = 16 << 20


def upsert(
    table: StoredTable, changes: DataFrame, key: str, version: Sequence[str]
) -> None:
    """Insert rows with new keys and replace rows with a lower version (nulls sort lowest).

    The cost is proportional to the size of the changes, which are stored in a change log until
    there are enough to `compact`.
    """
    table.recover()
    table.add_changes(changes, key, version)
    pending_bytes = table.changes.size()
    if (
        pending_bytes > COMPACT_AT_BYTES
        and pending_bytes > COMPACTION_THRESHOLD * table.size()
    ):
        compact(table)


def compact(table: StoredTable) -> None:
    """Merge pending changes into the base files, making them visible to any Parquet reader."""
    table.recover()
    if not (merge_by := table.merge_by()):
        return
    key, version = merge_by
    with (
        materialized(
            latest_per_key(table.changes.read(), key, version)
        ) as latest_changes,
        materialized(
            _effective_changes(table, latest_changes, key, version)
        ) as upserts,
    ):
        _rewrite_partitions(
            table,
            upserts.select(key),
            upserts.select("_stored_in"),
            upserts.drop("_stored_in"),
        )
    table.clear_changes()


def replace_rows_by_key(table: StoredTable, keys: DataFrame, rows: DataFrame) -> None:
    """Delete all rows that match `keys` and insert `rows` in their place."""
    compact(table)
    outdated, _ = split_by_keys(table.read(), keys)
    with materialized(rows) as replacements:
        _rewrite_partitions(
            table, keys, outdated.select(table.partition_column()), replacements
        )


def _effective_changes(
    table: StoredTable, changes: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Return inserts and newer versions, with any existing row's partition in `_stored_in`."""
    # The outer join alone would shuffle the whole table; the semi join can broadcast small batches.
    existing = table.read_files().join(changes, key, "left_semi")
    metadata_cols = [
        F.col(table.partition_column()).alias("_stored_in"),
        F.struct(*version).alias("_was"),
    ]
    joined = changes.join(existing.select(key, *metadata_cols), key, "left")
    should_apply = F.col("_stored_in").isNull() | (F.struct(*version) > F.col("_was"))
    return joined.filter(should_apply).drop("_was")


def _rewrite_partitions(
    table: StoredTable, keys: DataFrame, existing_partitions: DataFrame, rows: DataFrame
) -> None:
    partition_col = table.partition_column()
    partitions = (
        rows.select(partition_col).union(existing_partitions.dropna()).distinct()
    )
    affected_partitions = [value for (value,) in partitions.collect()]
    if affected_partitions:
        existing = table.read_files().filter(
            F.col(partition_col).isin(affected_partitions)
        )
        _, unchanged = split_by_keys(existing, keys)
        table.replace_partitions(
            affected_partitions, unchanged.unionByName(rows).select(*existing.columns)
        )
