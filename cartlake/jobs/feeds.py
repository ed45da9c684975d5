"""Find the parts of a feed that have not yet been applied to a table.

A part is one day of exported order updates or one file of CSV records. Its label includes a
checksum of its row IDs, so a part that gains rows after being applied becomes pending again.
"""

from collections.abc import Collection, Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pending_export_days(
    updates: DataFrame, applied: Collection[str]
) -> dict[str, date]:
    """Return the pending export days in sorted order, keyed by label."""
    return _find_pending(
        updates, F.col("exported_at").cast("date"), "update_id", applied
    )


def pending_record_files(
    records: DataFrame, applied: Collection[str]
) -> dict[str, str]:
    """Return the pending file names in sorted order, keyed by label."""
    return _find_pending(records, F.col("file_name"), "record_id", applied)


def export_date_filter(days: Collection[date]) -> Column:
    """Build a pushdown-friendly `exported_at` filter from the first to the last day, inclusive."""
    if not days:
        return F.lit(False)
    start, end = (
        F.lit(day).cast("timestamp_ntz")
        for day in (min(days), max(days) + timedelta(1))
    )
    return (F.col("exported_at") >= start) & (F.col("exported_at") < end)


def split_into_batches(
    pending: Mapping[str, Any], num_batches: int
) -> list[dict[str, Any]]:
    """Split the pending items into `num_batches` consecutive batches of roughly equal size."""
    items = list(pending.items())
    boundaries = [
        -(-len(items) * index // num_batches) for index in range(num_batches + 1)
    ]
    return [dict(items[start:end]) for start, end in zip(boundaries, boundaries[1:])]


def _find_pending(
    df: DataFrame, group_col: Column, id_col: str, applied: Collection[str]
) -> dict:
    checksum = F.sum(F.xxhash64(id_col).cast("decimal(20,0)"))
    group_checksums = sorted(df.groupBy(group_col).agg(checksum).collect())
    names_by_label = {f"{name} {digest}": name for name, digest in group_checksums}
    return {
        label: name for label, name in names_by_label.items() if label not in applied
    }
