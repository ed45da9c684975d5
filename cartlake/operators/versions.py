"""Deduplication and upserts for versioned records. Null versions sort lowest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import split_by_keys


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("newest")
    return df.groupBy(key).agg(latest).select(key, "newest.*")


def apply_upserts(
    df: DataFrame, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `df`, keeping the latest version. Only updated keys are aggregated."""
    matched, unmatched = split_by_keys(df, updates.select(key))
    candidates = matched.unionByName(updates)
    return unmatched.unionByName(latest_per_key(candidates, key, version_cols)).select(
        *df.columns
    )
