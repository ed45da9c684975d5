"""Percent-of-total and top-N operators for aggregated DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import percent, rounded_percent


def with_percentage(
    df: DataFrame, measure: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `percentage`, each row's share of the `measure` total in its `within` partition.

    Each window partition runs in a single task, so use this only for dimensions with bounded
    cardinality, such as months, payment types or locations.
    """
    total = F.sum(measure).over(Window.partitionBy(*within))
    return df.withColumn("percentage", rounded_percent(F.col(measure), total))


def top_n_with_share(df: DataFrame, key: str, measure: str, limit: int) -> DataFrame:
    """Return the top `limit` rows by `measure`, with their `percentage` of the grand total.

    Ties are broken by ascending key. Safe for high-cardinality input.
    """
    sort_order = [F.desc_nulls_last(measure), F.asc_nulls_last(key)]
    total = df.agg(F.sum(measure)).scalar()
    top_rows = df.orderBy(*sort_order).limit(limit)
    return top_rows.withColumn("percentage", rounded_percent(F.col(measure), total))


def top_n_per_group(
    df: DataFrame, within: str, key: str, measure: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows per `within` value, including null, with `rank` and `share_pct`.

    Spark applies the rank limit before the shuffle, so no task has to hold an entire group.
    """
    window = Window.partitionBy(within).orderBy(F.desc_nulls_last(measure), key)
    top_rows = df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )
    totals = df.groupBy(F.col(within).alias("_within")).agg(
        F.sum(measure).alias("_total")
    )
    return (
        top_rows.join(totals, F.col(within).eqNullSafe(F.col("_within")))
        .withColumn("share_pct", percent(F.col(measure), F.col("_total")))
        .drop("_within", "_total")
    )
