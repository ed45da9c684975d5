"""Exact medians that, unlike the built-in `median`, do not buffer a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.sources.scratch import materialize


def mark_median_bins(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Flag each group's median bins in a low-cardinality histogram with a `count` per value.

    Adds `below`, the count of smaller values; `total`, the group's count; and `is_middle`, true
    for the one or two values whose mean is the median.
    """
    group_window = Window.partitionBy(*keys)
    count = F.col("count")
    return histogram.withColumns(
        {
            "below": F.sum(count).over(group_window.orderBy(value_col)) - count,
            "total": F.sum(count).over(group_window),
        }
    ).withColumn("is_middle", _is_median_bin(F.col("below")))


def exact_medians(
    df: DataFrame, key: str, columns: Sequence[str], cell_width: float
) -> DataFrame:
    """Compute the exact median of each column per key. All values must be finite numbers.

    The first pass counts values in bins of `cell_width`, which aggregates well before the shuffle.
    The second pass ranks only the values in each group's median bins. The bin width affects
    performance but not the result.
    """
    values = df.select(key, F.posexplode(F.array(*columns)).alias("column", "value"))
    values = values.withColumn("cell", F.floor(F.col("value") / cell_width))
    bin_keys = [key, "column", "cell"]

    histogram = mark_median_bins(
        values.groupBy(*bin_keys).count(), [key, "column"], "cell"
    )
    median_bins = materialize(
        histogram.filter("is_middle").select(*bin_keys, "below", "total")
    )

    candidates = (
        values.join(median_bins, bin_keys)
        .groupBy(*bin_keys, "below", "total", "value")
        .count()
    )
    ranked = with_sliced_windows(
        slice_by_range(candidates, bin_keys, ["value"]),
        bin_keys,
        sums={"reached": F.col("count")},
    )
    medians = [
        F.avg(F.when(F.col("column") == index, F.col("value"))).alias(name)
        for index, name in enumerate(columns)
    ]
    count_below = F.col("below") + F.col("reached") - F.col("count")
    return ranked.filter(_is_median_bin(count_below)).groupBy(key).agg(*medians)


def _is_median_bin(count_below: Column) -> Column:
    return (2 * count_below <= F.col("total")) & (
        2 * (count_below + F.col("count")) >= F.col("total")
    )
