"""Running sums, lags and leads over groups that are too large for one task.

Spark evaluates each window partition in a single task. These operators split a group into
consecutive slices, evaluate the window per slice, and use one summary row per slice to propagate
values across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import zero_if_null
from cartlake.sources.scratch import materialize

SLICE = "_slice"
POSITION = "_position"


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows into evenly sized slices, adding `SLICE` and `POSITION`.

    The result is materialized so the IDs stay stable when tasks are rerun after executor loss.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {SLICE: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def with_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    lags: Mapping[str, Column] | None = None,
    leads: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns, ordering the rows of each group by `SLICE`, then `POSITION`.

    Each mapping is from output column name to input expression: `sums` gives a running sum up to
    and including the current row, `lags` the previous row's value and `leads` the next row's
    value. The keys and the `sums` inputs must not be null.
    """
    sums = sums or {}
    lags = lags or {}
    leads = leads or {}
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(POSITION)
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_slices_window = group_window.rowsBetween(Window.unboundedPreceding, -1)

    slice_aggs = []
    carryover_cols = {}
    output_cols = {}
    for name, value in sums.items():
        slice_aggs.append(F.sum(value).alias(name))
        carryover_cols[name] = F.sum(name).over(prior_slices_window)
        output_cols[name] = F.sum(value).over(running_window) + zero_if_null(name)
    for inputs, offset_fn, boundary_agg in (
        (lags, F.lag, F.max_by),
        (leads, F.lead, F.min_by),
    ):
        for name, value in inputs.items():
            slice_aggs.append(boundary_agg(value, POSITION).alias(name))
            carryover_cols[name] = offset_fn(name).over(group_window)
            is_boundary = offset_fn(POSITION).over(slice_window).isNull()
            output_cols[name] = F.when(is_boundary, F.col(name)).otherwise(
                offset_fn(value).over(slice_window)
            )

    carryovers = (
        df.groupBy(*keys, SLICE)
        .agg(*slice_aggs)
        .withColumns(
            carryover_cols | {"_slices": F.count("*").over(Window.partitionBy(*keys))}
        )
        .filter(F.col("_slices") > 1)
        .drop("_slices")
    )
    return df.join(carryovers, [*keys, SLICE], "left").withColumns(output_cols)
