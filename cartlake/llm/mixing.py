"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, expected copy counts are accumulated into a running sum from a single random
offset, and a document is emitted once for every integer in its interval. Its copy count is
therefore its expected value rounded down or up. Documents are sorted by size, so the word count
sampled from a source differs from its target by less than the source's largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import zero_if_null
from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.sources.scratch import materialize, release

# Maps the source column to a weight expression, evaluated on a table with one row per source.
Weights = Callable[[Column], Column]

# Decimal sums are exact, so a mix does not depend on how the rows are partitioned.
_COPY_COUNT_TYPE = "decimal(18,12)"
_OFFSETS = 10**12


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name; the key None matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def repeating_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[source_index % len(weights)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0
) -> DataFrame:
    """Compute how many copies of each document (doc_id, text, source) to include in the mix.

    `budget` times the total word count is allocated to the sources by weight. Each source is capped
    at `max_repeats` times its own word count; any excess is redistributed to the others, up to
    their caps. Returns doc_id, size, source_size, target, taken, copies and source, with all sizes
    in words.

    A null source is treated as a separate source, and null or blank text has size 0. A source with
    no words or no positive weight contributes nothing. Ties in size are broken by a hash of the id,
    so results are deterministic. Duplicate rows are sampled individually. Other columns are
    ignored, and empty input produces empty output.
    """
    word_count = zero_if_null(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    targets = materialize(_source_targets(doc_sizes, weights, budget, max_repeats))
    sampling_rate = F.least(
        zero_if_null(F.try_divide("target", "source_size")), F.lit(max_repeats)
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSETS)) / _OFFSETS
    with_rates = (
        doc_sizes.withColumn("stratum", _stratum_key())
        .join(targets, "stratum")
        .withColumn("expected", sampling_rate.cast(_COPY_COUNT_TYPE))
    )

    sort_keys = ["size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    sliced = slice_by_range(with_rates, ["stratum"], sort_keys)
    release(doc_sizes, targets)
    with_running_sum = with_sliced_windows(
        sliced, ["stratum"], sums={"reached": F.col("expected")}
    )
    interval_end = F.col("reached").cast("decimal(30,12)") + offset.cast(
        _COPY_COUNT_TYPE
    )
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "int"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_running_sum.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count in `plan`. Copies keep their doc_id.

    Rows with the same id (including null) each get the maximum copy count planned for that id.
    """
    copy_counts = (
        plan.groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    )
    rows = docs.select(F.struct("*").alias("row"))
    sampled = rows.join(
        materialize(copy_counts), F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _stratum_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling.

    All sources get the same level (words per unit weight), up to their caps, and saturate in order
    of cap / weight. Assuming that only the first n are saturated never overestimates the level and
    is exact for some n, so the level is the maximum estimate. The windows are unpartitioned but
    process only one row per source.
    """
    global_window = Window.partitionBy()
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    asc_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    saturated_words = zero_if_null(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = Window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("source")
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * budget - saturated_words
    )
    target = F.least(
        cap.cast("double"), zero_if_null(F.max("level").over(global_window) * weight)
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weights(F.col("source")), F.lit(0.0)))
        .withColumn(
            "level", F.try_divide(remaining_budget, F.sum(weight).over(desc_window))
        )
        .select(_stratum_key().alias("stratum"), "source_size", target.alias("target"))
    )
