"""Join helpers for skew and wide rows that adaptive query execution (AQE) does not handle.

Plain fact-to-dimension joins do not need these, as Spark already splits their skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.sources.scratch import materialize

# Beyond these limits, additional keys are joined unsalted and strips (salt buckets) grow larger.
MAX_HOT_KEYS = 10_000
MAX_STRIPS = 4096
# Sampling noise can make a non-skewed key appear to need two or three tiles.
MIN_TILES = 4
TILES_PER_TASK = 100
MAX_TASKS = 100_000
SIEVE_WORDS = 1 << 21

_SAMPLES_PER_STRIP = 10
_LEFT, _RIGHT = "_left", "_right"


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate grouped by the join key."""
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(repartition_for_adaptive_join(agg_df, *keys), keys, how)


def repartition_for_adaptive_join(agg_df: DataFrame, *keys: str) -> DataFrame:
    """Add a shuffle after an aggregate so AQE can optimize a join on its keys.

    Spark would otherwise reuse the aggregate's partitioning, and could neither measure its size nor
    split a hot key on the other side. With the extra shuffle, AQE broadcasts a small aggregate or
    splits the join's skewed partitions. Rows are partitioned by key because round-robin
    partitioning could lose rows if a retry computes a slightly different floating-point mean.
    """
    return agg_df.repartition(F.xxhash64(*keys))


def bloom_prefilter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep rows matching `keys`, plus a few false positives, so a join shuffles fewer wide rows."""
    return split_by_bloom_filter(rows, keys, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for `keys` (null-safe) and definite non-matches.

    Broadcasts a Bloom filter of at most `SIEVE_WORDS` 64-bit words. Beyond about 100 million keys,
    most rows pass the filter, so it stays correct but is no longer effective.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS))
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.hash(key, F.lit(n))) for n in (1, 2)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(F.broadcast(bloom_filter), may_match, how) for how in ("semi", "anti")
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, nulls_match: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by joining on all columns of `keys`.

    The split is exact, but only rows that pass the Bloom filter are shuffled.
    """
    first_key = keys.columns[0]
    # Cast to the same type, because equal values of different types hash differently.
    cast_keys = keys.select(
        F.col(first_key)
        .try_cast(rows.select(first_key).schema[0].dataType)
        .alias(first_key)
    )
    candidates, non_matches = split_by_bloom_filter(rows, cast_keys, first_key)
    lookup = keys.toDF(*(f"_sought_{name}" for name in keys.columns))
    column_pairs = zip(map(F.col, keys.columns), map(F.col, lookup.columns))
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in column_pairs
    ]
    return candidates.join(lookup, conditions, "semi"), non_matches.union(
        candidates.join(lookup, conditions, "anti")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, strip_counts: DataFrame | None = None
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their output across tasks.

    A few megabytes of input can produce billions of rows, which Spark's skew handling does not
    detect. Each side of a hot key is split into strips (salt buckets) using `strip_counts` from
    `plan_strips`, and each pair of strips (a tile) is joined separately. The result always equals
    that of a plain join.
    """
    strip_counts = (
        plan_strips(left, right, key) if strip_counts is None else strip_counts
    )
    (num_tiles,) = strip_counts.agg(F.sum(F.col(_LEFT) * F.col(_RIGHT))).first()
    if not num_tiles:
        return left.join(right, key)

    hot_keys = F.broadcast(strip_counts)
    tile_keys = [key, _LEFT, _RIGHT]
    # Set the partition count explicitly, or AQE would coalesce these small input partitions.
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        max(num_tiles // TILES_PER_TASK, shuffle_partitions), num_tiles, MAX_TASKS
    )

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # A random salt spreads even duplicate rows. Materialize it so retries see the same salts.
        salt = (F.rand(seed=0) * F.col(side)).cast("int")
        salted = materialize(rows.join(hot_keys, key).withColumn(side, salt))
        other_salts = F.sequence(F.lit(0), F.col(other_side) - 1)
        return salted.withColumn(other_side, F.explode(other_salts)).repartition(
            num_tasks, *tile_keys
        )

    def exclude_hot_keys(rows: DataFrame) -> DataFrame:
        return rows.join(hot_keys, key, "left_anti")

    hot_joined = salt_and_replicate(left, _LEFT, _RIGHT).join(
        salt_and_replicate(right, _RIGHT, _LEFT).hint("merge"), tile_keys
    )
    return (
        exclude_hot_keys(left)
        .join(exclude_hot_keys(right), key)
        .union(hot_joined.drop(_LEFT, _RIGHT))
    )


def plan_strips(
    left: DataFrame, right: DataFrame, key: str, strip_rows: int = 500
) -> DataFrame:
    """Estimate how many strips of about `strip_rows` rows each side needs for the hottest keys.

    Sampling avoids shuffling every key. The estimates are materialized so both sides and any
    retries use the same counts. Returns at most `MAX_HOT_KEYS` rows.
    """
    fraction = min(_SAMPLES_PER_STRIP / strip_rows, 1.0)

    def estimate_strip_count(side: str) -> Column:
        estimate = F.ceil(F.count_if(F.col("_side") == side) / (fraction * strip_rows))
        return (
            F.greatest(F.least(estimate, F.lit(MAX_STRIPS)), F.lit(1))
            .cast("int")
            .alias(side)
        )

    num_tiles = F.col(_LEFT) * F.col(_RIGHT)
    return materialize(
        left.select(key, F.lit(_LEFT).alias("_side"))
        .union(right.select(key, F.lit(_RIGHT)))
        .sample(fraction=fraction, seed=0)
        .groupBy(key)
        .agg(estimate_strip_count(_LEFT), estimate_strip_count(_RIGHT))
        .filter(num_tiles >= MIN_TILES)
        .orderBy(num_tiles.desc(), key)
        .limit(MAX_HOT_KEYS)
    )
