"""Data profiling for any set of tables, without a separate table scan per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cartlake.functions.numbers import zero_if_null
from cartlake.operators.joins import split_by_bloom_filter
from cartlake.operators.stacking import union_all

# 2^14 registers give a standard error of 0.8% in a HyperLogLog sketch of a few kilobytes.
SKETCH_BITS = 14

ColumnMetrics = Callable[[int, StructField], Mapping[str, Column]]


def profile_columns(
    tables: Mapping[str, DataFrame], metrics: ColumnMetrics
) -> DataFrame:
    """Return one row of metrics per table and column, including for empty tables.

    `metrics` takes a column's 1-based position and its field, and returns named aggregates.
    """

    def build_metrics_struct(position: int, field: StructField) -> Column:
        metric_cols = [
            value.alias(name) for name, value in metrics(position, field).items()
        ]
        return F.struct(F.lit(field.name).alias("column_name"), *metric_cols)

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        columns = F.array(
            *[build_metrics_struct(*col) for col in enumerate(df.schema, start=1)]
        )
        metrics_df = df.groupBy().agg(columns.alias("columns"))
        return metrics_df.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def type_name(field: StructField) -> Column:
    """Return the field's type name, reporting all timestamp types as 'timestamp'."""
    return F.lit(field.dataType.simpleString().removesuffix("_ntz"))


def null_count(column_name: str) -> Column:
    """Count the rows in which the column is null."""
    return F.count("*") - F.count(column_name)


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the schema and row count of every table."""
    return profile_columns(
        tables,
        lambda position, field: {
            "position": F.lit(position),
            "data_type": type_name(field),
            "nullable": F.lit(field.nullable),
            "row_count": F.count("*"),
        },
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    counts_df = profile_columns(
        tables, lambda _, field: {"null_count": null_count(field.name)}
    )
    return counts_df.filter(F.col("null_count") > 0)


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def hash_columns(df: DataFrame) -> DataFrame:
        # Hash first so the same sketch function handles doubles, timestamps and empty strings.
        hashes = [
            F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)
            for name in df.columns
        ]
        return df.select(hashes)

    return profile_columns(
        {name: hash_columns(df) for name, df in tables.items()},
        lambda _, field: {
            "non_null_count": F.count(field.name),
            "approx_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(field.name, SKETCH_BITS)
            ),
        },
    )


def duplicate_rows(
    tables: Mapping[str, DataFrame], prefilter_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Count the total, distinct and duplicate rows of each table. Nulls compare as equal.

    `prefilter_keys` maps wide tables to a column; full rows are compared only where it repeats.
    """

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        return _distinct_rows_with_counts(df, (prefilter_keys or {}).get(name)).agg(
            F.lit(name).alias("table_name"),
            zero_if_null(F.sum("_copies")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )

    counts_df = union_all(count_rows(name, df) for name, df in tables.items())
    return counts_df.withColumn(
        "duplicate_rows", F.col("row_count") - F.col("distinct_rows")
    )


def repeated_keys(
    tables: Mapping[str, DataFrame],
    table_keys: Mapping[str, Sequence[str]],
    prefilter_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the duplicate and conflicting keys of each non-empty table that has a key.

    Deduplication fixes a key with identical rows; one with conflicting rows needs a resolution rule.
    See `duplicate_rows` for `prefilter_keys`.
    """

    def count_rows_per_key(name: str, keys: Sequence[str]) -> DataFrame:
        distinct_df = _distinct_rows_with_counts(
            tables[name], (prefilter_keys or {}).get(name)
        )
        key_counts_df = distinct_df.groupBy(*keys).agg(
            F.sum("_copies").alias("rows"), F.count("*").alias("versions")
        )
        labels = [
            F.lit(name).alias("table_name"),
            F.lit(", ".join(keys)).alias("key_columns"),
        ]
        return key_counts_df.select(*labels, "rows", "versions")

    return (
        union_all(count_rows_per_key(name, keys) for name, keys in table_keys.items())
        .groupBy("table_name", "key_columns")
        .agg(
            F.count("*").alias("key_count"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
            F.max("rows").alias("most_rows"),
        )
    )


def _distinct_rows_with_counts(df: DataFrame, prefilter_key: str | None) -> DataFrame:
    """Count each distinct row as `_copies`. Rows with a unique `prefilter_key` need no shuffle."""
    if prefilter_key is None:
        return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    duplicate_keys = df.groupBy(prefilter_key).count().filter("count > 1")
    candidates, unique = split_by_bloom_filter(df, duplicate_keys, prefilter_key)
    return _distinct_rows_with_counts(candidates, None).union(
        unique.withColumn("_copies", F.lit(1))
    )
