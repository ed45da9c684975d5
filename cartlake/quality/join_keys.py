"""Join key discovery and match rate profiling across tables."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.numbers import zero_if_null, percent
from cartlake.operators.stacking import literal_table, union_all

# Columns with this suffix are the same join key, although each table adds its own prefix.
SHARED_SUFFIX = "zip_code_prefix"


def find_shared_keys(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Return `{key: {table: column}}` for join keys that appear in more than one table."""
    columns_by_key = defaultdict(dict)
    for name, df in tables.items():
        for column in df.columns:
            columns_by_key[SHARED_SUFFIX if column.endswith(SHARED_SUFFIX) else column][
                name
            ] = column
    return {key: columns for key, columns in columns_by_key.items() if len(columns) > 1}


def list_shared_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return shared keys as (key_name, table_name, column_name) rows. Reads only the schemas."""
    keys = find_shared_keys(tables)
    rows = [(key, *entry) for key, columns in keys.items() for entry in columns.items()]
    return literal_table(
        spark, rows, "key_name string, table_name string, column_name string"
    )


def match_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the join match rate for each shared key and ordered pair of its tables."""
    stats = union_all(
        _key_match_stats(tables, key, columns)
        for key, columns in find_shared_keys(tables).items()
    )
    return stats.withColumn(
        "match_pct", percent(F.col("matched_rows"), F.col("from_rows"))
    )


def _key_match_stats(
    tables: Mapping[str, DataFrame], key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Count a key's matches for all table pairs with one shuffle of distinct values and no join."""
    key_values = union_all(
        tables[name].select(F.col(column).alias("_value"), F.lit(index).alias("_table"))
        for index, (name, column) in enumerate(columns.items())
    )
    value_counts = key_values.groupBy("_value").agg(
        *[
            F.count_if(F.col("_table") == index).alias(name)
            for index, name in enumerate(columns)
        ]
    )
    is_null = F.col("_value").isNull()
    pair_stats = [
        F.struct(
            F.lit(source).alias("from_table"),
            F.lit(target).alias("to_table"),
            F.lit(columns[source]).alias("from_column"),
            F.lit(columns[target]).alias("to_column"),
            zero_if_null(F.sum(source)).alias("from_rows"),
            zero_if_null(F.sum(F.when(is_null, F.col(source)))).alias("null_rows"),
            zero_if_null(
                F.sum(F.when(~is_null & (F.col(target) > 0), F.col(source)))
            ).alias("matched_rows"),
        )
        for source, target in permutations(columns, 2)
    ]
    totals = value_counts.agg(F.array(*pair_stats).alias("pairs"))
    return totals.select(F.lit(key).alias("key_name"), F.inline("pairs"))
