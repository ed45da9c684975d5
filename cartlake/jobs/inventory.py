"""Control totals for reconciling stored tables across layers or runs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from cartlake.functions.dates import seconds_between
from cartlake.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    money_sum,
    zero_if_null,
    to_money,
)
from cartlake.operators.stacking import union_all
from cartlake.plans.catalog import GOLD_TABLES, SILVER_TABLES
from cartlake.quality.profile import (
    profile_columns,
    duplicate_rows,
    null_count,
    type_name,
)
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SOURCE_SCHEMAS

LAYER_TABLES = {"bronze": SOURCE_SCHEMAS, "silver": SILVER_TABLES, "gold": GOLD_TABLES}
AMOUNT_COLUMNS = ("payment_value", "price")
MEASURE_COLUMNS = (*AMOUNT_COLUMNS, "review_score")
# Geolocation rows are narrow and have no key, so prefiltering by hash would save little.
_DIRECT_COMPARISON_TABLES = ("geolocation",)


def stored_tables(
    lake: Lake, layers: Iterable[str] = tuple(LAYER_TABLES)
) -> dict[str, dict[str, DataFrame]]:
    """Read all tables from fully built layers, keyed by layer and table name."""
    return {
        layer: getattr(lake, layer).read_all(LAYER_TABLES[layer]) for layer in layers
    }


def lake_totals(lake: Lake) -> DataFrame:
    """Return the row count, null cell count and monetary total of each table in each layer."""

    def compute_totals(layer: str, name: str, table: DataFrame) -> DataFrame:
        return table.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            _count_null_cells(table),
            money_sum(_amount(table)).alias("amount"),
        )

    return union_all(
        compute_totals(layer, name, table)
        for layer, tables in stored_tables(lake).items()
        for name, table in tables.items()
    )


def build_summary(lake: Lake, written_tables: Mapping[str, list[str]]) -> DataFrame:
    """Return each table's total and distinct row counts, and whether the last build `reused` it.

    `written_tables` is that build's result. Duplicates from a restart widen the gap between counts.
    """
    return union_all(
        _count_distinct_rows(tables).select(
            F.lit(layer).alias("layer"),
            "table_name",
            "row_count",
            "distinct_rows",
            (~F.col("table_name").isin(written_tables[layer])).alias("reused"),
        )
        for layer, tables in stored_tables(lake).items()
    )


def text_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, row and null counts, and total length to verify CSV parsing."""

    def build_metrics(position: int, field: StructField) -> dict[str, Column]:
        is_text = isinstance(field.dataType, StringType)
        length = zero_if_null(F.sum(F.length(field.name))) if is_text else F.lit(None)
        return {
            "position": F.lit(position),
            **_common_metrics(field),
            "text_length": length.cast("long"),
        }

    return profile_columns(tables, build_metrics)


def number_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, row and null counts, and exact sum to detect lossy casts."""

    def build_metrics(_: int, field: StructField) -> dict[str, Column]:
        is_exact = isinstance(field.dataType, IntegralType | DecimalType)
        total = F.sum(field.name) if is_exact else F.lit(None)
        return {**_common_metrics(field), "total": total.cast(MONEY_TOTAL)}

    return profile_columns(tables, build_metrics)


def column_totals(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return the row count, null count and a control value for each column in each layer.

    The control value is the `mean` for doubles, and the exact `total` of `_as_number` otherwise.
    """

    def build_metrics(_: int, field: StructField) -> dict[str, Column]:
        is_double = isinstance(field.dataType, DoubleType)
        return {
            "row_count": F.count("*"),
            "null_count": null_count(field.name),
            "total": F.sum(_as_number(field).cast("decimal(28,2)")),
            "mean": (F.avg(field.name) if is_double else F.lit(None)).cast("double"),
        }

    return union_all(
        profile_columns(tables, build_metrics).select(F.lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )


def order_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row, order and null counts and main measure total to verify joins."""

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        measure = next(
            (F.col(c) for c in MEASURE_COLUMNS if c in table.columns), F.lit(None)
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            _count_null_cells(table),
            money_sum(measure).alias("total"),
        )

    return union_all(compute_totals(name, table) for name, table in tables.items())


def _count_distinct_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct rows exactly, shuffling a full row only if its hash may be duplicated."""
    hashed_tables = {
        name: table.withColumn("_hash", F.xxhash64(*table.columns))
        for name, table in tables.items()
        if name not in _DIRECT_COMPARISON_TABLES
    }
    return duplicate_rows(
        {**tables, **hashed_tables}, dict.fromkeys(hashed_tables, "_hash")
    )


def _as_number(field: StructField) -> Column:
    """Return the value to sum: an exact number, 1 for true, string length or epoch seconds."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.length(value)
    if isinstance(field.dataType, TimestampNTZType):
        return F.floor(
            seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), value)
        )
    is_exact = isinstance(field.dataType, IntegralType | DecimalType | BooleanType)
    return value if is_exact else F.lit(None)


def _amount(table: DataFrame) -> Column:
    for name, dtype in table.dtypes:
        if name in AMOUNT_COLUMNS:
            return F.col(name) if dtype == MONEY else to_money(name)
    return F.lit(None)


def _count_null_cells(table: DataFrame) -> Column:
    return sum(null_count(name) for name in table.columns).alias("null_cells")


def _common_metrics(field: StructField) -> dict[str, Column]:
    return {
        "data_type": type_name(field),
        "row_count": F.count("*"),
        "null_count": null_count(field.name),
    }
