"""Validation, loading and type inference for incoming CSV records."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from cartlake.functions.csv_records import is_int, is_number, is_timestamp, split_record
from cartlake.operators.stacking import union_all
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SCHEMAS
from cartlake.sources.scratch import materialized
from cartlake.sources.table import StoredTable

# Tables that accept CSV records, mapped to their non-nullable columns.
REQUIRED_COLUMNS = {
    "reviews": ("review_id", "order_id"),
    "payments": ("order_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
}

VALUE_CLASSES = ("empty", "integer", "number", "timestamp", "text")
MAX_NUMBER_DIGITS = 18

_QUARANTINE = "quarantine"
_TYPE_VALIDATORS = {
    IntegerType(): is_int,
    DoubleType(): is_number,
    TimestampNTZType(): is_timestamp,
}


def load_records(records: DataFrame, lake: Lake) -> list[str]:
    """Load each record once: typed into bronze `delivered_<table>`, or raw into quarantine.

    Returns the names of the source tables that received new rows.
    """
    with loading(records, lake, table_prefix="delivered_") as new_rows:
        return list(new_rows)


@contextmanager
def loading(
    records: DataFrame, lake: Lake, table_prefix: str
) -> Iterator[dict[str, DataFrame]]:
    """Append records whose record_id is not yet in any table, and yield the new rows by table.

    Rows retain their record_id, so the load is idempotent even if it is interrupted or the feed
    is appended to or rewritten. The yielded DataFrames are only valid inside the context.
    """
    quarantine = lake.quarantine.table("records")
    tables = {name: lake.bronze.table(table_prefix + name) for name in REQUIRED_COLUMNS}
    is_valid = F.col("verdict") == "loaded"
    validated = validate_records(
        _filter_new_records(records, [quarantine, *tables.values()])
    ).withColumns(
        {
            "record_text": F.when(~is_valid, F.col("record_text")),
            "goes_to": F.when(is_valid, F.col("table_name")).otherwise(_QUARANTINE),
        }
    )
    with materialized(validated) as new_records:
        destinations = {
            name for (name,) in new_records.select("goes_to").distinct().collect()
        }

        def get_table_rows(name: str) -> DataFrame:
            df = new_records.filter(F.col("goes_to") == name)
            return (
                df.drop("fields", "goes_to")
                if name == _QUARANTINE
                else _cast_to_schema(df, name)
            )

        def append_to_table(name: str) -> None:
            table = tables.get(name, quarantine)
            if name in destinations or not table.exists():
                table.append(get_table_rows(name))

        run_concurrently(records.sparkSession, append_to_table, [_QUARANTINE, *tables])
        yield {name: get_table_rows(name) for name in tables if name in destinations}


def validate_records(records: DataFrame) -> DataFrame:
    """Add `fields` and a `verdict`: bad_shape, bad_value, missing_key, or loaded if valid."""
    status = F.when(F.col("fields").isNull(), "bad_shape")
    for name in REQUIRED_COLUMNS:
        status = status.when(F.col("table_name") == name, _validate_values(name))
    return _with_fields(records).withColumn("verdict", status)


def infer_types(records: DataFrame) -> DataFrame:
    """Count each column's values by class and infer the narrowest type that fits them all."""
    value = F.col("value")
    value_class = (
        F.when(value.isNull(), "empty")
        .when(is_int(value), "integer")
        .when(is_number(value, MAX_NUMBER_DIGITS), "number")
        .when(is_timestamp(value), "timestamp")
        .otherwise("text")
    )
    counts = (
        _with_fields(records)
        .select("table_name", F.posexplode_outer("fields").alias("position", "value"))
        .dropna(subset=["position"])
        .withColumn("class", value_class)
        .groupBy("table_name", "position")
        .agg(
            *[F.count_if(F.col("class") == name).alias(name) for name in VALUE_CLASSES]
        )
    )
    _, integers, numbers, timestamps, texts = map(F.col, VALUE_CLASSES)
    non_null_count = integers + numbers + timestamps + texts
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(integers == non_null_count, "int")
        .when(integers + numbers == non_null_count, "double")
        .when(timestamps == non_null_count, "timestamp")
        .otherwise("string")
    )
    return counts.select(
        "table_name",
        F.get(_column_names(), F.col("position")).alias("column_name"),
        *[F.col(name).alias(f"{name}_count") for name in VALUE_CLASSES],
        inferred_type.alias("inferred_type"),
    )


def _filter_new_records(records: DataFrame, tables: list[StoredTable]) -> DataFrame:
    loaded_ids = [
        table.read()[["record_id"]]
        for table in tables
        if "record_id" in table.columns()
    ]
    if not loaded_ids:
        return records
    # IDs mostly increase over time, so a range filter lets the scan skip files from earlier loads.
    min_id, max_id = records.agg(F.min("record_id"), F.max("record_id")).first()
    ids_in_range = union_all(loaded_ids).filter(
        F.col("record_id").between(min_id, max_id)
    )
    return records.join(ids_in_range, "record_id", "left_anti")


def _cast_to_schema(records: DataFrame, table_name: str) -> DataFrame:
    typed_cols = [
        F.get("fields", index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(SCHEMAS[table_name])
    ]
    return records.select(*typed_cols, "record_id")


def _column_names() -> Column:
    """Return the column names of the record's table, or null if the table is unsupported."""
    table_name = F.col("table_name")
    return F.coalesce(
        *[F.when(table_name == t, F.lit(SCHEMAS[t].names)) for t in REQUIRED_COLUMNS]
    )


def _with_fields(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("fields", split_record(F.col("record_text")))
    has_all_fields = F.array_size("fields") == F.array_size(_column_names())
    return parsed.withColumn("fields", F.when(has_all_fields, F.col("fields")))


def _validate_values(table_name: str) -> Column:
    values = {
        name: F.get("fields", index)
        for index, name in enumerate(SCHEMAS[table_name].names)
    }
    type_mismatches = [
        values[field.name].isNotNull()
        & ~_TYPE_VALIDATORS[field.dataType](values[field.name])
        for field in SCHEMAS[table_name]
        if field.dataType in _TYPE_VALIDATORS
    ]
    missing_keys = [values[name].isNull() for name in REQUIRED_COLUMNS[table_name]]
    return (
        F.when(reduce(or_, type_mismatches), "bad_value")
        .when(reduce(or_, missing_keys), "missing_key")
        .otherwise("loaded")
    )
