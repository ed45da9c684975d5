"""Helpers for building small tables and comparing results."""

import csv
import math
import tomllib
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.sources.schemas import SCHEMAS
from cartlake.sql_specs import sql_for


def arrow_table(rows: Iterable[Sequence | Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a source table name or a DDL string."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, struct_type), struct_type)


def write_file(path: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Write rows of a source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[table]), path)


def write_csv(
    path: Path, table: str, rows: Iterable[Sequence], line_end: str = "\n"
) -> None:
    """Write rows of a source table as one CSV export, using a writer independent of Spark."""
    special_floats = {"nan": "NaN", "inf": "Infinity"}
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(SCHEMAS[table].names)
        for row in padded(table, rows):
            writer.writerow([special_floats.get(repr(value), value) for value in row])


def padded(table: str, rows: Iterable[Sequence]) -> list[tuple]:
    """Pad rows with trailing nulls to match the source table's schema."""
    return [(*row, *[None] * (len(SCHEMAS[table]) - len(row))) for row in rows]


def write_snapshot(snapshot_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write a snapshot directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(snapshot_dir / f"raw_{name}.parquet", name, tables.get(name, []))
    return str(snapshot_dir)


def run_sql(sql: str, snapshot_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against a snapshot in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(snapshot_dir, f"raw_{name}.parquet")
            path_glob = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(path_glob)).create_view(f"raw_{name}")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def expected_rows(sql: str, snapshot_dir: str) -> list[tuple]:
    """Run SQL against a snapshot in DuckDB and return the rows."""
    return run_sql(sql, snapshot_dir)[1]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert rows match, including duplicates: doubles within 1e-9, all other values exactly."""
    actual = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def result_types(query_name: str) -> list[tuple[str, str]]:
    """Return a query's expected output schema as (column, type) pairs."""
    result_schemas = tomllib.loads(
        Path(__file__).with_name("result_types.toml").read_text()
    )
    namespace, name = query_name.split(".")
    return [tuple(column.split()) for column in result_schemas[namespace][name]]


def assert_matches_sql(
    spark: SparkSession, query: Callable, snapshot_dir: str
) -> DataFrame:
    """Assert a query's columns and rows match its reference SQL, and return its result."""
    columns, expected = run_sql(sql_for(query), snapshot_dir)
    actual = query(spark, snapshot_dir)
    assert actual.columns == columns
    assert_same_rows(actual, expected)
    return actual


def data_files(root: Path | str) -> set[Path]:
    """Return relative paths of non-hidden Parquet files. Each write generates new file names."""
    paths = {path.relative_to(root) for path in Path(root).rglob("*.parquet")}
    return {
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def final_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    normalized = [
        value.normalize() if isinstance(value, Decimal) else value for value in row
    ]
    exact_values = [str(value) for value in normalized if not isinstance(value, float)]
    return exact_values, [
        f"{value:.6e}" for value in normalized if isinstance(value, float)
    ]
