"""Medallion pipeline: raw CSV to bronze, bronze to silver, silver to gold.

Each layer reads the persisted tables of the previous layer and writes its own tables concurrently.
A table is skipped only if it was fully written from the current input versions, so rerunning after
an interruption or a change to the exports rebuilds only missing or stale tables.
"""

from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.catalog import GOLD_TABLES, ORDER_TABLES, SILVER_TABLES, TablePlan
from cartlake.plans.silver import zip_positions
from cartlake.session import run_concurrently
from cartlake.sources.bucketing import Buckets
from cartlake.sources.lake import Lake, Layer, TableSource
from cartlake.sources.schemas import SOURCE_SCHEMAS
from cartlake.sources.scratch import materialized


def raw_to_gold(
    spark: SparkSession,
    lake_dir: str,
    raw_patterns: Mapping[str, str] | None = None,
    rebuild: bool = False,
    buckets: int | None = None,
) -> dict[str, list[str]]:
    """Build bronze, silver and gold under `lake_dir` from the CSV exports in `lake_dir`/0_raw.

    Returns the names of the tables written in each layer. If `rebuild` is set, all tables are
    rewritten. See `build_silver` for `buckets`.
    """
    return build_lake(Lake(spark, lake_dir, raw_patterns), rebuild, buckets)


def build_lake(
    lake: Lake, rebuild: bool = False, buckets: int | None = None
) -> dict[str, list[str]]:
    """Build bronze, silver and gold in order and return the table names written per layer."""
    return {
        "bronze": load_bronze(lake.raw, lake.bronze, rebuild=rebuild),
        "silver": build_silver(lake.bronze, lake.silver, rebuild, buckets),
        "gold": build_gold(lake.silver, lake.gold, rebuild=rebuild),
    }


def load_bronze(
    raw: TableSource,
    bronze: Layer,
    table_names: Iterable[str] = tuple(SOURCE_SCHEMAS),
    rebuild: bool = False,
) -> list[str]:
    """Ingest the raw exports as Parquet with values unchanged; return the table names written."""
    plans = {name: TablePlan(_identity, (name,)) for name in table_names}
    return _write_tables(
        bronze, plans, _find_stale_tables(raw, bronze, plans, rebuild), raw.read
    )


def build_silver(
    bronze: TableSource,
    silver: Layer,
    rebuild: bool = False,
    buckets: int | None = None,
    positions: DataFrame | None = None,
) -> list[str]:
    """Cast, clean and enrich the bronze tables; return the table names written.

    Set `buckets` to a bucket count to bucket the order tables by `order_id`, shuffling once on
    write instead of in every query. Spark cannot split a bucket, so avoid this if very large
    orders skew the data. Pass precomputed zip prefix `positions` to avoid scanning geolocation.
    """
    plans = dict(SILVER_TABLES)
    if buckets:
        bucket_spec = Buckets("order_id", buckets)
        plans |= {
            name: plans[name]._replace(buckets=bucket_spec) for name in ORDER_TABLES
        }
    origins = _find_stale_tables(bronze, silver, plans, rebuild)
    inputs = {name: bronze.read(name) for name in _get_input_tables(plans, origins)}
    with ExitStack() as stack:
        if positions is None and "geolocation" in inputs:
            # Aggregate geolocation (the largest table) once and reuse it for customers and sellers.
            positions = stack.enter_context(
                materialized(zip_positions(inputs["geolocation"]))
            )
        return _write_tables(
            silver, plans, origins, (inputs | {"geolocation": positions}).get
        )


def build_gold(
    silver: TableSource,
    gold: Layer,
    plans: Mapping[str, TablePlan] = GOLD_TABLES,
    rebuild: bool = False,
) -> list[str]:
    """Join the silver tables into analytics tables; return the table names written."""
    return _write_tables(
        gold, plans, _find_stale_tables(silver, gold, plans, rebuild), silver.read
    )


def _identity(export: DataFrame) -> DataFrame:
    return export


def _get_input_tables(
    plans: Mapping[str, TablePlan], table_names: Iterable[str]
) -> set[str]:
    return {table for name in table_names for table in plans[name].inputs}


def _find_stale_tables(
    source: TableSource, target: Layer, plans: Mapping[str, TablePlan], rebuild: bool
) -> dict[str, str]:
    """Map each table that needs writing to the origin (input lineage) to record for it."""
    versions = run_concurrently(
        source.spark, source.version, _get_input_tables(plans, plans)
    )
    origins = {name: plan.origin(versions.get) for name, plan in plans.items()}
    return {
        name: origin
        for name, origin in origins.items()
        if rebuild or not target.table(name).is_current(origin)
    }


def _write_tables(
    target: Layer,
    plans: Mapping[str, TablePlan],
    origins: Mapping[str, str],
    read_table: Callable[[str], DataFrame],
) -> list[str]:
    def write_table(name: str) -> None:
        plan, table = plans[name], target.table(name)
        if plan.buckets:
            table.write_bucketed(plan.apply(read_table), plan.buckets, origins[name])
        else:
            table.write(plan.apply(read_table), plan.partition_by, origins[name])

    return list(run_concurrently(target.spark, write_table, origins))
