"""Reports for each layer build, written as tables under `reports`."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from cartlake.jobs.medallion import build_gold
from cartlake.kpi.reports import analyst_report
from cartlake.plans import silver
from cartlake.plans.catalog import ITEM_LEVEL_GOLD_TABLES
from cartlake.quality import checks, join_keys, profile
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake, Layer, TableSource
from cartlake.sources.schemas import SOURCE_SCHEMAS, WIDE_TABLES


def report_on_bronze(bronze: TableSource, reports: Layer) -> list[str]:
    """Write reports on the sizes, schemas and shared join keys of the bronze tables."""
    tables = {name: bronze.read(name) for name in SOURCE_SCHEMAS}
    return _write_reports(
        reports,
        {
            "table_overview": lambda: profile.summarize_tables(tables),
            "join_keys": lambda: join_keys.list_shared_keys(bronze.spark, tables),
        },
    )


def report_on_cleaning(bronze: TableSource, reports: Layer) -> list[str]:
    """Write bronze data quality reports: nulls, inconsistencies, duplicates and silver repairs."""
    tables = {name: bronze.read(name) for name in SOURCE_SCHEMAS}
    return _write_reports(
        reports,
        {
            "null_counts": lambda: profile.null_counts(tables),
            "duplicate_rows": lambda: profile.duplicate_rows(
                checks.normalize_for_dedup(tables), WIDE_TABLES
            ),
            "nulls_by_status": lambda: checks.nulls_by_status(tables["orders"]),
            "delivered_gaps": lambda: checks.delivered_gaps(tables["orders"]),
            "approval_repairs": lambda: silver.approval_repairs(tables["orders"]),
            "zero_payments": lambda: checks.zero_payments(tables["payments"]),
            "repeated_zips": lambda: checks.repeated_zips(tables["geolocation"]),
            "geo_reduction": lambda: checks.geo_reduction(tables["geolocation"]),
        },
    )


def report_on_gold(lake: Lake, rebuild: bool = False) -> DataFrame:
    """Build gold with item-level sales, then write and return the analyst KPI report."""
    build_gold(lake.silver, lake.gold, ITEM_LEVEL_GOLD_TABLES, rebuild)
    gold_tables = map(
        lake.gold.read, ("sales", "deliveries_reviews", "products_sellers")
    )
    report = lake.reports.table("kpis")
    report.write(analyst_report(*gold_tables))
    return report.read()


def _write_reports(
    reports: Layer, builders: Mapping[str, Callable[[], DataFrame]]
) -> list[str]:
    def write_report(name: str) -> None:
        reports.table(name).write(builders[name]())

    return list(run_concurrently(reports.spark, write_report, builders))
