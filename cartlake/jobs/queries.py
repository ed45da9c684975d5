"""Job entry points that read the bronze tables of a lake or snapshot directory.

Each job writes its tables under `store_dir` and returns a result read back from that location.
If `store_dir` is omitted, the job does a dry run in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs import (
    csv_intake,
    deliveries,
    inventory,
    layer_reports,
    medallion,
    order_changes,
)
from cartlake.plans.catalog import (
    GOLD_TABLES,
    REFRESHED_SUFFIX,
    SILVER_TABLES,
    open_catalog,
)
from cartlake.plans.gold import MONTH
from cartlake.sources import files
from cartlake.sources.lake import Lake
from cartlake.sources.scratch import make_scratch_folder


def _open_target_lake(spark: SparkSession, store_dir: str | None) -> Lake:
    return Lake(spark, store_dir or make_scratch_folder(spark, "lake"))


def silver_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the silver tables and data quality reports, and return per-column control totals."""
    bronze = open_catalog(spark, data_dir).source
    lake = _open_target_lake(spark, store_dir)
    layer_reports.report_on_cleaning(bronze, lake.reports)
    medallion.build_silver(bronze, lake.silver)
    return inventory.number_totals(lake.silver.read_all(SILVER_TABLES))


def gold_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build silver and the four gold tables, and return control totals for each gold table."""
    lake = _open_target_lake(spark, store_dir)
    medallion.build_silver(open_catalog(spark, data_dir).source, lake.silver)
    medallion.build_gold(lake.silver, lake.gold)
    return inventory.order_totals(lake.gold.read_all(GOLD_TABLES))


def gold_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build silver, then gold with item-level sales, and return the full KPI report."""
    lake = _open_target_lake(spark, store_dir)
    medallion.build_silver(open_catalog(spark, data_dir).source, lake.silver)
    return layer_reports.report_on_gold(lake)


def csv_load_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load valid CSV records, quarantine invalid ones, and return per-record validation results."""
    records = open_catalog(spark, data_dir).bronze("csv_records")
    csv_intake.load_records(records, _open_target_lake(spark, store_dir))
    return csv_intake.validate_records(records).select(
        "record_id", "table_name", "fields", "verdict"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type and count the values that do not fit a narrower type."""
    return csv_intake.infer_types(open_catalog(spark, data_dir).bronze("csv_records"))


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_days: int = 28,
) -> DataFrame:
    """Upsert order updates into `current_orders` in batches and return the resulting table."""
    catalog = open_catalog(spark, data_dir)
    orders_table = _open_target_lake(spark, store_dir).silver.table("current_orders")
    if orders_table.origin() != (origin := catalog.source.version("orders")):
        order_changes.store_orders(orders_table, catalog.bronze("orders"), origin)
    order_changes.merge_feed(orders_table, catalog.bronze("order_updates"), batch_days)
    return orders_table.read().select(*order_changes.ORDER_COLUMNS, "updated_at")


def gold_sales_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply order updates to the monthly partitions of gold sales and return the full table."""
    catalog = open_catalog(spark, data_dir)
    sales_table = _open_target_lake(spark, store_dir).gold.table("sales")
    origin = catalog.gold_origin("sales")
    if sales_table.origin() not in (origin, origin + REFRESHED_SUFFIX):
        sales_table.write(catalog.gold("sales"), MONTH, origin)
    sales_table.record_origin(origin + REFRESHED_SUFFIX)
    changed_orders = order_changes.get_latest_updates(catalog.bronze("order_updates"))
    order_changes.refresh_sales(sales_table, changed_orders, catalog.silver("payments"))
    return sales_table.read()


def lake_incremental_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    delivery_count: int = 3,
) -> DataFrame:
    """Process new order updates and CSV records through all layers and return column totals."""
    source = open_catalog(spark, data_dir).source
    lake = _open_target_lake(spark, store_dir)
    if not store_dir or files.qualify_path(spark, store_dir) != files.qualify_path(
        spark, data_dir
    ):
        medallion.load_bronze(source, lake.bronze)
    feeds = map(source.read, ("order_updates", "csv_records"))
    deliveries.apply_new_deliveries(lake, *feeds, delivery_count)
    return inventory.column_totals(inventory.stored_tables(lake, ["silver", "gold"]))


def order_status_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the order status history, with a validity period for each status."""
    catalog = open_catalog(spark, data_dir)
    history_table = _open_target_lake(spark, store_dir).gold.table(
        "order_status_history"
    )
    history_table.write(
        order_changes.status_history(*map(catalog.bronze, ("orders", "order_updates")))
    )
    return history_table.read()
