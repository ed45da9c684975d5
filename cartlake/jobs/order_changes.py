"""Apply the order change feed, handling late, duplicate and out-of-order updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.orders import UPDATE_ORDER, purchase_month
from cartlake.jobs.feeds import pending_export_days, export_date_filter
from cartlake.operators.joins import bloom_prefilter
from cartlake.operators.merge import replace_rows_by_key, upsert
from cartlake.operators.versions import latest_per_key
from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.plans import gold
from cartlake.plans.gold import MONTH
from cartlake.sources.schemas import SCHEMAS
from cartlake.sources.scratch import materialize, materialized
from cartlake.sources.table import StoredTable, table_codec

ORDER_COLUMNS = SCHEMAS["orders"].names


def store_orders(table: StoredTable, orders: DataFrame, origin: str = "") -> None:
    """Initialize the target table for merging order updates.

    It is partitioned by purchase month because updates affect recent orders, leaving older
    partitions untouched. Each row stores the timestamp and ID of the update that produced it.
    """
    df = orders.withColumns(_null_version_columns()).withColumn(MONTH, purchase_month())
    table.write(df, MONTH, origin)


def ensure_merge_layout(table: StoredTable) -> None:
    """Rewrite an orders table in the `store_orders` layout if it does not already use it."""
    table.recover()
    if MONTH not in table.columns():
        with materialized(table.read(), table_codec(table.spark)) as orders:
            store_orders(table, orders, table.origin() or "")


def merge_updates(table: StoredTable, updates: DataFrame) -> None:
    """Upsert the latest update for each order, unless the table already has a newer version."""
    changes = get_latest_updates(updates).select(*ORDER_COLUMNS, *UPDATE_ORDER)
    upsert(table, changes.withColumn(MONTH, purchase_month()), "order_id", UPDATE_ORDER)


def merge_feed(table: StoredTable, updates: DataFrame, batch_days: int) -> int:
    """Merge pending export days in batches and return the number of batches merged."""
    pending, batch_count = pending_export_days(updates, table.applied()), 0
    while pending:
        start = min(pending.values())
        batch = {
            label: day
            for label, day in pending.items()
            if (day - start).days < batch_days
        }
        merge_updates(table, updates.filter(export_date_filter(batch.values())))
        table.record_applied(batch)
        pending = {label: day for label, day in pending.items() if label not in batch}
        batch_count += 1
    return batch_count


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order."""
    return latest_per_key(updates, "order_id", UPDATE_ORDER)


def refresh_sales(
    sales: StoredTable, changed_orders: DataFrame, payments: DataFrame
) -> None:
    """Refresh gold sales from the current versions of the changed orders.

    Only month partitions that previously contained or now contain one of them are rewritten.
    """
    with materialized(changed_orders.select(ORDER_COLUMNS)) as orders:
        updated_sales = gold.sales(
            orders, bloom_prefilter(payments, orders, "order_id")
        )
        replace_rows_by_key(sales, orders.select("order_id"), updated_sales)


def status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each order, with versions numbered from 1.

    Only orders with updates are sorted. Range slicing handles any number of updates per order.
    """
    columns = ["order_id", "order_status", *UPDATE_ORDER]
    changes = updates.select(columns).distinct()
    changed_ids = materialize(updates.select("order_id").distinct())
    snapshot = orders.withColumns(_null_version_columns()).select(columns)

    periods = _build_status_periods(
        snapshot.join(changed_ids, "order_id", "left_semi").unionByName(changes)
    )
    unchanged = snapshot.join(changed_ids, "order_id", "left_anti").withColumn(
        "version", F.lit(1)
    )
    return periods.unionByName(unchanged, allowMissingColumns=True).select(
        "order_id",
        F.col("version").cast("int"),
        "order_status",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _build_status_periods(events: DataFrame) -> DataFrame:
    """Return the events that start a status period, with its `version` and `valid_to`."""
    keys = ["order_id"]
    # Wrap the status in a struct to distinguish a null status from having no previous row.
    status = F.struct("order_status")
    lagged = with_sliced_windows(
        slice_by_range(events, keys, UPDATE_ORDER), keys, lags={"was": status}
    )
    transitions = materialize(
        lagged.filter(~F.col("was").eqNullSafe(status)).drop("was")
    )
    return with_sliced_windows(
        transitions,
        keys,
        sums={"version": F.lit(1)},
        leads={"valid_to": F.col("updated_at")},
    )


def _null_version_columns() -> dict[str, Column]:
    update_schema = SCHEMAS["order_updates"]
    return {
        name: F.lit(None).cast(update_schema[name].dataType) for name in UPDATE_ORDER
    }
