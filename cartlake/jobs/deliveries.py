"""Incrementally apply deliveries (batches of order updates and CSV records) to an existing lake.

Bronze is updated without a full rewrite. Downstream, new payments and reviews are appended, zip
positions are derived from running sums, and only the affected month partitions of sales are
rewritten. The other gold joins are recomputed only for the orders in the delivery.
Tables where any row may change are fully rewritten; for example, a new mean delay changes every
imputed approval time. All other tables are left unchanged.

Each incremental step ends by recording the origin that a full rebuild would give the table. If a
run is interrupted before then, the origins differ and the next run first rebuilds those tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.jobs import csv_intake, medallion, order_changes
from cartlake.jobs.feeds import (
    pending_export_days,
    export_date_filter,
    split_into_batches,
    pending_record_files,
)
from cartlake.operators.joins import bloom_prefilter, split_by_keys
from cartlake.operators.stacking import union_all
from cartlake.plans import silver
from cartlake.plans.catalog import GOLD_TABLES, SILVER_TABLES
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SCHEMAS
from cartlake.sources.scratch import materialized
from cartlake.sources.table import table_codec

_APPENDED_IN_SILVER = ("payments", "reviews")
# Gold tables that join orders to one other silver table, mapped to the join key.
_JOIN_KEYS = {"deliveries_reviews": "order_id", "geo_customers": "customer_id"}


def apply_new_deliveries(
    lake: Lake, updates: DataFrame, records: DataFrame, max_batches: int
) -> int:
    """Apply pending export days and files in order, split into at most `max_batches` deliveries.

    Returns the number of deliveries applied.
    """
    orders = lake.bronze.table("orders")
    # Each table tracks its own applied files, so reloading a table replays all of them.
    csv_tables = [lake.bronze.table(name) for name in csv_intake.REQUIRED_COLUMNS]
    _refresh_stale_tables(lake)

    days = pending_export_days(updates, orders.applied())
    files = pending_record_files(
        records, set.intersection(*(table.applied() for table in csv_tables))
    )
    deliveries = list(
        filter(
            any,
            zip(
                split_into_batches(days, max_batches),
                split_into_batches(files, max_batches),
            ),
        )
    )
    for batch_days, batch_files in deliveries:
        apply_delivery(
            lake,
            updates.filter(export_date_filter(batch_days.values())),
            records.filter(F.col("file_name").isin(*batch_files.values())),
        )
        orders.record_applied(batch_days)
        for table in csv_tables:
            table.record_applied(batch_files)
    return len(deliveries)


def apply_delivery(lake: Lake, updates: DataFrame, records: DataFrame) -> None:
    """Idempotently apply one delivery of order updates and CSV records to all layers."""
    _refresh_stale_tables(lake)
    changed_orders = {} if updates.isEmpty() else {"orders": updates}
    if changed_orders:
        order_changes.merge_updates(lake.bronze.table("orders"), updates)

    with csv_intake.loading(records, lake, table_prefix="") as new_rows:
        for name in new_rows.keys() & _APPENDED_IN_SILVER:
            plan, table = SILVER_TABLES[name], lake.silver.table(name)
            table.append(plan.build(new_rows[name].select(SCHEMAS[name].names)))
            table.record_origin(plan.origin(lake.bronze.version))
        positions = _update_zip_positions(lake, new_rows.get("geolocation"))
        medallion.build_silver(lake.bronze, lake.silver, positions=positions)

        # Coordinates and imputed approvals also change in other rows, but gold includes neither.
        changes = changed_orders | new_rows
        run_concurrently(
            updates.sparkSession,
            lambda name: _refresh_gold(lake, name, changes),
            GOLD_TABLES,
        )


def _refresh_stale_tables(lake: Lake) -> None:
    """Build any silver and gold tables that are missing or stale relative to bronze."""
    order_changes.ensure_merge_layout(lake.bronze.table("orders"))
    medallion.build_silver(
        lake.bronze, lake.silver, positions=_update_zip_positions(lake)
    )
    medallion.build_gold(lake.silver, lake.gold)


def _update_zip_positions(lake: Lake, new_points: DataFrame | None = None) -> DataFrame:
    """Update the running sums with `new_points` just added to bronze, and return zip positions."""
    sums_table = lake.state.table("zip_sums")
    origin = lake.bronze.version("geolocation")
    if new_points is not None:
        with materialized(
            silver.zip_sums(new_points, earlier=sums_table.read())
        ) as updated_sums:
            sums_table.write(updated_sums, origin=origin)
    elif not sums_table.is_current(origin):
        sums_table.write(
            silver.zip_sums(lake.bronze.read("geolocation")), origin=origin
        )
    return silver.positions_from_sums(sums_table.read())


def _refresh_gold(lake: Lake, name: str, changes: Mapping[str, DataFrame]) -> None:
    """Replace a gold table's rows for the orders affected by `changes` to its inputs."""
    plan = GOLD_TABLES[name]
    table = lake.gold.table(name)
    if id_dfs := [
        changes[source].select("order_id")
        for source in plan.inputs
        if source in changes
    ]:
        with materialized(union_all(id_dfs).distinct()) as order_ids:
            orders, _ = split_by_keys(
                lake.silver.read("orders"), order_ids, nulls_match=True
            )
            if name == "sales":
                order_changes.refresh_sales(table, orders, lake.silver.read("payments"))
            else:
                _rebuild_order_rows(lake, name, orders, order_ids)
    table.record_origin(plan.origin(lake.silver.version))


def _rebuild_order_rows(
    lake: Lake, name: str, orders: DataFrame, order_ids: DataFrame
) -> None:
    """Recompute the join for the given orders only, copying all other rows without a shuffle."""
    plan = GOLD_TABLES[name]
    table = lake.gold.table(name)
    _, unchanged_df = split_by_keys(table.read(), order_ids, nulls_match=True)
    with materialized(orders) as changed_df:
        right_df = bloom_prefilter(
            lake.silver.read(plan.inputs[1]), changed_df, _JOIN_KEYS[name]
        )
        merged_df = unchanged_df.unionByName(plan.build(changed_df, right_df))
        with materialized(merged_df, table_codec(table.spark)) as staged_df:
            table.write(staged_df)
