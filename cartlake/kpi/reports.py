"""Reports that combine multiple KPIs into a single table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_sum, ratio
from cartlake.kpi import delivery, rankings, sales
from cartlake.operators.shares import with_percentage
from cartlake.operators.stacking import union_all
from cartlake.plans import rollups
from cartlake.plans.silver import CATEGORY
from cartlake.sources.scratch import materialize


def scorecard(
    order_payment_types: DataFrame,
    deliveries_reviews: DataFrame,
    product_sales: DataFrame,
) -> DataFrame:
    """Return one row of headline KPIs, scanning each input once. Empty inputs produce nulls.

    `order_payment_types` contains the payment totals per sold order and payment type.
    """
    # Count each order under only one of its few payment types to avoid double counting in the total.
    order_window = Window.partitionBy("order_id").orderBy(
        F.desc_nulls_last("paid_total")
    )
    payment_type_totals = (
        order_payment_types.withColumn("counts", F.row_number().over(order_window) == 1)
        .groupBy("payment_type")
        .agg(
            F.sum("payment_count").alias("count"),
            money_sum("paid_total").alias("ca"),
            F.count_if(F.col("counts") & F.col("paid_total").isNotNull()).alias(
                "orders"
            ),
        )
    )
    payment_summary = with_percentage(payment_type_totals, "count").agg(
        money_sum("ca").alias("total_revenue"),
        ratio(F.sum("ca"), F.sum("orders")).alias("average_cart"),
        _top_group("payment_type", "count").alias("payment"),
    )
    category_revenue = with_percentage(
        product_sales.groupBy(CATEGORY).agg(money_sum("price").alias("ca")), "ca"
    )
    top_category = category_revenue.agg(_top_group(CATEGORY, "ca").alias("category"))

    summaries = union_all(
        [payment_summary, delivery.delivery_summary(deliveries_reviews), top_category]
    )
    top_group_cols = {
        "top_category": F.col("category.name"),
        "top_category_pct": F.col("category.percentage"),
        "top_payment_type": F.col("payment.name"),
        "top_payment_pct": F.col("payment.percentage"),
    }
    kpis = summaries.agg(*[F.max(name).alias(name) for name in summaries.columns])
    return kpis.withColumns(top_group_cols).drop("category", "payment")


def analyst_report(
    sales_items: DataFrame, deliveries_reviews: DataFrame, products_sellers: DataFrame
) -> DataFrame:
    """Return all KPIs for the item-level gold layer as (kpi, label, value, percentage) rows."""
    monthly_totals = materialize(rollups.item_level_months(sales_items))
    payment_type_totals = materialize(
        rollups.item_level_payment_type_totals(sales_items)
    )
    table_specs = {
        "kpi_item_revenue_monthly": (
            sales.item_revenue_monthly(monthly_totals),
            "monthly_ca",
        ),
        "kpi_payment_type_orders": (
            sales.orders_per_payment_type(payment_type_totals, "orders"),
            "count",
        ),
        "kpi_annual_revenue_fanout": (
            sales.annual_revenue(monthly_totals, "fanout_paid"),
            "annual_ca",
        ),
        "kpi_monthly_revenue_fanout": (
            sales.monthly_revenue(monthly_totals, "fanout_paid"),
            "monthly_ca",
        ),
        "kpi_payment_mix_fanout": (
            sales.payment_mix(payment_type_totals, "rows"),
            "count",
        ),
        "kpi_lateness_impact": (
            delivery.lateness_impact(deliveries_reviews),
            "avg_score",
        ),
        "kpi_top_categories": (rankings.top_categories(products_sellers), "ca"),
        "kpi_top_sellers": (rankings.top_sellers(products_sellers), "ca"),
    }
    summaries = {
        "kpi_item_revenue_total": sales.item_revenue_total(monthly_totals),
        "kpi_average_cart_fanout": sales.average_cart_fanout(monthly_totals),
        "kpi_delivery_summary": delivery.delivery_summary(deliveries_reviews),
    }
    return union_all(
        [_table_to_kpi_rows(name, *spec) for name, spec in table_specs.items()]
        + [_summary_to_kpi_rows(name, summary) for name, summary in summaries.items()]
    )


def _top_group(key: str, metric_col: str) -> Column:
    """Aggregate to the top group's (name, percentage). Ties break by ascending key, nulls last."""
    sort_key = F.struct(F.isnull(metric_col), -F.col(metric_col), F.isnull(key), key)
    return F.min_by(F.struct(F.col(key).alias("name"), "percentage"), sort_key)


def _table_to_kpi_rows(name: str, table: DataFrame, value_col: str) -> DataFrame:
    """Convert each input row to a KPI row, using the first column as the label."""
    return table.select(
        F.lit(name).alias("kpi"),
        F.col(table.columns[0]).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("value"),
        *[column for column in table.columns if column == "percentage"],
    )


def _summary_to_kpi_rows(name: str, summary: DataFrame) -> DataFrame:
    """Unpivot a single-row summary into one KPI row per column."""
    value_cols = [
        F.col(column).cast("double").alias(column) for column in summary.columns
    ]
    return summary.unpivot([F.lit(name).alias("kpi")], value_cols, "label", "value")
