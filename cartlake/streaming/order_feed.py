"""Streaming jobs that maintain tables from the order update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.dates import SECONDS_PER_DAY, seconds_between
from cartlake.functions.orders import UPDATE_ORDER, is_late, purchase_month
from cartlake.plans.gold import MONTH
from cartlake.streaming.runner import StreamTarget


def _deduplicated_updates(
    spark: SparkSession, updates_dir: str, target: StreamTarget
) -> DataFrame:
    """Read the update stream, deduplicated by `update_id` across all micro-batches."""
    return (
        target.reader(spark, "order_updates")
        .parquet(updates_dir)
        .dropDuplicates(["update_id"])
    )


def track_order_status(
    spark: SparkSession, updates_dir: str, target: StreamTarget
) -> StreamingQuery:
    """Upsert the latest status of each updated order, regardless of arrival order.

    The table is partitioned by purchase month, so compaction rewrites only recent months.
    """
    version = F.struct(
        *UPDATE_ORDER,
        "order_status",
        is_late().alias("is_late"),
        purchase_month().alias(MONTH),
    )
    statuses = (
        _deduplicated_updates(spark, updates_dir, target)
        .groupBy("order_id")
        .agg(
            F.max(version).alias("newest"),
            F.min("updated_at").alias("first_updated_at"),
            F.count("*").alias("update_count"),
        )
        .select(
            "order_id",
            "newest.order_status",
            "newest.updated_at",
            "newest.is_late",
            "first_updated_at",
            "update_count",
            f"newest.{MONTH}",
        )
    )
    return target.upsert(statuses, "order_id", "update_count", partition_by=MONTH)


def track_update_volume(
    spark: SparkSession, updates_dir: str, target: StreamTarget
) -> StreamingQuery:
    """Maintain update counts by day and status, including how many were exported over a day late."""
    lag_seconds = seconds_between(F.col("updated_at"), F.col("exported_at"))
    return target.replace(
        _deduplicated_updates(spark, updates_dir, target)
        .groupBy(F.col("updated_at").cast("date").alias("day"), "order_status")
        .agg(
            F.count("*").alias("update_count"),
            F.count_if(lag_seconds > SECONDS_PER_DAY).alias("late_count"),
            F.floor(F.max(lag_seconds)).cast("long").alias("max_lag_seconds"),
        )
    )
