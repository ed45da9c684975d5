"""Delivery and satisfaction KPIs from gold deliveries_reviews. Orders count once per review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import percent
from cartlake.operators.shares import with_percentage


def lateness_rate() -> Column:
    """Return the aggregate expression `lateness_rate_pct`, the percentage of rows flagged late."""
    return percent(F.count_if("is_late"), F.count("*")).alias("lateness_rate_pct")


def delivery_summary(deliveries_reviews: DataFrame) -> DataFrame:
    """Return one row with the average delivery time, lateness rate and average review score."""
    return deliveries_reviews.agg(
        F.avg("delay_days").alias("avg_delivery_days"),
        lateness_rate(),
        F.avg("review_score").alias("avg_review_score"),
    )


def lateness_impact(deliveries_reviews: DataFrame) -> DataFrame:
    """Return the count, average score and share of on-time and late deliveries, in that order."""
    agg_exprs = [F.count("*").alias("count"), F.avg("review_score").alias("avg_score")]
    lateness_stats = deliveries_reviews.groupBy("is_late").agg(*agg_exprs)
    return with_percentage(lateness_stats, "count").orderBy("is_late")
