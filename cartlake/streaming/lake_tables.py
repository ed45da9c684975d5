"""Streaming jobs that update bronze, silver and gold tables from landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.dates import month_label
from cartlake.functions.numbers import money_sum, zero_if_null
from cartlake.plans import gold, silver
from cartlake.plans.gold import MONTH
from cartlake.plans.silver import LAT, LNG, ZIP_PREFIX
from cartlake.sources.csv_blocks import scan_block_metadata
from cartlake.sources.exports import read_export_lines, parse_lines
from cartlake.sources.schemas import SCHEMAS
from cartlake.sources.scratch import materialized
from cartlake.streaming.runner import StreamTarget

BUCKET = "bucket"


def load_reviews(
    spark: SparkSession, csv_dir: str, target: StreamTarget
) -> StreamingQuery:
    """Append each review CSV file to the bronze reviews table as it lands.

    As in a batch load, each file is parsed using its own header and line endings.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with materialized(scan_block_metadata(lines)) as blocks:
            reviews = parse_lines(lines, blocks, SCHEMAS["reviews"])
            target.table(lines.sparkSession).write_batch(reviews, batch_id)

    return target.for_each_batch(
        read_export_lines(target.reader(spark), csv_dir), "append", process_batch
    )


def review_control_totals(reviews: DataFrame) -> DataFrame:
    """Compute monthly control totals to detect reviews lost, duplicated or corrupted on load."""
    message_col = "review_comment_message"
    return reviews.groupBy(month_label(F.col("review_creation_date")).alias(MONTH)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("review_id").alias("review_count"),
        F.count(message_col).alias("message_count"),
        zero_if_null(F.sum(F.length(message_col))).alias("message_length"),
        zero_if_null(F.sum("review_score")).alias("score_sum"),
    )


def track_zip_positions(
    spark: SparkSession, points_dir: str, target: StreamTarget, buckets: int = 8
) -> StreamingQuery:
    """Maintain each zip prefix's centroid. State holds only sums and counts, not the points."""
    centroids = (
        target.reader(spark, "geolocation")
        .parquet(points_dir)
        .groupBy(ZIP_PREFIX)
        .agg(
            F.count("*").alias("point_count"),
            F.avg(LAT).alias(LAT),
            F.avg(LNG).alias(LNG),
        )
        .withColumn(BUCKET, F.pmod(F.hash(ZIP_PREFIX), F.lit(buckets)).cast("string"))
    )
    return target.upsert(centroids, ZIP_PREFIX, "point_count", partition_by=BUCKET)


def track_monthly_revenue(
    spark: SparkSession, orders_dir: str, payments_dir: str, target: StreamTarget
) -> StreamingQuery:
    """Update revenue by purchase month and payment type as payments for existing orders arrive."""
    group_keys = [MONTH, "payment_type"]

    def aggregate_revenue(payments: DataFrame) -> DataFrame:
        sales = gold.sales(payments.sparkSession.read.parquet(orders_dir), payments)
        return sales.groupBy(*group_keys).agg(
            F.count("*").alias("payment_count"), money_sum("payment_value").alias("ca")
        )

    payment_stream = silver.payments(
        target.reader(spark, "payments").parquet(payments_dir)
    )
    amounts = payment_stream.select("order_id", "payment_type", "payment_value")
    return target.accumulate(amounts, group_keys, aggregate_revenue)


def match_deliveries_and_reviews(
    spark: SparkSession,
    orders_dir: str,
    reviews_dir: str,
    target: StreamTarget,
    salts: int = 4,
) -> StreamingQuery:
    """Join the delivery and review streams with no time bound and append the matches.

    Both sides are buffered in keyed state, so a batch looks up only its own orders. Each order is
    replicated `salts` times to reduce skew from hot keys; `salts` is fixed for a given checkpoint.
    """
    deliveries = gold.deliveries(target.reader(spark, "orders").parquet(orders_dir))
    reviews = silver.typed(target.reader(spark, "reviews").parquet(reviews_dir))
    salt = F.pmod(F.hash("review_id", "review_answer_timestamp"), F.lit(salts)).alias(
        "salt"
    )
    salted_reviews = reviews.select("order_id", salt, "review_id", "review_score")
    salted_orders = deliveries.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    columns = ["order_id", "review_id", "delay_days", "is_late", "review_score"]
    return target.append(
        salted_orders.join(salted_reviews, ["order_id", "salt"]).select(columns)
    )
