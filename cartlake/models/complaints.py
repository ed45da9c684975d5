"""Topic modelling of negative reviews and each topic's association with late delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import percent, ratio
from cartlake.functions.orders import DELIVERED_AT, PROMISED_AT, is_late
from cartlake.models.sentiment import is_negative, review_words
from cartlake.models.topics import assign_topics, top_terms_per_topic
from cartlake.operators.joins import join_aggregate
from cartlake.sources.scratch import materialized

# A word is a complaint term if its association with low scores meets both thresholds.
MIN_ODDS_RATIO = 2.0
MIN_Z_SCORE = 2.5


def complaint_topics(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per topic with its top terms, share of complaints and late delivery metrics.

    A complaint is a negative review with at least one word. Each is assigned to its dominant topic,
    or to the null topic if it has no topic terms. Late rates cover delivered orders only.
    `lateness_lift` is the topic's late rate divided by the rate across all complaints; values above
    1 indicate an association with late delivery.
    """
    comments = (
        reviews.dropna(subset=["review_score"])
        .dropna(how="all", subset=["review_comment_title", "review_comment_message"])
        .distinct()
        .select(
            "order_id", "review_score", F.array_distinct(review_words()).alias("words")
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    with materialized(comments) as snapshot, materialized(
        _filter_to_complaint_terms(snapshot)
    ) as complaints:
        assignments = assign_topics(complaints)

    delivered_orders = orders.dropna(subset=[DELIVERED_AT, PROMISED_AT])
    topic_stats = (
        assignments.join(
            delivered_orders.select("order_id", is_late().alias("is_late")),
            "order_id",
            "left",
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("review_score").alias("avg_review_score"),
            F.count("is_late").alias("arrived_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    review_count, arrived_count, late_count = map(
        F.col, ("review_count", "arrived_count", "late_count")
    )
    all_topics = Window.partitionBy()
    baseline_rate = ratio(
        F.sum(late_count).over(all_topics), F.sum(arrived_count).over(all_topics)
    )
    topic_summary = top_terms_per_topic(assignments).join(topic_stats, "topic", "right")
    return topic_summary.withColumns(
        {
            "share_pct": percent(review_count, F.sum(review_count).over(all_topics)),
            "lateness_rate_pct": percent(late_count, arrived_count),
            "lateness_lift": ratio(ratio(late_count, arrived_count), baseline_rate),
        }
    ).orderBy(F.desc_nulls_last("lateness_lift"), "topic")


def _filter_to_complaint_terms(comments: DataFrame) -> DataFrame:
    """Return complaints with only their overrepresented terms, so no stop word list is needed."""
    tokens = comments.select(
        "text_id", is_negative().alias("low"), F.explode("words").alias("word")
    )
    # Compute the rate over words, not reviews: complaints are longer, so use every word more often.
    base_rate = tokens.agg(F.avg(F.col("low").cast("int"))).first()[0] or 0.0
    word_counts = tokens.groupBy("word").agg(
        F.count("*").alias("uses"), F.count_if("low").alias("lows")
    )
    expected_count = F.col("uses") * base_rate
    threshold = F.greatest(
        expected_count + MIN_Z_SCORE * F.sqrt(expected_count * (1 - base_rate)),
        expected_count * MIN_ODDS_RATIO / (1 + base_rate * (MIN_ODDS_RATIO - 1)),
    )
    complaint_terms = (
        join_aggregate(
            tokens.filter("low"), word_counts.filter(F.col("lows") >= threshold), "word"
        )
        .groupBy("text_id")
        .agg(F.collect_list("word").alias("typical"))
    )
    return (
        comments.filter(is_negative() & (F.size("words") > 0))
        .join(complaint_terms, "text_id", "left")
        .withColumn("words", F.coalesce("typical", F.array()))
        .drop("typical")
    )
