"""Tests that evaluate the models on held-out data and against simple baselines."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import pytest
from pyspark.sql import functions as F

from cartlake.functions.orders import DELIVERED_AT, SHIPPED_AT
from cartlake.models import (
    categories,
    delivery,
    forecast,
    queries,
    recommendations,
    sentiment,
)
from cartlake.models.complaints import complaint_topics
from cartlake.models.topics import assign_topics
from cartlake.plans.catalog import open_catalog
from tests.awkward import at, order
from tests.brute_force import area_under_roc
from tests.support import assert_same_rows, expected_rows, make_df, write_snapshot

OUTCOMES_SQL = """
    SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS is_late,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delay_days
    FROM raw_orders WHERE order_status = 'delivered' AND is_late IS NOT NULL"""
TEST_OUTCOMES_SQL = f"{OUTCOMES_SQL} AND order_purchase_timestamp >= '2024-07-01'"
TRAIN_OUTCOMES_SQL = f"{OUTCOMES_SQL} AND order_delivered_customer_date < '2024-07-01'"


def test_late_risk_ranks_new_orders_without_target_leakage(spark, large_dir, tmp_path):
    results = queries.late_delivery_risk(spark, large_dir, str(tmp_path)).collect()
    outcomes = expected_rows(TEST_OUTCOMES_SQL, large_dir)
    assert_same_rows([row[:2] for row in results], [row[:2] for row in outcomes])
    assert area_under_roc(row[1:] for row in results) >= 0.62

    orders, *other_tables = open_catalog(spark, large_dir).silver_tables(
        "orders", "order_items", "products", "sellers", "customers"
    )
    _, test_df = delivery.train_test_split_by_date(
        delivery.filter_known_outcomes(orders), queries.DEFAULT_CUTOFF
    )
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    unshipped_df = test_df.withColumns(
        {SHIPPED_AT: null_timestamp, DELIVERED_AT: null_timestamp}
    )
    model = delivery.RiskModel.load(spark, f"{tmp_path}/models/late_risk")
    scored = model.predict(delivery.build_shipment_facts(unshipped_df, *other_tables))
    assert_same_rows(
        scored.select("order_id", "risk"), [(row[0], row.risk) for row in results]
    )


def test_delivery_days_estimate_beats_median_baseline(spark, large_dir):
    results = queries.delivery_days_estimate(spark, large_dir).collect()
    outcomes = expected_rows(TEST_OUTCOMES_SQL, large_dir)
    median = statistics.median(
        days for _, _, days in expected_rows(TRAIN_OUTCOMES_SQL, large_dir)
    )

    assert_same_rows(
        [row[:2] for row in results], [(key, days) for key, _, days in outcomes]
    )
    error = sum(abs(row.delay_days - row.predicted_days) for row in results)
    assert error <= 0.96 * sum(abs(row.delay_days - median) for row in results)


def test_sentiment_detects_low_scores_and_is_case_insensitive(
    spark, medium_dir, tmp_path
):
    results = queries.review_text_sentiment(spark, medium_dir, str(tmp_path)).collect()
    sql = r"""
        SELECT review_id, order_id, review_score <= 2 FROM (SELECT DISTINCT * FROM raw_reviews)
        WHERE review_score IS NOT NULL AND review_creation_date >= '2024-07-01'
          AND regexp_matches(review_comment_message, '[^ \t-\r]')"""
    assert_same_rows([row[:3] for row in results], expected_rows(sql, medium_dir))
    assert area_under_roc(row[2:] for row in results) >= 0.8

    model = sentiment.SentimentModel.load(f"{tmp_path}/models/sentiment")
    reviews = open_catalog(spark, medium_dir).silver("reviews")
    uppercased = reviews.withColumn(
        "review_comment_message", F.upper("review_comment_message")
    )
    columns = ["review_id", "negative_prob"]
    assert_same_rows(
        model.predict(uppercased)[columns], model.predict(reviews)[columns].collect()
    )


def test_category_predictions_beat_majority_class_baseline(spark, large_dir, tmp_path):
    results = queries.product_category_fill(spark, large_dir, str(tmp_path)).collect()
    labels = expected_rows(
        f"SELECT product_id, {categories.LABEL} FROM raw_products", large_dir
    )
    is_scored = {key: label is None or key.endswith("0") for key, label in labels}
    majority = statistics.mode(label for key, label in labels if not is_scored[key])

    assert_same_rows(
        [row[:2] for row in results], [row for row in labels if is_scored[row[0]]]
    )
    gains = [
        (pred == label) - (majority == label)
        for _, label, pred in results
        if label is not None
    ]
    assert statistics.mean(gains) >= 0.1

    products, items = open_catalog(spark, large_dir).silver_tables(
        "products", "order_items"
    )
    unlabelled = products.withColumn(categories.LABEL, F.lit(None).cast("string"))
    model = categories.CategoryModel.load(spark, f"{tmp_path}/models/categories")
    predictions = model.predict(
        categories.build_product_features(unlabelled, items)
    ).collect()
    assert {row[::2] for row in results} <= {row[::2] for row in predictions}


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    sql = """
        SELECT DISTINCT order_purchase_timestamp >= '2024-07-01', customer_unique_id, product_id
        FROM raw_orders JOIN raw_customers USING (customer_id) JOIN raw_order_items USING (order_id)
        WHERE order_status <> 'canceled'"""
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(set)
    for is_held_out, buyer, product in expected_rows(sql, large_dir):
        (held_out if is_held_out else purchased)[buyer].add(product)
    for buyer, _, product in queries.product_recommendations(
        spark, large_dir
    ).collect():
        recommended[buyer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_hits(recommender):
        return sum(
            not held_out[buyer].isdisjoint(recommender(buyer)) for buyer in purchased
        )

    def recommend_popular(buyer):
        return islice(
            (product for product in popular if product not in purchased[buyer]), 10
        )

    assert recommended.keys() == purchased.keys()
    assert all(len(recommended[buyer] - purchased[buyer]) == 10 for buyer in purchased)
    assert count_hits(recommended.get) > count_hits(recommend_popular)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    sellers = {f"p{n:03}": f"s{n % 30 if n % 2 else 0}" for n in range(120)}
    sizes = [1, 1, 2, 3, 5, 8, 20] * 6 + [70, 100, 118, 120]
    purchased = {
        f"b{n}": rng.sample(sorted(sellers), size) for n, size in enumerate(sizes)
    }
    history = [
        (buyer, product, sellers[product])
        for buyer in purchased
        for product in purchased[buyer]
    ]
    _, products, product_sellers = zip(*history)
    buyer_counts = Counter(products)
    seller_counts = Counter(product_sellers)

    def score(buyer, product):
        seller = sellers[product]
        affinity = sum(sellers[other] == seller for other in purchased[buyer])
        share = buyer_counts[product] / (
            seller_counts[seller] + recommendations.PRIOR_BUYERS
        )
        return affinity * share + recommendations.PRIOR_PRODUCTS * buyer_counts[
            product
        ] / len(history)

    def get_top_k(buyer):
        return sorted(
            buyer_counts.keys() - purchased[buyer], key=lambda p: (-score(buyer, p), p)
        )[:4]

    df = make_df(
        spark, "customer_unique_id string, product_id string, seller_id string", history
    )
    assert_same_rows(
        recommendations.recommend(df.union(df), limit=4),
        [
            (buyer, *ranked)
            for buyer in purchased
            for ranked in enumerate(get_top_k(buyer), start=1)
        ],
    )


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    sql = """
        SELECT product_category_name_english, strftime(order_purchase_timestamp, '%Y-%m'),
               coalesce(sum(price::VARCHAR::DECIMAL(10, 2)), 0)
        FROM raw_order_items JOIN raw_orders USING (order_id) JOIN raw_products USING (product_id)
        LEFT JOIN raw_translation USING (product_category_name)
        WHERE order_status <> 'canceled' GROUP BY ALL"""
    revenue = {
        (name, month): amount for name, month, amount in expected_rows(sql, large_dir)
    }
    train_months = {month for _, month in revenue if month < "2024-10"}
    results = queries.category_revenue_forecast(spark, large_dir).collect()

    error = baseline_error = 0.0
    for name, month, actual, predicted in results:
        assert actual == revenue.get((name, month), 0)
        error += abs(float(actual) - predicted)
        baseline_error += abs(
            float(actual)
            - statistics.fmean(revenue.get((name, m), 0) for m in train_months)
        )
    assert len(results) == 3 * len(
        {name for name, month in revenue if month in train_months}
    )
    assert error <= 0.85 * baseline_error


def test_forecast_extrapolates_trend_without_lookahead(spark):
    months = [
        (None, 2024 * 12 + n, Decimal(amount))
        for n, amount in enumerate([10, 20, 30, 9999])
    ]
    schema = "product_category_name_english string, month int, ca decimal(20,2)"
    results = forecast.forecast(
        make_df(spark, schema, months), date(2024, 4, 1), months=2
    )
    assert_same_rows(
        results, [(None, "2024-04", 9999, 40.0), (None, "2024-05", 0, 50.0)]
    )


@pytest.mark.parametrize(
    ("damage_words", "used", "damaged"), [(4, 3, 150), (35, 20, 600)]
)
def test_complaint_topics_separate_delays_from_damage(
    spark, damage_words, used, damaged
):
    # Each synthetic comment combines terms from one theme with words common to all comments.
    rng = random.Random(2)
    delay_terms = ["waiting", "weeks", "slow", "overdue"]
    damage_terms = [f"broken{n}" for n in range(damage_words)]
    themes = [
        ("late", 1, delay_terms, 3, 150),
        ("punctual", 2, damage_terms, used, damaged),
        ("punctual", 5, ["great", "lovely", "perfect", "quick"], 3, 3000),
    ]
    reviews = [
        (
            f"r{n}",
            order_id,
            score,
            None,
            "it was " + " ".join(rng.sample(words, length)),
        )
        for order_id, score, words, length, count in themes
        for n in range(count)
    ]
    orders = [
        order(
            "late",
            "c",
            "delivered",
            "2024-01-01",
            None,
            None,
            "2024-03-01",
            "2024-02-01",
        ),
        order(
            "punctual",
            "c",
            "delivered",
            "2024-01-01",
            None,
            None,
            "2024-01-05",
            "2024-02-01",
        ),
    ]
    topics = complaint_topics(
        make_df(spark, "reviews", reviews), make_df(spark, "orders", orders)
    )
    delay_topic, damage_topic = topics.collect()

    assert set(delay_topic.top_terms) == set(delay_terms)
    assert set(damage_topic.top_terms) <= set(damage_terms)
    assert (delay_topic.review_count, delay_topic.lateness_lift) == (
        150,
        1 + damaged / 150,
    )
    assert (damage_topic.review_count, damage_topic.lateness_lift) == (damaged, 0.0)


def test_assign_topics_finds_one_topic_per_theme(spark):
    # Twelve synthetic themes of different sizes, plus one rare word shared by all of them.
    rng = random.Random(3)
    themes = [theme for theme in range(12) for _ in range(80 + 10 * theme)]
    texts = [
        (
            n,
            theme,
            [f"{theme}{w}" for w in rng.sample("abcde", 3)] + ["ugh"] * (n % 50 == 0),
        )
        for n, theme in enumerate(themes)
    ]
    assigned = assign_topics(
        make_df(spark, "text_id long, theme int, words array<string>", texts)
    )
    pairs = assigned.select("theme", "topic").distinct().collect()
    assert sorted(topic for _, topic in pairs) == list(range(1, 13))


@pytest.mark.parametrize(
    ("query", "awkward_rows"),
    [
        (queries.late_delivery_risk, 3),
        (queries.delivery_days_estimate, 3),
        (queries.review_text_sentiment, 2),
        (queries.review_complaint_topics, 1),
        (queries.product_category_fill, 3),
        (queries.product_recommendations, 3),
        (queries.category_revenue_forecast, 6),
    ],
)
def test_models_handle_small_or_empty_training_sets(
    spark, awkward_dir, empty_dir, query, awkward_rows
):
    predictions = [row[-1] for row in query(spark, awkward_dir).collect()]
    assert len(predictions) == awkward_rows
    assert all(isinstance(pred, str) or 0 <= pred < math.inf for pred in predictions)
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("score", "promised"), [(1, "2024-01-02"), (5, "2024-02-01")])
def test_classifiers_handle_single_class_training_data(
    spark, tmp_path, score, promised
):
    snapshot_dir = write_snapshot(
        tmp_path,
        orders=[
            order(
                "past",
                "c",
                "delivered",
                "2024-01-01",
                None,
                None,
                "2024-01-09",
                promised,
            ),
            order(
                "new",
                "c",
                "delivered",
                "2024-08-01",
                None,
                None,
                "2024-08-09",
                "2024-08-20",
            ),
        ],
        reviews=[
            ("r1", "past", score, None, "?!", at("2024-01-10")),
            ("r2", "new", 3, None, "unseen words", at("2024-08-10")),
        ],
    )
    for query in (queries.late_delivery_risk, queries.review_text_sentiment):
        (prediction,) = query(spark, snapshot_dir).collect()
        assert prediction[-1] == pytest.approx(1.0 if score == 1 else 0.0)
