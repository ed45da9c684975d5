"""Queries that train each model on a lake or snapshot directory and score held-out rows.

Models are saved under `store_dir`, or in scratch storage if it is not set. The `cutoff` date
separates the training period from the prediction period.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.orders import PURCHASED_AT
from cartlake.models import (
    categories,
    complaints,
    delivery,
    forecast,
    recommendations,
    sentiment,
)
from cartlake.plans.catalog import open_catalog
from cartlake.sources.scratch import materialize, make_scratch_folder
from cartlake.sources.table import StoredTable

DEFAULT_CUTOFF = date(2024, 7, 1)
DEFAULT_FORECAST_CUTOFF = date(2024, 10, 1)


def _model_path(spark: SparkSession, store_dir: str | None, name: str) -> str:
    return f"{store_dir or make_scratch_folder(spark, 'models')}/models/{name}"


def _load_train_test_orders(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    catalog = open_catalog(spark, data_dir).located()
    orders = delivery.filter_known_outcomes(catalog.silver("orders"))
    related_tables = catalog.silver_tables(
        "order_items", "products", "sellers", "customers"
    )
    return delivery.train_test_split_by_date(
        materialize(delivery.build_shipment_facts(orders, *related_tables)), cutoff
    )


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each test order's late-delivery probability at purchase time and actual outcome."""
    train_df, test_df = _load_train_test_orders(spark, data_dir, cutoff)
    return delivery.RiskModel.train(
        train_df, _model_path(spark, store_dir, "late_risk")
    ).predict(test_df)


def delivery_days_estimate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each test order's actual delivery days and the estimate at purchase time."""
    train_df, test_df = _load_train_test_orders(spark, data_dir, cutoff)
    model = delivery.DurationModel.train(
        train_df, _model_path(spark, store_dir, "delivery_days")
    )
    return model.predict(test_df).select("order_id", "delay_days", "predicted_days")


def review_text_sentiment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each test review's predicted probability of being negative and its actual label."""
    comments = sentiment.get_scored_comments(
        open_catalog(spark, data_dir).silver("reviews")
    )
    is_test = F.col("review_creation_date") >= F.lit(cutoff)
    model_dir = _model_path(spark, store_dir, "sentiment")
    model = sentiment.SentimentModel.train(comments.filter(~is_test), model_dir)
    return model.predict(comments.filter(is_test)).select(
        "review_id",
        "order_id",
        sentiment.is_negative().alias("is_negative"),
        "negative_prob",
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring topics in negative reviews and their association with late delivery."""
    catalog = open_catalog(spark, data_dir)
    return complaints.complaint_topics(*catalog.silver_tables("reviews", "orders"))


def product_category_fill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict a category for products that are missing one.

    Products whose ID ends in 0 are held out from training and also scored. Their true category is
    included so that prediction accuracy can be evaluated.
    """
    catalog = open_catalog(spark, data_dir)
    features = materialize(
        categories.build_product_features(
            *catalog.silver_tables("products", "order_items")
        )
    )
    needs_prediction = F.col(categories.LABEL).isNull() | F.col("product_id").endswith(
        "0"
    )
    model_dir = _model_path(spark, store_dir, "categories")
    model = categories.CategoryModel.train(
        features.filter(~needs_prediction), model_dir
    )
    return model.predict(features.filter(needs_prediction))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Save and return the top ten products per buyer, based on all purchases before `cutoff`."""
    catalog = open_catalog(spark, data_dir)
    history = recommendations.build_purchase_history(
        *catalog.silver_tables("orders", "customers", "order_items")
    )
    table = StoredTable(spark, _model_path(spark, store_dir, "recommendations"))
    table.write(
        recommendations.recommend(history.filter(F.col(PURCHASED_AT) < F.lit(cutoff)))
    )
    return table.read()


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_FORECAST_CUTOFF
) -> DataFrame:
    """Return a three-month revenue forecast per category, alongside actual revenue."""
    catalog = open_catalog(spark, data_dir)
    revenue = forecast.monthly_category_revenue(
        *catalog.silver_tables("orders", "order_items", "products")
    )
    return forecast.forecast(revenue, cutoff)
