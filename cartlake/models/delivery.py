"""Models that predict delivery time and late delivery risk at the time of purchase.

Both build on a ridge regression of log delivery time, which predicts the median rather than the
mean and learns from every past order, whereas late orders are rare. The risk model then estimates
the probability of late delivery from the slack between that prediction and the promised date.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.dates import days_between
from cartlake.functions.geo import distance_km
from cartlake.functions.numbers import zero_if_null
from cartlake.functions.orders import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    delivery_days,
    is_delivered,
    is_late,
)
from cartlake.models.fitting import Stages, fit_and_save, positive_probability
from cartlake.plans.silver import LAT, LNG
from cartlake.sources.scratch import materialize
from cartlake.sources.table import StoredTable

# Smoothing weight: at this many orders, seller and global mean handling times are weighted equally.
PRIOR_ORDERS = 5
MAX_PREDICTED_DAYS = 3650.0

_DURATION_FEATURES = (
    "promise",
    "root_km",
    "log_km",
    "weight",
    "freight",
    "handling",
    "other_state",
)
_LATENESS_FEATURES = ("expected", "promise")


def build_shipment_facts(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build the model input: one row per order and seller, or one row for an order with no items."""
    seller_locations = sellers.withColumnsRenamed(
        {LAT: "seller_lat", LNG: "seller_lng"}
    )
    shipments = (
        items.join(products, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("product_weight_g").alias("grams"),
            F.avg("freight_value").alias("freight"),
        )
        .join(seller_locations, "seller_id", "left")
    )
    return (
        orders.join(customers, "customer_id", "left")
        .join(shipments, "order_id", "left")
        .select(
            *["order_id", PURCHASED_AT, PROMISED_AT, SHIPPED_AT, DELIVERED_AT],
            *["customer_state", "seller_id", "seller_state", "grams", "freight"],
            distance_km("seller_lat", "seller_lng", LAT, LNG).alias("km"),
        )
    )


def filter_known_outcomes(orders: DataFrame) -> DataFrame:
    """Return delivered orders with non-null actual and promised delivery dates."""
    return orders.filter(is_delivered()).dropna(subset=[DELIVERED_AT, PROMISED_AT])


def train_test_split_by_date(
    facts: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into orders delivered before `cutoff` (train) and purchased on or after it (test)."""
    is_test = F.col(PURCHASED_AT) >= F.lit(cutoff)
    return facts.filter(~is_test & (F.col(DELIVERED_AT) < F.lit(cutoff))), facts.filter(
        is_test
    )


@dataclass(frozen=True)
class DurationModel:
    """A fitted delivery time regression and the seller handling times it uses as a feature."""

    regression: PipelineModel
    sellers: DataFrame

    @classmethod
    def train(cls, facts: DataFrame, model_dir: str) -> "DurationModel":
        """Train on `build_shipment_facts` output for delivered orders and save the model."""
        return _train_duration_model(facts, model_dir)[0]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DurationModel":
        """Load a model saved by `train`."""
        seller_stats = StoredTable(spark, f"{model_dir}/sellers").read()
        return cls(PipelineModel.load(f"{model_dir}/durations"), seller_stats)

    def predict(self, facts: DataFrame) -> DataFrame:
        """Return each order's features and `predicted_days`, plus the actual outcome if known."""
        features = _build_features(
            facts, self.sellers, own_handling=F.lit(None).cast("double")
        )
        days = F.least(
            F.greatest(F.expm1("expected"), F.lit(0.0)), F.lit(MAX_PREDICTED_DAYS)
        )
        return _with_expected_log_days(self.regression, features).withColumn(
            "predicted_days", days
        )


@dataclass(frozen=True)
class RiskModel:
    """A duration model plus a late delivery classifier based on predicted and promised times."""

    durations: DurationModel
    classifier: PipelineModel

    @classmethod
    def train(cls, facts: DataFrame, model_dir: str) -> "RiskModel":
        """Train on `build_shipment_facts` output for delivered orders and save the model."""
        duration_model, train_df = _train_duration_model(facts, model_dir)
        # Bin both durations to about 1% and weight by count, so each iteration scans few rows.
        bin_counts = (
            _with_expected_log_days(duration_model.regression, train_df)
            .groupBy(
                *[F.round(name, 2).alias(name) for name in _LATENESS_FEATURES],
                F.col("is_late").cast("double").alias("label"),
            )
            .count()
        )
        path = f"{model_dir}/lateness"
        return cls(
            duration_model,
            fit_and_save(materialize(bin_counts), _lateness_stages, path),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RiskModel":
        """Load a model saved by `train`."""
        duration_model = DurationModel.load(spark, model_dir)
        return cls(duration_model, PipelineModel.load(f"{model_dir}/lateness"))

    def predict(self, facts: DataFrame) -> DataFrame:
        """Return each order's late delivery probability (`risk`) and the actual outcome if known."""
        scored = self.classifier.transform(self.durations.predict(facts))
        return scored.select(
            "order_id", "is_late", positive_probability(scored).alias("risk")
        )


def _train_duration_model(
    facts: DataFrame, model_dir: str
) -> tuple[DurationModel, DataFrame]:
    """Train and save the duration model, and return it with its training data."""
    seller_table = StoredTable(facts.sparkSession, f"{model_dir}/sellers")
    handling_aggs = [
        F.count(_log_handling_days()).alias("handled"),
        F.sum(_log_handling_days()).alias("handling_sum"),
    ]
    seller_table.write(facts.groupBy("seller_id").agg(*handling_aggs))
    features = _build_features(
        facts, seller_table.read(), own_handling=_log_handling_days()
    ).drop("order_id")
    train_df = materialize(
        features.withColumn("label", _clamped_log1p(F.col("delay_days")))
    )
    regression = fit_and_save(train_df, _duration_stages, f"{model_dir}/durations")
    return DurationModel(regression, seller_table.read()), train_df


def _with_expected_log_days(
    regression: PipelineModel, features: DataFrame
) -> DataFrame:
    """Add predicted log days as `expected`, defaulting to `promise` if there was no training data."""
    if not regression.stages:
        return features.withColumn("expected", F.col("promise"))
    return regression.transform(features).select(*features.columns, "expected")


def _clamped_log1p(value: Column) -> Column:
    return F.log1p(F.when(value < 0, 0).otherwise(value))


def _log_handling_days() -> Column:
    return _clamped_log1p(days_between(F.col(PURCHASED_AT), F.col(SHIPPED_AT)))


def _build_features(
    facts: DataFrame, seller_stats: DataFrame, own_handling: Column
) -> DataFrame:
    """Build one feature row per order, with leave-one-out seller handling times for training."""
    global_mean = seller_stats.agg(
        F.try_divide(F.sum("handling_sum"), F.sum("handled"))
    ).scalar()
    smoothed_handling = (
        zero_if_null("handling_sum")
        - zero_if_null(own_handling)
        + PRIOR_ORDERS * global_mean
    ) / (zero_if_null("handled") - own_handling.isNotNull().cast("int") + PRIOR_ORDERS)
    is_interstate = F.col("seller_state") != F.col("customer_state")
    orders = (
        facts.join(seller_stats, "seller_id", "left")
        .withColumn(
            "handling", F.when(F.col("seller_id").isNotNull(), smoothed_handling)
        )
        .groupBy("order_id", "customer_state", PURCHASED_AT, PROMISED_AT, DELIVERED_AT)
        .agg(
            F.sqrt(F.max("km")).alias("root_km"),
            _clamped_log1p(F.max("km")).alias("log_km"),
            _clamped_log1p(F.sum("grams")).alias("weight"),
            _clamped_log1p(F.max("freight")).alias("freight"),
            F.max("handling").alias("handling"),
            F.max(is_interstate).cast("int").alias("other_state"),
        )
        .withColumn(
            "promise",
            _clamped_log1p(days_between(F.col(PURCHASED_AT), F.col(PROMISED_AT))),
        )
    )
    categorical_features = [
        F.concat(F.lit("state "), "customer_state"),
        F.monthname(PURCHASED_AT),
        F.dayname(PURCHASED_AT),
        *[F.when(F.col(name).isNull(), f"no {name}") for name in _DURATION_FEATURES],
    ]
    return orders.select(
        "order_id",
        delivery_days().alias("delay_days"),
        is_late().alias("is_late"),
        F.array_compact(F.array(*categorical_features)).alias("codes"),
        *[zero_if_null(name).alias(name) for name in _DURATION_FEATURES],
    )


def _duration_stages(rows: int) -> Stages:
    # With its default Gaussian family this estimator solves the ridge regression in one pass.
    return [
        HashingTF(inputCol="codes", outputCol="indicators", numFeatures=1024),
        VectorAssembler(
            inputCols=[*_DURATION_FEATURES, "indicators"], outputCol="features"
        ),
        GeneralizedLinearRegression(predictionCol="expected", regParam=5 / rows),
    ]


def _lateness_stages(rows: int) -> Stages:
    return [
        VectorAssembler(inputCols=list(_LATENESS_FEATURES), outputCol="features"),
        LogisticRegression(weightCol="count", regParam=1 / rows, tol=1e-4),
    ]
