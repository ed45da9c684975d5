"""Product category prediction from size, price and the seller's other products.

The model is naive Bayes, fitted with two aggregations. Unlike MLlib's implementation, it skips
missing features instead of requiring imputation. This matters because uncategorised listings are
the ones with missing data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.numbers import zero_if_null
from cartlake.sources.lake import Layer

LABEL = "product_category_name"
NUMERIC_FEATURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "price",
)

# Pseudo-count for smoothing per-category variances and per-seller category distributions.
PRIOR_PRODUCTS = 3
PRIOR_VARIANCE = 0.25


def build_product_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Build the model input: each product's category, top seller and log-transformed features."""
    seller_sales = items.groupBy("product_id", "seller_id").agg(
        F.count("*").alias("units"), F.avg("price").alias("price")
    )
    top_sellers = seller_sales.groupBy("product_id").agg(
        F.max(F.struct("units", "seller_id", "price")).alias("main")
    )
    enriched = products.join(
        top_sellers.select("product_id", "main.*"), "product_id", "left"
    )
    log_features = [
        F.log(F.when(F.col(name) > 0, F.col(name))).alias(name)
        for name in NUMERIC_FEATURES
    ]
    return enriched.select("product_id", LABEL, "seller_id", *log_features)


@dataclass(frozen=True)
class CategoryModel:
    """Per-category feature statistics (`profiles`) and per-seller category counts (`ranges`)."""

    profiles: DataFrame
    ranges: DataFrame

    @classmethod
    def train(cls, features: DataFrame, model_dir: str) -> "CategoryModel":
        """Train on the labelled rows from `build_product_features` and save the model."""
        labelled = features.dropna(subset=[LABEL])
        store = Layer(features.sparkSession, model_dir)
        store.table("profiles").write(_build_category_profiles(labelled))
        store.table("ranges").write(
            labelled.groupBy("seller_id", LABEL)
            .count()
            .groupBy("seller_id")
            .agg(
                F.map_from_entries(F.collect_list(F.struct(LABEL, "count"))).alias(
                    "range"
                )
            )
        )
        return cls.load(features.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CategoryModel":
        """Load a model saved by `train`."""
        return cls(**Layer(spark, model_dir).read_all(["profiles", "ranges"]))

    def predict(self, features: DataFrame) -> DataFrame:
        """Predict each product's most likely category; null only if the model has no categories."""
        # Safe to collect: there is one profile per category, regardless of catalogue size.
        profiles = self.profiles.agg(F.collect_list(F.struct("*"))).scalar()
        scores = F.transform(
            "profiles",
            lambda p: F.struct(_log_likelihood(p), p[LABEL].alias("category")),
        )
        return (
            features.join(self.ranges, "seller_id", "left")
            .withColumn("profiles", profiles)
            .select(
                "product_id",
                LABEL,
                F.array_max(scores).category.alias("predicted_category"),
            )
        )


def _build_category_profiles(labelled: DataFrame) -> DataFrame:
    global_stats = labelled.agg(
        F.struct(
            F.count("*").alias("products"),
            *[F.avg(name).alias(name) for name in NUMERIC_FEATURES]
        )
    ).scalar()

    def fit_gaussian(name: str) -> Column:
        sum_squares = (
            zero_if_null(F.var_pop(name) * F.count(name))
            + PRIOR_PRODUCTS * PRIOR_VARIANCE
        )
        return F.struct(
            F.coalesce(F.avg(name), global_stats[name]).alias("mean"),
            (sum_squares / (F.count(name) + PRIOR_PRODUCTS)).alias("variance"),
        )

    share = (F.count("*") / global_stats["products"]).alias("share")
    return labelled.groupBy(LABEL).agg(
        share, *[fit_gaussian(name).alias(name) for name in NUMERIC_FEATURES]
    )


def _log_likelihood(profile: Column) -> Column:
    def log_density(name: str) -> Column:
        mean = profile[name]["mean"]
        variance = profile[name]["variance"]
        return -((F.col(name) - mean) ** 2 / variance + F.log(variance)) / 2

    seller_category_count = zero_if_null(F.try_element_at("range", profile[LABEL]))
    log_prior = F.log(seller_category_count + PRIOR_PRODUCTS * profile["share"])
    return log_prior + sum(zero_if_null(log_density(name)) for name in NUMERIC_FEATURES)
