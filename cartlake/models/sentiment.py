"""Language-agnostic detection of negative sentiment in review text."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.text import has_content, words
from cartlake.models.fitting import Stages, fit_and_save, positive_probability
from cartlake.sources.scratch import materialize

HIGHEST_NEGATIVE_SCORE = 2
# Size of the hashed feature vector, independent of the number of reviews.
NUM_HASH_FEATURES = 1 << 18


def is_negative() -> Column:
    """Return whether the review score counts as negative."""
    return F.col("review_score") <= HIGHEST_NEGATIVE_SCORE


def review_words() -> Column:
    """Tokenize the review's title and message."""
    return words("review_comment_title", "review_comment_message")


def get_scored_comments(reviews: DataFrame) -> DataFrame:
    """Return distinct reviews that have a score, a creation date and a message."""
    valid_reviews = reviews.dropna(subset=["review_score", "review_creation_date"])
    return valid_reviews.filter(has_content(F.col("review_comment_message"))).distinct()


@dataclass(frozen=True)
class SentimentModel:
    """Logistic regression on binary bag-of-words features, hashed to avoid a vocabulary."""

    classifier: PipelineModel

    @classmethod
    def train(cls, reviews: DataFrame, model_dir: str) -> "SentimentModel":
        """Fit the model on scored reviews and save it to `model_dir`."""
        label = is_negative().cast("double").alias("label")
        train_df = materialize(reviews.select(review_words().alias("words"), label))
        return cls(fit_and_save(train_df, _build_pipeline_stages, model_dir))

    @classmethod
    def load(cls, model_dir: str) -> "SentimentModel":
        """Load a model saved by `train`."""
        return cls(PipelineModel.load(model_dir))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add `negative_prob`, predicted from only the review's title and message."""
        scored = self.classifier.transform(reviews.withColumn("words", review_words()))
        return scored.select(
            *reviews.columns, positive_probability(scored).alias("negative_prob")
        )


def _build_pipeline_stages(rows: int) -> Stages:
    return [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            regParam=1 / rows, standardization=False, maxIter=25, tol=1e-4
        ),
    ]
