"""Helpers for fitting and saving MLlib pipelines."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Stages = Sequence[Estimator | Transformer]


def fit_and_save(
    train_df: DataFrame, build_stages: Callable[[int], Stages], path: str
) -> PipelineModel:
    """Fit the pipeline stages returned by `build_stages(row_count)` and save the model.

    Empty training data produces a no-op model with no stages, so scoring can fall back to a default.
    """
    row_count = train_df.count()
    model = Pipeline(stages=list(build_stages(row_count)) if row_count else []).fit(
        train_df
    )
    model.write().overwrite().save(path)
    return model


def positive_probability(scored: DataFrame) -> Column:
    """Return the positive class probability, or 0.5 if the classifier had no training data."""
    if "probability" not in scored.columns:
        return F.lit(0.5)
    return vector_to_array(F.col("probability"))[1]
