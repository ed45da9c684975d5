"""Document quality scoring with supervised attention pooling over all passages.

Spark draws a bounded sample of labelled documents and extracts passage features to train a small
network. Scoring is a single pass over the documents and requires no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.attention import Network, forward, initial_network, train
from cartlake.llm.passages import NUM_FEATURES, Passages, extract_passage_features
from cartlake.llm.tasks import TEXT_COLUMN, decoded, map_texts
from cartlake.sources.scratch import materialized


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
) -> Network:
    """Train a quality model on documents (doc_id, text) and binary labels (doc_id, label).

    Whole labelled documents are sampled in a deterministic pseudorandom order until `max_documents`
    or `max_passages` is reached. Null labels are ignored, and multiple labels for a document are
    averaged. With no labelled documents, the model always predicts 0.5.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    featurized = map_texts(
        sample,
        "text",
        _extract_features,
        "passages long, features binary",
        ["doc_id", "label"],
    )
    with materialized(featurized) as examples:
        passage_offset = F.sum("passages").over(Window.orderBy(*sort_keys)) - F.col(
            "passages"
        )
        offsets = examples.select("doc_id", passage_offset.alias("before"))
        within_limit = offsets.filter(F.col("before") < max_passages)
        table = (
            examples.join(F.broadcast(within_limit), "doc_id")
            .toArrow()
            .sort_by("before")
        )
    if not table.num_rows:
        return initial_network()
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float16)
    passages = Passages(
        features.reshape(-1, NUM_FEATURES), table["passages"].to_numpy()
    )
    return train(passages, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, network: Network, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's `text` and return the `keep` columns plus `score` and `attention`.

    `score` is the probability of label 1. `attention` lists the passage weights in order, showing
    which passages drove the score. Long texts are never truncated, and a null or empty text is
    treated as one empty passage. Duplicate rows are preserved, the two new columns replace any of
    the same name, and empty input produces empty output.
    """

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        passages = extract_passage_features(decoded(chunk[TEXT_COLUMN]))
        result = forward(network, passages)
        offsets = np.append(0, np.cumsum(passages.per_text))
        attention = pa.ListArray.from_arrays(offsets, result.attention)
        return {"score": result.scores, "attention": attention}

    return map_texts(
        docs, "text", score_chunk, "score double, attention array<double>", keep
    )


def _extract_features(chunk: pa.RecordBatch) -> dict:
    features, passage_counts = extract_passage_features(decoded(chunk[TEXT_COLUMN]))
    features_by_doc = np.split(features, np.cumsum(passage_counts)[:-1])
    return {
        "passages": passage_counts,
        "features": [rows.tobytes() for rows in features_by_doc],
    }
