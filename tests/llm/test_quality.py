"""Tests for quality scoring: attention network gradient checks and held-out classifier accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import queries, quality
from cartlake.llm.attention import Network, forward, gradient, initial_network
from cartlake.llm.passages import (
    NUM_FEATURES,
    PASSAGE_WORDS,
    Passages,
    extract_passage_features,
)
from cartlake.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

LABEL_SCHEMA = "doc_id long, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.3, weights.shape) for weights in initial_network())
    )
    passages = Passages(rng.normal(0, 0.2, (9, NUM_FEATURES)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        scores = forward(network, passages).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, grad in zip(network, gradient(network, passages, labels)):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_passage_features_are_independent_of_batch():
    texts = ["", random_text(1, 200), random_text(1, 200), "x", "x x", " "]
    batched = extract_passage_features(texts)
    assert batched.per_text.tolist() == [1, 3, 3, 1, 1, 1]
    unbatched = np.vstack([extract_passage_features([text]).features for text in texts])
    assert (batched.features == unbatched).all()


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    rng, texts, corrupted = random.Random(0), [], {}
    for doc_id in range(300):
        passages = [
            random_text(rng.random(), PASSAGE_WORDS) for _ in range(rng.randint(4, 12))
        ]
        if doc_id % 2:
            corrupted[doc_id] = rng.randrange(len(passages))
            passages[corrupted[doc_id]] = passages[0].upper().replace(" ", "!! ")
        texts.append(" ".join(passages))
    docs = documents(spark, texts)
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id not in corrupted)) for doc_id in range(200)],
    )
    model = fit_quality_model(docs, labels)
    for row in score_quality(docs.filter("doc_id >= 200"), model).collect():
        assert (row.score < 0.5) == (row.doc_id in corrupted)
        assert (
            row.doc_id not in corrupted
            or np.argmax(row.attention) == corrupted[row.doc_id]
        )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, random_text(3, 50))] * 2,
        (None, "é"),
        (4, "w " * 96_001),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows), "label score"
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [(1, 0), (2, None), (3, 1), (3, 1), (None, 1), (99, 0)]
    )
    scored = (
        score_quality(docs, fit_quality_model(docs, labels)).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in scored] == [None, 1, 2, 3, 3, 4]
    assert [len(row.attention) for row in scored] == [1, 1, 1, 1, 1, 1001]
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in scored
    )
    assert scored[1].score == pytest.approx(scored[2].score)
    assert scored[2].score < scored[3].score


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "train", lambda passages, labels: passages.per_text.tolist()
    )
    docs = documents(spark, [random_text(n, 2 * PASSAGE_WORDS) for n in range(20)])
    labels = docs.withColumn("label", F.lit(1))
    assert fit_quality_model(docs, labels, max_documents=4) == [2] * 4
    assert fit_quality_model(docs, labels, max_passages=6) == [2] * 3


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, ["some text"])
    model = fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, []))
    assert_same_rows(score_quality(docs, model), [(0, 0.5, [1.0])])
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = queries.read_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")

    rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(read_table_rows(medium_dir, "documents"))
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    correct = [row.predicted == true_labels[row.doc_id] for row in eval_rows]
    assert sum(correct) / len(correct) > 0.95
