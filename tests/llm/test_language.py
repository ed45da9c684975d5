"""Tests for language identification: hand-computed backoff, edge cases and held-out accuracy."""

from math import log

import pytest
from pyspark.sql import functions as F

from cartlake.llm import queries
from cartlake.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, random_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [
        (100, None, "dd"),
        (101, "", "dd"),
        (102, "qqq", None),
        (None, "kalo", "aa"),
        rows[0],
    ]
    return with_clashing_columns(
        make_df(spark, SCHEMA, rows + edge_cases), "word language bytes _text"
    )


def predict_languages(spark, model, texts):
    rows = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


def test_unknown_word_backs_off_to_longest_known_ngrams(spark):
    docs = make_df(spark, SCHEMA, [(1, "ab AB, ab b", "x"), (2, "ca1ab", "y")])
    model = fit_language_model(docs, max_ngram=2)
    known, by_bigrams, by_unigrams, unknown = model.word_scores(
        ["ab", "cz", "zcz", "zz"]
    ).T.tolist()
    assert known == pytest.approx([log(3 / 4 / (0.1 / 4)), log(1 / 2 / (0.1 / 4))])
    assert by_bigrams == pytest.approx([0, log(1 / 6 / (0.1 / 11))])
    assert by_unigrams == pytest.approx([0, log(1 / 4 / (0.1 / 7))])
    assert unknown == [0, 0]


def test_edge_case_texts(spark, training):
    model = fit_language_model(training)
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        predict_languages(spark, model, [None, "", "12 3! ́ ²"]) == [("und", 0.0)] * 3
    )
    assert predict_languages(spark, model, ["中文"]) == [("aa", 0.0)]

    unseen_word = "VERACHUNGSCHEITÖLZVER"
    majority_lang_last = (
        f"{random_text(1, 50_000, 'aa')} {random_text(2, 150_000, 'cc')}"
    )
    predictions = predict_languages(
        spark, model, [unseen_word, majority_lang_last, "ka" * 100_000]
    )
    assert [lang for lang, _ in predictions] == ["bb", "cc", "aa"]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_preserves_passthrough_columns_and_duplicate_rows(spark, training):
    docs = training.withColumn("score", F.lit("clash"))
    result = identify_languages(
        docs, fit_language_model(docs), keep=["doc_id", "a.`b", "score"]
    )
    assert result.columns == ["doc_id", "a.`b", "lang_pred", "score"]
    assert_same_rows(result.select("doc_id"), docs.select("doc_id").collect())


def test_small_training_budget_limits_model_size_and_keeps_all_languages(
    spark, training
):
    model = fit_language_model(training, max_training_bytes=1500)
    assert model.features["order"].to_pylist().count(0) < 500
    predictions = predict_languages(
        spark, model, [random_text(500, 30, lang) for lang in SYLLABLES]
    )
    assert [lang for lang, _ in predictions] == [*SYLLABLES]


def test_training_data_without_rows_or_words(spark):
    model = fit_language_model(make_df(spark, SCHEMA, []))
    assert predict_languages(spark, model, ["kalo"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
    empty_vocab_model = fit_language_model(make_df(spark, SCHEMA, [(1, "123", "x")]))
    assert predict_languages(spark, empty_vocab_model, ["kalo", None]) == [
        ("x", 0.0),
        ("und", 0.0),
    ]


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    masked_lang = F.when(is_held_out, "leak").otherwise(F.col("lang"))
    docs = queries.read_table(spark, medium_dir, "documents").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.98
