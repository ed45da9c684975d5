"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from cartlake.sources.scratch import materialize
from tests.llm.corpus import random_text, read_table_rows, with_clashing_columns
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_COLUMNS = "row score lang_pred kept copies size token_ids _text"


def test_each_stage_outputs_expected_documents(spark):
    clean_rows = [
        (n, random_text(n, 100, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    edge_cases = [
        (100, None, "aa", "web"),
        (101, "", None, None),
        (102, "1234 !!!", "aa", "web"),
        (103, "中文 没有 学过", None, "web"),
        (104, clean_rows[0][1].upper(), "aa", "web"),
        (105, f"{clean_rows[1][1]} ung", "bb", "web"),
        (106, random_text(106, 100, "bb"), None, "books"),
        (107, random_text(107, 2000), "aa", None),
        (None, random_text(108, 100), "aa", "web"),
        clean_rows[2],
    ]
    docs = with_clashing_columns(
        make_df(spark, SCHEMA, clean_rows + edge_cases), CLASHING_COLUMNS
    )
    id_counts = [Counter(row[0] for row in clean_rows + edge_cases)]
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
        id_counts.append(Counter(row.doc_id for row in outputs[-1].collect()))

    raw, language_filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert raw - language_filtered == Counter([100, 101, 102, 103])
    assert outputs[1].filter("doc_id = 106").first().lang == "bb"
    assert language_filtered - exact_deduped == Counter([0, 2])
    assert exact_deduped - near_deduped == Counter([105])
    assert mixed[106] == 3 and mixed.keys() <= near_deduped.keys()
    assert encoded == mixed


def test_long_text_passes_all_stages_unchanged(spark):
    text = random_text(1, 20_000)
    docs = make_df(spark, SCHEMA, [(1, text, "aa")])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
    (row,) = docs.collect()
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_language_filter_without_labels_keeps_texts_with_letters(spark):
    docs = make_df(spark, SCHEMA, [(1, "kalo"), (2, "12"), (3, None)])
    filtered = corpus_pipeline.filter_by_language(spark, docs, "unused")
    assert [row.doc_id for row in filtered.collect()] == [1]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_df(spark, SCHEMA, []), ""
        ).collect()
        == []
    )


def test_sample_data_tokens_decode_to_distinct_documents(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small_dir, "documents")
    }
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    output_ids = {row.doc_id for row in rows}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 2
    )
