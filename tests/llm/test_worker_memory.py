"""Tests for Python worker memory usage during and after text operator execution."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from cartlake.llm import tasks
from cartlake.llm.bpe import Encoder
from cartlake.llm.language import LanguageModel
from tests.llm.corpus import documents, random_text
from tests.support import arrow_table, assert_same_rows, make_df


def measure_retained_bytes(func: Callable[[], object]) -> int:
    """Return the bytes of Python, NumPy and Arrow memory retained after calling `func`."""
    arrow_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        func()
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_before
        )
    finally:
        tracemalloc.stop()


def test_word_scoring_retains_less_memory_than_model_size(spark):
    uses = [{"language": 0, "gain": 1.0}]
    rows = [{"order": 0, "feature": f"word{n}", "uses": uses} for n in range(100_000)]
    schema = "order int, feature string, uses array<struct<language int, gain float>>"
    model = LanguageModel(
        ["aa"], arrow_table(rows, StructType.fromDDL(schema)), max_ngram=2
    )
    assert (
        measure_retained_bytes(lambda: model.word_scores(["word7"]))
        < model.features.nbytes
    )
    assert model.word_scores(["word7", "other"]).tolist() == [[1.0, 0.0]]


def test_segment_cache_stays_within_memory_budget():
    encoder = Encoder({bytes([byte]): byte for byte in range(256)})
    word_count = 300_000
    text = "".join(f" {n}" for n in range(word_count)).encode()
    assert (
        measure_retained_bytes(lambda: encoder.encode(pa.array([text])))
        < 100 * word_count
    )
    assert len(encoder) == word_count
    assert encoder.encode(pa.array([text])).to_pylist() == [list(text)]


def test_arrow_uses_system_allocator_within_task(spark):
    def get_allocator(batch):
        return {"pool": [pa.default_memory_pool().backend_name] * len(batch)}

    docs = documents(spark, ["kalo"])
    actual = tasks.map_texts(docs, "text", get_allocator, "pool string", ["doc_id"])
    assert actual.collect() == [(0, "system")]


def test_passthrough_text_is_passed_to_function_as_utf8(spark):
    def echo(batch):
        return {"seen": batch[tasks.TEXT_COLUMN]}

    docs = documents(spark, ["ölz", None, ""]).coalesce(1)
    actual = tasks.map_texts(docs, "text", echo, "seen binary", ["text"])
    expected = [("ölz", "C3B66C7A"), (None, ""), ("", "")]
    assert_same_rows(actual.select("text", F.hex("seen")), expected)


def test_language_filter_sends_each_text_to_python_once(spark, monkeypatch):
    def spy_map_batches(df, *args, map_batches=tasks.map_batches):
        sent_rows.extend(df.collect())
        return map_batches(df, *args)

    sent_rows, row = [], (1, random_text(1, 50), "aa")
    monkeypatch.setattr(tasks, "map_batches", spy_map_batches)
    docs = make_df(spark, "doc_id long, text string, lang string", [row])
    assert corpus_pipeline.filter_by_language(spark, docs, "").collect() == [row]
    assert repr(sent_rows).count(row[1]) == 1
