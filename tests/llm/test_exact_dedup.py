"""Tests for exact deduplication against a reference that groups by full text."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cartlake.llm import exact_dedup, queries
from cartlake.llm.exact_dedup import exact_duplicates
from cartlake.session import temporary_settings
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def brute_force(texts, fold=False):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        groups[content.lower() if fold else content].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    ]


def random_short_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(15))) for _ in range(count)
    ]


def test_identical_blocks_get_same_id_across_partitions(spark):
    texts = random_short_texts(200) + ["the hot text"] * 100
    with temporary_settings(spark, SMALL_BATCH_SETTINGS):
        result = exact_duplicates(documents(spark, texts), block_bytes=2)
    assert_same_rows(result, brute_force(texts))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda *columns: F.hash(*columns) % 2
    )
    texts = random_short_texts(60)
    with temporary_settings(spark, SMALL_BATCH_SETTINGS):
        result = exact_duplicates(documents(spark, texts), block_bytes=4)
    assert_same_rows(result, brute_force(texts))


def test_edge_case_texts_with_ascii_only_case_folding(spark):
    long_text = random_text(1, 150_000)
    texts = [
        None,
        "",
        " ",
        "\x00",
        "Éa",
        "éA",
        "ÉA",
        "K",
        "K",
        "k",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "name parts position content kept"
    )
    result = exact_duplicates(docs, fold_ascii_case=True, block_bytes=300_000)
    assert_same_rows(result, brute_force(texts, fold=True))


def test_duplicate_rows_count_once_and_non_null_id_is_preferred(spark):
    rows = [(1, "abcd"), (1, "abcd"), (None, "abcd"), (None, "x"), (2, "ABCD")]
    result = exact_duplicates(
        make_df(spark, "doc_id long, text string", rows), block_bytes=2
    )
    expected = [
        (1, 1, 2, True),
        (None, 1, 2, False),
        (None, None, 1, True),
        (2, 2, 1, True),
    ]
    assert_same_rows(result.drop("text_sha256"), expected)


def test_empty_input(spark):
    assert exact_duplicates(documents(spark, []), fold_ascii_case=True).collect() == []


def test_sample_data_matches_sql(spark, medium_dir):
    assert_matches_sql(spark, queries.exact_copies, medium_dir, "documents")
