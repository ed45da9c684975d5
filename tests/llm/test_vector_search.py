"""Tests for M-tree vector search against a brute-force baseline."""

import numpy as np
import pytest

from cartlake.llm import queries
from cartlake.llm.mtree import KnnSearch, build_pages
from cartlake.llm.vector_search import build_index, top_k
from tests.llm.corpus import assert_matches_sql, with_clashing_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors, query_ids, k):
    rows = []
    for query in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query], v)) for n, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query}, key=lambda n: (-scores[n], n))[:k]
        rows += [(query, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


@pytest.mark.parametrize(
    "largest, dimensions, capacity", [(1, 3, 2), (40, 2, 5), (2**29, 4, 8)]
)
def test_single_tree_search_is_exact_with_ties_and_large_scores(
    largest, dimensions, capacity
):
    rng = np.random.default_rng(largest)
    ids = rng.permutation(300) - 100
    vectors = rng.integers(-largest, largest + 1, (300, dimensions))
    search = KnnSearch(build_pages(ids, vectors, capacity), ids[:60], vectors[:60], k=4)
    assert search.run().all()
    expected = brute_force(
        dict(zip(ids.tolist(), vectors.tolist())), ids[:60].tolist(), 4
    )
    assert list(zip(search.ids.ravel(), search.scores.ravel())) == [
        row[2:] for row in expected
    ]


def test_pruning_skips_most_inner_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.choice([-100, 100], (50, 32))
    vectors = centroids[rng.integers(50, size=5000)] + rng.integers(-5, 6, (5000, 32))
    ids = np.arange(5000)
    search = KnnSearch(build_pages(ids, vectors, 32), ids[:200], vectors[:200], k=5)
    search.run()
    assert search.computed < 0.25 * 200 * 5000


def test_top_k_handles_skew_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(1).integers(-9, 10, (240, 5))
    matrix[::3] = 9
    vectors = dict(enumerate(matrix.tolist()))
    df = with_clashing_columns(
        make_df(spark, SCHEMA, vectors.items()), "shard block score rank"
    )
    index = build_index(df, page_entries=4, shard_rows=70)
    actual = top_k(index, df.filter("vec_id < 40"), k=5, block_rows=15)
    assert index.shards == 4
    assert_same_rows(actual, brute_force(vectors, range(40), 5))


def test_top_k_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    vectors = {1: [1, 2, 3], 2: [-4], 3: [], 4: [0, 0, 0]}
    dirty_rows = [(1, [1, 2, 3]), (5, None), (6, [None]), (None, [1])]
    df = make_df(spark, SCHEMA, [*vectors.items(), *dirty_rows])
    assert_same_rows(top_k(build_index(df), df, k=5), brute_force(vectors, vectors, 5))


def test_top_k_is_empty_without_queries_or_candidates(spark):
    empty_df = make_df(spark, SCHEMA, [])
    one_row_df = make_df(spark, SCHEMA, [(1, [2, 3])])
    for candidate_df, query_df in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert top_k(build_index(candidate_df), query_df, k=2).collect() == []


def test_non_finite_embeddings_are_excluded(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        [float("nan"), 1],
        [float("-inf"), 1],
        None,
        [None, 1],
        [-3.0, 0.7],
    ]
    df = make_df(
        spark, "vec_id long, embedding array<float>", zip(range(0, 300, 50), vectors)
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    score = 128 * -768 + -1 * 179
    actual = queries.best_inner_products(spark, str(tmp_path))
    assert_same_rows(actual, [(0, 1, 250, score), (250, 1, 0, score)])


def test_best_inner_products_matches_sql(spark, large_dir):
    assert_matches_sql(spark, queries.best_inner_products, large_dir, "embeddings")
