"""Tests for DartMinHash estimates, and for near deduplication against an all-pairs reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlake.llm import queries, shingles
from cartlake.llm.darts import dart_signatures
from cartlake.llm.near_dedup import near_duplicates
from tests.llm.corpus import (
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def brute_force(texts):
    """Cluster texts by comparing each one with every earlier text that shares a shingle."""
    bags, clusters, inverted_index = {}, {}, defaultdict(list)
    for doc_id, text in texts:
        bags[doc_id], clusters[doc_id] = bag(text), {doc_id}
        for other in {
            other for shingle in bags[doc_id] for other in inverted_index[shingle]
        }:
            if (
                other not in clusters[doc_id]
                and weighted_jaccard(bags[doc_id], bags[other]) >= 0.8
            ):
                merged = clusters[doc_id] | clusters[other]
                clusters |= dict.fromkeys(merged, merged)
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def compute_signatures(*sets, coordinates):
    entries = [
        (n, *entry)
        for n, weighted_set in enumerate(sets)
        for entry in weighted_set.items()
    ]
    set_indices, elements, weights = map(np.array, zip(*entries))
    return dart_signatures(
        set_indices, elements.astype(np.uint64), weights, len(sets), coordinates
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ({1: 3}, {1: 5}),
        ({1: 0.25, 2: 1.5}, {1: 0.75, 3: 0.1}),
        ({1: 1000, 2: 1}, {1: 700, 3: 200}),
        (dict.fromkeys(range(9000), 1), dict.fromkeys(range(1000, 10_000), 1)),
        ({1: 1}, {2: 1}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(a, b):
    sig_a, sig_b = compute_signatures(a, b, coordinates=8000)
    assert (sig_a == sig_b).mean() == pytest.approx(
        weighted_jaccard(Counter(a), Counter(b)), abs=0.02
    )


def test_signature_is_independent_of_batch():
    single = compute_signatures({7: 2, 8: 1}, coordinates=125)[0]
    _, empty, batched = compute_signatures({1: 500}, {}, {8: 1, 7: 2}, coordinates=125)
    assert single.all() and (single == batched).all() and not empty.any()


def test_exact_similarity_across_multiple_column_chunks(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 300)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    sets = shingles.shingle_bags(texts, 5).occurrences()
    expected = [
        [weighted_jaccard(bag(a), bag(b)) >= 0.4 for b in texts[15:]]
        for a in texts[:15]
    ]
    assert shingles.are_similar(sets[:15], sets[15:], 0.4).tolist() == expected


def test_chains_skewed_clusters_and_boilerplate_match_brute_force(spark):
    rng = random.Random(1)
    variants = [
        apply_random_edits(random_text(1, 130), rng.randrange(1, 5), rng)
        for _ in range(150)
    ]
    edit_chain = [random_text(2, 100)]
    for _ in range(60):
        edit_chain.append(
            apply_random_edits(rng.choice(edit_chain[-4:]), rng.randrange(1, 4), rng)
        )
    boilerplate = [
        f"{random_text(3, 80)} {random_text(100 + n, 5 + n % 40)}" for n in range(80)
    ]
    texts = (
        variants
        + edit_chain
        + boilerplate
        + variants[:1] * 100
        + [random_text(n, 60) for n in range(10, 30)]
    )
    rng.shuffle(texts)
    result = near_duplicates(documents(spark, texts), block_shingles=10_000)
    assert_same_rows(result, brute_force(enumerate(texts)))


def test_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    words = [f"w{n}" for n in range(14)]
    at_threshold = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    same_shingles_different_counts = ["la " * 50, "la " * 55, "la " * 100]
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "a b c",
        long_text,
        f"{long_text} more",
    ]
    rows = list(enumerate(texts + at_threshold + same_shingles_different_counts))
    docs = make_df(
        spark, "doc_id long, text string", [*rows, rows[9], rows[5], (None, "a b")]
    )
    result = near_duplicates(
        with_clashing_columns(docs, "id bag bucket clan kept _text")
    )
    assert_same_rows(result, brute_force(rows))


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, medium_dir):
    texts = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(medium_dir, "documents")
    ]
    assert_same_rows(queries.near_copies(spark, medium_dir), brute_force(texts))
