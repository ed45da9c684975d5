"""Tests for source mixing: targets against iterative redistribution, and systematic sampling bounds."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from cartlake.llm import queries
from cartlake.llm.mixing import apply_mix, named_weights, plan_mix, repeating_weights
from cartlake.session import temporary_settings
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = repeating_weights([5, 2, 1])


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in redistributed_targets(sizes).items():
        group, rate = by_source[source], target / max(sizes[source], 1)
        assert all(row.source_size == sizes[source] for row in group)
        assert all(row.target == pytest.approx(target) for row in group)
        assert all(row.copies in (math.floor(rate), math.ceil(rate)) for row in group)
        assert all(row.taken == row.copies * row.size for row in group)
        assert abs(sum(row.copies for row in group) - rate * len(group)) < 1
        assert abs(sum(row.taken for row in group) - target) <= max(
            row.size for row in group
        )


def test_skewed_mix_meets_targets_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "", None], [60, 1, 20, 2, 5, 12], k=900
    )
    rows = [(n, "w " * rng.randrange(60), source) for n, source in enumerate(sources)]
    docs = make_df(
        spark, SCHEMA, [*rows, (-1, None, "no words"), (-2, "w " * 100_000, "hot")]
    )
    single_task_rows = plan_mix(docs, WEIGHTS).collect()
    assert_mix_matches_targets(single_task_rows)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(plan_mix(docs.repartition(5), WEIGHTS), single_task_rows)


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\r\n", "a\x0bb\x0cc", "a\xa0b\x1fc d"]
    plan = plan_mix(make_df(spark, SCHEMA, enumerate(texts)), WEIGHTS)
    assert_same_rows(plan.select("doc_id", "size"), enumerate([0, 0, 0, 3, 1]))


def test_named_weights_with_budget_exceeding_repeat_caps(spark):
    docs = make_df(
        spark, SCHEMA, [(1, "w w", "a"), (2, "w", None), (3, "w", "unnamed")]
    )
    plan = plan_mix(docs, named_weights({"a": 1, None: 4}), budget=10, max_repeats=2)
    expected = [(1, 4.0, 2), (2, 2.0, 2), (3, 0.0, 0)]
    assert_same_rows(plan.select("doc_id", "target", "copies"), expected)


def test_apply_mix_replicates_full_rows_with_duplicate_or_null_ids(spark):
    rows = [(1, "w", "a"), (1, "w", "a"), (None, "w", "a"), (2, "w w w", "b")]
    docs = with_clashing_columns(
        make_df(spark, SCHEMA, rows), "copies size row col stratum"
    )
    mixed = apply_mix(docs, plan_mix(docs, named_weights({"a": 1})))
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 4, None: 2}


def test_empty_input_and_null_only_text(spark):
    assert plan_mix(make_df(spark, SCHEMA, []), WEIGHTS).collect() == []
    null_text_plan = plan_mix(make_df(spark, SCHEMA, [(1, None, None)]), WEIGHTS)
    assert_same_rows(null_text_plan, [(1, 0, 0, 0.0, 0, 0, None)])


def test_sample_data_mix_matches_schema_and_targets(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir)
    assert plan.dtypes[:5] == [
        ("doc_id", "bigint"),
        ("size", "bigint"),
        ("source_size", "bigint"),
        ("target", "double"),
        ("taken", "bigint"),
    ]
    assert_mix_matches_targets(plan.collect())
