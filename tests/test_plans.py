"""Tests for the physical plan properties that determine query scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cartlake.analytics import queries as analytics
from cartlake.jobs.feeds import export_date_filter
from cartlake.kpi import queries as kpi
from cartlake.kpi import reports
from cartlake.operators import joins
from cartlake.operators.joins import join_aggregate, bloom_prefilter
from cartlake.plans import gold
from cartlake.plans import queries as plans
from cartlake.quality import profile
from cartlake.quality import queries as quality
from cartlake.session import temporary_settings
from cartlake.sources.lake import Snapshot
from cartlake.sources.schemas import SOURCE_SCHEMAS
from cartlake.sources.scratch import materialize
from tests.awkward import order
from tests.support import final_plan, make_df

# Thresholds that make a few megabytes behave like a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def scanned_tables(plan):
    return sorted(
        re.findall(r"raw_(\w+)\.parquet", plan.partition("== Initial Plan ==")[0])
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = final_plan(kpi.delivery_summary(spark, small_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,review_score:int>" in plan


def test_unused_silver_tables_and_columns_are_pruned(spark, small_dir):
    plan = final_plan(kpi.revenue_by_state(spark, small_dir))
    assert scanned_tables(plan) == ["customers", "orders", "payments"]
    assert "order_approved_at" not in plan


def test_null_counts_scans_each_table_once(spark, small_dir):
    plan = final_plan(quality.null_counts(spark, small_dir))
    assert scanned_tables(plan) == sorted(SOURCE_SCHEMAS)


def test_scorecard_scans_each_source_once_per_gold_table(spark, small_dir):
    scanned_once = [
        "order_items",
        "payments",
        "products",
        "reviews",
        "sellers",
        "translation",
    ]
    plan = final_plan(kpi.scorecard(spark, small_dir)).partition("== Initial Plan ==")[
        2
    ]
    assert scanned_tables(plan) == sorted([*scanned_once, "orders", "orders"])


def test_report_aggregates_sales_by_month_and_type_in_one_pass(
    spark, small_dir, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(reports, "materialize", materialize_spy)
    inputs = (
        plans.gold_sales_items,
        plans.gold_deliveries_reviews,
        plans.gold_products_sellers,
    )
    reports.analyst_report(*(query(spark, small_dir) for query in inputs))
    assert len(row_counts) == 2 and max(row_counts) <= 24


def test_export_date_filter_is_pushed_down(spark, small_dir):
    batch = (
        Snapshot(spark, small_dir)
        .read("order_updates")
        .filter(export_date_filter([date(2025, 1, 9)]))
    )
    plan = final_plan(batch)
    assert "GreaterThanOrEqual(exported_at,2025-01-09" in plan
    assert "LessThan(exported_at,2025-01-10" in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in final_plan(kpi.top_sellers(spark, small_dir))
    plan = final_plan(kpi.top_sellers_by_category(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        plans.silver_orders,
        plans.silver_customers,
        plans.gold_products_sellers,
        kpi.scorecard,
        analytics.order_facts,
        analytics.seller_track_record,
    ],
)
def test_large_tables_avoid_broadcasts_cartesian_joins_and_python_udfs(
    spark, small_dir, query
):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        assert not re.search(
            "Broadcast|Cartesian|Python", final_plan(query(spark, small_dir))
        )


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 100_000, 1, 8).select(
        key, F.md5(F.col("id").cast("string")).alias("tag")
    )
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        joined = join_aggregate(df, df.groupBy("key").count(), "key")
        assert "skew=true" in final_plan(joined.agg(F.max("tag"), F.sum("count")))


@pytest.mark.parametrize("words", [2, joins.SIEVE_WORDS])
def test_bloom_prefilter_runs_before_shuffle_and_preserves_results(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        keys = spark.range(0, 9000, 7)
        joined = bloom_prefilter(spark.range(5000), keys, "id").join(keys, "id")
        assert sorted(row.id for row in joined.collect()) == list(range(0, 5000, 7))
        plan = final_plan(joined)
    assert plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")


def test_sales_items_distributes_large_order_across_partitions_without_losing_rows(
    spark,
):
    orders = make_df(spark, "orders", [order("huge", "c", "delivered", "2024-01-01")])
    payments = make_df(spark, "payments", [("huge", 1, "voucher", 1, 1.0)] * 2000)
    items = make_df(spark, "order_items", [("huge", 1, "p", "s", None, 2.0)] * 3000)

    sales = gold.sales_items(orders, payments, items)
    partition_sizes = [
        size for _, size in sales.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 3000
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("sieve_words", [1, joins.SIEVE_WORDS])
def test_duplicate_checks_count_wide_rows_that_skip_shuffle(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    duplicates = [
        (0, "same"),
        (0, "same"),
        (1, "other"),
        (None, None),
        (None, None),
        (None, "same"),
    ]
    tables = {
        "notes": make_df(
            spark, "id long, text string", [*enumerate(["same"] * 50), *duplicates]
        )
    }
    wide_table_keys = {"notes": "id"}
    assert profile.duplicate_rows(tables, wide_table_keys).first() == (
        "notes",
        56,
        53,
        3,
    )
    key_stats = profile.repeated_keys(
        tables, {"notes": ["id"]}, wide_table_keys
    ).first()
    assert key_stats == ("notes", "id", 51, 3, 2, 3)
