"""Tests that streaming jobs match batch results despite restarts and micro-batch replays."""

from functools import partial
from pathlib import Path

import pytest

from cartlake.plans import queries as plans
from cartlake.plans.gold import MONTH
from cartlake.session import temporary_settings
from cartlake.sources.lake import Snapshot
from cartlake.sql_specs import sql_for
from cartlake.streaming import lake_tables, order_feed
from cartlake.streaming.runner import StreamTarget
from tests import awkward
from tests.awkward import at
from tests.support import (
    assert_same_rows,
    expected_rows,
    final_plan,
    make_df,
    padded,
    write_csv,
    write_file,
)


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Stream the edge-case rows in two batches, deleting each commit log entry to force replay."""
    target = StreamTarget(
        str(tmp_path / "table"), str(tmp_path / "checkpoint"), state_partitions=2
    )

    def run(job, *names, args=(), write=write_file):
        def run_stream():
            job(
                spark, *args, *[str(tmp_path / name) for name in names], target
            ).awaitTermination()

        for batch in (0, 1):
            for name in names:
                write(
                    tmp_path / name / f"wave{batch}",
                    name,
                    awkward.TABLES[name][batch::2],
                )
            run_stream()
            for commit_file in (f"{batch}", f".{batch}.crc"):
                Path(target.checkpoint_dir, "commits", commit_file).unlink()
        run_stream()
        return target.table(spark).read()

    return run


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reviews_are_loaded_exactly_once(run_with_stops, line_end):
    write = partial(write_csv, line_end=line_end)
    actual = run_with_stops(lake_tables.load_reviews, "reviews", write=write)
    assert_same_rows(actual, padded("reviews", awkward.REVIEWS))


def test_stream_started_on_empty_dir_handles_mixed_line_endings(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    target = StreamTarget(
        str(tmp_path / "table"), str(tmp_path / "state"), "100 milliseconds"
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        query = lake_tables.load_reviews(spark, str(landing_dir), target)
    try:
        for name, line_end in {"first": "\r\n", "second": "\n"}.items():
            write_csv(tmp_path / name, "reviews", awkward.REVIEWS, line_end)
            (tmp_path / name).rename(landing_dir / name)
        # The first call may return based on a directory listing that predates the new files.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(target.table(spark).read(), padded("reviews", awkward.REVIEWS) * 2)


def test_review_control_totals(spark):
    totals = lake_tables.review_control_totals(
        make_df(spark, "reviews", awkward.REVIEWS[:5])
    )
    expected = [
        ("2024-03", 2, 1, 2, 46, 2),
        ("2024-01", 1, 1, 1, 8, 5),
        ("2024-04", 1, 1, 0, 0, 9),
    ]
    assert_same_rows(totals, [*expected, (None, 1, 1, 1, 1, 0)])


def test_zip_positions_weight_points_equally(run_with_stops, awkward_dir):
    actual = run_with_stops(lake_tables.track_zip_positions, "geolocation")
    statement = """SELECT geolocation_zip_code_prefix, count(*), avg(geolocation_lat),
                   avg(geolocation_lng) FROM raw_geolocation GROUP BY ALL"""
    assert_same_rows(
        actual.drop(lake_tables.BUCKET), expected_rows(statement, awkward_dir)
    )


def test_monthly_revenue_equals_gold_sales(spark, run_with_stops, awkward_dir):
    orders_dir = Snapshot(spark, awkward_dir).path("orders")
    actual = run_with_stops(
        lake_tables.track_monthly_revenue, "payments", args=[orders_dir]
    )
    statement = f"""SELECT month_year, payment_type, count(*), sum(payment_value)
                    FROM ({sql_for(plans.gold_sales)}) GROUP BY ALL"""
    assert_same_rows(actual, expected_rows(statement, awkward_dir))


def test_reviews_join_orders_regardless_of_arrival_order(run_with_stops, awkward_dir):
    actual = run_with_stops(
        lake_tables.match_deliveries_and_reviews, "orders", "reviews"
    )
    expected = expected_rows(sql_for(plans.gold_deliveries_reviews), awkward_dir)
    assert_same_rows(actual.drop("review_id"), expected)


def test_stale_update_does_not_overwrite_newer_status(run_with_stops):
    actual = run_with_stops(order_feed.track_order_status, "order_updates")
    expected = [
        ("o2", "canceled", at("2025-01-03"), False, at("2025-01-02"), 2),
        ("o5", "shipped", at("2025-01-05"), False, at("2025-01-05"), 2),
        ("o7", None, at("2025-01-07"), False, at("2025-01-07"), 1),
        ("new", "delivered", at("2025-02-21"), True, at("2025-01-08"), 2),
    ]
    assert_same_rows(actual.drop(MONTH), expected)


def test_update_volume_counts_late_updates_and_ignores_duplicates(run_with_stops):
    actual = run_with_stops(order_feed.track_update_volume, "order_updates")
    expected = [
        ("2025-01-02", "delivered", 1, 1, 49 * 86_400),
        ("2025-01-03", "canceled", 1, 0, 3600),
        ("2025-01-05", None, 1, 0, 86_400),
        ("2025-01-05", "shipped", 1, 1, 86_401),
        ("2025-01-07", None, 1, 0, 0),
        ("2025-01-08", None, 1, 0, 0),
        ("2025-02-21", "delivered", 1, 0, 0),
    ]
    assert_same_rows(actual, [(at(day).date(), *values) for day, *values in expected])


def test_update_volume_deduplicates_across_batches(spark, tmp_path):
    target = StreamTarget(
        str(tmp_path / "table"), str(tmp_path / "state"), max_files_per_batch=1
    )
    for name in ("sent", "resent"):
        write_file(tmp_path / "feed" / name, "order_updates", awkward.ORDER_UPDATES[:1])
    query = order_feed.track_update_volume(spark, str(tmp_path / "feed"), target)
    query.awaitTermination()

    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1]
    assert_same_rows(target.table(spark).read().select("update_count"), [(1,)])


def test_running_stream_updates_table_each_batch_and_cleans_up_scratch(spark, tmp_path):
    points_dir = tmp_path / "points"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    points_dir.mkdir()
    paths_before = set(checkpoint_dir.iterdir())
    target = StreamTarget(
        str(tmp_path / "table"), str(tmp_path / "state"), "100 milliseconds"
    )
    query = lake_tables.track_zip_positions(spark, str(points_dir), target)
    try:
        for count in (1, 2, 3):
            write_file(tmp_path / "next", "geolocation", [("01001", 2.0 * count, None)])
            (tmp_path / "next").rename(points_dir / f"{count}.parquet")
            # The first call may return based on a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
            actual = target.table(spark).read().drop(lake_tables.BUCKET)
            assert_same_rows(actual, [("01001", count, count + 1.0, None)])
    finally:
        query.stop()
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_micro_batch_joins_use_adaptive_query_execution(spark, tmp_path):
    target = StreamTarget(str(tmp_path / "table"), str(tmp_path / "state"))
    query_plans = []
    write_file(tmp_path / "feed" / "first", "payments", awkward.PAYMENTS)

    def capture_plan(batch_df, _):
        query_plans.append(
            final_plan(batch_df.join(batch_df.select("order_id"), "order_id"))
        )

    payments = target.reader(spark, "payments").parquet(str(tmp_path / "feed"))
    target.for_each_batch(payments, "append", capture_plan).awaitTermination()
    assert [plan.split()[0] for plan in query_plans] == ["AdaptiveSparkPlan"]
