"""End-to-end CLI tests, from CSV exports to printed and stored results."""

import pytest

from cartlake.cli import main
from cartlake.kpi.queries import payment_mix
from cartlake.registry import all_queries
from cartlake.sources.schemas import SCHEMAS
from cartlake.sql_specs import sql_for
from tests import awkward
from tests.support import assert_same_rows, expected_rows, write_csv, write_file


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_builds_lake_by_layer_and_runs_queries(spark, run, tmp_path, awkward_dir):
    for name in SCHEMAS:
        file_name = "names" if name == "translation" else name
        write_csv(tmp_path / "0_raw" / f"{file_name}.csv", name, awkward.TABLES[name])
    file_args = ["--file", "translation=names.csv"]

    assert "reports: wrote table_overview" in run("bronze", tmp_path, *file_args)
    assert "silver: wrote orders" in run("silver", tmp_path)
    assert "kpi_top_sellers" in run("report", tmp_path)
    assert run("gold", tmp_path) == "gold: wrote sales\n"
    assert run("build", tmp_path, *file_args).count("already current") == 3

    run("query", "kpi.payment_mix", tmp_path, "--output", tmp_path / "mix")
    output_df = spark.read.parquet(str(tmp_path / "mix"))
    assert_same_rows(output_df, expected_rows(sql_for(payment_mix), awkward_dir))

    assert (
        run("bronze", tmp_path, "--tables", "order_updates")
        == "bronze: wrote order_updates\n"
    )
    assert "2025-01" in run(
        "query", "jobs.gold_sales_refresh", tmp_path, "--store-dir", tmp_path
    )
    assert "2025-01" in run("query", "kpi.monthly_revenue", tmp_path)


def test_stream_processes_available_data_and_terminates(spark, run, tmp_path):
    feed_dir = tmp_path / "feed"
    table_dir = tmp_path / "table"
    write_file(feed_dir / "first.parquet", "order_updates", awkward.ORDER_UPDATES)
    args = [
        "--updates",
        feed_dir,
        "--table",
        table_dir,
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    run("stream", "update-volume", *args)
    assert spark.read.parquet(str(table_dir)).count() == 7


def test_lists_every_query_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions.keys() == all_queries().keys()


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "kpi.unknown", "lake"],
        ["query", "kpi.scorecard", "lake", "--cutoff", "2024-01-01"],
        ["build", "lake", "--file", "orders"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)


@pytest.mark.parametrize(
    ("command", "reason"), [("build", "no CSV file"), ("gold", "unfinished")]
)
def test_missing_input_exits_with_error_message(run, tmp_path, command, reason):
    with pytest.raises(SystemExit, match=reason):
        run(command, tmp_path)
