"""Build a marketplace lake, keep it current and query it."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cartlake.jobs import layer_reports, medallion
from cartlake.operators.merge import compact
from cartlake.registry import all_queries
from cartlake.session import start_session
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SCHEMAS, SOURCE_SCHEMAS
from cartlake.sources.table import StoredTable, UnfinishedTableError
from cartlake.streaming import lake_tables, order_feed
from cartlake.streaming.runner import StreamTarget

# Each streaming job with the folders that it reads, in the order of its arguments.
STREAMS = {
    "reviews": (lake_tables.load_reviews, ["reviews"]),
    "zip-positions": (lake_tables.track_zip_positions, ["geolocation"]),
    "monthly-revenue": (lake_tables.track_monthly_revenue, ["orders", "payments"]),
    "deliveries-reviews": (
        lake_tables.match_deliveries_and_reviews,
        ["orders", "reviews"],
    ),
    "order-status": (order_feed.track_order_status, ["updates"]),
    "update-volume": (order_feed.track_update_volume, ["updates"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (FileNotFoundError, UnfinishedTableError) as error:
        raise SystemExit(f"cartlake: {error}") from error


def _build(arguments: Namespace) -> None:
    """Turn the CSV exports in LAKE/0_raw into bronze, silver and gold; resumes after a stop."""
    layers = medallion.build_lake(
        _open_lake(arguments), arguments.rebuild, arguments.buckets
    )
    for layer, written in layers.items():
        _print_layer_status(layer, written)


def _bronze(arguments: Namespace) -> None:
    """Load the CSV exports into bronze, and report on their sizes, schemas and join keys."""
    lake = _open_lake(arguments)
    names = arguments.tables or SOURCE_SCHEMAS
    _print_layer_status(
        "bronze", medallion.load_bronze(lake.raw, lake.bronze, names, arguments.rebuild)
    )
    if not arguments.tables:
        _print_layer_status(
            "reports", layer_reports.report_on_bronze(lake.bronze, lake.reports)
        )


def _silver(arguments: Namespace) -> None:
    """Report on the quality of bronze, then type, repair and enrich it."""
    lake = _open_lake(arguments)
    _print_layer_status(
        "reports", layer_reports.report_on_cleaning(lake.bronze, lake.reports)
    )
    written = medallion.build_silver(
        lake.bronze, lake.silver, arguments.rebuild, arguments.buckets
    )
    _print_layer_status("silver", written)


def _gold(arguments: Namespace) -> None:
    """Join the stored silver tables into the tables for analysis."""
    lake = _open_lake(arguments)
    _print_layer_status(
        "gold", medallion.build_gold(lake.silver, lake.gold, rebuild=arguments.rebuild)
    )


def _report(arguments: Namespace) -> None:
    """Store gold with item-level sales, then store and print the analysts' KPI report."""
    report = layer_reports.report_on_gold(_open_lake(arguments), arguments.rebuild)
    report.orderBy("kpi", "label").show(report.count(), truncate=False)


def _compact(arguments: Namespace) -> None:
    """Fold a merged table's waiting changes into its files, for readers of plain Parquet."""
    compact(StoredTable(_create_session(arguments), arguments.table))


def _list(_: Namespace) -> None:
    """List the queries."""
    print(
        "\n".join(
            f"{name:40}{_get_doc_summary(query)}"
            for name, query in all_queries().items()
        )
    )


def _query(arguments: Namespace) -> None:
    """Run a query on a lake or snapshot folder, and print or store its result."""
    query = all_queries()[arguments.name]
    given = {"store_dir": arguments.store_dir, "cutoff": arguments.cutoff}
    options = {name: value for name, value in given.items() if value}
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{arguments.name} takes no {' or '.join(sorted(unknown))}")
    result = query(_create_session(arguments), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _stream(arguments: Namespace) -> None:
    """Keep a table current as files land."""
    start, sources = STREAMS[arguments.job]
    folders = [getattr(arguments, source) for source in sources]
    target = StreamTarget(arguments.table, arguments.checkpoint, arguments.interval)
    start(_create_session(arguments), *folders, target).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    _add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Namespace], None]) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        summary = _get_doc_summary(run)
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(run=run)
        return added

    layers = {run: command(run) for run in (_build, _bronze, _silver, _gold, _report)}
    for layer in layers.values():
        layer.add_argument("lake", metavar="LAKE", help="the lake's base folder")
        layer.add_argument(
            "--rebuild", action="store_true", help="also rewrite current tables"
        )
    for run in (_build, _bronze):
        _add_key_value_option(
            layers[run], "--file", "TABLE=GLOB", "a table's files within 0_raw"
        )
    for run in (_build, _silver):
        layers[run].add_argument(
            "--buckets", type=int, help="files to spread silver's orders over"
        )
    layers[_bronze].add_argument(
        "--tables", nargs="+", choices=SCHEMAS, help="load only these"
    )
    command(_compact).add_argument(
        "table", metavar="TABLE", help="the folder of the table"
    )
    command(_list)
    _add_query_arguments(command(_query))
    _add_stream_arguments(command(_stream))
    return parser


def _add_query_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", metavar="NAME", choices=all_queries(), help="as `list` shows it"
    )
    parser.add_argument("data_dir", metavar="FOLDER", help="a lake or a snapshot")
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument("--store-dir", help="where a job or model keeps what it stores")
    parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="where a model's past ends"
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    jobs = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, (start, sources) in STREAMS.items():
        job = jobs.add_parser(name, help=_get_doc_summary(start))
        for source in sources:
            job.add_argument(
                f"--{source}", required=True, help=f"the folder of {source} files"
            )
        job.add_argument(
            "--table", required=True, help="the folder of the table to keep"
        )
        job.add_argument(
            "--checkpoint", required=True, help="the folder for the job's progress"
        )
        job.add_argument(
            "--interval", help="such as '5 minutes'; without it, catch up and end"
        )


def _add_key_value_option(
    parser: ArgumentParser, flag: str, shape: str, meaning: str
) -> None:
    def pair(text: str) -> list[str]:
        if "=" not in text:
            raise ArgumentTypeError(f"expected {shape}")
        return text.split("=", 1)

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=shape, help=meaning
    )


def _create_session(arguments: Namespace) -> SparkSession:
    return start_session(arguments.master, dict(arguments.conf))


def _open_lake(arguments: Namespace) -> Lake:
    return Lake(
        _create_session(arguments), arguments.lake, dict(getattr(arguments, "file", []))
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _print_layer_status(layer: str, written: Sequence[str]) -> None:
    print(
        f"{layer}: wrote {', '.join(written)}"
        if written
        else f"{layer}: already current"
    )
