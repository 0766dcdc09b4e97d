"""Command-line interface for running queries, SQL statements and jobs that write tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfcast.dashboards.serving import execute_sql
from shelfcast.ingest.load import FEEDS, load_feed, read_initial_rows
from shelfcast.models.catalog import Catalog
from shelfcast.plans.backfill import backfill_sales
from shelfcast.plans.refresh import refresh
from shelfcast.plans.release import run_gated_release
from shelfcast.quality.families import FAMILIES
from shelfcast.quality.rules import FAIL, PASS
from shelfcast.registry import QUERIES
from shelfcast.session import build_session
from shelfcast.sources.readers import read_payload_files
from shelfcast.streaming.forecasts import ForecastMape
from shelfcast.streaming.sales import SalesLoad, StockAlerts
from shelfcast.streaming.weather import MonthlyWeather, StationOutages, WeatherLag

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_STREAM_JOBS_BY_NAME = {
    job.name: job
    for job in (
        SalesLoad,
        StockAlerts,
        ForecastMape,
        MonthlyWeather,
        WeatherLag,
        StationOutages,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _run_list(_: argparse.Namespace) -> int:
    for name, query in QUERIES.items():
        print(f"{name:32} {inspect.getdoc(query)}")
    return 0


def _run_query(arguments: argparse.Namespace) -> int:
    query = QUERIES[arguments.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": arguments.output_dir} if writes_tables else {}
    _save_or_show(
        query(build_session(arguments.master), arguments.data_dir, **options), arguments
    )
    return 0


def _run_sql(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    tables_dir = arguments.output_dir or arguments.data_dir
    _save_or_show(
        execute_sql(spark, tables_dir, arguments.statement, arguments.data_dir),
        arguments,
    )
    return 0


def _run_load(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    feed = _FEEDS_BY_NAME[arguments.feed]
    payloads = read_payload_files(spark, arguments.folder, feed.payloads)
    initial_rows = read_initial_rows(
        spark, feed, arguments.data_dir or arguments.output_dir
    )
    load_feed(feed, payloads, arguments.output_dir, initial_rows)
    return 0


def _run_stream(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    job = _STREAM_JOBS_BY_NAME[arguments.name].over(
        spark, arguments.data_dir, arguments.output_dir
    )
    job.start(
        arguments.folder, arguments.files_per_batch, arguments.every
    ).awaitTermination()
    return 0


def _run_refresh(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    result = refresh(
        spark, arguments.data_dir, arguments.output_dir, arguments.run_time
    )
    result.summary().show(truncate=False)
    if result.passed:
        return 0
    result.failed_tests.show(truncate=False)
    return 1


def _run_release(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    dirs = (arguments.data_dir, arguments.output_dir)
    results = run_gated_release(spark, *dirs, arguments.run_time, arguments.block)
    results.where(results.status != PASS).show(results.count(), truncate=False)
    return 0 if results.where(results.status == FAIL).isEmpty() else 1


def _run_backfill(arguments: argparse.Namespace) -> int:
    payloads = Catalog(build_session(arguments.master), arguments.data_dir)[
        "sales_payloads"
    ]
    backfill_sales(payloads, arguments.output_dir, arguments.years, arguments.run)
    return 0


def _save_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save_to:
        rows.write.save(arguments.save_to, arguments.format, header=True)
    else:
        rows.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    spark_opts = argparse.ArgumentParser(add_help=False)
    spark_opts.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )

    input_opts = argparse.ArgumentParser(add_help=False, parents=[spark_opts])
    input_opts.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )

    result_opts = argparse.ArgumentParser(add_help=False, parents=[input_opts])
    result_opts.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    result_opts.add_argument(
        "--save-to", metavar="FOLDER", help="write the result to this new folder"
    )
    result_opts.add_argument(
        "--format", choices=["parquet", "csv", "json", "orc"], default="parquet"
    )

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output-dir", required=True, help="folder of the stored tables"
    )

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _run_list, "list the queries")

    query_parser = add_command("query", _run_query, "run a query", result_opts)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output-dir", help="where tables are stored; scratch space by default"
    )

    sql_parser = add_command(
        "sql", _run_sql, "run SQL over the sources, models and histories", result_opts
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--output-dir", help="where tables were stored; the data folder by default"
    )

    load_parser = add_command(
        "load",
        _run_load,
        "load a folder of fetched JSON files",
        spark_opts,
        output_opts,
    )
    load_parser.add_argument("feed", choices=_FEEDS_BY_NAME)
    load_parser.add_argument("folder")
    load_parser.add_argument(
        "--data-dir", help="has the table to start from, if not the output folder"
    )

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "load, build, test and snapshot",
        input_opts,
        output_opts,
    )
    refresh_parser.add_argument(
        "--run-time", required=True, type=datetime.fromisoformat
    )

    release_parser = add_command(
        "release",
        _run_release,
        "a refresh with all kinds of tests",
        input_opts,
        output_opts,
    )
    release_parser.add_argument(
        "--run-time", required=True, type=datetime.fromisoformat
    )
    release_parser.add_argument(
        "--block",
        nargs="+",
        default=(),
        choices=FAMILIES,
        help="further tests that block",
    )

    backfill_parser = add_command(
        "backfill", _run_backfill, "load sales year by year", input_opts, output_opts
    )
    backfill_parser.add_argument(
        "--years", type=int, nargs="+", help="by default all from 2019 on"
    )
    backfill_parser.add_argument(
        "--run", default="backfill", help="name under which progress is kept"
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "process the Parquet files in a folder",
        input_opts,
        output_opts,
    )
    stream_parser.add_argument("name", choices=_STREAM_JOBS_BY_NAME)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser
