"""Run the library's jobs from the command line."""

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from pricetrail.crawl import searches
from pricetrail.dashboard.series import get_ordered_series
from pricetrail.errors import PricetrailError
from pricetrail.feed.loading import full_refresh, load_if_missing
from pricetrail.models import views
from pricetrail.models.queries import product_price_history, stg_products
from pricetrail.plans import reports, retention
from pricetrail.plans.end_to_end import run_feed_to_dashboard
from pricetrail.plans.intakes import Tracker
from pricetrail.quality.queries import SAMPLE_ROWS
from pricetrail.session import get_session
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import list_superseded_folders
from pricetrail.streaming.ingest import feed_stream

QUERY_PACKAGES = (
    "models",
    "dashboard",
    "feed",
    "crawl",
    "catalog",
    "analytics",
    "quality",
    "marketplace",
    "plans",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's `queries` module. Each takes (spark, data_dir)."""
    modules = (
        importlib.import_module(f"pricetrail.{name}.queries") for name in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:35}{query.__doc__.splitlines()[0]}")


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _run(args: argparse.Namespace) -> None:
    query = discover_queries().get(args.query)
    if query is None:
        raise PricetrailError(f"There is no query {args.query}; `list` shows them all.")
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(query).parameters:
        raise PricetrailError(
            f"{args.query} keeps no tables; use --save for its result."
        )
    _save_or_show(query(get_session(), args.data_dir, **options), args)


def _sql(args: argparse.Namespace) -> None:
    _save_or_show(
        views.query_models(stg_products(get_session(), args.data_dir), args.question),
        args,
    )


def _series(args: argparse.Namespace) -> None:
    history = product_price_history(get_session(), args.data_dir)
    _save_or_show(get_ordered_series(history, args.names), args)


def _search(args: argparse.Namespace) -> None:
    pages = read_input(get_session(), args.data_dir, "search_pages")
    found, report = searches.search(pages, args.term, args.pages)
    if args.output:
        searches.save_search(found, args.output)
    print(report)
    _save_or_show(found, args)


def _report(args: argparse.Namespace) -> None:
    _save_or_show(reports.report(get_session(), args.data_dir, args.name), args)


def _load(args: argparse.Namespace) -> None:
    spark = get_session()
    raw = Table(spark, f"{args.data_dir}/{views.SOURCE_TABLE}")
    load = load_if_missing if args.if_missing else full_refresh
    print(load(args.feed, raw, Table(spark, f"{args.data_dir}/quarantine")))
    raw.read().show(SAMPLE_ROWS)


def _refresh(args: argparse.Namespace) -> None:
    run_feed_to_dashboard(get_session(), args.feed, args.data_dir)


def _watch(args: argparse.Namespace) -> None:
    feed_stream(get_session(), args.feed, args.data_dir).start(
        args.every
    ).awaitTermination()


def _intake(args: argparse.Namespace) -> None:
    spark, data_dir = get_session(), args.data_dir
    updates = read_input(spark, data_dir, "product_updates")
    listings = read_input(spark, data_dir, "scraped_listings")
    tracker = Tracker(spark, args.output or data_dir)
    tracker.take_all(stg_products(spark, data_dir), args.feed, updates, listings).show()


def _expire(args: argparse.Namespace) -> None:
    tracker = Tracker(get_session(), args.data_dir)
    print(
        retention.expire(
            tracker.observations, tracker.archive, tracker.history, args.days
        )
    )
    tracker.refresh()


def _publish(args: argparse.Namespace) -> None:
    spark = get_session()
    views.register_source(
        Table(spark, f"{args.data_dir}/{views.SOURCE_TABLE}"), args.database
    )
    views.publish_models(spark, args.database)
    views.describe_models(spark, args.database).show()
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        print(
            "This session's catalog is in memory, so the views end with it. Use a metastore."
        )


def _superseded(args: argparse.Namespace) -> None:
    for folder in list_superseded_folders(get_session(), args.path):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pricetrail", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=summary, description=summary
        )
        added.set_defaults(action=action)
        for argument in arguments:
            added.add_argument(argument)
        return added

    command(_list, "list the named queries")
    run = command(_run, "run a named query over a data folder", "query", "data_dir")
    run.add_argument("--output", help="where the query keeps its tables, if it has any")
    sql = command(
        _sql, "answer SQL over the staging and history models", "data_dir", "question"
    )
    series = command(
        _series, "show the prices of some products in time order", "data_dir"
    )
    series.add_argument("names", nargs="+", metavar="name")
    search = command(
        _search, "extract the stored results of one search", "data_dir", "term"
    )
    search.add_argument("--pages", type=int, help="how many result pages to take")
    search.add_argument("--output", help="where to keep the records as CSV")
    report = command(
        _report, "serve a report from the stored history", "name", "data_dir"
    )
    report.epilog = f"The reports are {', '.join(reports.REPORTS)}."
    for with_result in (run, sql, series, search, report):
        with_result.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        with_result.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )
    load = command(
        _load, "load a folder of CSV files as the raw table", "feed", "data_dir"
    )
    load.add_argument(
        "--if-missing", action="store_true", help="keep a table that has rows"
    )
    command(
        _refresh,
        "go from a folder of CSV files to history and dashboard",
        "feed",
        "data_dir",
    )
    watch = command(
        _watch, "take in the CSV files that are new in a folder", "feed", "data_dir"
    )
    watch.add_argument(
        "--every", help="keep looking at this interval, such as '1 minute'"
    )
    intake = command(
        _intake, "gather every intake and refresh the dashboard", "feed", "data_dir"
    )
    intake.add_argument(
        "--output", help="where to keep the tables, if not in the data folder"
    )
    expire = command(
        _expire, "archive observations from before the tracking period", "data_dir"
    )
    expire.add_argument(
        "--days", type=int, default=retention.TRACKING_DAYS, help="days to keep"
    )
    command(
        _publish,
        "publish the models as views over a loaded raw table",
        "data_dir",
        "database",
    )
    command(_superseded, "list the old folders of a stored table or export", "path")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricetrail").setLevel(logging.INFO)
    try:
        args.action(args)
    except (PricetrailError, PySparkException) as error:
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
