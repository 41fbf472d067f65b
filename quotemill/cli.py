"""Run the warehouse jobs from a shell or a scheduler. The exit status is 1 if a job or the quality gate fails."""

import argparse
import datetime
import importlib
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.errors import QuotemillError
from quotemill.operators.bars import clean_bars
from quotemill.operators.indicators import (
    MOMENTUM_LOOKBACK,
    RSI_PERIOD,
    VOLATILITY_WINDOW,
)
from quotemill.plans.audit import audit_daily_load
from quotemill.plans.compaction import TARGET_FILE_BYTES, compact_table
from quotemill.plans.daily import run_daily
from quotemill.plans.dashboard import Dashboard
from quotemill.plans.features import (
    apply_feature_batches,
    backfill_momentum,
    build_features,
    refresh_changed_features,
)
from quotemill.plans.ingest import ingest_snapshots
from quotemill.plans.prices import build_warehouse, load_prices, merge_snapshots
from quotemill.plans.primary_keys import require_valid_keys
from quotemill.plans.quality import run_quality_gate
from quotemill.plans.research import (
    COST_RATE,
    HOLDING_FRACTION,
    backtest_momentum,
    replay_daily_runs,
)
from quotemill.schemas import FACT_PRICES, FEATURES, RAW_PRICES
from quotemill.session import session_builder
from quotemill.sources.snapshots import read_snapshots
from quotemill.sources.tables import read_table, stream_table
from quotemill.sources.vendor_files import (
    DEFAULT_TICKERS,
    read_vendor_files,
    create_loader_run,
)
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import features, feeds, landing

log = logging.getLogger(__name__)

# Job name -> (start function, streaming input tables, static tables reloaded for each micro-batch).
_STREAMS = {
    "feed-ingest": (feeds.start_feed_ingest, ["vendor_feeds"], ["loader_runs"]),
    "request-watch": (feeds.start_request_watch, ["loader_runs", "vendor_feeds"], []),
    "snapshot-upsert": (landing.start_snapshot_upsert, ["snapshot_rows"], []),
    "landing-monitor": (landing.start_landing_monitor, ["snapshot_rows"], []),
    "feature-refresh": (features.start_feature_refresh, ["equity_prices"], []),
    "feature-upserts": (features.start_feature_upserts, ["feature_updates"], []),
    "quote-board": (features.start_quote_board, ["equity_prices"], []),
}

_VIEWS = {
    "latest-day": Dashboard.latest_day,
    "latest-date": Dashboard.latest_date,
    "latest-prices": Dashboard.latest_prices,
    "latest-features": Dashboard.latest_features,
    "tickers": Dashboard.tickers,
    "history": Dashboard.history,
}


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _load_runs_and_feeds(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if args.data:
        return read_table(spark, args.data, "loader_runs"), read_table(
            spark, args.data, "vendor_feeds"
        )
    return create_loader_run(spark, args.run_date, args.tickers), read_vendor_files(
        spark, args.vendor_files, args.header_rows
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest vendor feeds into dated CSV snapshots."""
    report = ingest_snapshots(
        _get_warehouse(spark, args), *_load_runs_and_feeds(spark, args), args.landing
    )
    report.skipped_feeds.show(truncate=False)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the raw and fact tables from all snapshots."""
    build_warehouse(
        _get_warehouse(spark, args), args.landing, args.strict, args.newest_wins
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute RSI, momentum and volatility, and upsert them."""
    windows = {
        name: getattr(args, name)
        for name in ("rsi_period", "momentum_lookback", "volatility_window")
    }
    build_features(_get_warehouse(spark, args), args.table, **windows)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate."""
    run_quality_gate(_get_warehouse(spark, args), args.as_of, enforce=True)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest feeds, build tables, compute features, run quality checks, and show the latest day."""
    report = run_daily(
        _get_warehouse(spark, args), *_load_runs_and_feeds(spark, args), args.landing
    )
    report.latest_day.show(truncate=False)
    report.quality.raise_on_failure()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new snapshots into the fact table and refresh the affected features."""
    job = merge_snapshots if args.prices_only else refresh_changed_features
    job(_get_warehouse(spark, args), read_snapshots(spark, args.landing))


def _apply_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge staged feature batches into the feature table."""
    apply_feature_batches(
        _get_warehouse(spark, args), read_table(spark, args.data, "feature_updates")
    ).show()


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest feeds, build tables, run quality checks, and reconcile row counts for each requested ticker."""
    report = audit_daily_load(
        _get_warehouse(spark, args), *_load_runs_and_feeds(spark, args), args.landing
    )
    report.ingest.skipped_feeds.show(truncate=False)
    report.requests.filter("NOT on_latest_day").show(truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table, sorting it by ticker and date."""
    compact_table(_get_warehouse(spark, args), args.table, args.file_bytes)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill an additional momentum column and publish it with the stored features as a wider table."""
    backfill_momentum(_get_warehouse(spark, args), args.momentum_lookback)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay past daily runs and store their point-in-time prices and features."""
    bars = clean_bars(read_table(spark, args.data, "equity_prices"))
    replay_daily_runs(
        _get_warehouse(spark, args),
        bars,
        read_table(spark, args.data, "snapshot_rows"),
        args.days,
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest a monthly momentum portfolio and show the most recent days."""
    warehouse = _get_warehouse(spark, args)
    prices = load_prices(warehouse)
    require_valid_keys(prices, "the price table")
    history = backtest_momentum(
        warehouse, prices, args.benchmark, args.share, args.cost_rate
    )
    history.orderBy("date", ascending=False).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job."""
    start_query, streaming_tables, static_tables = _STREAMS[args.job]
    inputs = [stream_table(spark, args.data, name) for name in streaming_tables]
    inputs += [partial(read_table, spark, args.data, name) for name in static_tables]
    start_query(
        _get_warehouse(spark, args), *inputs, interval=args.interval
    ).awaitTermination()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a dashboard view or a single ticker's history."""
    dashboard = Dashboard(_get_warehouse(spark, args))
    df = (
        dashboard.ticker_history(args.ticker)
        if args.ticker
        else _VIEWS[args.view](dashboard)
    )
    df.show(args.rows, truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the result of a Spark SQL query over the warehouse's tables."""
    warehouse = _get_warehouse(spark, args)
    for name in warehouse.table_names():
        warehouse.register(name)
    spark.sql(args.query).show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a data folder, and print or save its result."""
    result = args.query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"quotemill.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"quotemill.queries has no {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_options = {
        "type": datetime.date.fromisoformat,
        "default": datetime.date.today(),
        "metavar": "YYYY-MM-DD",
    }

    def add_command(
        name: str, handler: Callable, *dir_flags: str, root_flag: str = "--warehouse"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in (root_flag, *dir_flags):
            subparser.add_argument(flag, required=True, metavar="FOLDER")
        return subparser

    for name, handler in (("ingest", _ingest), ("daily", _daily), ("audit", _audit)):
        load_parser = add_command(name, handler, "--landing")
        source_group = load_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--data",
            metavar="FOLDER",
            help="holds the tables loader_runs and vendor_feeds",
        )
        source_group.add_argument(
            "--vendor-files",
            metavar="FOLDER",
            help="holds one <ticker>.csv per download",
        )
        load_parser.add_argument(
            "--tickers", default=DEFAULT_TICKERS, help="the vendor files to load"
        )
        load_parser.add_argument(
            "--run-date", **date_options, help="the run day of the vendor files"
        )
        load_parser.add_argument(
            "--header-rows",
            type=int,
            default=1,
            help="header lines in each vendor file",
        )

    build_parser = add_command("build", _build, "--landing")
    build_parser.add_argument(
        "--newest-wins", action="store_true", help="keep one bar per symbol and day"
    )
    build_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on malformed lines instead of setting them aside",
    )

    features_parser = add_command("features", _features)
    features_parser.add_argument("--table", default=FEATURES)
    features_parser.add_argument("--rsi-period", type=int, default=RSI_PERIOD)
    features_parser.add_argument(
        "--momentum-lookback", type=int, default=MOMENTUM_LOOKBACK
    )
    features_parser.add_argument(
        "--volatility-window", type=int, default=VOLATILITY_WINDOW
    )

    add_command("check", _check).add_argument("--as-of", **date_options)
    add_command("merge", _merge, "--landing").add_argument(
        "--prices-only", action="store_true"
    )
    add_command("apply-batches", _apply_batches, "--data")
    add_command("backfill", _backfill).add_argument(
        "--momentum-lookback", type=int, required=True
    )
    add_command("replay", _replay, "--data").add_argument(
        "--days", nargs="+", **date_options | {"default": None}
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", choices=(RAW_PRICES, FACT_PRICES, FEATURES))
    compact_parser.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    backtest_parser = add_command("backtest", _backtest)
    backtest_parser.add_argument(
        "--benchmark", required=True, help="the ticker whose dates are the trading days"
    )
    backtest_parser.add_argument(
        "--share", type=float, default=HOLDING_FRACTION, help="of the tickers to hold"
    )
    backtest_parser.add_argument(
        "--cost-rate", type=float, default=COST_RATE, help="per unit of turnover"
    )

    stream_parser = add_command("stream", _stream, "--data")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval",
        help="keep watching, such as every '1 minute'; by default stop when done",
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument("view", nargs="?", choices=_VIEWS, default="latest-day")
    show_parser.add_argument("--ticker")
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    query_parser = add_command("query", _query, root_flag="--data")
    query_parser.add_argument(
        "query",
        type=_resolve_query,
        metavar="MODULE.FUNCTION",
        help="such as quality.date_gaps",
    )
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder to write the whole result to, as Parquet",
    )
    for command_parser in (show_parser, sql_parser, query_parser):
        command_parser.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    try:
        args.run(session_builder().getOrCreate(), args)
    except QuotemillError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
