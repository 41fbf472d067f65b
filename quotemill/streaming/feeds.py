"""Streaming jobs that ingest bars from vendor feeds and track unanswered requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.tickers import symbol_of
from quotemill.operators.feeds import (
    FEED_COLUMNS,
    conform_bars,
    validate_feeds,
    has_lines,
    requested_feeds,
    explode_requested_symbols,
)
from quotemill.session import computed_once
from quotemill.sources.tables import empty_table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import start_job

FEED_BARS = "raw.feed_bars"
FEED_LOG = "raw.feed_log"
PENDING_FEEDS = "raw.waiting_feeds"
REQUESTS = "core.vendor_requests"


def start_feed_ingest(
    warehouse: Warehouse,
    feeds: DataFrame,
    read_runs: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Append each requested feed's bars to ``raw.feed_bars`` exactly once, even if the feed is redelivered.

    ``read_runs`` reloads the loader runs for each micro-batch. A feed that arrives before its run is held in
    ``raw.waiting_feeds`` until a batch finds that run. ``raw.feed_log`` gets one row per requested feed, with the
    ``reason`` if it was rejected. The log is written first and records which feeds are new in a batch, so a replay
    appends the same bars even if more runs have arrived since.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        runs = read_runs()
        candidate_feeds = batch_df.select(*FEED_COLUMNS)
        if warehouse.exists(PENDING_FEEDS):
            candidate_feeds = candidate_feeds.union(warehouse.read(PENDING_FEEDS))
        with computed_once(requested_feeds(runs, candidate_feeds)) as matched_feeds:
            unseen_feeds = matched_feeds.join(
                read_feed_log_for_runs(warehouse, matched_feeds), "feed_id", "left_anti"
            )
            validation_results = validate_feeds(unseen_feeds).withColumn(
                "batch", F.lit(token)
            )
            warehouse.append_once(
                FEED_LOG, validation_results.sortWithinPartitions("run_id"), token
            )

            feed_log = read_feed_log_for_runs(warehouse, matched_feeds)
            new_feeds = matched_feeds.join(
                feed_log.filter(F.col("batch") == token), "feed_id", "left_semi"
            )
            warehouse.append_once(FEED_BARS, conform_bars(new_feeds), token)
            unlogged_feeds = matched_feeds.join(
                feed_log, "feed_id", "left_anti"
            ).select(*FEED_COLUMNS)
            pending_feeds = unlogged_feeds.unionByName(
                candidate_feeds.join(runs, "run_id", "left_anti")
            )
            warehouse.replace(PENDING_FEEDS, pending_feeds.dropDuplicates(["feed_id"]))

    return start_job("feed_ingest", feeds, process_batch, warehouse, interval)


def read_feed_log_for_runs(warehouse: Warehouse, feeds: DataFrame) -> DataFrame:
    """Read the feed log for the ``run_id`` range of ``feeds``. Predicate pushdown skips files from earlier runs."""
    if not warehouse.exists(FEED_LOG):
        return empty_table(warehouse.spark, "feed_id bigint, batch string")
    [bounds] = feeds.agg(F.min("run_id"), F.max("run_id")).collect()
    return (
        warehouse.read(FEED_LOG)
        .filter(F.col("run_id").between(*bounds))
        .select("feed_id", "batch")
    )


def _time_bucket(timestamp: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide time bucket that contains the timestamp."""
    epoch_minute_sql = f"1440L * unix_date(date({timestamp})) + 60 * hour({timestamp}) + minute({timestamp})"
    return F.expr(f"floor(({epoch_minute_sql}) / {minutes})")


def start_request_watch(
    warehouse: Warehouse,
    runs: DataFrame,
    feeds: DataFrame,
    minutes: int = 60,
    interval: str | None = None,
) -> StreamingQuery:
    """Record in ``core.vendor_requests`` whether each request received data within ``minutes`` of its run's start.

    Matching uses event time only, so a response may arrive before its request or long after it. A request's
    timeout window spans the end of one time bucket and the start of the next. If any response falls in the window,
    so does the earliest or latest response in one of those buckets, so the state keeps only those two per bucket.
    """
    requests = explode_requested_symbols(runs).withColumn(
        "slot", _time_bucket("started_at", minutes)
    )
    requests = requests.withColumn(
        "slot", F.explode(F.array("slot", F.col("slot") + 1))
    )
    responses = feeds.filter(has_lines()).select(
        "run_id",
        symbol_of("ticker").alias("symbol"),
        _time_bucket("fetched_at", minutes).alias("slot"),
        "fetched_at",
    )
    buckets = (
        requests.unionByName(responses, allowMissingColumns=True)
        .groupBy("run_id", "symbol", "slot")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("list_id", "run_date", "started_at")
            ],
            F.min("fetched_at").alias("earliest"),
            F.max("fetched_at").alias("latest"),
        )
    )
    request_key = ("run_id", "symbol", "list_id", "run_date", "due_at")
    on_time_sql = (
        "earliest BETWEEN started_at AND due_at OR latest BETWEEN started_at AND due_at"
    )

    def aggregate_answered(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return df.groupBy(*key).agg(F.bool_or("answered").alias("answered"))

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        request_buckets = batch_df.filter("started_at IS NOT NULL").selectExpr(
            "*", f"started_at + INTERVAL {minutes} MINUTES AS due_at"
        )
        statuses = request_buckets.selectExpr(
            *request_key, f"({on_time_sql}) IS TRUE AS answered"
        )
        with computed_once(aggregate_answered(statuses, request_key)) as updates:
            warehouse.merge(
                REQUESTS, updates, request_key, aggregate_answered, date="run_date"
            )

    return start_job("request_watch", buckets, process_batch, warehouse, interval)


def overdue_requests(warehouse: Warehouse, now: Column | None = None) -> DataFrame:
    """Return unanswered requests for alerting. Pass ``now`` to exclude those that have not timed out yet."""
    unanswered = warehouse.read(REQUESTS).filter("NOT answered")
    if now is not None:
        unanswered = unanswered.filter(F.col("due_at") < now)
    return unanswered.select("run_id", "symbol", "list_id", "run_date")
