"""Streaming jobs that maintain the feature and latest-quote tables."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import relative_change
from quotemill.operators.bars import clean_bars
from quotemill.operators.incremental import changed_histories, earliest_change_dates
from quotemill.operators.keys import latest_per_key
from quotemill.operators.tails import (
    WARM_UP_BARS,
    extract_tails,
    with_resumed_features,
    with_null_state,
)
from quotemill.schemas import FEATURE_COLUMNS, FEATURE_KEY, FEATURES
from quotemill.session import computed_once
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import start_job

CLEAN_BARS = "core.clean_bars"
FEATURE_TAILS = "core.feature_tails"
NULL_KEY_UPDATES = "core.keyless_feature_updates"
LATEST_QUOTES = "core.quote_board"

# Retain enough bars per ticker to handle corrections to about the last month without reading its history.
TAIL_BARS = WARM_UP_BARS + 21


def start_feature_refresh(
    warehouse: Warehouse, prices: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the feature table to match a batch computation over all raw bars received.

    Any old bar may still be corrected, so history is stored in ``core.clean_bars`` rather than in executor memory.
    A ticker with new or recently corrected bars resumes from its tail (recent bars and their state) in
    ``core.feature_tails``. Its history is read only when a change predates the tail. The tails are written last.
    """

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        with computed_once(clean_bars(batch_df, ["close", "bar_id"])) as incoming_bars:
            warehouse.merge(
                CLEAN_BARS,
                incoming_bars,
                FEATURE_KEY,
                partial(latest_per_key, version="bar_id"),
            )
            if not warehouse.exists(FEATURE_TAILS):
                all_bars = with_null_state(warehouse.read(CLEAN_BARS)).withColumn(
                    "first_change", F.col("date")
                )
                _store_features(warehouse, all_bars, idle_tails=None)
                return
            tails = warehouse.read(FEATURE_TAILS)
            warm_up_dates = tails.groupBy("ticker").agg(
                F.max("warm_on").alias("warm_on")
            )
            with computed_once(
                earliest_change_dates(incoming_bars).join(
                    warm_up_dates, "ticker", "left"
                )
            ) as changes:
                bars = _bars_to_recompute(warehouse, incoming_bars, tails, changes)
                _store_features(
                    warehouse, bars, tails.join(changes, "ticker", "left_anti")
                )

    return start_job("feature_refresh", prices, process_batch, warehouse, interval)


def _bars_to_recompute(
    warehouse: Warehouse, incoming_bars: DataFrame, tails: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each changed ticker's tail merged with the incoming bars, or its history if the change is too old."""
    needs_history = F.expr("(date <= warm_on) IS TRUE")
    recent_changes, old_changes = (
        changes.filter(predicate).drop("warm_on")
        for predicate in (~needs_history, needs_history)
    )
    combined_bars = changed_histories(
        tails.drop("warm_on").unionByName(with_null_state(incoming_bars)),
        recent_changes,
    )
    # A replayed bar ties on bar_id with its duplicate in the tail, whose state must be preserved.
    bars = (
        combined_bars.repartition("ticker")
        .groupBy("ticker", "date", "first_change")
        .agg(
            F.max_by("close", "bar_id").alias("close"),
            F.max("bar_id").alias("bar_id"),
            F.max("state").alias("state"),
        )
    )
    if old_changes.isEmpty():
        return bars
    return bars.unionByName(
        with_null_state(changed_histories(warehouse.read(CLEAN_BARS), old_changes))
    )


def _store_features(
    warehouse: Warehouse, bars: DataFrame, idle_tails: DataFrame | None
) -> None:
    with computed_once(with_resumed_features(bars)) as features:
        updates = features.filter("date >= first_change").select(
            *FEATURE_KEY, *FEATURE_COLUMNS
        )
        warehouse.merge(FEATURES, updates, FEATURE_KEY)
        tails = extract_tails(
            features.select("ticker", "date", "close", "bar_id", "state"), TAIL_BARS
        )
        warehouse.replace(
            FEATURE_TAILS,
            tails if idle_tails is None else tails.unionByName(idle_tails),
        )


def start_feature_upserts(
    warehouse: Warehouse, updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert staged feature rows, keeping the highest ``update_id`` per key regardless of arrival order.

    That ID is stored in ``last_update_id``. Rows with a null key go to ``core.keyless_feature_updates``.
    """
    has_key = F.col("date").isNotNull() & F.col("ticker").isNotNull()
    keep_latest = partial(latest_per_key, version="last_update_id")

    def process_batch(batch_df: DataFrame, token: str) -> None:
        warehouse.append_once(NULL_KEY_UPDATES, batch_df.filter(~has_key), token)
        valid_updates = batch_df.filter(has_key).select(
            *FEATURE_KEY, *FEATURE_COLUMNS, F.col("update_id").alias("last_update_id")
        )
        warehouse.merge(
            FEATURES, keep_latest(valid_updates, FEATURE_KEY), FEATURE_KEY, keep_latest
        )

    return start_job("feature_upserts", updates, process_batch, warehouse, interval)


def _bars_to_latest_quotes(bars: DataFrame) -> DataFrame:
    ticker_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    prev_cols = {
        f"prev_{name}": F.lead(name).over(ticker_window)
        for name in ("date", "close", "bar_id")
    }
    return (
        bars.withColumns({"age": F.row_number().over(ticker_window), **prev_cols})
        .filter("age = 1")
        .drop("age")
        .withColumn("ret_1d", relative_change("close", "prev_close"))
    )


def _latest_quotes_to_bars(latest_quotes: DataFrame) -> DataFrame:
    unpivot_sql = "stack(2, date, close, bar_id, prev_date, prev_close, prev_bar_id) AS (date, close, bar_id)"
    return latest_quotes.selectExpr("ticker AS symbol", unpivot_sql)


def start_quote_board(
    warehouse: Warehouse, prices: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest close and return in ``core.quote_board``.

    A bar outside a ticker's latest two can never re-enter them, so this table is the only state needed. Each
    micro-batch is ranked together with the two stored bars per ticker.
    """

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        candidates = batch_df.select("symbol", "date", "close", "bar_id")
        if warehouse.exists(LATEST_QUOTES):
            candidates = candidates.unionByName(
                _latest_quotes_to_bars(warehouse.read(LATEST_QUOTES))
            )
        warehouse.replace(
            LATEST_QUOTES,
            _bars_to_latest_quotes(clean_bars(candidates, ["close", "bar_id"])),
        )

    return start_job("quote_board", prices, process_batch, warehouse, interval)
