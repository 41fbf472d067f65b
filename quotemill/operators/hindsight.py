"""Point-in-time feature replay and the impact of each restated bar on the features."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.bars import date_ordered_window, ticker_window
from quotemill.operators.indicators import (
    MOMENTUM_LOOKBACK,
    RSI_PERIOD,
    VOLATILITY_WINDOW,
    rolling_mean,
    with_features,
)
from quotemill.operators.keys import salted_greatest_per_key
from quotemill.operators.restatements import PRECEDENCE, latest_bars
from quotemill.operators.returns import with_returns
from quotemill.operators.tails import (
    WARM_UP_BARS,
    with_resumed_features,
    with_null_state,
)
from quotemill.schemas import FEATURE_COLUMNS
from quotemill.session import materialize, repartition_by_size


def replay_run_days(
    bars: DataFrame, landed: DataFrame, run_days: Sequence[datetime.date]
) -> DataFrame:
    """Return each ticker's latest bar and features as of each run day, from ``bars`` and the data landed by then.

    Stored history before a ticker's first landed date is the same on every run day. It is reduced once to a tail
    (see :mod:`quotemill.operators.tails`), so only the last few months of bars are replicated. They are replicated for
    the first run day and for run days with new data for the ticker; results for the other days are forward-filled.
    """
    dated_bars = landed.withColumn("since", F.to_date("landed_at")).withColumnRenamed(
        "symbol", "ticker"
    )
    bar_versions = materialize(
        salted_greatest_per_key(dated_bars, ["ticker", "date", "since"], PRECEDENCE)
    )
    days = F.lit(sorted(run_days)).cast("array<date>")
    first_day = F.slice(days, 1, 1)
    next_run = F.array_min(F.filter(days, lambda day: day >= F.col("since")))
    updates_by_ticker = (
        bar_versions.groupBy("ticker", "since")
        .agg(F.min("date").alias("date"))
        .groupBy("ticker")
    )
    first_landed = updates_by_ticker.agg(F.min("date").alias("first_landed"))
    recompute_days = updates_by_ticker.agg(
        F.array_union(first_day, F.collect_set(next_run)).alias("news_days")
    )

    # Keep one bar beyond the warm-up, since the last stored bar may also be a run day's latest bar.
    unchanged_count = F.count_if(F.expr("(date >= first_landed) IS NOT TRUE")).over(
        ticker_window()
    )
    stored_tails = (
        with_resumed_features(
            with_null_state(bars).join(first_landed, "ticker", "left")
        )
        .withColumn(
            "place",
            F.row_number().over(date_ordered_window()) - unchanged_count + WARM_UP_BARS,
        )
        .filter("place >= 0")
        .selectExpr("ticker", "date", "close", "if(place = 0, state, NULL) AS state")
    )

    version_window = Window.partitionBy("ticker", "date").orderBy("since")
    as_of_bars = (
        repartition_by_size(
            stored_tails.unionByName(bar_versions, allowMissingColumns=True), "ticker"
        )
        .withColumns(
            {
                "winner": F.max(F.struct(*PRECEDENCE)).over(version_window),
                "until": F.lead("since").over(version_window),
            }
        )
        .join(recompute_days, "ticker", "left")
        .withColumn("run_day", F.explode(F.coalesce("news_days", first_day)))
        .filter("(run_day < since OR run_day >= until) IS NOT TRUE")
        .select(
            F.struct("ticker", "run_day").alias("ticker"),
            "date",
            "winner.close",
            "state",
        )
    )
    latest_features = (
        with_resumed_features(repartition_by_size(as_of_bars, "ticker"))
        .withColumn("is_last", F.lead("date").over(date_ordered_window()).isNull())
        .filter("is_last")
        .selectExpr(
            "ticker.run_day AS since",
            "ticker.ticker",
            "date",
            "close",
            "ret_1d",
            *FEATURE_COLUMNS,
        )
    )
    return (
        latest_features.withColumn(
            "until", F.lead("since").over(ticker_window().orderBy("since"))
        )
        .withColumn("run_day", F.explode(days))
        .filter("(run_day < since OR run_day >= until) IS NOT TRUE")
        .select("run_day", "ticker", "date", "close", "ret_1d", *FEATURE_COLUMNS)
    )


def restatement_impact(bars: DataFrame, landed: DataFrame) -> DataFrame:
    """Measure the change in dependent features for each stored bar whose latest landed version has a different close.

    All restated closes are applied together. A shift is a feature's largest absolute change among the values that
    depend on the bar; ``n_null_changes`` counts those that change to or from null.
    """
    latest_closes = latest_bars(landed).selectExpr(
        "symbol AS ticker", "date", "struct(close) AS winner"
    )
    combined = bars.selectExpr("ticker", "date", "close", "true AS stored").unionByName(
        latest_closes, allowMissingColumns=True
    )
    # Key matching and all the windows share a single shuffle by ticker.
    comparison = (
        repartition_by_size(combined, "ticker")
        .withColumn(
            "winner",
            F.first("winner", ignorenulls=True).over(
                Window.partitionBy("ticker", "date")
            ),
        )
        .filter("stored")
        .selectExpr(
            "ticker",
            "date",
            "close AS old_close",
            "if(winner IS NULL, close, winner.close) AS new_close",
        )
        .withColumn("restated", F.expr("NOT old_close <=> new_close"))
        .withColumn("affected", F.bool_or("restated").over(ticker_window()))
        .filter("affected")
    )
    for version in ("old", "new"):
        features = with_features(
            with_returns(comparison.withColumn("close", F.col(f"{version}_close")))
        )
        is_smoothed = (
            F.col("rsi_14").isNotNull() & rolling_mean("close", RSI_PERIOD + 1).isNull()
        )
        comparison = features.select(
            *comparison.columns,
            F.struct(*FEATURE_COLUMNS, is_smoothed.alias("smoothed")).alias(version),
        )

    # In descending date order, the rows that depend on a bar precede it.
    descending_window = ticker_window().orderBy(F.desc("date"))

    def aggregate_dependents(agg_func, expr_template: str) -> list[Column]:
        """Evaluate a metric over a bar's dependent rolling RSIs, later exponential RSIs, two momentums and volatilities."""
        rsi, momentum, volatility = (
            F.expr(expr_template.format(name)) for name in FEATURE_COLUMNS
        )
        return [
            agg_func(rsi).over(descending_window.rowsBetween(-RSI_PERIOD, 0)),
            agg_func(F.when(F.expr("old.smoothed OR new.smoothed"), rsi)).over(
                descending_window.rowsBetween(
                    Window.unboundedPreceding, -RSI_PERIOD - 1
                )
            ),
            momentum,
            F.lag(momentum, MOMENTUM_LOOKBACK).over(descending_window),
            agg_func(volatility).over(
                descending_window.rowsBetween(-VOLATILITY_WINDOW, 0)
            ),
        ]

    shifts = aggregate_dependents(F.max, "abs(old.{0} - new.{0})")
    null_changes = aggregate_dependents(
        F.sum, "bigint((old.{0} IS NULL) != (new.{0} IS NULL))"
    )
    metrics = {
        "rsi_shift": F.greatest(*shifts[:2]),
        "momentum_shift": F.greatest(*shifts[2:4]),
        "vol_shift": shifts[4],
        "n_null_changes": sum(map(F.zeroifnull, null_changes)),
    }
    return (
        comparison.withColumns(metrics)
        .filter("restated")
        .select("ticker", "date", "old_close", "new_close", *metrics)
    )
