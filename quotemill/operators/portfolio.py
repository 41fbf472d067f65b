"""A portfolio of the tickers with the highest momentum, rebalanced on the first trading day of each month.

``bars`` must contain clean bars with a positive close. Tables with one row per calendar day are small enough for
unpartitioned windows and broadcast joins.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.bars import date_ordered_window
from quotemill.operators.indicators import MOMENTUM_LOOKBACK, momentum
from quotemill.operators.ranking import with_group_position
from quotemill.session import materialize


def trading_calendar(bars: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark's dates with a ``rebalances`` flag and ``held_since``, the previous rebalance date."""
    date_window = Window.orderBy("date")
    month = F.trunc("date", "month")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bars.filter(F.col("ticker") == benchmark)
        .select(
            "date",
            (~month.eqNullSafe(F.lag(month).over(date_window))).alias("rebalances"),
        )
        .withColumn(
            "held_since",
            F.max(F.when(F.col("rebalances"), F.col("date"))).over(preceding_window),
        )
    )


def momentum_holdings(
    bars: DataFrame, calendar: DataFrame, top_fraction: float
) -> DataFrame:
    """Return equal-weight holdings ``(date, ticker, weight, close)`` for the ``top_fraction`` of tickers at each rebalance.

    The signal is the momentum of a ticker's previous bar, which avoids look-ahead bias. The number of holdings is
    rounded up, and ties are broken by ticker in ascending order.
    """
    if not 0 < top_fraction <= 1:
        raise ValueError("the share of tickers held must be above 0 and at most 1")
    numerator, denominator = (
        Fraction(top_fraction).limit_denominator().as_integer_ratio()
    )
    candidates = (
        bars.withColumn("momentum", momentum(MOMENTUM_LOOKBACK))
        .withColumn("weakness", -F.lag("momentum").over(date_ordered_window()))
        .filter("weakness IS NOT NULL")
        .join(F.broadcast(calendar.filter("rebalances")), "date", "left_semi")
    )
    return (
        with_group_position(candidates, ["date"], ["weakness", "ticker"])
        .withColumn(
            "held",
            F.expr(f"(group_rows * {numerator} + {denominator - 1}) div {denominator}"),
        )
        .filter("position <= held")
        .selectExpr("date", "ticker", "1 / held AS weight", "close")
    )


def portfolio_history(
    bars: DataFrame, calendar: DataFrame, holdings: DataFrame, cost_rate: float
) -> DataFrame:
    """Return end-of-day ``(date, n_holdings, turnover, portfolio_value)``, starting from a cash balance of 1.

    Share counts stay fixed between rebalances, and holdings are valued at their latest close. Each rebalance costs
    ``cost_rate`` times its turnover, the sum of the absolute changes in weight.
    """
    # As-of join: expand each holding to the days of its holding period, union with the bars and forward-fill the close.
    daily_holdings = holdings.selectExpr(
        "date AS held_since", "ticker", "weight / close AS units"
    ).join(F.broadcast(calendar), "held_since")
    timeline = bars.unionByName(daily_holdings, allowMissingColumns=True)
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy("date", "units")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positions = materialize(
        timeline.withColumn(
            "worth",
            F.col("units") * F.last("close", ignorenulls=True).over(as_of_window),
        )
        .filter("units IS NOT NULL")
        .select("date", "ticker", "rebalances", "worth")
    )
    growth = positions.groupBy("date").agg(
        F.sum("worth").alias("growth"), F.count("*").alias("carried")
    )

    drifted_positions = positions.filter("rebalances").join(F.broadcast(growth), "date")
    trades = (
        holdings.selectExpr("date", "ticker", "weight AS change", "1 AS bought")
        .union(
            drifted_positions.selectExpr(
                "date", "ticker", "-try_divide(worth, growth)", "0"
            )
        )
        .groupBy("date", "ticker")
        .agg(F.abs(F.sum("change")).alias("traded"), F.sum("bought").alias("bought"))
        .groupBy("date")
        .agg(F.sum("traded").alias("turnover"), F.sum("bought").alias("bought"))
    )
    daily_stats = (
        calendar.join(growth, "date", "left")
        .join(trades, "date", "left")
        .fillna({"growth": 1.0})
        .fillna(0)
    )
    # Growth is measured from the last rebalance, so compound it only on rebalance days.
    compounded_growth = F.product(
        F.expr(f"if(rebalances, growth * (1 - {cost_rate}D * turnover), 1)")
    )
    portfolio_value = compounded_growth.over(Window.orderBy("date")) * F.expr(
        "if(rebalances, 1, growth)"
    )
    n_holdings = F.expr("if(rebalances, bought, carried) AS n_holdings")
    return daily_stats.select(
        "date", n_holdings, "turnover", portfolio_value.alias("portfolio_value")
    )
