"""Jobs that write research tables: point-in-time replays and a momentum backtest."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.hindsight import replay_run_days
from quotemill.operators.lines import parse_keyed_bars
from quotemill.operators.portfolio import (
    momentum_holdings,
    portfolio_history,
    trading_calendar,
)
from quotemill.schemas import PORTFOLIO_HISTORY, PORTFOLIO_HOLDINGS, REPLAYED_RUNS
from quotemill.session import computed_once
from quotemill.sources.warehouse import Warehouse

HOLDING_FRACTION = 0.2
COST_RATE = 0.001


def replay_daily_runs(
    warehouse: Warehouse,
    bars: DataFrame,
    lines: DataFrame,
    run_days: Collection[datetime.date] | None = None,
) -> DataFrame:
    """Store in ``core.replayed_runs`` what each day's run would have given from the lines landed by then.

    ``bars`` are the clean bars from before those lines. Without ``run_days``, every day on which lines landed is
    replayed. Only the replayed days' rows are replaced, all at once. Returns the whole table.
    """
    if run_days is None:
        run_days = [
            row[0] for row in lines.select(F.to_date("landed_at")).distinct().collect()
        ]
    replayed = replay_run_days(bars, parse_keyed_bars(lines), sorted(set(run_days)))
    warehouse.replace_days(REPLAYED_RUNS, replayed, "run_day", run_days)
    return warehouse.read(REPLAYED_RUNS)


def backtest_momentum(
    warehouse: Warehouse,
    bars: DataFrame,
    benchmark: str,
    share: float = HOLDING_FRACTION,
    cost_rate: float = COST_RATE,
) -> DataFrame:
    """Backtest a portfolio of the top ``share`` of tickers by momentum, using the benchmark's trading calendar.

    Writes each rebalance's tickers and weights to ``core.portfolio_holdings`` and the daily portfolio values to
    ``core.portfolio_history``. Returns the daily values.
    """
    with (
        computed_once(
            bars.select("ticker", "date", "close").filter("close > 0")
        ) as prices,
        computed_once(trading_calendar(prices, benchmark)) as calendar,
    ):
        warehouse.replace(
            PORTFOLIO_HOLDINGS, momentum_holdings(prices, calendar, share)
        )
        holdings = warehouse.read(PORTFOLIO_HOLDINGS)
        warehouse.replace(
            PORTFOLIO_HISTORY, portfolio_history(prices, calendar, holdings, cost_rate)
        )
    return warehouse.read(PORTFOLIO_HISTORY)
