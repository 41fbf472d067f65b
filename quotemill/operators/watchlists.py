"""Watchlists as equal-weight portfolios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.tickers import parse_watchlist
from quotemill.operators.feeds import get_latest_runs


def current_members(runs: DataFrame) -> DataFrame:
    """Return ``(list_id, n_members, ticker)`` from each watchlist's latest run."""
    watchlists = get_latest_runs(runs, per=["list_id"]).select(
        "list_id", parse_watchlist("tickers").alias("members")
    )
    with_counts = watchlists.withColumn("n_members", F.size("members").cast("bigint"))
    return with_counts.select(
        "list_id", "n_members", F.explode("members").alias("ticker")
    )


def watchlist_returns(
    members: DataFrame, returns: DataFrame, lists_per_salt: int = 100
) -> DataFrame:
    """Compute each watchlist's mean return for every date on which at least one member has a return.

    Nearly every list contains the same few funds, so the skewed join is salted: a ticker's returns are replicated
    once for every ``lists_per_salt`` lists that contain it. They are shuffled as one array per quarter and exploded
    only in the aggregation stage, so the individual (list, member, date) rows are never shuffled.
    """
    salt_counts = members.groupBy("ticker").agg(
        F.ceil(F.count("*") / lists_per_salt).alias("salts")
    )
    returns_by_quarter = (
        returns.groupBy("ticker", F.trunc("date", "quarter").alias("quarter"))
        .agg(F.collect_list(F.struct("date", "ret_1d")).alias("days"))
        .join(salt_counts, "ticker")
        .selectExpr(
            "ticker", "quarter", "days", "explode(sequence(0, salts - 1)) AS salt"
        )
    )
    salted_members = members.join(salt_counts, "ticker").withColumn(
        "salt", F.pmod(F.xxhash64("list_id"), F.col("salts"))
    )
    return (
        salted_members.join(returns_by_quarter.hint("merge"), ["ticker", "salt"])
        .repartition("list_id", "quarter")
        .select("list_id", "quarter", "n_members", F.inline("days"))
        .groupBy("list_id", "quarter", "date", "n_members")
        .agg(F.count("*").alias("n_returns"), F.avg("ret_1d").alias("mean_return"))
        .drop("quarter")
    )
