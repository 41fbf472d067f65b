"""Queries that track price restatements across snapshots."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import hindsight, restatements
from quotemill.plans import research
from quotemill.queries.inputs import (
    BARS_SQL,
    FEATURES_SQL,
    LANDED_SQL,
    relative_change_sql,
    read_bars,
    read_landed_bars,
    deduplicate_sql,
)
from quotemill.sources.tables import read_table
from quotemill.sources.warehouse import Warehouse

# Default UTC timestamp for point-in-time reconstruction of the fact table.
AS_OF_TIMESTAMP = datetime.datetime(2024, 12, 17)

_SNAPSHOT_BARS_SQL = (
    f"{LANDED_SQL}, {deduplicate_sql(key='symbol, date, snapshot_date')}"
)


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each bar's close and volume, with validity ranges by snapshot date."""
    return restatements.version_history(read_landed_bars(spark, data_dir))


VERSION_HISTORY_SQL = f"""WITH {_SNAPSHOT_BARS_SQL}, changes AS (
    SELECT * FROM winners WINDOW w AS (PARTITION BY symbol, date ORDER BY snapshot_date)
    QUALIFY row_number() OVER w = 1
        OR close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT symbol, date, (row_number() OVER w)::INT AS version, close, volume,
    snapshot_date AS valid_from, lead(snapshot_date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY symbol, date ORDER BY snapshot_date)"""


def prices_as_known_on(
    spark: SparkSession, data_dir: str, as_of: datetime.datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Reconstruct the fact table as of a past timestamp, excluding later corrections."""
    return restatements.prices_as_of(read_landed_bars(spark, data_dir), as_of)


PRICES_AS_OF_SQL = f"""WITH {LANDED_SQL}, known AS (FROM landed WHERE landed_at < TIMESTAMP '{AS_OF_TIMESTAMP}'),
{deduplicate_sql("known")}
SELECT symbol, date, close, volume, snapshot_date, {relative_change_sql("close", "PARTITION BY symbol ORDER BY date")} AS ret_1d
FROM winners"""


def _read_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.price_versions(
        read_bars(spark, data_dir), read_landed_bars(spark, data_dir)
    )


def detect_price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and dividends from the rescaling of a ticker's history between two downloads."""
    return restatements.detect_adjustments(_read_price_versions(spark, data_dir))


_ADJUSTMENTS_SQL = f"""{BARS_SQL}, {_SNAPSHOT_BARS_SQL}, versions AS (
    SELECT *, dense_rank() OVER (PARTITION BY ticker ORDER BY snapshot_date NULLS FIRST) AS version
    FROM (SELECT symbol AS ticker, date, close, snapshot_date FROM winners
          UNION ALL SELECT ticker, date, close, NULL FROM bars)
), adjustments AS (
    SELECT new.ticker, new.snapshot_date, new.version, count(*) AS shared_days, median(new.close / old.close) AS factor
    FROM versions new JOIN versions old ON (old.ticker, old.date, old.version) = (new.ticker, new.date, new.version - 1)
    WHERE new.close > 0 AND old.close > 0
    GROUP BY ALL HAVING shared_days >= 5 AND (factor < 0.999 OR factor > 1.001)
)"""
PRICE_ADJUSTMENTS_SQL = f"WITH {_ADJUSTMENTS_SQL} SELECT ticker, snapshot_date, shared_days, factor FROM adjustments"


def rebase_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each ticker's history to its latest price scale, avoiding spurious returns at snapshot boundaries."""
    # The ticker is never null, but Spark would infer this filter on the adjustments side of the join only. Applying it
    # to both sides lets them reuse the same snapshot scan and shuffles.
    versions_df = _read_price_versions(spark, data_dir).filter("ticker IS NOT NULL")
    return restatements.rebase_history(
        versions_df, restatements.detect_adjustments(versions_df)
    )


REBASED_HISTORY_SQL = f"""WITH {_ADJUSTMENTS_SQL}, latest AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY version DESC) = 1
), scaled AS (
    SELECT l.ticker, l.date, l.close, coalesce(product(a.factor ORDER BY a.version), 1) AS factor
    FROM latest l LEFT JOIN adjustments a ON a.ticker = l.ticker AND a.version > l.version GROUP BY ALL
)
SELECT ticker, date, factor, close * factor AS adjusted_close, {relative_change_sql("(close * factor)")} AS ret_1d FROM scaled"""


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar and features as of every past daily run, excluding later corrections."""
    bars_df = read_bars(spark, data_dir)
    lines_df = read_table(spark, data_dir, "snapshot_rows")
    return research.replay_daily_runs(Warehouse.temporary(spark), bars_df, lines_df)


REPLAYED_RUNS_SQL = f"""WITH RECURSIVE {BARS_SQL}, {LANDED_SQL}, offered AS (
    SELECT * FROM (FROM landed UNION ALL BY NAME SELECT ticker AS symbol, date, close FROM bars)
    JOIN (SELECT DISTINCT landed_at::DATE AS run_day FROM snapshot_rows) ON coalesce(landed_at::DATE <= run_day, true)
), {deduplicate_sql("offered", "run_day, symbol, date")}, prices AS (
    SELECT *, {relative_change_sql("close")} AS ret_1d
    FROM (SELECT run_day || symbol AS ticker, run_day, symbol, date, close FROM winners)
), {FEATURES_SQL}
SELECT run_day, symbol AS ticker, date, close, ret_1d, rsi_14, momentum_10d, vol_21d
FROM features QUALIFY date = max(date) OVER (PARTITION BY run_day, symbol)"""


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each restated close changes the features that depend on it."""
    return hindsight.restatement_impact(
        read_bars(spark, data_dir), read_landed_bars(spark, data_dir)
    )


RESTATEMENT_IMPACT_SQL = f"""WITH RECURSIVE {BARS_SQL}, {LANDED_SQL}, {deduplicate_sql()}, prices AS (
    SELECT *, {relative_change_sql("close")} AS ret_1d FROM (
        SELECT side || b.ticker AS ticker, side, b.ticker AS name, b.date,
            if(side = 'new' AND w.date IS NOT NULL, w.close, b.close) AS close
        FROM bars b LEFT JOIN winners w ON w.symbol = b.ticker AND w.date = b.date, (VALUES ('old'), ('new')) s(side)
    )
), {FEATURES_SQL}, compared AS MATERIALIZED (
    SELECT name, date, o.bar_no, o.close AS old_close, n.close AS new_close,
        unnest(['rsi', 'momentum', 'vol']) AS feature,
        unnest([o.rsi_14, o.momentum_10d, o.vol_21d]) AS was, unnest([n.rsi_14, n.momentum_10d, n.vol_21d]) AS now,
        o.avg_gain IS NULL AND o.rsi_14 IS NOT NULL OR n.avg_gain IS NULL AND n.rsi_14 IS NOT NULL AS exponential
    FROM features o JOIN features n USING (name, date) WHERE o.side = 'old' AND n.side = 'new'
)
SELECT r.name AS ticker, r.date, r.old_close, r.new_close,
    max(abs(d.was - d.now)) FILTER (d.feature = 'rsi') AS rsi_shift,
    max(abs(d.was - d.now)) FILTER (d.feature = 'momentum') AS momentum_shift,
    max(abs(d.was - d.now)) FILTER (d.feature = 'vol') AS vol_shift,
    count(*) FILTER ((d.was IS NULL) != (d.now IS NULL)) AS n_null_changes
FROM compared r JOIN compared d ON d.name = r.name AND d.feature = r.feature AND d.bar_no >= r.bar_no
WHERE r.old_close IS DISTINCT FROM r.new_close AND CASE d.feature
    WHEN 'rsi' THEN d.bar_no - r.bar_no <= 14 OR d.exponential
    WHEN 'momentum' THEN d.bar_no - r.bar_no IN (0, 10)
    ELSE d.bar_no - r.bar_no <= 21
END
GROUP BY ALL"""
