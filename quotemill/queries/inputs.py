"""Shared query inputs and their equivalent SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.operators.bars import clean_bars
from quotemill.operators.lines import parse_keyed_bars
from quotemill.operators.returns import non_null_returns
from quotemill.schemas import (
    BAR_COLUMNS,
    FEATURES,
    INPUT_SCHEMAS,
    PRICE_COLUMNS,
    RAW_PRICES,
)
from quotemill.sources.tables import read_table, table_path
from quotemill.sources.warehouse import Warehouse

# Broad-market fund included in nearly every watch list.
BENCHMARK_TICKER = "MKTALL"


def read_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read cleaned bars from the raw price table. ``columns`` defaults to ``close`` only."""
    return clean_bars(
        read_table(spark, data_dir, "equity_prices"), columns or ("close",)
    )


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_null_returns(read_bars(spark, data_dir))


def read_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_keyed_bars(read_table(spark, data_dir, "snapshot_rows"))


def create_temp_warehouse(
    spark: SparkSession,
    data_dir: str,
    raw: str | None = None,
    features: str | None = None,
) -> Warehouse:
    """Create a temporary warehouse, seeding its raw and feature tables from the named tables in ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    for table, source in ((RAW_PRICES, raw), (FEATURES, features)):
        if source:
            warehouse.publish(
                table,
                [table_path(data_dir, source)],
                StructType.fromDDL(INPUT_SCHEMAS[source]),
            )
    return warehouse


def finite_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def relative_change_sql(
    price: str, window: str = "PARTITION BY ticker ORDER BY date", rows: int = 1
) -> str:
    return f"{price} / nullif(lag({price}, {rows}) OVER ({window}), 0) - 1"


def volatility_sql(rows: int) -> str:
    over_clause = f"OVER (PARTITION BY ticker ORDER BY date ROWS {rows - 1} PRECEDING)"
    return f"""CASE
        WHEN count(ret_1d) {over_clause} < {rows} THEN NULL
        WHEN min(ret_1d) {over_clause} = max(ret_1d) {over_clause} THEN 0
        ELSE stddev_samp(ret_1d) {over_clause}
    END"""


def trim_whitespace_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')"


def typed_sql(source: str) -> str:
    """Build a query over ``source`` adding typed ``<name>_value`` columns and each row's first ``bad_column``."""
    number_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    date_pattern = r"' *[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)? *'"
    volume = "TRY_CAST(trim(volume) AS DECIMAL(38, 18))"
    rounds_up = f"{volume} - floor({volume}) > 0.5 OR ({volume} - floor({volume}) = 0.5 AND floor({volume}) % 2 != 0)"
    cast_exprs = {
        "date": f"if(regexp_full_match(date, {date_pattern}) AND trim(date) >= '0001', TRY_CAST(trim(date)[:10] AS DATE), NULL)",
        **{
            name: f"if(regexp_full_match({name}, {number_pattern}), {finite_sql(f'TRY_CAST(trim({name}) AS DOUBLE)')}, NULL)"
            for name in PRICE_COLUMNS
        },
        "volume": f"""if(
            regexp_full_match(volume, {number_pattern}), TRY_CAST(floor({volume}) + ({rounds_up})::INT AS BIGINT), NULL
        )""",
    }
    null_patterns = {
        name: "' *'" if name == "date" else "' *([nN][aA][nN])? *'"
        for name in BAR_COLUMNS
    }
    invalid_cases = [
        f"WHEN {name}_value IS NULL AND NOT regexp_full_match({name}, {null_patterns[name]}) THEN '{name}'"
        for name in cast_exprs
    ]
    typed_columns = ", ".join(
        f"{expr} AS {name}_value" for name, expr in cast_exprs.items()
    )
    return f"SELECT *, CASE {' '.join(invalid_cases)} END AS bad_column FROM (SELECT *, {typed_columns} FROM {source})"


TYPED_VALUES_SQL = ", ".join(f"{name}_value AS {name}" for name in BAR_COLUMNS)

# ``bars``: the most recently loaded bar per ticker and date.
BARS_SQL = f"""bars AS (
    SELECT symbol AS ticker, date, volume, bar_id,
        {", ".join(f"{finite_sql(name)} AS {name}" for name in PRICE_COLUMNS)}
    FROM equity_prices
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id DESC) = 1
)"""

# ``prices``: ``bars`` with daily returns. The padded variant forward-fills null closes first.
PRICES_SQL = f"prices AS (SELECT *, {relative_change_sql('close')} AS ret_1d FROM bars)"
PADDED_PRICES_SQL = f"""prices AS (
    SELECT *, {relative_change_sql("filled_close")} AS ret_1d
    FROM (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS filled_close FROM bars)
)"""

# ``rets``: the non-null returns of the cleaned bars.
RETURNS_SQL = f"{BARS_SQL}, {PRICES_SQL}, rets AS (SELECT ticker, date, ret_1d FROM prices WHERE ret_1d IS NOT NULL)"

# ``features``: ``prices`` with the three features and their intermediate columns. Requires WITH RECURSIVE.
FEATURES_SQL = f"""moves AS MATERIALIZED (
    SELECT *, (abs(change) + change) / 2 AS gain, (abs(change) - change) / 2 AS loss, count(change) OVER w AS inputs
    FROM (SELECT *, close - lag(close) OVER w AS change, row_number() OVER w AS bar_no
          FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date))
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
), smoothed AS (
    SELECT ticker, inputs, bar_no, gain AS mean_gain, loss AS mean_loss FROM moves WHERE inputs = 1 AND gain IS NOT NULL
    UNION ALL
    SELECT ticker, inputs, bar_no,
        (q * mean_gain + gain / 14) / (q + 1 / 14), (q * mean_loss + loss / 14) / (q + 1 / 14)
    FROM (SELECT m.*, s.mean_gain, s.mean_loss, pow(13 / 14, m.bar_no - s.bar_no) AS q
          FROM smoothed s JOIN moves m ON m.ticker = s.ticker AND m.inputs = s.inputs + 1 AND m.gain IS NOT NULL)
), means AS (
    SELECT moves.*,
        if(count(gain) OVER w = 14, avg(gain) OVER w, NULL) AS avg_gain, if(inputs >= 14, mean_gain, NULL) AS ewm_gain,
        if(count(loss) OVER w = 14, avg(loss) OVER w, NULL) AS avg_loss, if(inputs >= 14, mean_loss, NULL) AS ewm_loss
    FROM moves LEFT JOIN smoothed USING (ticker, inputs)
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
), features AS (
    SELECT *,
        100 - 100 / (1 + coalesce(avg_gain, ewm_gain) / nullif(coalesce(avg_loss, ewm_loss), 0)) AS rsi_14,
        {relative_change_sql("close", rows=10)} AS momentum_10d,
        {volatility_sql(21)} AS vol_21d
    FROM means
)"""

BAR_FEATURES_SQL = f"RECURSIVE {BARS_SQL}, {PRICES_SQL}, {FEATURES_SQL}"

# ``price_rows``: every raw row, including duplicates and null keys, with its row number and return.
_ROW_ORDER = "PARTITION BY ticker ORDER BY date NULLS LAST, close NULLS LAST, volume NULLS LAST, bar_id"
PRICE_ROWS_SQL = f"""price_rows AS (
    SELECT *, {relative_change_sql("close", _ROW_ORDER)} AS ret_1d, row_number() OVER ({_ROW_ORDER}) AS row_no
    FROM (SELECT symbol AS ticker, date, {finite_sql("close")} AS close, volume, bar_id FROM equity_prices)
)"""

# ``typed``: all snapshot lines. ``loaded``: well-formed lines. ``landed``: well-formed lines with a non-null key.
LANDED_SQL = f"""typed AS ({typed_sql("snapshot_rows")}), loaded AS (
    SELECT {TYPED_VALUES_SQL}, upper(nullif(symbol, '')) AS symbol, snapshot_date, landed_at
    FROM typed WHERE bad_column IS NULL
), landed AS (SELECT * FROM loaded WHERE symbol IS NOT NULL AND date IS NOT NULL)"""


def deduplicate_sql(source: str = "landed", key: str = "symbol, date") -> str:
    """Build the ``winners`` CTE, which deduplicates ``source`` by ``key``, preferring the latest snapshot."""
    order_by = "snapshot_date DESC, volume DESC NULLS LAST, close DESC NULLS LAST"
    return f"winners AS (SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


# ``requests``: one row per loader run and symbol.
REQUESTS_SQL = f"""requests AS (
    SELECT DISTINCT run_id, list_id, run_date, started_at, upper({trim_whitespace_sql("entry")}) AS symbol
    FROM (SELECT *, unnest(string_split(tickers, ',')) AS entry FROM loader_runs)
    WHERE symbol != ''
)"""
