"""Queries for ingesting and validating vendor feeds and landed snapshots."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import feeds, lines
from quotemill.plans import prices
from quotemill.plans.compaction import compact_table
from quotemill.plans.ingest import ingest_snapshots
from quotemill.queries.inputs import (
    LANDED_SQL,
    PRICE_ROWS_SQL,
    REQUESTS_SQL,
    TYPED_VALUES_SQL,
    read_landed_bars,
    typed_sql,
    trim_whitespace_sql,
    create_temp_warehouse,
)
from quotemill.schemas import (
    BAR_COLUMNS,
    FACT_PRICES,
    RAW_PRICES,
    RAW_SCHEMA,
    SNAPSHOT_COLUMNS,
)
from quotemill.session import create_scratch_dir
from quotemill.sources.snapshots import read_snapshots
from quotemill.sources.tables import empty_table, read_table
from quotemill.sources.warehouse import Warehouse


def _read_runs_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "loader_runs"), read_table(
        spark, data_dir, "vendor_feeds"
    )


def resolve_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor feed's normalized header and the positions of its date, price and volume columns."""
    return feeds.parse_feed_headers(read_table(spark, data_dir, "vendor_feeds"))


_POSITIONS_SQL = ", ".join(f"""coalesce(
        list_position(names, '{base}'), list_position(names, '{base}_' || tag), list_position(names, tag || '_{base}'),
        list_position([starts_with(name, '{base}_') FOR name IN names], true)
    ) AS {base}_pos""" for base in BAR_COLUMNS[1:])
_LAYOUTS_SQL = f"""layouts AS (
    SELECT *, list_position(names, 'date') AS date_pos, {_POSITIONS_SQL}
    FROM (
        SELECT DISTINCT *,
            upper({trim_whitespace_sql("ticker")}) AS symbol,
            replace(lower({trim_whitespace_sql("ticker")}), ' ', '_') AS tag,
            [replace(lower(coalesce(array_to_string([part FOR part IN levels IF part != ''], '_'), '')), ' ', '_')
             FOR levels IN header_levels] AS names
        FROM vendor_feeds
    )
)"""
FEED_COLUMNS_SQL = f"""WITH {_LAYOUTS_SQL}
SELECT feed_id, symbol, coalesce(array_to_string(names, ','), '') AS column_names, {", ".join(feeds.POSITION_COLUMNS)}
FROM layouts"""


def rejected_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tickers that the loader must skip, with the rejection reason."""
    return feeds.rejected_feeds(*_read_runs_and_feeds(spark, data_dir)).drop(
        "column_names"
    )


REJECTED_FEEDS_SQL = f"""WITH {REQUESTS_SQL}, {_LAYOUTS_SQL}, answers AS (
    SELECT run_id, symbol, feed_id, coalesce(len(bar_lines), 0) = 0 AS no_data,
        concat_ws(',', {", ".join(f"if({name}_pos IS NULL, '{name}', NULL)" for name in BAR_COLUMNS)}) AS unfound
    FROM requests LEFT JOIN layouts USING (run_id, symbol)
)
SELECT run_id, symbol, feed_id,
    if(no_data, 'no_data', 'missing_columns') AS reason, if(no_data, NULL, unfound) AS missing
FROM answers WHERE no_data OR unfound != ''"""


def dead_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols requested by watchlists that have never had a usable feed."""
    return feeds.dead_tickers(*_read_runs_and_feeds(spark, data_dir))


DEAD_TICKERS_SQL = f"""WITH {REQUESTS_SQL}, {_LAYOUTS_SQL}
SELECT symbol, count(DISTINCT list_id) AS n_lists, count(*) AS n_requests, max(run_date) AS last_requested
FROM requests
WHERE symbol NOT IN (
    SELECT symbol FROM layouts JOIN requests USING (run_id, symbol)
    WHERE len(bar_lines) > 0 AND {" + ".join(feeds.POSITION_COLUMNS)} IS NOT NULL
)
GROUP BY symbol"""


def conform_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every requested feed, including reruns, into typed bars with their source feed and line number."""
    return feeds.conform_bars(
        feeds.requested_feeds(*_read_runs_and_feeds(spark, data_dir))
    )


_FEED_BARS_SQL = f"""{REQUESTS_SQL}, {_LAYOUTS_SQL}, feed_cells AS (
    SELECT feed_id, run_id, run_date, symbol, line_no::INT AS line_no,
        {", ".join(f"string_split(line, ',')[{name}_pos] AS {name}" for name in BAR_COLUMNS)}
    FROM (SELECT *, unnest(bar_lines) AS line, generate_subscripts(bar_lines, 1) AS line_no
          FROM layouts JOIN requests USING (run_id, symbol)
          WHERE {" + ".join(feeds.POSITION_COLUMNS)} IS NOT NULL)
), feed_bars AS (
    SELECT feed_id, line_no, run_id, run_date, symbol, {TYPED_VALUES_SQL}
    FROM ({typed_sql("feed_cells")})
    WHERE bad_column IS NULL AND date_value BETWEEN run_date - 120 AND run_date
)"""
CONFORMED_BARS_SQL = (
    f"WITH {_FEED_BARS_SQL} SELECT * EXCLUDE (run_id, run_date) FROM feed_bars"
)


def ingest_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loader runs' feeds as dated CSV snapshots, then read them back and return the rows."""
    landing_dir = create_scratch_dir(spark)
    report = ingest_snapshots(
        Warehouse.temporary(spark), *_read_runs_and_feeds(spark, data_dir), landing_dir
    )
    if not report.snapshot_days:
        return empty_table(spark, f"snapshot_date date, {RAW_SCHEMA}")
    return lines.parse_valid_bars(read_snapshots(spark, landing_dir)).select(
        "snapshot_date", *SNAPSHOT_COLUMNS
    )


INGESTED_SNAPSHOTS_SQL = f"""WITH {_FEED_BARS_SQL}
SELECT run_date AS snapshot_date, {", ".join(SNAPSHOT_COLUMNS)}
FROM feed_bars WHERE run_id IN (SELECT max(run_id) FROM loader_runs GROUP BY list_id, run_date)"""


def build_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed snapshot lines into the raw table, rejecting malformed lines, and return the table."""
    warehouse = Warehouse.temporary(spark)
    prices.build_raw_prices(warehouse, read_table(spark, data_dir, "snapshot_rows"))
    return warehouse.read(RAW_PRICES)


RAW_PRICES_SQL = f"WITH {LANDED_SQL} SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM loaded"


def build_fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the fact table from all rows of the stored raw table."""
    warehouse = create_temp_warehouse(spark, data_dir, raw="equity_prices")
    prices.build_fact_prices(warehouse)
    return warehouse.read(FACT_PRICES)


FACT_PRICES_SQL = f"WITH {PRICE_ROWS_SQL} SELECT ticker AS symbol, date, close, volume, ret_1d FROM price_rows"


def validate_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file would pass a strict load, and the location of its first error."""
    return lines.validate_files(read_table(spark, data_dir, "snapshot_rows"))


FILE_VALIDATION_SQL = f"""WITH {LANDED_SQL}
SELECT list_id, snapshot_date, count(*) AS n_lines, count(bad_column) AS n_malformed,
    count(*) FILTER (bad_column IS NULL AND (date_value IS NULL OR coalesce(symbol, '') = '')) AS n_keyless,
    min(line_id) FILTER (bad_column IS NOT NULL) AS first_bad_line_id,
    arg_min(bad_column, line_id) AS first_bad_column,
    arg_min(CASE bad_column {" ".join(f"WHEN '{n}' THEN {n}" for n in BAR_COLUMNS)} END, line_id) AS first_bad_value,
    n_malformed = 0 AS loadable
FROM (SELECT DISTINCT * FROM typed) GROUP BY list_id, snapshot_date"""


def approx_snapshot_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and bar counts per run date and overall, to measure snapshot overlap."""
    return lines.approx_cardinality(read_landed_bars(spark, data_dir))


def compact_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored raw table, sorted by symbol and date, and return each row with its file name and row index."""
    warehouse = create_temp_warehouse(spark, data_dir, raw="equity_prices")
    compact_table(warehouse, RAW_PRICES)
    metadata_exprs = (
        "_metadata.file_name AS file_name",
        "_metadata.row_index AS row_no",
    )
    return warehouse.read(RAW_PRICES).selectExpr("*", *metadata_exprs)


LINE_RECONCILIATION_SQL = f"""WITH {_FEED_BARS_SQL}, fates AS (
    SELECT run_id, symbol, CASE
        WHEN bad_column IS NOT NULL THEN 'malformed'
        WHEN date_value BETWEEN run_date - 120 AND run_date THEN 'saved'
        ELSE 'outside'
    END AS fate
    FROM ({typed_sql("feed_cells")})
    UNION ALL BY NAME
    SELECT run_id, symbol, 'skipped' AS fate, feed_id, coalesce(array_to_string(names, ','), '') AS header,
        unnest(bar_lines) AS line
    FROM layouts WHERE {" + ".join(feeds.POSITION_COLUMNS)} IS NULL
)
SELECT run_id, symbol, count(fate) AS n_lines,
    count(*) FILTER (fate = 'skipped') AS n_skipped, count(*) FILTER (fate = 'malformed') AS n_malformed,
    count(*) FILTER (fate = 'outside') AS n_outside, count(*) FILTER (fate = 'saved') AS n_saved,
    arg_min(header, feed_id) AS skipped_header
FROM requests LEFT JOIN fates USING (run_id, symbol)
WHERE run_id IN (SELECT max(run_id) FROM loader_runs GROUP BY list_id, run_date)
GROUP BY run_id, symbol"""
