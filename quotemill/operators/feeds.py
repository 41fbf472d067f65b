"""Validate the vendor feeds requested by loader runs and parse them into typed bars.

A run requests the tickers in a watchlist. A feed is the vendor's response for one ticker: a header, whose
column names and order vary, and comma-separated lines. Headers are treated as data rather than schemas, so
a single query plan handles any number of layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.cells import first_malformed_column, parse_cells
from quotemill.functions.tickers import parse_watchlist, symbol_of, trim_whitespace
from quotemill.operators.keys import latest_per_key
from quotemill.schemas import BAR_COLUMNS

# A run keeps bars from this many days before its run date through the run date.
LOOKBACK_DAYS = 120

FEED_COLUMNS = ("feed_id", "run_id", "ticker", "header_levels", "bar_lines")
POSITION_COLUMNS = tuple(f"{name}_pos" for name in BAR_COLUMNS)

_COLUMN_NAMES_SQL = """transform(
    header_levels, levels -> replace(lower(concat_ws('_', filter(levels, level -> level != ''))), ' ', '_')
)"""


def get_latest_runs(
    runs: DataFrame, per: Sequence[str] = ("list_id", "run_date")
) -> DataFrame:
    """Return the latest run per group; by default a same-day rerun supersedes the watchlist's earlier runs."""
    return latest_per_key(runs, per, "run_id")


def explode_requested_symbols(runs: DataFrame) -> DataFrame:
    """Return one row per run and requested ``symbol``."""
    return runs.withColumn("symbol", F.explode(parse_watchlist("tickers"))).drop(
        "tickers"
    )


def _find_column_position(base_name: str) -> Column:
    position_exprs = [f"array_position(column_names, '{base_name}')"]
    if base_name != "date":
        position_exprs += [
            f"array_position(column_names, concat('{base_name}_', _tag))",
            f"array_position(column_names, concat(_tag, '_{base_name}'))",
            f"array_position(transform(column_names, name -> startswith(name, '{base_name}_')), true)",
        ]
    return F.expr(f"int(get(array_remove(array({', '.join(position_exprs)}), 0), 0))")


def with_column_positions(feeds: DataFrame) -> DataFrame:
    """Add the normalised ``column_names`` and the 1-based positions ``date_pos``, ``open_pos`` and so on.

    Header levels are joined with ``_`` and lowercased, and spaces become ``_``. For ticker T, the close
    resolves to ``close``, then ``close_T``, then ``T_close``, then the first column prefixed with ``close_``.
    The other prices and the volume resolve the same way; the date column must be named ``date``.
    """
    normalised_ticker = F.translate(F.lower(trim_whitespace("ticker")), " ", "_")
    normalised_feeds = feeds.withColumns(
        {"column_names": F.expr(_COLUMN_NAMES_SQL), "_tag": normalised_ticker}
    )
    return normalised_feeds.withColumns(
        {f"{name}_pos": _find_column_position(name) for name in BAR_COLUMNS}
    ).drop("_tag")


def parse_feed_headers(feeds: DataFrame) -> DataFrame:
    """Return one row per feed with its normalised header and bar column positions."""
    headers = feeds.select("feed_id", "ticker", "header_levels").distinct()
    return with_column_positions(headers).select(
        "feed_id",
        symbol_of("ticker").alias("symbol"),
        F.concat_ws(",", "column_names").alias("column_names"),
        *POSITION_COLUMNS,
    )


def _line_count() -> Column:
    return F.expr("ifnull(array_size(bar_lines), 0)")


def has_lines() -> Column:
    return _line_count() > 0


def validate_feeds(feeds: DataFrame) -> DataFrame:
    """Return one row per feed with its rejection ``reason`` (null if valid), ``missing`` columns and ``column_names``."""
    headers = feeds.select(
        "feed_id", "run_id", "ticker", "header_levels", _line_count().alias("n_lines")
    ).distinct()
    missing_columns_sql = ", ".join(
        f"if({name}_pos IS NULL, '{name}', NULL)" for name in BAR_COLUMNS
    )
    return (
        with_column_positions(headers)
        .withColumns(
            {
                "symbol": symbol_of("ticker"),
                "unfound": F.expr(f"concat_ws(',', {missing_columns_sql})"),
            }
        )
        .selectExpr(
            "run_id",
            "symbol",
            "feed_id",
            "CASE WHEN n_lines = 0 THEN 'no_data' WHEN unfound != '' THEN 'missing_columns' END AS reason",
            "CASE WHEN n_lines > 0 AND unfound != '' THEN unfound END AS missing",
            "concat_ws(',', column_names) AS column_names",
            "n_lines",
        )
    )


def rejected_feeds(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return requests with no matching feed and requested feeds that failed validation."""
    return (
        explode_requested_symbols(runs)
        .join(validate_feeds(feeds), ["run_id", "symbol"], "left")
        .filter("feed_id IS NULL OR reason IS NOT NULL")
        .selectExpr(
            "run_id",
            "symbol",
            "feed_id",
            "ifnull(reason, 'no_data') AS reason",
            "missing",
            "column_names",
        )
    )


def dead_tickers(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return requested symbols with no valid feed in any run: typos and delistings to remove from watchlists."""
    feed_status = (
        validate_feeds(feeds)
        .groupBy("run_id", "symbol")
        .agg(F.bool_or(F.isnull("reason")).alias("served"))
    )
    return (
        explode_requested_symbols(runs)
        .join(feed_status, ["run_id", "symbol"], "left")
        .groupBy("symbol")
        .agg(
            F.count_if("served").alias("n_served"),
            F.count_distinct("list_id").alias("n_lists"),
            F.count("*").alias("n_requests"),
            F.max("run_date").alias("last_requested"),
        )
        .filter("n_served = 0")
        .drop("n_served")
    )


def requested_feeds(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the deduplicated feeds requested by ``runs``, with their ``symbol`` and ``run_date``."""
    requests = explode_requested_symbols(runs).select("run_id", "symbol", "run_date")
    responses = feeds.select(*FEED_COLUMNS).withColumn("symbol", symbol_of("ticker"))
    # Duplicate deliveries of a feed share the join key, so deduplication does not shuffle their lines again.
    return responses.join(requests, ["run_id", "symbol"]).dropDuplicates(
        ["run_id", "symbol", "feed_id"]
    )


def feed_lines(feeds: DataFrame) -> DataFrame:
    """Split each line of :func:`requested_feeds` into string cells, with ``feed_id``, ``line_no`` and ``run_date``.

    Feeds missing a required column produce no rows. Cells past the end of a short line are null.
    """
    # Use generators rather than filters to select feeds and split lines. Predicate pushdown would inline
    # the header-resolution and line-splitting expressions into a filter once per reference.
    has_required_columns = " AND ".join(
        f"{position} IS NOT NULL" for position in POSITION_COLUMNS
    )
    split_lines_sql = f"if({has_required_columns}, transform(bar_lines, line -> split(line, ',')), NULL)"
    bar_fields_sql = ", ".join(
        f"get(cells, {name}_pos - 1) AS {name}" for name in BAR_COLUMNS
    )
    return (
        with_column_positions(feeds)
        .selectExpr("*", f"posexplode({split_lines_sql}) AS (line_index, cells)")
        .selectExpr(
            "feed_id",
            "line_index + 1 AS line_no",
            "run_date",
            "symbol",
            f"inline(array(struct({bar_fields_sql})))",
        )
    )


def in_lookback_window(days: int = LOOKBACK_DAYS) -> Column:
    return F.datediff("run_date", "date").between(0, days)


def conform_bars(feeds: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Parse :func:`feed_lines` into typed bars, dropping lines that are malformed or outside the run's lookback window."""
    well_formed = feed_lines(feeds).filter(first_malformed_column().isNull())
    return (
        well_formed.withColumns(parse_cells(BAR_COLUMNS))
        .filter(in_lookback_window(lookback_days))
        .drop("run_date")
    )


def reconcile_line_counts(
    runs: DataFrame, feeds: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each request's feed lines: total, skipped with a rejected feed, malformed, outside the lookback and saved.

    ``skipped_header`` holds the column names of the request's first skipped feed.
    """
    is_malformed = first_malformed_column().isNotNull()
    flagged_lines = feed_lines(requested_feeds(runs, feeds)).withColumns(
        {"malformed": is_malformed, **parse_cells(["date"])}
    )
    feed_counts = flagged_lines.groupBy("feed_id").agg(
        F.count_if("malformed").alias("n_malformed"),
        F.count_if(~F.col("malformed") & in_lookback_window(lookback_days)).alias(
            "n_saved"
        ),
    )
    count_columns = ["n_lines", "n_skipped", "n_malformed", "n_outside", "n_saved"]
    request_counts = (
        validate_feeds(feeds)
        .join(feed_counts, "feed_id", "left")
        .selectExpr(
            "*",
            "if(missing IS NULL, 0, n_lines) AS n_skipped",
            "n_lines - n_malformed - n_saved AS n_outside",
        )
        .groupBy("run_id", "symbol")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.expr(
                "min_by(column_names, feed_id) FILTER (WHERE n_skipped > 0) AS skipped_header"
            ),
        )
    )
    return (
        explode_requested_symbols(runs)
        .select("run_id", "symbol")
        .join(request_counts, ["run_id", "symbol"], "left")
        .fillna(0, count_columns)
    )
