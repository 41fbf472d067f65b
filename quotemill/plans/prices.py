"""Build, update and read the raw and fact price tables."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from quotemill.errors import MalformedRowsError, MissingInputError
from quotemill.operators.keys import in_key_order
from quotemill.operators.layouts import normalize_prices
from quotemill.operators.lines import (
    MISSING_KEY,
    REJECTED_COLUMNS,
    classify_lines,
    parse_keyed_bars,
)
from quotemill.operators.restatements import (
    BAR_KEY,
    UNCHANGED,
    latest_bars,
    latest_bars_with_rejects,
    compute_bar_upserts,
)
from quotemill.operators.returns import with_returns, with_row_returns
from quotemill.operators.serving import (
    preview_candidates,
    preview_prices,
    warehouse_summary,
)
from quotemill.plans.primary_keys import require_valid_keys
from quotemill.plans.reports import format_table
from quotemill.schemas import FACT_PRICES, RAW_PRICES, REJECTED_ROWS, SNAPSHOT_COLUMNS
from quotemill.session import computed_once, materialize
from quotemill.sources.files import Folder
from quotemill.sources.snapshots import read_snapshots
from quotemill.sources.warehouse import Warehouse, with_row_ids

log = logging.getLogger(__name__)

FACT_COLUMNS = ("symbol", "date", "close", "volume", "ret_1d")


@dataclass(frozen=True)
class LoadReport:
    lines: int
    loaded: int
    set_aside: int


@dataclass(frozen=True)
class WarehouseReport:
    total_rows: int
    symbols: int
    rows_set_aside: int
    preview: list[Row]


def price_table_name(warehouse: Warehouse) -> str:
    """Return the name of the fact table if it exists, falling back to the raw table."""
    for name in (FACT_PRICES, RAW_PRICES):
        if warehouse.exists(name):
            return name
    raise MissingInputError(
        f"the warehouse has neither {FACT_PRICES} nor {RAW_PRICES}; build it first"
    )


def price_table(warehouse: Warehouse, row_ids: bool = False) -> DataFrame:
    return warehouse.read(price_table_name(warehouse), row_ids)


def load_prices(warehouse: Warehouse, by_ticker: bool = False) -> DataFrame:
    """Read the available price table and normalize its columns to ``(date, ticker, close, ret_1d)``."""
    return normalize_prices(price_table(warehouse), by_ticker)


def build_raw_prices(
    warehouse: Warehouse,
    lines: DataFrame,
    strict: bool = False,
    newest_wins: bool = False,
) -> LoadReport:
    """Overwrite the raw table with the parsed ``lines``, and ``raw.rejected_rows`` with the rejected ones.

    The raw table is sorted by symbol and date. With ``strict``, a malformed line fails the load and leaves both
    tables unchanged. With ``newest_wins``, bars are deduplicated to the latest per symbol and date, lines with a
    missing key are also rejected, and the report counts rows after deduplication.
    """
    rows = (
        latest_bars_with_rejects(lines, also=["open", "high", "low"])
        if newest_wins
        else classify_lines(lines)
    )
    # Observe the counts during the write to avoid an extra scan for the report.
    total_obs = Observation()
    rejected_obs = Observation()
    line_count_expr = F.count("*").alias("lines")
    malformed_count_expr = F.count_if(F.col("defect") != MISSING_KEY).alias("malformed")
    # Parse only once: parsing is expensive, and the sort reads its input twice (first to sample range boundaries).
    with computed_once(rows.observe(total_obs, line_count_expr)) as parsed:
        rejected = parsed.filter("defect IS NOT NULL").select(*REJECTED_COLUMNS)
        staged_path = warehouse.stage(
            REJECTED_ROWS,
            rejected.observe(rejected_obs, line_count_expr, malformed_count_expr),
        )
        report = LoadReport(
            total_obs.get["lines"],
            total_obs.get["lines"] - rejected_obs.get["lines"],
            rejected_obs.get["lines"],
        )
        if strict and (malformed_count := rejected_obs.get["malformed"]):
            raise MalformedRowsError(
                f"{malformed_count} lines are malformed; they are listed in {staged_path}"
            )
        warehouse.publish(REJECTED_ROWS, [staged_path], rejected.schema)
        accepted = (
            with_row_ids(parsed)
            .filter("defect IS NULL")
            .select(*SNAPSHOT_COLUMNS, "row_id")
        )
        warehouse.replace(RAW_PRICES, in_key_order(accepted, BAR_KEY))
    log.info(
        "read %d lines: %d loaded, %d set aside",
        report.lines,
        report.loaded,
        report.set_aside,
    )
    return report


def build_fact_prices(warehouse: Warehouse, unique_keys: bool = False) -> None:
    """Overwrite the fact table with closes, volumes and returns derived from the raw table.

    ``unique_keys`` assumes one raw row per symbol and date, and skips the skew handling for very large symbols.
    """
    if unique_keys:
        fact = with_returns(warehouse.read(RAW_PRICES), "symbol")
    else:
        fact = with_row_returns(warehouse.read(RAW_PRICES, row_ids=True), "symbol")
    warehouse.replace(FACT_PRICES, fact.select(*FACT_COLUMNS))


def build_warehouse(
    warehouse: Warehouse,
    landing_dir: Folder,
    strict: bool = False,
    newest_wins: bool = False,
) -> WarehouseReport:
    """Rebuild the raw and fact tables from all snapshots in ``landing_dir``.

    Snapshots overlap. Duplicate bars are kept by default so that the quality gate checks the data as
    delivered; the feature job requires ``newest_wins``. Prices are not rescaled between snapshots.
    """
    load_report = build_raw_prices(
        warehouse, read_snapshots(warehouse.spark, landing_dir), strict, newest_wins
    )
    build_fact_prices(warehouse, unique_keys=newest_wins)

    fact = warehouse.read(FACT_PRICES)
    [summary] = warehouse_summary(fact).collect()
    preview = preview_prices(preview_candidates(fact)).collect()
    report = WarehouseReport(
        summary.total_rows, summary.symbols, load_report.set_aside, preview
    )
    log.info(
        "loaded %d rows of %d symbols; the first: %s",
        report.total_rows,
        report.symbols,
        format_table(report.preview),
    )
    if report.rows_set_aside:
        log.warning("set %d rows aside in %s", report.rows_set_aside, REJECTED_ROWS)
    return report


def pending_revisions(
    warehouse: Warehouse, lines: DataFrame
) -> tuple[DataFrame, Counter[int]]:
    """Compute the upserts that the landed ``lines`` would apply to the fact table, which must have unique keys.

    Returns the upserts and the table's row counts by month, collected during key validation for reuse in
    :func:`apply_revisions`.
    """
    fact = warehouse.read(FACT_PRICES)
    stored_months = require_valid_keys(fact, FACT_PRICES, ticker="symbol")
    with computed_once(latest_bars(parse_keyed_bars(lines))) as incoming_bars:
        return materialize(compute_bar_upserts(fact, incoming_bars)), stored_months


def apply_revisions(
    warehouse: Warehouse,
    revisions: DataFrame,
    stored_months: Counter[int] | None = None,
) -> None:
    warehouse.merge(
        FACT_PRICES,
        revisions.select(*FACT_COLUMNS),
        BAR_KEY,
        stored_months=stored_months,
    )


def merge_snapshots(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Incrementally merge newly landed lines into the fact table without reading older snapshots.

    An incoming bar always overwrites the existing one, and only months with a revised bar are rewritten. Returns
    the table with each row's merge outcome in ``change_type``.
    """
    revisions, stored_months = pending_revisions(warehouse, lines)
    apply_revisions(warehouse, revisions, stored_months)
    changes = revisions.select(*BAR_KEY, "change_type")
    return (
        warehouse.read(FACT_PRICES)
        .join(changes, list(BAR_KEY), "left")
        .fillna({"change_type": UNCHANGED})
    )
