"""Ingest vendor feeds into dated CSV snapshots."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.cells import first_malformed_column, parse_cells
from quotemill.operators.feeds import (
    LOOKBACK_DAYS,
    feed_lines,
    in_lookback_window,
    get_latest_runs,
    rejected_feeds,
    requested_feeds,
)
from quotemill.schemas import BAR_COLUMNS, REJECTED_FEEDS
from quotemill.session import computed_once
from quotemill.sources.files import Folder
from quotemill.sources.snapshots import write_snapshots
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    snapshot_days: list[datetime.date]
    rows_saved: int
    malformed_lines: int
    skipped_feeds: DataFrame


def ingest_snapshots(
    warehouse: Warehouse,
    runs: DataFrame,
    feeds: DataFrame,
    landing_dir: Folder,
    lookback_days: int = LOOKBACK_DAYS,
) -> IngestReport:
    """Write one snapshot per run date containing the bars requested by the runs' ticker lists.

    Only the latest run per list and date is used. An existing snapshot for that date is overwritten, and nothing
    is written for a date without a usable feed. Skipped feeds are recorded with a reason in ``raw.rejected_feeds``.
    """
    runs = get_latest_runs(runs)
    warehouse.replace(REJECTED_FEEDS, rejected_feeds(runs, feeds))
    skipped_feeds = warehouse.read(REJECTED_FEEDS)

    lines = feed_lines(requested_feeds(runs, feeds))
    # Parse only once: parsing is expensive, and the sort reads its input twice (first to sample range boundaries).
    with computed_once(
        lines.withColumns(
            {"defect": first_malformed_column(), **parse_cells(BAR_COLUMNS)}
        )
    ) as parsed:
        should_save = F.col("defect").isNull() & in_lookback_window(lookback_days)
        [(rows_saved, malformed_count)] = parsed.agg(
            F.count_if(should_save), F.count("defect")
        ).collect()
        bars = (
            parsed.filter(should_save)
            .drop("defect")
            .withColumnRenamed("run_date", "snapshot_date")
        )
        days = write_snapshots(bars, landing_dir) if rows_saved else []

    log.info(
        "left out %d malformed lines, and the feeds listed in %s",
        malformed_count,
        REJECTED_FEEDS,
    )
    log.log(
        logging.INFO if days else logging.WARNING,
        "saved %d rows in %d snapshots",
        rows_saved,
        len(days),
    )
    return IngestReport(days, rows_saved, malformed_count, skipped_feeds)
