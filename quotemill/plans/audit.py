"""Line count reconciliation for the daily load."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import WriteVerificationError
from quotemill.operators.feeds import get_latest_runs, reconcile_line_counts
from quotemill.operators.serving import last_day
from quotemill.plans.daily import last_run_day
from quotemill.plans.ingest import IngestReport, ingest_snapshots
from quotemill.plans.prices import build_warehouse
from quotemill.plans.quality import QualityReport, run_quality_gate
from quotemill.schemas import FACT_PRICES, LOAD_AUDIT
from quotemill.sources.files import Folder
from quotemill.sources.snapshots import read_snapshots, is_published_for_days
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditReport:
    ingest: IngestReport
    quality: QualityReport
    requests: DataFrame


def audit_daily_load(
    warehouse: Warehouse, runs: DataFrame, feeds: DataFrame, landing_dir: Folder
) -> AuditReport:
    """Run the daily ingest, rebuild and quality checks, and record each request's outcome in ``core.load_audit``.

    Each row holds the :func:`reconcile_line_counts` output, the symbol's ``last_date`` in the fact table and whether
    that is the latest date. Fails if the line count read back from the new snapshots differs from the saved count.
    """
    ingest_report = ingest_snapshots(warehouse, runs, feeds, landing_dir)
    build_warehouse(warehouse, landing_dir, newest_wins=True)
    quality_report = run_quality_gate(warehouse, last_run_day(runs))

    fact = warehouse.read(FACT_PRICES)
    line_counts = reconcile_line_counts(get_latest_runs(runs), feeds)
    with_last_date = line_counts.join(
        fact.groupBy("symbol").agg(F.max("date").alias("last_date")), "symbol", "left"
    )
    is_current = F.coalesce(F.col("last_date") == last_day(fact), F.lit(False))
    warehouse.replace(
        LOAD_AUDIT,
        with_last_date.select(
            *line_counts.columns, "last_date", is_current.alias("on_latest_day")
        ),
    )

    requests = warehouse.read(LOAD_AUDIT)
    expected_count = requests.agg(F.sum("n_saved")).first()[0] or 0
    actual_count = (
        read_snapshots(warehouse.spark, landing_dir)
        .filter(is_published_for_days(ingest_report.snapshot_days))
        .count()
    )
    if actual_count != expected_count:
        raise WriteVerificationError(
            f"{expected_count} lines were counted as saved, but the new snapshots hold {actual_count}"
        )
    log.info(
        "the new snapshots hold all %d lines that were counted as saved", expected_count
    )
    return AuditReport(ingest_report, quality_report, requests)
