"""The end-to-end daily pipeline."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.plans.dashboard import Dashboard
from quotemill.plans.features import build_features
from quotemill.plans.ingest import IngestReport, ingest_snapshots
from quotemill.plans.prices import WarehouseReport, build_warehouse
from quotemill.plans.quality import QualityReport, run_quality_gate
from quotemill.sources.files import Folder
from quotemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyReport:
    ingest: IngestReport
    prices: WarehouseReport
    recent_features: list[Row]
    quality: QualityReport
    latest_day: DataFrame


def last_run_day(runs: DataFrame) -> datetime.date:
    return runs.agg(F.max("run_date")).first()[0] or datetime.date.today()


def run_daily(
    warehouse: Warehouse,
    runs: DataFrame,
    feeds: DataFrame,
    landing_dir: Folder,
    as_of: datetime.date | None = None,
) -> DailyReport:
    """Ingest feeds, rebuild the price tables, upsert features, check quality and serve the latest day.

    Quality is evaluated as of the latest run date unless ``as_of`` is given; failures are reported but
    do not block publishing. Each stage publishes atomically and depends only on the published output of
    upstream stages, so an interrupted run can be recovered by calling this again.
    """
    ingest_report = ingest_snapshots(warehouse, runs, feeds, landing_dir)
    warehouse_report = build_warehouse(warehouse, landing_dir, newest_wins=True)
    recent_features = build_features(warehouse)
    quality_report = run_quality_gate(warehouse, as_of or last_run_day(runs))
    return DailyReport(
        ingest_report,
        warehouse_report,
        recent_features,
        quality_report,
        Dashboard(warehouse).latest_day(),
    )
