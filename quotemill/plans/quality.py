"""Data quality gate: run all warehouse checks and report an overall pass or fail."""

import datetime
import logging
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import QualityGateError
from quotemill.functions.weekdays import business_days_between
from quotemill.operators.coverage import HAS_WEEKDAYS, MAX_BUSINESS_DAYS, worst_gaps
from quotemill.operators.layouts import resolve_column_names, standardize_columns
from quotemill.operators.quality import (
    FEATURE_NULL_CHECKS,
    feature_nulls,
    null_totals,
    ticker_profiles,
)
from quotemill.plans.prices import price_table_name
from quotemill.plans.reports import format_table
from quotemill.schemas import FEATURES
from quotemill.session import computed_once
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FRESHNESS_CHECK = "business_days_since_max_date"

_REPORT_SCHEMA = pa.schema(
    {
        "check_name": pa.string(),
        "value": pa.int64(),
        "severity": pa.string(),
        "status": pa.string(),
    }
)


class Check(NamedTuple):
    """Result of a single quality check.

    ``severity`` is ``hard`` or ``info``; ``status`` is ``pass``, ``fail``, ``info`` or ``skipped``.
    """

    check_name: str
    value: int | None
    severity: str
    status: str


@dataclass(frozen=True)
class QualityReport:
    """Quality check results for the warehouse ``table``, with its resolved column name mapping in ``columns``."""

    checks: list[Check]
    first_date: datetime.date | None
    last_date: datetime.date | None
    worst_gaps: list[Row]
    columns: dict[str, str]
    table: str | None = None

    @property
    def failures(self) -> list[Check]:
        return [check for check in self.checks if check.status == "fail"]

    @property
    def verdict(self) -> Check:
        return Check(
            "verdict", len(self.failures), "hard", "fail" if self.failures else "pass"
        )

    def raise_on_failure(self) -> None:
        if self.failures:
            raise QualityGateError(
                ", ".join(
                    f"{check.check_name} is {check.value}" for check in self.failures
                )
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [check._asdict() for check in (*self.checks, self.verdict)]
        return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


def _hard_check(name: str, values: dict, threshold: int = 0) -> Check:
    if name not in values:
        return Check(name, None, "hard", "skipped")
    value = values[name]
    return Check(
        name, value, "hard", "fail" if value is None or value > threshold else "pass"
    )


def _info_check(name: str, values: dict) -> Check:
    return Check(
        name, values.get(name), "info", "info" if name in values else "skipped"
    )


def _panel_checks(values: dict) -> list[Check]:
    hard_names = (
        "null_date",
        "null_ticker",
        "null_close",
        "null_ret_1d_excl_first",
        "n_dupes",
    )
    info_names = (
        "null_ret_1d_first_rows",
        "max_missing_weekdays",
        *FEATURE_NULL_CHECKS.values(),
    )
    return [_hard_check(name, values) for name in hard_names] + [
        _info_check(name, values) for name in info_names
    ]


def _series_checks(values: dict) -> list[Check]:
    """Check a table with no ticker column, skipping the duplicate key check and measuring gaps as a single series."""
    return [
        _hard_check("null_date", values),
        _hard_check("null_close", values),
        _hard_check("n_dupes", {}),
        _info_check("have_days", values),
        Check(
            "missing_weekdays_estimate", values["max_missing_weekdays"], "info", "info"
        ),
        *[
            _info_check(name, values)
            for name in FEATURE_NULL_CHECKS.values()
            if name in values
        ],
    ]


def _aggregate_profiles(
    profiles: DataFrame, is_panel: bool, as_of: datetime.date
) -> DataFrame:
    gap_filter = HAS_WEEKDAYS if is_panel else "true"
    return profiles.agg(
        *null_totals(profiles),
        F.expr("ifnull(sum(n_dupes), 0) AS n_dupes"),
        F.expr("ifnull(sum(have_days), 0) AS have_days"),
        F.expr(
            f"ifnull(max(expected_days - have_days) FILTER (WHERE {gap_filter}), 0) AS max_missing_weekdays"
        ),
        F.min("min_d").alias("first_date"),
        F.max("max_d").alias("last_date"),
        business_days_between(F.max("max_d"), F.lit(as_of)).alias(FRESHNESS_CHECK),
    )


def check_quality(
    df: DataFrame,
    features: DataFrame | None,
    as_of: datetime.date,
    max_days: int = MAX_BUSINESS_DAYS,
) -> QualityReport:
    """Run all checks supported by the price table's schema, continuing after any failure.

    Nulls, duplicate keys and a latest date more than ``max_days`` business days from ``as_of`` fail the gate.
    Missing weekdays and null features are informational only.
    """
    prices = standardize_columns(df)
    is_panel = "ticker" in prices.columns
    if not is_panel:
        prices = prices.withColumn("ticker", F.lit(None).cast("string"))

    with computed_once(ticker_profiles(prices)) as profiles:
        [totals] = _aggregate_profiles(profiles, is_panel, as_of).collect()
        gaps = worst_gaps(profiles).collect() if is_panel else []

    values = totals.asDict()
    if features is not None and FEATURE_NULL_CHECKS.keys() & set(features.columns):
        values |= feature_nulls(features).collect()[0].asDict()
    checks = (_panel_checks if is_panel else _series_checks)(values) + [
        _hard_check(FRESHNESS_CHECK, values, max_days)
    ]
    return QualityReport(
        checks, totals.first_date, totals.last_date, gaps, resolve_column_names(df)
    )


def run_quality_gate(
    warehouse: Warehouse,
    as_of: datetime.date,
    max_days: int = MAX_BUSINESS_DAYS,
    enforce: bool = False,
) -> QualityReport:
    """Validate the price and feature tables. With ``enforce``, raise ``QualityGateError`` if any check fails."""
    features = warehouse.read(FEATURES) if warehouse.exists(FEATURES) else None
    table = price_table_name(warehouse)
    report = replace(
        check_quality(warehouse.read(table), features, as_of, max_days), table=table
    )
    log.info("checked %s with the columns %s", table, report.columns)
    log.info("prices run from %s to %s", report.first_date, report.last_date)
    log.info(
        "the tickers that lack the most weekdays: %s", format_table(report.worst_gaps)
    )
    for check in (*report.checks, report.verdict):
        log.log(
            logging.WARNING if check.status == "fail" else logging.INFO,
            "%s = %s (%s): %s",
            *check,
        )
    if enforce:
        report.raise_on_failure()
    return report
