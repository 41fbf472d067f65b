"""Reconcile restated bars across overlapping snapshots.

Every snapshot repeats the last months of its tickers, so a bar appears many times: partial, final,
corrected, or adjusted for a split or dividend. ``snapshots`` refers to typed snapshot rows with a non-null key.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.bars import date_ordered_window
from quotemill.operators.keys import salted_greatest_per_key, greatest_per_key
from quotemill.operators.lines import classify_lines
from quotemill.operators.returns import with_returns
from quotemill.session import repartition_by_size

BAR_KEY = ("symbol", "date")
UNCHANGED = "unchanged"

# Deduplication order; the greatest record is kept. A bar fetched before the close has less volume than the final one.
PRECEDENCE = ("snapshot_date", "volume", "close")


def latest_bars(snapshots: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the latest record for each symbol and date. Columns in ``also`` are kept and break remaining ties."""
    return salted_greatest_per_key(snapshots, BAR_KEY, [*PRECEDENCE, *also])


def latest_bars_with_rejects(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse text lines and return their :func:`latest_bars` plus the distinct lines with a ``defect``, in one pass."""
    classified = classify_lines(lines, require_key=True)
    return greatest_per_key(
        classified, [*BAR_KEY, "defect", "file", "raw_line"], [*PRECEDENCE, *also]
    )


def _deduplicate_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Keep one row per bar and snapshot date."""
    return salted_greatest_per_key(
        snapshots, [*BAR_KEY, "snapshot_date"], ["volume", "close"]
    )


def prices_as_of(snapshots: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Rebuild the fact table from the files that landed before ``as_of``. A naive datetime is treated as UTC."""
    if as_of.tzinfo:
        as_of = as_of.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    available = snapshots.filter(
        F.col("landed_at") < F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    return with_returns(
        latest_bars(available).select(*BAR_KEY, "close", "volume", "snapshot_date"),
        "symbol",
    )


def version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per bar and range of snapshot dates with the same close and volume."""
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("snapshot_date")
    quote = F.struct("close", "volume")
    changes = (
        _deduplicate_per_snapshot(snapshots)
        .withColumn("repeated", F.lag(quote).over(bar_window).eqNullSafe(quote))
        .filter("NOT repeated")
    )
    return changes.select(
        *BAR_KEY,
        F.row_number().over(bar_window).alias("version"),
        "close",
        "volume",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(bar_window).alias("valid_to"),
    )


def _bars_since_with_previous(stored: DataFrame, start_date: Column) -> DataFrame:
    """Return stored bars from ``start_date`` on, plus each symbol's preceding bar, which the first return needs."""
    previous_bars = (
        stored.filter(F.col("date") < start_date)
        .groupBy("symbol")
        .agg(
            F.max("date").alias("date"),
            *[F.max_by(name, "date").alias(name) for name in ("close", "volume")],
        )
    )
    return (
        stored.filter(F.col("date") >= start_date)
        .select(previous_bars.columns)
        .union(previous_bars)
    )


def compute_bar_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to write when upserting :func:`latest_bars` into a fact table with unique keys.

    ``change_type`` is ``inserted`` or ``updated``, or ``unchanged`` for a bar that only needs a new return because
    the previous bar changed. History older than the earliest incoming date is scanned but not shuffled.
    """
    existing = _bars_since_with_previous(stored, incoming.agg(F.min("date")).scalar())
    combined = existing.selectExpr(
        *BAR_KEY, "close AS old_close", "volume AS old_volume", "true AS stored"
    ).unionByName(
        incoming.selectExpr(*BAR_KEY, "close", "volume", "true AS landed"),
        allowMissingColumns=True,
    )
    # Both sides are unique per key, so key matching and the returns window can share one shuffle by symbol.
    matched = (
        combined.repartition("symbol")
        .groupBy(*BAR_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in combined.columns
                if name not in BAR_KEY
            ]
        )
    )
    merged = matched.selectExpr(
        *BAR_KEY,
        "if(landed, close, old_close) AS close",
        "if(landed, volume, old_volume) AS volume",
        """CASE
            WHEN stored IS NULL THEN 'inserted'
            WHEN landed AND NOT (close <=> old_close AND volume <=> old_volume) THEN 'updated'
        END AS change""",
    )
    return (
        with_returns(merged, "symbol")
        .withColumn(
            "previous_change", F.lag("change").over(date_ordered_window("symbol"))
        )
        .filter("change IS NOT NULL OR previous_change IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "close",
            "volume",
            "ret_1d",
            f"ifnull(change, '{UNCHANGED}') AS change_type",
        )
    )


def price_versions(bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return every version of each ticker's closes: the stored clean bars, then one version per snapshot date.

    The stored version has a null ``snapshot_date``; ``version`` numbers all versions from 1.
    """
    stored = bars.select("ticker", "date", "close")
    snapshot_closes = _deduplicate_per_snapshot(snapshots).select(
        F.col("symbol").alias("ticker"), "date", "close", "snapshot_date"
    )
    version = F.dense_rank().over(Window.partitionBy("ticker").orderBy("snapshot_date"))
    # All downstream operations are per ticker, so they can reuse this partitioning.
    return repartition_by_size(
        stored.unionByName(snapshot_closes, allowMissingColumns=True), "ticker"
    ).withColumn("version", version)


def detect_adjustments(
    versions: DataFrame, min_shared_days: int = 5, tolerance: float = 0.001
) -> DataFrame:
    """Find snapshots that rescale a ticker's previous version, for example after a split or dividend.

    ``factor`` is the median ratio of new to old close, so isolated corrections do not affect it.
    """
    version_window = Window.partitionBy("ticker", "date").orderBy("version")
    return (
        versions.withColumns(
            {
                f"old_{name}": F.lag(name).over(version_window)
                for name in ("version", "close")
            }
        )
        .filter("old_version = version - 1 AND old_close > 0 AND close > 0")
        .groupBy("ticker", "snapshot_date")
        .agg(
            F.count("*").alias("shared_days"),
            F.median(F.col("close") / F.col("old_close")).alias("factor"),
        )
        .filter(
            (F.col("shared_days") >= min_shared_days)
            & ~F.col("factor").between(1 - tolerance, 1 + tolerance)
        )
    )


def rebase_history(versions: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Back-adjust each bar's latest close by all adjustments made after its source version."""
    recency = F.coalesce(F.unix_date("snapshot_date"), F.lit(-(2**31)))
    latest = versions.groupBy("ticker", "date").agg(
        F.max_by("close", recency).alias("close"),
        F.max("snapshot_date").alias("supplied_on"),
    )
    events = adjustments.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("snapshot_date", "factor"))).alias(
            "events"
        )
    )
    later_events_sql = "filter(events, event -> supplied_on IS NULL OR event.snapshot_date > supplied_on)"
    factor = F.expr(
        f"ifnull(aggregate({later_events_sql}, 1D, (product, event) -> product * event.factor), 1D)"
    )
    rebased = (
        latest.join(events, "ticker", "left")
        .withColumn("factor", factor)
        .selectExpr("ticker", "date", "factor", "close * factor AS adjusted_close")
    )
    return with_returns(rebased, price="adjusted_close")
