"""Build and update the feature table, keyed by (date, ticker)."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.errors import ColumnMismatchError
from quotemill.operators.incremental import (
    affected_features,
    changed_histories,
    earliest_change_dates,
)
from quotemill.operators.indicators import compute_features, momentum
from quotemill.operators.keys import latest_per_key
from quotemill.operators.serving import recent_features
from quotemill.plans.prices import apply_revisions, load_prices, pending_revisions
from quotemill.plans.primary_keys import count_key_violations, require_valid_keys
from quotemill.plans.reports import format_table
from quotemill.schemas import (
    FEATURE_COLUMNS,
    FEATURE_KEY,
    FEATURES,
    PENDING_CHANGES,
    REJECTED_BATCHES,
    WIDE_FEATURES,
)
from quotemill.session import computed_once, materialize
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Lineage columns that record which batch or update last wrote a feature row.
_METADATA_COLUMNS = ("last_batch_id", "last_update_id")


def feature_columns(rows: DataFrame) -> list[str]:
    return [
        name for name in rows.columns if name not in (*FEATURE_KEY, *_METADATA_COLUMNS)
    ]


def upsert_features(
    warehouse: Warehouse, updates: DataFrame, table: str = FEATURES
) -> set[int]:
    """Upsert ``updates`` into ``table`` and return the affected months.

    Matched rows are overwritten, even with nulls. Raises before writing if the updates' feature columns differ
    from the table's, or if any key is null or duplicated. Key validation reads only the key columns, so Spark
    does not compute the feature values for it.
    """
    update_columns = feature_columns(updates)
    if warehouse.exists(table):
        expected_columns = feature_columns(warehouse.read(table, months=()))
    else:
        expected_columns = FEATURE_COLUMNS if table == FEATURES else update_columns
    if set(update_columns) != set(expected_columns):
        raise ColumnMismatchError(
            f"{table} holds {', '.join(expected_columns)}, but the updates have {', '.join(update_columns)}"
        )
    month_counts = require_valid_keys(updates, f"the updates to {table}")
    warehouse.merge(table, updates, FEATURE_KEY, update_months=month_counts)
    return set(month_counts)


def build_features(
    warehouse: Warehouse, table: str = FEATURES, **windows: int
) -> list[Row]:
    """Compute and upsert features for every bar, and return the table's ten most recent rows.

    Non-default ``windows`` produce different column names, so they require a separate ``table``.
    """
    upsert_features(
        warehouse,
        compute_features(load_prices(warehouse, by_ticker=True), **windows),
        table,
    )
    recent_rows = recent_features(warehouse.read(table)).collect()
    log.info("the most recent rows of %s: %s", table, format_table(recent_rows))
    return recent_rows


def backfill_momentum(
    warehouse: Warehouse, lookback: int, table: str = WIDE_FEATURES
) -> DataFrame:
    """Write the stored features plus a ``momentum_<lookback>d`` column to ``table`` and return the result.

    The output has exactly the feature table's keys and values, and the feature table is not modified. Bars
    without a feature row still count toward the lookback window.
    """
    features = warehouse.read(FEATURES)
    prices = load_prices(warehouse)
    column_name = f"momentum_{lookback}d"
    if table == FEATURES or column_name in features.columns:
        raise ColumnMismatchError(
            f"{column_name} must be new, and go to another table than {FEATURES}"
        )
    require_valid_keys(prices, "the price table")
    momentum_df = load_prices(warehouse, by_ticker=True).select(
        *FEATURE_KEY, momentum(lookback).alias(column_name)
    )
    wide_df = features.select(*FEATURE_KEY, *feature_columns(features)).join(
        momentum_df, list(FEATURE_KEY), "left"
    )
    warehouse.replace(table, wide_df.sortWithinPartitions("ticker", "date"))
    return warehouse.read(table)


def refresh_changed_features(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge landed lines into the fact table, then upsert and return only the affected feature rows.

    Changed tickers are recorded in ``core.pending_feature_changes`` before any price is updated and cleared only
    after their features are written, so the next run can recover from an interruption in between.
    """
    revisions, stored_months = pending_revisions(warehouse, lines)
    changed_keys = revisions.selectExpr("symbol AS ticker", "date")
    if warehouse.exists(PENDING_CHANGES):
        changed_keys = changed_keys.unionByName(warehouse.read(PENDING_CHANGES))
    warehouse.replace(PENDING_CHANGES, earliest_change_dates(changed_keys))
    apply_revisions(warehouse, revisions, stored_months)

    histories = changed_histories(
        load_prices(warehouse), warehouse.read(PENDING_CHANGES)
    )
    # Materialize the updates so that key validation, the merge and the result don't each rescan the fact table.
    updates = materialize(affected_features(histories))
    months = upsert_features(warehouse, updates)
    warehouse.publish(PENDING_CHANGES, [], changed_keys.schema)
    return warehouse.read(FEATURES, months=months).join(
        updates, list(FEATURE_KEY), "left_semi"
    )


def apply_feature_batches(warehouse: Warehouse, staged_batches: DataFrame) -> DataFrame:
    """Merge staged batches as if applied in ``batch_id`` order, and return the rejected batches.

    A batch with a null or duplicate key is rejected entirely and recorded in ``core.refused_feature_batches``.
    The rest are applied in a single merge, since only the latest batch for each key affects the result. Each
    row stores that batch in ``last_batch_id``, so replaying old batches is a no-op.
    """
    violations = count_key_violations(staged_batches, "batch_id").filter("n_faults > 0")
    warehouse.replace(
        REJECTED_BATCHES,
        violations.groupBy("batch_id").agg(F.sum("n_faults").alias("n_faults")),
    )
    rejected = warehouse.read(REJECTED_BATCHES)
    if rejected_count := rejected.count():
        log.warning(
            "refused %d batches; they are listed in %s",
            rejected_count,
            REJECTED_BATCHES,
        )

    accepted = staged_batches.join(rejected, "batch_id", "left_anti").withColumnRenamed(
        "batch_id", "last_batch_id"
    )
    columns = (*FEATURE_KEY, *FEATURE_COLUMNS, "last_batch_id")
    with computed_once(
        latest_per_key(accepted.select(*columns), FEATURE_KEY, "last_batch_id")
    ) as updates:
        warehouse.merge(
            FEATURES,
            updates,
            FEATURE_KEY,
            partial(latest_per_key, version="last_batch_id"),
        )
    return rejected
