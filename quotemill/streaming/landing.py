"""Streaming jobs that maintain current prices and hourly ingestion counts from landing snapshot lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.bitsets import count_distinct_in_word, word_index
from quotemill.functions.cells import first_malformed_column, is_missing
from quotemill.operators.keys import greatest_per_key
from quotemill.operators.lines import REJECTED_COLUMNS
from quotemill.operators.restatements import (
    BAR_KEY,
    PRECEDENCE,
    latest_bars_with_rejects,
)
from quotemill.session import computed_once
from quotemill.sources.warehouse import Warehouse, rows_by_month
from quotemill.streaming.runner import start_job

CURRENT_PRICES = "core.current_prices"
REJECTED_LINES = "raw.rejected_lines"
LANDING_BLOCKS = "core.landing_blocks"
LANDING_COUNTS = "core.landing_counts"


def start_snapshot_upsert(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest bar for each symbol and date into ``core.current_prices``.

    A late-arriving older snapshot never overwrites a newer one, but does fill in missing dates. Lines that are
    malformed or lack a key are appended to ``raw.rejected_lines``.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with computed_once(latest_bars_with_rejects(batch_df)) as rows:
            warehouse.append_once(
                REJECTED_LINES,
                rows.filter("defect IS NOT NULL").select(*REJECTED_COLUMNS),
                token,
            )
            valid_bars = rows.filter("defect IS NULL").select(*BAR_KEY, *PRECEDENCE)
            warehouse.merge(
                CURRENT_PRICES,
                valid_bars,
                BAR_KEY,
                partial(greatest_per_key, precedence=PRECEDENCE),
            )

    return start_job("snapshot_upsert", lines, process_batch, warehouse, interval)


def start_landing_monitor(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of deliveries and of distinct, malformed, missing-close and late lines per landing hour.

    The streaming state tracks each line as one bit in a block of 64 consecutive line IDs. Counts for changed blocks
    are upserted into ``core.landing_blocks``, and the affected months are re-aggregated into ``core.landing_counts``.
    """
    hour_key = ("landing_date", "landing_hour")
    line_id = F.col("line_id")
    flags = {
        "malformed": first_malformed_column().isNotNull(),
        "missing_close": is_missing("close"),
        "late": F.to_date("landed_at") > F.col("snapshot_date"),
    }
    count_exprs = {
        "n_deliveries": F.count("*"),
        "n_lines": count_distinct_in_word(line_id),
    }
    count_exprs |= {
        f"n_{flag}": count_distinct_in_word(line_id, F.col(flag)) for flag in flags
    }
    block_counts = (
        lines.withColumns(
            {
                "landing_date": F.to_date("landed_at"),
                "landing_hour": F.hour("landed_at"),
                **flags,
            }
        )
        .groupBy(*hour_key, word_index(line_id).alias("block"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        with computed_once(batch_df) as changed_blocks:
            months = rows_by_month(changed_blocks, "landing_date")
            warehouse.merge(
                LANDING_BLOCKS,
                changed_blocks,
                [*hour_key, "block"],
                date="landing_date",
                update_months=months,
            )
        affected_month_blocks = warehouse.read(LANDING_BLOCKS, months=months)
        hourly_counts = affected_month_blocks.groupBy(*hour_key).agg(
            *[F.sum(name).alias(name) for name in count_exprs]
        )
        warehouse.merge(LANDING_COUNTS, hourly_counts, hour_key, date="landing_date")

    return start_job(
        "landing_monitor", block_counts, process_batch, warehouse, interval
    )
