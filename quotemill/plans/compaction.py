"""Compact a table fragmented by repeated loads, clustering its rows by ticker."""

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.errors import WriteVerificationError
from quotemill.operators.keys import in_key_order
from quotemill.operators.layouts import resolve_column_names, require_columns
from quotemill.operators.partitions import coalesce_ordered
from quotemill.session import estimate_input_bytes, task_count_by_size
from quotemill.sources.files import Location
from quotemill.sources.warehouse import (
    MONTH_COLUMN,
    Warehouse,
    partition_month,
    rows_by_month,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 2**28

# A month may have only one file to write, so several months are rewritten concurrently.
_MAX_CONCURRENT_MONTHS = 8


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def compact_table(
    warehouse: Warehouse, name: str, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Rewrite the raw, fact or feature table sorted by ticker and date, in files of about ``file_bytes``.

    The data is unchanged: the new files are published only if their row count and checksum match the old ones, and if
    there was no concurrent write to the table. A table that merges have partitioned by month is sorted within each
    partition, so later merges stay cheap. Rows are sorted in small ranges, which are then coalesced into files.
    """
    version = warehouse.version(name)
    folders = warehouse.folders(name)
    original = warehouse.read(name)
    require_columns(original, "date")
    column_names = resolve_column_names(original)
    sort_cols = [
        column_names[role] for role in ("ticker", "date") if role in column_names
    ]

    def sort_and_coalesce(rows: DataFrame) -> DataFrame:
        num_files = max(1, math.ceil(estimate_input_bytes(rows) / file_bytes))
        partitions_per_file = math.ceil(task_count_by_size(rows) / num_files)
        return coalesce_ordered(
            in_key_order(rows, sort_cols, num_files * partitions_per_file),
            num_files,
            partitions_per_file,
        )

    def rewrite_month(month: int) -> Location:
        rows = warehouse.read(name, row_ids=True, months=[month]).filter(
            partition_month("date").eqNullSafe(month)
        )
        return warehouse.stage_month(name, sort_and_coalesce(rows), month)

    if any(f"/{MONTH_COLUMN}=" in folder for folder in folders):
        with ThreadPoolExecutor(_MAX_CONCURRENT_MONTHS) as pool:
            staged_paths = list(
                pool.map(
                    rewrite_month, sorted(rows_by_month(original, "date"), key=str)
                )
            )
    else:
        staged_paths = [
            warehouse.stage(name, sort_and_coalesce(warehouse.read(name, row_ids=True)))
        ]

    compacted = warehouse.spark.read.schema(original.schema).parquet(
        *map(str, staged_paths)
    )
    before = _count_and_checksum(original)
    after = _count_and_checksum(compacted)
    if before != after:
        raise WriteVerificationError(
            f"compacting {name} turned {before} into {after}; the table is unchanged"
        )
    warehouse.publish(name, staged_paths, original.schema, based_on=version)
    report = CompactionReport(
        len(original.inputFiles()),
        len(compacted.inputFiles()),
        before.n_rows,
        after.n_rows,
    )
    log.info("compacted %s: %s", name, report)
    return report


def _count_and_checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum. The hash skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(28, 0)"
    )
    return rows.agg(
        F.count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
    ).first()
