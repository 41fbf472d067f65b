"""Spark session setup and shared scratch storage for truncating DataFrame lineage."""

import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.errors import QuotemillError
from quotemill.sources.files import Location, TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Session config: target on-disk bytes per aggregation or sort task. The data is tens of times larger in memory.
TASK_BYTES_CONF = "spark.quotemill.taskBytes"
DEFAULT_TASK_BYTES = 2**23

_NARROW_ROWS_PER_TASK = 250_000

# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def session_builder(app_name: str = "quotemill") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. None of them affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def create_scratch_dir(spark: SparkSession) -> TemporaryFolder:
    """Create a directory under ``spark.checkpoint.dir`` that lasts until the application ends.

    The checkpoint directory may be unset only in local mode, which falls back to the system temporary directory.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise QuotemillError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    return TemporaryFolder(spark, base_dir)


def _write_and_read_back(
    scratch_dir: Location, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    path = str(scratch_dir / "rows")
    # Skip the _SUCCESS marker: only this job reads the table, and only after the write completes.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, narrow_rows: int | None = None, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and write the result to shared scratch storage, where it survives executor loss.

    If the final stage processes narrow rows, pass an upper bound on their count as ``narrow_rows`` to limit the number
    of tasks and output files. ``compression`` overrides the session's Parquet codec.
    """
    if narrow_rows is not None:
        rows = rows.coalesce(1 + narrow_rows // _NARROW_ROWS_PER_TASK)
    return _write_and_read_back(
        create_scratch_dir(rows.sparkSession), rows, compression
    )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch directory when the context exits."""
    with create_scratch_dir(rows.sparkSession) as scratch_dir:
        yield _write_and_read_back(scratch_dir, rows)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-heavy stages with little data, which adaptive execution would coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from plan statistics, ignoring sources of unknown size."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def task_count_by_size(rows: DataFrame) -> int:
    """Return the number of tasks needed to process ``rows`` at the target input size per task."""
    return max(
        1,
        math.ceil(
            estimate_input_bytes(rows)
            / int(rows.sparkSession.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES)))
        ),
    )


def repartition_by_size(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition by ``key_columns``, scaling the partition count with the input size.

    Downstream aggregations and windows keyed on these columns, or a superset, need no further shuffle. If the input is
    too small to fill a task per core, or its size is unknown, the session's shuffle partition count is used.
    """
    num_tasks = task_count_by_size(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_tasks, *key_columns)
        if num_tasks > num_cores
        else rows.repartition(*key_columns)
    )
