"""Read vendor downloads, one CSV file per ticker, as the feeds of a single loader run."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Watchlist used when a run does not specify one.
DEFAULT_TICKERS = "SPY,AAPL,MSFT"


def create_loader_run(
    spark: SparkSession,
    run_date: datetime.date,
    tickers: str = DEFAULT_TICKERS,
    run_id: int = 1,
) -> DataFrame:
    """Create a loader run record that requests the comma-separated ``tickers`` on ``run_date``."""
    return spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("id").alias("list_id"),
        F.lit(run_date).alias("run_date"),
        F.lit(tickers).alias("tickers"),
    )


def read_vendor_files(
    spark: SparkSession, input_dir: str, header_rows: int = 1, run_id: int = 1
) -> DataFrame:
    """Read each ``<ticker>.csv`` in ``input_dir`` as one feed, with the first ``header_rows`` lines as header levels.

    Each file holds one ticker's daily bars, so it is small enough to be read as a single value.
    """
    files = spark.read.text(input_dir, wholetext=True, pathGlobFilter="*.csv").select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "name"
        ),
        F.split(F.regexp_replace("value", r"\A\x{FEFF}|\R+\z", ""), r"\R").alias(
            "lines"
        ),
    )
    levels = F.transform(
        F.slice("lines", 1, header_rows), lambda line: F.split(line, ",")
    )
    header = F.transform(
        F.col("levels")[0],
        lambda _, index: F.transform("levels", lambda level: F.get(level, index)),
    )
    return files.withColumn("levels", levels).select(
        F.xxhash64("name").alias("feed_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.regexp_replace("name", r"\.csv\z", "").alias("ticker"),
        header.alias("header_levels"),
        F.slice("lines", header_rows + 1, F.size("lines")).alias("bar_lines"),
    )
