"""Parsing, validation and profiling of the raw text lines in landed snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.bitsets import count_distinct_in_word, word_index
from quotemill.functions.cells import first_malformed_column, is_missing, parse_cells
from quotemill.schemas import BAR_COLUMNS, SNAPSHOT_COLUMNS

MISSING_KEY = "missing_key"
MALFORMED_LINE = "malformed_line"
REJECTED_COLUMNS = ("snapshot_date", "defect", "file", "raw_line")

# 2**14 registers give the HyperLogLog sketches a standard error of 0.8 percent.
_SKETCH_BITS = 14


def classify_lines(lines: DataFrame, require_key: bool = False) -> DataFrame:
    """Parse every line into typed columns, and populate ``defect``, ``file`` and ``raw_line`` for rejected lines.

    The defect is ``malformed_<column>``; ``malformed_line`` if the reader flagged a corrupt record; or, with
    ``require_key``, ``missing_key``. For table sources, ``file`` is null and ``raw_line`` is the comma-joined fields.
    """
    defects = [F.concat(F.lit("malformed_"), first_malformed_column())]
    if "is_broken" in lines.columns:
        defects.insert(0, F.when(F.col("is_broken"), MALFORMED_LINE))
        source_cols = {"file": F.col("file"), "raw_line": F.col("raw_line")}
    else:
        source_cols = {
            "file": F.lit(None).cast("string"),
            "raw_line": F.array_join(F.array(*SNAPSHOT_COLUMNS), ",", ""),
        }
    if require_key:
        defects.append(F.when(is_missing("date") | is_missing("symbol"), MISSING_KEY))
    rejection_cols = {
        name: F.when(F.col("defect").isNotNull(), column)
        for name, column in source_cols.items()
    }
    return (
        lines.withColumn("defect", F.coalesce(*defects))
        .withColumns(rejection_cols | parse_cells(SNAPSHOT_COLUMNS))
        .select(*SNAPSHOT_COLUMNS, *REJECTED_COLUMNS)
    )


def parse_valid_bars(lines: DataFrame) -> DataFrame:
    """Parse the lines that have no malformed fields. Duplicates, null keys and extra columns are preserved."""
    if "is_broken" in lines.columns:
        lines = lines.filter("NOT is_broken").drop("is_broken", "raw_line", "file")
    return lines.filter(first_malformed_column().isNull()).withColumns(
        parse_cells(SNAPSHOT_COLUMNS)
    )


def parse_keyed_bars(lines: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_valid_bars` with a non-null symbol and date."""
    return parse_valid_bars(lines).filter("symbol IS NOT NULL AND date IS NOT NULL")


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per landed file, reporting whether a strict load would accept it and its first malformed line."""
    line_id = F.col("line_id")
    bad_column = F.col("bad_column")
    is_malformed = bad_column.isNotNull()
    is_missing_key = ~is_malformed & (is_missing("date") | is_missing("symbol"))
    bad_value = F.coalesce(
        *[F.when(bad_column == name, F.col(name)) for name in BAR_COLUMNS]
    )
    # Group each malformed line only with its own duplicates, to keep strings out of the aggregation buffer.
    bad_line_cols = {
        "bad_line_id": F.when(is_malformed, line_id),
        "bad_value": bad_value,
    }
    partial_counts = (
        lines.withColumn("bad_column", first_malformed_column())
        .withColumns(bad_line_cols)
        .groupBy(
            "list_id",
            "snapshot_date",
            word_index(line_id),
            "bad_column",
            *bad_line_cols
        )
        .agg(
            count_distinct_in_word(line_id).alias("n_lines"),
            count_distinct_in_word(line_id, is_missing_key).alias("n_keyless"),
        )
    )
    return (
        partial_counts.groupBy("list_id", "snapshot_date")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("bad_line_id").alias("n_malformed"),
            F.sum("n_keyless").alias("n_keyless"),
            F.min("bad_line_id").alias("first_bad_line_id"),
            F.min_by("bad_column", "bad_line_id").alias("first_bad_column"),
            F.min_by("bad_value", "bad_line_id").alias("first_bad_value"),
        )
        .withColumn("loadable", F.col("n_malformed") == 0)
    )


def approx_cardinality(bars: DataFrame) -> DataFrame:
    """Estimate distinct symbol and bar counts per snapshot date, and overall by merging the daily sketches."""
    daily_sketches = bars.groupBy("snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64("symbol", "date"), _SKETCH_BITS).alias("bars"),
    )
    # Report the total even when the input is empty.
    zero_total = bars.sparkSession.sql("SELECT 'all' AS scope, 0L AS n_rows")
    scoped_sketches = daily_sketches.withColumn(
        "scope", F.explode(F.array(F.col("snapshot_date").cast("string"), F.lit("all")))
    )
    return (
        scoped_sketches.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
        )
    )
