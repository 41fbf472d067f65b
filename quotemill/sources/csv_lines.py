"""Line-based CSV reader that keeps large files splittable and prevents a malformed line from affecting others."""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotemill.errors import MissingInputError
from quotemill.sources.files import Location
from quotemill.sources.tables import empty_table

# A cell is either fully double-quoted, with inner quotes escaped by doubling, or contains no double quotes.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_SPLIT_CELLS_SQL = rf"""CASE
    WHEN NOT contains(raw_line, '"') THEN split(raw_line, ',')
    WHEN raw_line RLIKE r'\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z' THEN regexp_extract_all(raw_line || ',', r'({_CELL_PATTERN}),')
END"""

# Use a separator and quote that cannot occur in a line, so Spark's CSV reader only splits lines and skips headers.
_RAW_LINE_OPTIONS = {"header": True, "sep": "\r\r", "quote": "\r", "escape": "\r"}

_MAX_CONCURRENT_HEADER_READS = 16


def group_files_by_header(
    files: Sequence[Location],
) -> dict[tuple[str, ...], list[Location]]:
    """Group non-empty files by the lowercased column names in their header."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        headers = list(pool.map(Location.first_line, files))
    groups = defaultdict(list)
    for file, header in zip(files, headers):
        if header is not None:
            groups[
                tuple(name.strip().lower() for name in next(csv.reader([header])))
            ].append(file)
    return groups


def read_csv_lines(
    spark: SparkSession,
    paths_by_header: Mapping[tuple[str, ...], Sequence[Location]],
    columns: Sequence[str],
) -> DataFrame:
    """Read ``columns`` as strings from each non-blank line, adding ``is_broken``, ``raw_line`` and ``file``.

    Columns are matched by header name and extra columns are ignored. ``is_broken`` flags lines with a stray quote or a
    different cell count from the header; their parsed values are unreliable. Empty cells are null.
    """
    parsed_dfs = []
    for header, paths in paths_by_header.items():
        if missing := [name for name in columns if name not in header]:
            raise MissingInputError(
                f"the header of {paths[0]} lacks {', '.join(missing)}; it has {', '.join(header)}"
            )
        lines_df = spark.read.csv(
            list(map(str, paths)), "raw_line string", **_RAW_LINE_OPTIONS
        )
        parsed_dfs.append(
            _parse_cells(
                lines_df.selectExpr("raw_line", "_metadata.file_path AS file"),
                header,
                columns,
            )
        )
    if not parsed_dfs:
        return _parse_cells(
            empty_table(spark, "raw_line string, file string"), columns, columns
        )
    return reduce(DataFrame.union, parsed_dfs)


def _parse_cells(
    lines_df: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    def unquote_cell_sql(name: str) -> str:
        cell = f"get(cells, {header.index(name)})"
        unquoted = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
        return f"""CASE WHEN {cell} IN ('', '""') THEN NULL WHEN {cell} LIKE '"%' THEN {unquoted} ELSE {cell} END"""

    select_exprs = [f"{unquote_cell_sql(name)} AS {name}" for name in columns]
    select_exprs.append(f"NOT array_size(cells) <=> {len(header)} AS is_broken")
    # The inline() generator stops the optimizer from duplicating the split expression in every downstream reference.
    return lines_df.selectExpr("*", f"{_SPLIT_CELLS_SQL} AS cells").selectExpr(
        f"inline(array(struct({', '.join(select_exprs)})))", "raw_line", "file"
    )
