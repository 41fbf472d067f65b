"""Parse the string cells of a price bar and classify each as missing, well-formed or malformed.

Spark's casts are too lenient to distinguish these cases: they accept ``2024-10`` as a date and
``41.2d`` or ``inf`` as numbers. Each cell is therefore also validated against a regex.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.schemas import PRICE_COLUMNS

# Cell patterns. Dates and numbers may have leading or trailing spaces, and an empty cell counts as missing.
DATE = r"(?!0000)\d{4}-\d{2}-\d{2}(?: 00:00:00)?"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
NAN_PATTERN = r"[nN][aA][nN]"

_NUMBER_COLUMNS = (*PRICE_COLUMNS, "volume")

# A double has enough precision to round short numbers to an integer; long ones need a decimal. The decimal cast also
# rounds, so an apparent .5 tie is checked against the original digits to avoid double rounding. Binding the decimal
# in a lambda also makes Spark generate several small methods instead of one too large for the JVM to optimise.
_SIGNIFICANT_DIGITS_SQL = "trim(BOTH '0' FROM regexp_replace({}, '[eE].*|[^0-9]', ''))"
_EXACT_VOLUME_SQL = f"""transform(array(try_cast(volume AS decimal(38, 19))), exact -> try_cast(CASE
    WHEN abs(exact % 1) != 0.5 OR {_SIGNIFICANT_DIGITS_SQL.format("volume")} = {_SIGNIFICANT_DIGITS_SQL.format("exact")} THEN bround(exact)
    WHEN {_SIGNIFICANT_DIGITS_SQL.format("volume")} > {_SIGNIFICANT_DIGITS_SQL.format("exact")} THEN round(exact)
    ELSE try_cast(exact AS bigint)
END AS bigint))[0]"""
_VOLUME_SQL = f"""if(
    abs(try_cast(volume AS double)) < if(octet_length(volume) <= 15, 1e15, 5e-1),
    bigint(rint(try_cast(volume AS double))),
    {_EXACT_VOLUME_SQL}
)"""


def _blank_or_matches_sql(col_name: str, *patterns: str) -> str:
    return rf"{col_name} RLIKE r'\A *+(?:{'|'.join(patterns)})? *\z'"


def _value(col_name: str) -> str:
    if col_name == "date":
        return "try_cast(date AS date)"
    if col_name == "volume":
        return _VOLUME_SQL
    if col_name == "symbol":
        return "upper(nullif(symbol, ''))"
    return f"nanvl(try_cast({col_name} AS double), NULL)"


def _malformed_number_sql(col_name: str) -> str:
    magnitude = f"abs(nanvl(try_cast({col_name} AS double), 0))"
    overflows = (
        f"{magnitude} > 1e18 AND {_EXACT_VOLUME_SQL} IS NULL"
        if col_name == "volume"
        else f"{magnitude} = double('inf')"
    )
    return f"NOT {_blank_or_matches_sql(col_name, NUMBER_PATTERN, NAN_PATTERN)} OR {overflows}"


def is_missing(col_name: str) -> Column:
    """Check whether the string column ``col_name`` is null, empty or, for numeric fields, NaN."""
    is_empty = {"symbol": "symbol = ''", "date": "trim(date) = ''"}.get(
        col_name, _blank_or_matches_sql(col_name, NAN_PATTERN)
    )
    return F.expr(f"{col_name} IS NULL OR {is_empty}")


def first_malformed_column() -> Column:
    """Return the name of the row's first malformed column, or null if every cell is well-formed or missing."""
    # Regex matching costs more than casting, so rows with only digits and decimal points take a single-match fast path.
    only_digits = f"concat({', '.join(_NUMBER_COLUMNS)}) NOT RLIKE '[^0-9.]'"
    total = " + ".join(
        f"try_cast({col_name} AS double)" for col_name in _NUMBER_COLUMNS
    )
    return F.expr(f"""CASE
            WHEN NOT ({_blank_or_matches_sql("date", DATE)} AND {_value("date")} IS NOT NULL) AND trim(date) != '' THEN 'date'
            WHEN {only_digits} AND {total} < 1e18 THEN NULL
            {" ".join(f"WHEN {_malformed_number_sql(col_name)} THEN '{col_name}'" for col_name in _NUMBER_COLUMNS)}
        END""")


def parse_cells(col_names: Sequence[str]) -> dict[str, Column]:
    """Return a parsing expression for each column. Cells must not be malformed; missing values become null.

    Volumes are rounded half to even to an integer. Symbols are upper-cased but not trimmed.
    """
    return {col_name: F.expr(_value(col_name)) for col_name in col_names}
