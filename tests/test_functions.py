"""Tests for cell parsing, watchlist parsing and weekday arithmetic. The malformed cells are synthetic."""

import decimal
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from quotemill.functions import weekdays
from quotemill.functions.cells import first_malformed_column, parse_cells
from quotemill.functions.numbers import clip, round_half_away_from_zero
from quotemill.functions.tickers import parse_watchlist
from quotemill.schemas import SNAPSHOT_COLUMNS
from tests.made_up import EDGE_CASE_DATES, EDGE_CASE_NUMBERS, day, make_df

MALFORMED = "malformed"


def read_cells(spark, column, cells):
    """Parse each cell as ``column`` of an otherwise valid row, returning its value or ``MALFORMED``."""
    valid = dict(zip(SNAPSHOT_COLUMNS, ["2024-01-02", "1", "1", "1", "1", "1", "X"]))
    df = make_df(
        spark,
        [(valid | {column: cell}).values() for cell in cells],
        ", ".join(f"{n} string" for n in valid),
    )
    malformed = first_malformed_column()
    rows = df.select(
        malformed, F.when(malformed.isNull(), parse_cells([column])[column])
    ).collect()
    assert {malformed_column for malformed_column, _ in rows} <= {None, column}
    return [
        MALFORMED if malformed_column else value for malformed_column, value in rows
    ]


def reference_parse_number(cell, whole):
    text = (cell or "").strip(" ")
    if text.lower() in ("", "nan"):
        return None
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) or math.isinf(float(text)):
        return MALFORMED
    if not whole:
        return float(text)
    rounded = int(decimal.Decimal(text).to_integral_value(decimal.ROUND_HALF_EVEN))
    return rounded if -(2**63) <= rounded < 2**63 else MALFORMED


def test_number_parsing_matches_decimal_reference(spark):
    rng = random.Random(1)
    cells = EDGE_CASE_NUMBERS + [
        "9" * 400,
        "0" * 400 + "2.5",
        "0.000000000001e-999999999",
        "1e999999999",
        "0e999999999",
    ]
    cells += [
        "4503599627370496.5",
        "4503599627370497.5",
        "-2.5",
        "0.5000000000000000001",
        "922337203685477580.7e1",
    ]
    cells += [
        "1200.50000000000000000001",
        "1201.49999999999999999999",
        "-1200.5" + "0" * 40 + "1",
        "1200.5" + "0" * 40,
    ]
    cells += [
        "0.4" + "9" * 30,
        "-0.5" + "0" * 30 + "1",
        " 1.20149999999999999999999e3 ",
        f"{2**63 - 1}.4{'9' * 30}",
    ]
    cells += [
        "".join(rng.choices("0123456789.5e+- dNa", k=rng.randrange(8)))
        for _ in range(2000)
    ]
    assert read_cells(spark, "close", cells) == [
        reference_parse_number(cell, whole=False) for cell in cells
    ]
    assert read_cells(spark, "volume", cells) == [
        reference_parse_number(cell, whole=True) for cell in cells
    ]


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    assert (
        read_cells(spark, "date", ["2024-02-29", " 2024-02-29 00:00:00  "])
        == [day("2024-02-29")] * 2
    )
    assert read_cells(spark, "date", EDGE_CASE_DATES) == [None] * 3 + [MALFORMED] * (
        len(EDGE_CASE_DATES) - 3
    )


def test_symbols_are_uppercased_but_not_trimmed(spark):
    assert read_cells(spark, "symbol", [" straße ", "é", " ", "", None]) == [
        " STRASSE ",
        "É",
        " ",
        None,
        None,
    ]


def test_parse_watchlist_trims_deduplicates_and_drops_empty_entries(spark):
    df = make_df(
        spark,
        [("\tspy,\N{NO-BREAK SPACE}aapl\N{EM SPACE},, SPY ,brk b,",), ("",)],
        "tickers string",
    )
    assert [row[0] for row in df.select(parse_watchlist("tickers")).collect()] == [
        ["SPY", "AAPL", "BRK B"],
        [],
    ]


def test_weekday_arithmetic_matches_numpy_before_and_after_epoch(spark):
    days = [
        day(start, offset)
        for start in ("1969-12-24", "2024-01-01")
        for offset in range(16)
    ]
    pairs = make_df(
        spark,
        [(date, other_date) for date in days for other_date in days],
        "one date, other date",
    )
    result_df = pairs.select(
        "*",
        weekdays.business_days_between("one", "other"),
        weekdays.is_weekday("one"),
        weekdays.weekday_number_to_date(weekdays.weekday_number("one")),
    )
    for date, other_date, business_days, is_weekday, rolled_date in result_df.collect():
        assert business_days == np.busday_count(
            min(date, other_date), max(date, other_date)
        )
        assert is_weekday == np.is_busday(date)
        assert rolled_date == np.busday_offset(date, 0, roll="forward")


def test_clip_and_round_handle_nulls_and_large_values(spark):
    df = make_df(spark, [(None,), (-0.125,), (0.124,), (1e300,)], "x double")
    rows = df.select(
        clip("x", -0.1, 1.0), round_half_away_from_zero(F.col("x"), 2)
    ).collect()
    assert rows == [(None, None), (-0.1, -0.13), (0.124, 0.12), (1.0, 1e300)]
