"""Test data generators. All tickers, prices and malformed cells are synthetic."""

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.schemas import INPUT_SCHEMAS

NAN, INF = math.nan, math.inf
SINGLE_ROW_HEADER = [["Date"], ["Open"], ["High"], ["Low"], ["Close"], ["Volume"]]

EDGE_CASE_DATES = [
    None,
    "",
    "  ",
    "date",
    "2024-10",
    "14/10/2024",
    "2024-02-30",
    "0000-01-01",
    "2024-1-05",
    "\t2024-10-01",
]
EDGE_CASE_DATES += [
    "2024-10-01T",
    "2024-10-01 10:00:00",
    "2024-10-01\n",
    "+2024-10-01",
    "２０２４-10-01",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    " NaN ",
    "-nan",
    "inf",
    "Infinity",
    "null",
    "N/A",
    "—",
    ".",
    "-",
    "e5",
    "1e",
]
EDGE_CASE_NUMBERS += [
    "1e999",
    "41.2d",
    "7f",
    "0x1p3",
    "1,204.50",
    '"7.10',
    "12.3.4",
    "12 000",
    "1_000",
    "\t5",
    "5\n",
]
EDGE_CASE_NUMBERS += ["١٢", "a\\", "#"]
EDGE_CASE_NUMBERS += [
    " 12.5 ",
    "+3",
    "-3.5",
    "-0",
    "0",
    ".5",
    "5.",
    "007",
    "1.2000e+03",
    "1E-3",
    "1200.5",
    "1201.5",
    "2.5e0",
]
EDGE_CASE_NUMBERS += [
    "9007199254740993",
    "9223372036854775807",
    "9223372036854775807.5",
    "-9223372036854775808.5",
    "9" * 20,
]


def day(iso_date: str, offset_days: int = 0) -> datetime.date:
    return datetime.date.fromisoformat(iso_date) + datetime.timedelta(offset_days)


def make_weekdays(first: str, count: int) -> list[datetime.date]:
    days = (day(first, offset) for offset in itertools.count())
    return list(itertools.islice((date for date in days if date.weekday() < 5), count))


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), INPUT_SCHEMAS.get(schema, schema)
    )


def make_time_series_df(
    spark, first: str = "2024-01-01", value: str = "close", **values
):
    """Create a DataFrame with each ticker's values on consecutive weekdays, one row per value."""
    rows = [
        (ticker, date, None if observation is None else float(observation))
        for ticker, series in values.items()
        for date, observation in zip(make_weekdays(first, len(series)), series)
    ]
    return make_df(spark, rows, f"ticker string, date date, {value} double")


def zigzag(length: int = 45) -> list[float | None]:
    """Return a price series that starts at 100 and alternates steps of +2 and -1."""
    return [100.0 + i // 2 + 2 * (i % 2) for i in range(length)]


def write_tables(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_edge_case_prices(rng: random.Random) -> list[tuple]:
    days = make_weekdays("2024-03-25", 180)
    market_returns = [rng.gauss(0, 0.01) for _ in days]

    def random_walk(beta, noise_std):
        steps = [
            1 + beta * market_return + rng.gauss(0, noise_std)
            for market_return in market_returns
        ]
        return list(
            zip(
                days,
                [
                    round(50 * level, 2)
                    for level in itertools.accumulate(steps, lambda a, b: a * b)
                ],
            )
        )

    def corrupt_closes(bars, fraction, values):
        return [
            (date, rng.choice(values) if rng.random() < fraction else close)
            for date, close in bars
        ]

    market = random_walk(1, 0)
    closes = {
        "MKTALL": [
            *corrupt_closes(market * 3, 0.2, [None, 0.0, 49.5, NAN]),
            *market,
            *[market[-1]] * 300,
            (None, 50.0),
            (None, 0.0),
        ],
        "TWIN": random_walk(1, 0.003),
        "TWIN ": random_walk(1.2, 0.004)[20:],
        "HOLES": corrupt_closes(random_walk(1, 0.02), 0.06, [None, NAN, INF, -INF]),
        "MOSTLY_HOLES": corrupt_closes(random_walk(1, 0.02), 0.5, [None]),
        "ZEROS": corrupt_closes(
            random_walk(0.5, 0.02), 0.05, [0.0, -0.0, -12.5, 5000.0]
        ),
        "THIN": rng.sample(random_walk(-1, 0.01), 70),
        "FLAT": [(date, 7.0) for date in days],
        "FROZEN": [
            *market[:31],
            *[(date, None if date == days[50] else 9.0) for date in days[31:70]],
            *market[70:],
        ],
        "DOUBLING": [(date, 2.0**i) for i, date in enumerate(days[:130])],
        "FALLING": [(date, 300.0 - i) for i, date in enumerate(days)],
        "EVERY_DAY": [
            (day("2024-09-01", i), rng.uniform(9, 11))
            for i in range(90)
            if rng.random() < 0.7
        ],
        "WEEKENDS": [(day("2024-09-07", 7 * i), 3.0 + i) for i in range(6)],
        "": [(days[-1], 1.0)],
        "\U0001d400": random_walk(0, 0.02)[-30:],
        "Ａ": random_walk(0, 0.02)[-30:],
        "lower": [(day("1969-12-26"), 1.0), (day("1970-01-06"), None)],
        "DATELESS": [(None, 1.0), (None, None), (None, 1.0)],
        "NO_CLOSE": [(date, None) for date in days[:20]],
        None: [
            (rng.choice([None, *days[-3:]]), rng.choice([None, 0.0, 1.0, 2.0]))
            for _ in range(25)
        ],
    }

    def scale(close, factor):
        return (
            rng.choice([None, NAN, -1.0, 999.0])
            if close is None or rng.random() < 0.03
            else close * factor
        )

    volumes = [None, -1, 0, 500, 2**40]
    bars = [
        (
            date,
            scale(close, 1.001),
            scale(close, 1.01),
            scale(close, 0.99),
            close,
            rng.choice(volumes),
            symbol,
        )
        for symbol, series in closes.items()
        for date, close in series
    ]
    bars_with_ids = [(bar_id - 50, *bar) for bar_id, bar in enumerate(bars)]
    return rng.sample(bars_with_ids, len(bars_with_ids))


def _make_edge_case_snapshots(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    stored_closes = {(row[7], row[1]): row[5] for row in sorted(prices)}
    line_ids, lines = itertools.count(-70), []
    scales = {
        "TWIN": [1, 0.5, 0.5, 0.49],
        "mktall": [1] * 4,
        "HOLES": [0.99, None, 0.33, 0.33],
        "néw ": [1, 2, 2, 1],
    }
    for i, list_id in itertools.product(range(4), (1, 2)):
        snapshot_date = day("2024-12-02", 5 * i)
        landed_at = datetime.datetime(
            2024, 12, 2 + 5 * i, 23, 59, 59
        ) + datetime.timedelta(days=6 * (i == list_id))
        for symbol, factors in scales.items():
            for date in (
                make_weekdays(str(snapshot_date - datetime.timedelta(28)), 20)
                if factors[i]
                else []
            ):
                close = (stored_closes.get((symbol.upper(), date)) or 40.0) * factors[i]
                cells = [
                    rng.choice([f"{date}", f" {date} 00:00:00 "]),
                    "1.5",
                    "2",
                    "1",
                    str(close),
                    "1000",
                    symbol,
                ]
                if rng.random() < 0.3:
                    index = rng.randrange(7)
                    cells[index] = rng.choice(
                        {0: EDGE_CASE_DATES, 6: [None, "", " ", 'a,"b"']}.get(
                            index, EDGE_CASE_NUMBERS
                        )
                    )
                lines += [
                    (next(line_ids), list_id, snapshot_date, landed_at, *cells)
                ] * rng.choice([1, 1, 1, 3])
    last_file = (3, day("2024-12-23"), datetime.datetime(2024, 12, 17))
    lines += [
        (2**62, *last_file, *[None] * 7),
        (2**62 + 1, *last_file, "2024-12-24", *"12345", "LANDED"),
    ]
    return rng.sample(lines, len(lines))


def _make_edge_case_runs_and_feeds(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    start = datetime.datetime(2024, 12, 23, 17, 30)
    runs = [
        (1, 1, day("2024-12-23"), start, "MKTALL,FLAT,gone"),
        (
            2,
            1,
            day("2024-12-23"),
            start,
            "\tmktall\N{NO-BREAK SPACE}, TWIN ,,twin,a b,HOLES",
        ),
        (
            3,
            2,
            day("2024-12-24"),
            start + datetime.timedelta(days=1, minutes=30),
            "MKTALL,THIN,zeros,a b",
        ),
        (4, 3, day("2024-12-24"), start, " , "),
        (5, 4, day("2024-12-24"), start, "MKTALL,TWIN,FLAT,THIN"),
    ]
    column_names = ["Close", "High", "Low", "Open", "Volume"]
    delays = [
        datetime.timedelta(microseconds=delay)
        for delay in (-1, 0, 3_600_000_000, 3_600_000_001)
    ]
    feeds = [
        (5, ticker, start + delay, SINGLE_ROW_HEADER, [None])
        for ticker, delay in zip(runs[4][4].split(","), delays)
    ]
    responses = [
        (1, "FLAT"),
        (2, " mktall"),
        (2, "Twin"),
        (2, "a b"),
        (3, "MKTALL"),
        (3, "EXTRA"),
        (9, "TWIN"),
    ]
    for run_id, ticker in responses:
        headers = [
            SINGLE_ROW_HEADER,
            [["Date", ""], *[[name, ticker.strip()] for name in column_names]],
            [
                [None, "DATE"],
                *[[f"{ticker.strip()}_{name}"] for name in column_names],
                ["Close Bid"],
                None,
                [],
            ],
            [
                ["Date"],
                ["Open Interest"],
                ["High"],
                ["Low"],
                ["Close"],
                ["Volume"],
                ["Close"],
            ],
            [["Datetime"], ["Opening"], ["High"], ["Low"], ["Adj Close"], [" Volume"]],
            None,
            [],
        ]
        for header in headers:
            lines = [None, "", "2024-12-20,1,2"]
            for offset in (-121, -120, -119, *range(-25, 3)):
                cells = [
                    str(day("2024-12-23", offset)),
                    *[f"{rng.uniform(40, 50):.2f}" for _ in range(6)],
                ]
                if rng.random() < 0.2:
                    index = rng.randrange(7)
                    cells[index] = (
                        rng.choice(EDGE_CASE_NUMBERS if index else EDGE_CASE_DATES)
                        or ""
                    )
                lines.append(",".join(cells))
            fetched_at = start + datetime.timedelta(
                minutes=rng.choice([-5, 61, 200, 1500, 1531])
            )
            feeds.append(
                (
                    run_id,
                    ticker,
                    fetched_at,
                    header,
                    rng.choice([lines, lines, lines, [], None]),
                )
            )
    feeds_with_ids = [(feed_id, *feed) for feed_id, feed in enumerate(feeds)]
    return runs, feeds_with_ids + feeds_with_ids[::3]


def _make_edge_case_features(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    tickers = [
        "MKTALL",
        "TWIN",
        "FLAT",
        "THIN",
        "NO_CLOSE",
        "\U0001d400",
        "Ａ",
        *[f"ORPHAN{n}" for n in range(9)],
    ]
    days = [day("2024-10-20", offset) for offset in range(39)]

    def sample_features():
        invalid = [None, NAN, INF, -INF]
        rsi = rng.choice([10.0, 29.9, 30.0, 50.0, 70.0, 70.1, 90.0] * 4 + invalid)
        return (
            rsi,
            rng.choice([0.0, -0.0, 0.01, -0.02, 0.3] * 9 + invalid),
            rng.choice([0.0, 5e-7, 0.02] * 3 + invalid),
        )

    stored = [
        (date, ticker, *sample_features())
        for date in days
        for ticker in tickers
        if rng.random() < 0.9
    ]
    keys = list(
        itertools.product([*days[8:14], day("2024-12-01")], ["TWIN", "twin", "NEW"])
    )
    batches = {
        batch_id: rng.sample(keys, 8) for batch_id in rng.sample(range(-3, 9), 12)
    }
    batches[8] += [batches[8][0]]
    batches[7] += [(None, "TWIN")]
    batches[2] += [(days[0], None)]
    staged_at = datetime.datetime(2024, 12, 1)
    staged = [
        (batch_id, staged_at, *key, *sample_features())
        for batch_id, rows in batches.items()
        for key in rows
    ]
    return stored, [(update_id - 10, *row) for update_id, row in enumerate(staged)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small input tables with nulls, duplicates, non-finite numbers, boundary cases and skew on one symbol."""
    rng = random.Random(seed)
    prices = _make_edge_case_prices(rng)
    runs, feeds = _make_edge_case_runs_and_feeds(rng)
    stored_features, staged_updates = _make_edge_case_features(rng)
    return {
        "equity_prices": prices,
        "snapshot_rows": _make_edge_case_snapshots(rng, prices),
        "loader_runs": runs,
        "vendor_feeds": feeds,
        "feat_equity_daily": stored_features,
        "feature_updates": staged_updates,
        "index_levels": [
            (row[1], row[5])
            for row in prices
            if row[7] in ("HOLES", "WEEKENDS", "DATELESS", None)
        ],
    }
