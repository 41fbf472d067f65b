"""Tests that the data per task stays bounded as tables grow. All input is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quotemill.operators import hindsight
from quotemill.operators.keys import repartition_with_salt
from quotemill.plans import compaction, features
from quotemill.queries import quality, restatements
from quotemill.queries.inputs import BARS_SQL, read_bars, read_landed_bars
from quotemill.schemas import FACT_PRICES, RAW_PRICES
from quotemill.session import TASK_BYTES_CONF
from tests.compare import assert_same_rows, get_executed_plan, run_sql
from tests.made_up import day, make_df, make_time_series_df


@pytest.fixture
def small_tasks(spark):
    """Yield a function that lowers the task size so a table of the given byte size needs more tasks than cores."""
    yield lambda size: spark.conf.set(
        TASK_BYTES_CONF, str(size // (spark.sparkContext.defaultParallelism + 2))
    )
    spark.conf.unset(TASK_BYTES_CONF)


def get_input_size_bytes(df):
    return sum(
        pa.OSFile(path.removeprefix("file://")).size() for path in df.inputFiles()
    )


def make_synthetic_prices(spark, num_tickers):
    return spark.range(0, 50 * num_tickers, 1, 2).selectExpr(
        f"string(hash(id % {num_tickers})) AS symbol",
        f"date_add(DATE '2024-01-01', int(id div {num_tickers})) AS date",
        "CASE id % 97 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE double(pmod(hash(id), 999)) END AS close",
    )


@pytest.mark.parametrize("by_month", [False, True])
def test_compaction_sorts_small_partitions_but_writes_large_files(
    spark, warehouse, small_tasks, monkeypatch, by_month
):
    prices = make_synthetic_prices(spark, 3000)
    sort = compaction.in_key_order
    partition_sizes = []
    if by_month:
        warehouse.merge(RAW_PRICES, prices, ["symbol", "date"])
    else:
        warehouse.replace(RAW_PRICES, prices)

    def sort_spy(*args):
        partition_sizes.extend(
            count
            for _, count in sort(*args)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return sort(*args)

    monkeypatch.setattr(compaction, "in_key_order", sort_spy)
    small_tasks(table_bytes := get_input_size_bytes(warehouse.read(RAW_PRICES)))
    report = compaction.compact_table(
        warehouse, RAW_PRICES, file_bytes=int(0.8 * table_bytes)
    )
    assert (report.files_after, report.rows_after) == (2, 150_000) and max(
        partition_sizes
    ) < 50_000
    files = sorted(warehouse.read(RAW_PRICES).inputFiles())
    tables = [pq.read_table(path, columns=["symbol", "date"]) for path in files]
    for keys in tables if by_month else [pa.concat_tables(tables)]:
        assert keys == keys.sort_by([("symbol", "ascending"), ("date", "ascending")])


def assert_partitions_scale_with_input(df):
    """Assert that no aggregate, join or window uses the session's default partition count or runs directly on a scan."""
    assert "REPARTITION_BY_NUM" in get_executed_plan(
        df
    ) and "ENSURE_REQUIREMENTS" not in get_executed_plan(df)


def test_read_bars_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    small_tasks(get_input_size_bytes(read_bars(spark, awkward_dir)))
    bars = read_bars(spark, awkward_dir, "close", "bar_id")
    assert_partitions_scale_with_input(bars)
    assert_same_rows(
        bars,
        run_sql(
            f"WITH {BARS_SQL} SELECT ticker, date, close, bar_id FROM bars", awkward_dir
        ),
    )


def test_salting_spreads_hot_key_across_partitions(spark, small_tasks):
    small_tasks(8 * 10_000)
    salted_df = repartition_with_salt(
        spark.range(10_000).withColumn("ticker", F.lit("HOT")), ["ticker"], "id"
    )
    assert (
        max(
            count
            for _, count in salted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 5000
    )


def feature_updates(warehouse, monkeypatch):
    """Run the feature job and return the DataFrame it upserts."""
    upsert = features.upsert_features
    captured_dfs = []
    monkeypatch.setattr(
        features,
        "upsert_features",
        lambda *args: captured_dfs.append(args[1]) or upsert(*args),
    )
    features.build_features(warehouse)
    return captured_dfs[0]


def test_feature_partitions_scale_with_raw_prices(
    spark, warehouse, small_tasks, monkeypatch
):
    warehouse.replace(RAW_PRICES, make_synthetic_prices(spark, 40))
    small_tasks(get_input_size_bytes(warehouse.read(RAW_PRICES)))
    assert_partitions_scale_with_input(feature_updates(warehouse, monkeypatch))


def test_replay_recomputes_ticker_only_on_days_with_new_data(spark, monkeypatch):
    resume = hindsight.with_resumed_features
    inputs = []
    monkeypatch.setattr(
        hindsight,
        "with_resumed_features",
        lambda bars: inputs.append(bars) or resume(bars),
    )
    new_bars = [
        ("A", day("2024-04-05"), 7.0),
        ("A", day("2024-05-01"), 8.0),
        ("NEW", day("2024-04-08"), 9.0),
    ]
    landed = make_df(
        spark, new_bars, "symbol string, date date, close double"
    ).selectExpr(
        "*",
        "date AS snapshot_date",
        "CAST(date AS timestamp_ntz) AS landed_at",
        "1L AS volume",
    )
    run_days = [day("2024-04-01", offset) for offset in range(0, 12, 2)]
    replayed = hindsight.replay_run_days(
        make_time_series_df(spark, A=[1, 2], IDLE=[3, 4]), landed, run_days
    ).collect()

    closes = {"A": [2, 2, 7, 7, 7, 7], "IDLE": [4] * 6, "NEW": [None] * 4 + [9, 9]}
    expected = [
        (ticker, date, close)
        for ticker, series in closes.items()
        for date, close in zip(run_days, series)
        if close
    ]
    assert sorted((row.ticker, row.run_day, row.close) for row in replayed) == expected
    computed_keys = {
        (row.ticker, row.run_day.day) for row in inputs[-1].select("ticker.*").collect()
    }
    assert computed_keys == {("A", 1), ("A", 5), ("IDLE", 1), ("NEW", 9)}


def test_feature_partitions_scale_with_stored_returns(
    spark, warehouse, small_tasks, monkeypatch
):
    warehouse.replace(
        FACT_PRICES, make_synthetic_prices(spark, 40).withColumn("ret_1d", F.lit(0.01))
    )
    small_tasks(get_input_size_bytes(warehouse.read(FACT_PRICES)))
    assert_partitions_scale_with_input(feature_updates(warehouse, monkeypatch))


def test_restatement_impact_partitions_scale_with_input(
    spark, awkward_dir, small_tasks
):
    small_tasks(get_input_size_bytes(read_bars(spark, awkward_dir)))
    impact = restatements.restatement_impact(spark, awkward_dir)
    assert_partitions_scale_with_input(impact)
    columns = ["ticker", "date", "old_close", "new_close", "n_null_changes"]
    assert_same_rows(
        impact.select(columns),
        run_sql(restatements.RESTATEMENT_IMPACT_SQL, awkward_dir).select(columns),
    )


def test_duplicate_keys_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    small_tasks(get_input_size_bytes(read_bars(spark, awkward_dir)))
    duplicates = quality.duplicate_keys(spark, awkward_dir)
    assert_partitions_scale_with_input(duplicates)
    assert_same_rows(duplicates, run_sql(quality.DUPLICATE_KEYS_SQL, awkward_dir))


def test_price_adjustments_partitions_scale_with_input(spark, awkward_dir, small_tasks):
    small_tasks(get_input_size_bytes(read_landed_bars(spark, awkward_dir)))
    adjustments = restatements.detect_price_adjustments(spark, awkward_dir)
    assert_partitions_scale_with_input(adjustments)
    assert_same_rows(
        adjustments, run_sql(restatements.PRICE_ADJUSTMENTS_SQL, awkward_dir)
    )
