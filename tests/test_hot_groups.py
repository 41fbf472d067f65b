"""Tests that skewed groups are split without changing results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from quotemill.operators import ranking, slicing, watchlists
from quotemill.operators.components import connected_components
from quotemill.plans.dashboard import Dashboard
from quotemill.queries.analytics import WATCHLIST_RETURNS_SQL
from quotemill.queries.inputs import read_returns
from quotemill.schemas import FEATURE_SCHEMA, FEATURES, RAW_PRICES
from quotemill.sources.tables import read_table
from quotemill.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, get_executed_plan, run_sql
from tests.made_up import day, make_df

ROWS = 30_000
ORDER = ["date", "close", "row_id"]


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame: one third duplicates of one bar, one third null keys, the rest evenly distributed."""
    spark.conf.set(slicing.SLICE_ROWS_CONF, "100")
    yield spark.range(ROWS).selectExpr(
        "id AS row_id",
        "CASE id % 3 WHEN 0 THEN 'HOT' WHEN 1 THEN concat('T', id % 50) END AS symbol",
        "date_add(DATE '2024-01-01', CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN int(id % 97) END) AS date",
        "double(if(id % 3 = 0, 5, nullif(pmod(hash(id), 40), 7))) AS close",
    )
    spark.conf.unset(slicing.SLICE_ROWS_CONF)


def test_slice_sizes_are_bounded(skewed):
    slice_sizes = (
        slicing.with_slices(skewed, ["symbol"], ORDER)
        .groupBy("symbol", "_slice")
        .count()
    )
    max_slice_rows, total_rows = slice_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == ROWS
    assert max_slice_rows < ROWS / 25


@pytest.mark.parametrize("max_cuts", [slicing.MAX_CUTS, 5])
def test_sliced_lag_matches_window_lag(skewed, monkeypatch, max_cuts):
    monkeypatch.setattr(slicing, "MAX_CUTS", max_cuts)
    window = Window.partitionBy("symbol").orderBy(*map(F.asc_nulls_last, ORDER))
    assert_same_rows(
        slicing.with_lag(skewed, ["symbol"], ORDER, "close", "previous"),
        skewed.withColumn("previous", F.lag("close").over(window)),
    )


def test_sliced_ranks_match_window_ranks(skewed):
    df = skewed.selectExpr(
        "symbol IS NULL AS side", "string(row_id) AS ticker", "close"
    )
    window = Window.partitionBy("side")
    position = (
        F.row_number()
        .over(window.orderBy(F.asc_nulls_last("close"), "ticker"))
        .cast("bigint")
    )
    assert_same_rows(
        ranking.with_group_position(df, ["side"], ["close", "ticker"]),
        df.withColumns({"position": position, "group_rows": F.count("*").over(window)}),
    )
    num_smaller = F.rank().over(window.orderBy(F.asc_nulls_last("close"))) - 1
    num_equal = F.count("close").over(Window.partitionBy("side", "close"))
    percentile = F.when(
        F.col("close").isNotNull(),
        (num_smaller + num_equal / 2) / F.count("close").over(window),
    )
    assert_same_rows(
        ranking.with_percentile(df, ["side"], "close"),
        df.withColumn("close", percentile),
    )


def test_global_positions_are_consecutive_across_partitions(spark):
    df = spark.range(400_000).select(
        (-F.col("id")).alias("value"), F.sha2(F.expr("string(id)"), 256).alias("pad")
    )
    ranked_df = ranking.with_global_position(df, ["value"])
    assert len(ranked_df.inputFiles()) > 1
    assert ranked_df.filter("position != value + 400000").isEmpty()


def test_feature_join_splits_skewed_partition(spark, skewed, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for conf_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "10k")
    session.conf.set(slicing.SLICE_ROWS_CONF, "100")
    warehouse = Warehouse(session, tmp_path, catalog_prefix=None)
    warehouse.replace(RAW_PRICES, skewed.filter("symbol = 'HOT' OR row_id < 1000"))
    warehouse.replace(
        FEATURES,
        make_df(spark, [(day("2024-01-01"), "HOT", 50.0, 0.0, 0.0)], FEATURE_SCHEMA),
    )

    history = Dashboard(warehouse).history()
    assert sum(row.rsi_14 == 50 for row in history.collect()) == ROWS / 3
    assert "SortMergeJoin(skew=true)" in get_executed_plan(history)
    sort_keys = [
        [(value is None, value) for value in (row.ticker, row.date, row.close)]
        for row in history.collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_salting_hot_tickers_preserves_watchlist_returns(spark, sample_dir):
    members = watchlists.current_members(read_table(spark, sample_dir, "loader_runs"))
    salted_df = watchlists.watchlist_returns(
        members, read_returns(spark, sample_dir), lists_per_salt=2
    )
    assert_same_rows(salted_df, run_sql(WATCHLIST_RETURNS_SQL, sample_dir))


def test_connected_components_of_chain_star_and_pair(spark):
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(100)] + [
        ("star", f"star{n}") for n in range(50)
    ]
    components = connected_components(
        make_df(spark, [*edges, ("pair", "pair2")], "a string, b string")
    )
    sizes = components.groupBy(F.substring("node", 1, 4), "component").count().collect()
    assert sorted((prefix, count) for prefix, _, count in sizes) == [
        ("chai", 101),
        ("pair", 2),
        ("star", 51),
    ]
