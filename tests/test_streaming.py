"""Tests that each streaming job matches its batch result despite out-of-order input and a mid-run crash."""

import datetime
import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotemill.queries import indicators, ingest, streams
from quotemill.schemas import FEATURES
from quotemill.sources.tables import read_table, stream_table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import features, feeds, landing
from quotemill.streaming.runner import start_job
from tests.compare import assert_same_rows, get_executed_plan, run_sql
from tests.made_up import SINGLE_ROW_HEADER, make_arrow_table, make_weekdays

NUM_BATCHES = 3


@pytest.fixture
def run_disturbed(spark, warehouse, awkward_dir, tmp_path, stop_before_publishing):
    """Return a runner that feeds a job three random batches, the last with a very old file modification time.

    The job crashes in its second batch, just before it publishes ``crash_table``.
    """

    def run(start_query, input_tables, crash_table, *static_inputs):
        for batch_index in range(NUM_BATCHES):
            for name in input_tables:
                arrow_table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                shuffled_indices = random.Random(name).sample(
                    range(arrow_table.num_rows), arrow_table.num_rows
                )
                batch_path = tmp_path / f"{name}.parquet/{batch_index}.parquet"
                batch_path.parent.mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table.take(shuffled_indices[batch_index::NUM_BATCHES]),
                    batch_path,
                )
                if batch_index == NUM_BATCHES - 1:
                    os.utime(batch_path, (1, 1))
            input_streams = [
                stream_table(spark, str(tmp_path), name, files_per_batch=1)
                for name in input_tables
            ]
            if batch_index == 1:
                stop_before_publishing(crash_table)
                with pytest.raises(
                    StreamingQueryException, match="stopped before publishing"
                ):
                    start_query(
                        warehouse, *input_streams, *static_inputs
                    ).awaitTermination()
            else:
                start_query(
                    warehouse, *input_streams, *static_inputs
                ).awaitTermination()

    return run


def assert_table_matches(actual_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_feed_ingest(spark, warehouse, awkward_dir, run_disturbed):
    read_runs = partial(read_table, spark, awkward_dir, "loader_runs")
    run_disturbed(feeds.start_feed_ingest, ["vendor_feeds"], feeds.FEED_LOG, read_runs)
    assert_table_matches(
        warehouse.read(feeds.FEED_BARS), ingest.CONFORMED_BARS_SQL, awkward_dir
    )
    rejected_sql = f"FROM ({ingest.REJECTED_FEEDS_SQL}) WHERE feed_id IS NOT NULL"
    assert_table_matches(
        warehouse.read(feeds.FEED_LOG).filter("reason IS NOT NULL"),
        rejected_sql,
        awkward_dir,
    )


def write_input_batch(data_dir, table_name, rows):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_name), data_dir / "_draft")
    (data_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def test_running_stream_ingests_feeds_from_new_loader_runs(spark, warehouse, tmp_path):
    timestamp = datetime.datetime(2024, 1, 5, 12)
    bar_lines = ["2024-01-04,1,1,1,1,1"]

    def write_runs_and_feeds(run_ids, feed_run_ids):
        write_input_batch(
            tmp_path,
            "loader_runs",
            [(n, n, timestamp.date(), timestamp, "A") for n in run_ids],
        )
        write_input_batch(
            tmp_path,
            "vendor_feeds",
            [
                (n, n, "A", timestamp, SINGLE_ROW_HEADER, bar_lines)
                for n in feed_run_ids
            ],
        )

    write_runs_and_feeds([1], [1, 3])
    read_runs = partial(read_table, spark, str(tmp_path), "loader_runs")
    query = feeds.start_feed_ingest(
        warehouse,
        stream_table(spark, str(tmp_path), "vendor_feeds"),
        read_runs,
        "1 second",
    )
    try:
        query.processAllAvailable()
        write_runs_and_feeds([2, 3], [2, 1])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.feed_id for row in warehouse.read(feeds.FEED_BARS).collect()) == [
        1,
        2,
        3,
    ]
    assert warehouse.read(feeds.PENDING_FEEDS).isEmpty()
    assert "GreaterThanOrEqual(run_id,3)" in get_executed_plan(
        feeds.read_feed_log_for_runs(warehouse, read_runs().filter("run_id = 3"))
    )


def test_request_watch(warehouse, awkward_dir, run_disturbed):
    run_disturbed(
        feeds.start_request_watch, ["loader_runs", "vendor_feeds"], feeds.REQUESTS
    )
    assert_table_matches(
        feeds.overdue_requests(warehouse), streams.OVERDUE_REQUESTS_SQL, awkward_dir
    )
    overdue_df = feeds.overdue_requests(
        warehouse, now=F.expr("TIMESTAMP_NTZ '2024-12-24 18:30:00'")
    )
    assert {row.run_id for row in overdue_df.collect()} == {1, 2, 5}


def test_snapshot_upsert(warehouse, awkward_dir, run_disturbed):
    run_disturbed(
        landing.start_snapshot_upsert, ["snapshot_rows"], landing.CURRENT_PRICES
    )
    assert_table_matches(
        warehouse.read(landing.CURRENT_PRICES), streams.CURRENT_PRICES_SQL, awkward_dir
    )
    assert {"missing_key", "malformed_date"} <= {
        row.defect for row in warehouse.read(landing.REJECTED_LINES).collect()
    }


def test_landing_monitor(warehouse, awkward_dir, run_disturbed):
    run_disturbed(
        landing.start_landing_monitor, ["snapshot_rows"], landing.LANDING_COUNTS
    )
    assert_table_matches(
        warehouse.read(landing.LANDING_COUNTS), streams.LANDING_COUNTS_SQL, awkward_dir
    )
    offset_log = (warehouse.root / "_streams/landing_monitor/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offset_log
    assert "RocksDB" not in warehouse.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_feature_refresh(warehouse, awkward_dir, run_disturbed):
    run_disturbed(features.start_feature_refresh, ["equity_prices"], FEATURES)
    assert_table_matches(
        warehouse.read(FEATURES), indicators.COMPUTED_FEATURES_SQL, awkward_dir
    )


def test_new_bars_and_recent_corrections_do_not_scan_old_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    rng = random.Random(3)
    dates = make_weekdays("2024-01-01", 128)
    # Null closes make the features depend on the exponential moving averages, and therefore on the full history.
    null_close_indices = {
        "WHOLE": (),
        "HOLED": (5, *range(78, 88), 120, 126),
        "LATE": range(110),
        "SPARSE": range(9, 112),
    }

    def make_bar(bar_id, ticker, day_index):
        close = (
            None
            if day_index in null_close_indices.get(ticker, ())
            else rng.uniform(9, 11)
        )
        return bar_id, dates[day_index], 1.0, 1.0, 1.0, close, 1, ticker

    def run_refresh(bars):
        write_input_batch(tmp_path, "equity_prices", bars)
        price_stream = stream_table(spark, str(tmp_path), "equity_prices")
        features.start_feature_refresh(warehouse, price_stream).awaitTermination()

    run_refresh(
        [
            make_bar(1, ticker, day_index)
            for ticker in null_close_indices
            for day_index in range(125)
        ]
    )
    scanned_paths, original_scan = [], Warehouse._scan
    monkeypatch.setattr(
        Warehouse,
        "_scan",
        lambda *args: scanned_paths.extend(args[1]) or original_scan(*args),
    )
    run_refresh(
        [make_bar(2, ticker, 125) for ticker in ("HOLED", "LATE", "SPARSE", "NEW")]
    )
    run_refresh(
        [
            make_bar(3, ticker, day_index)
            for ticker in (*null_close_indices, "NEW")
            for day_index in (115, 126, 127)
        ]
    )
    assert {path[-6:] for path in scanned_paths if "clean_bars" in path} == {"202406"}
    assert_table_matches(
        warehouse.read(FEATURES), indicators.COMPUTED_FEATURES_SQL, str(tmp_path)
    )


def test_feature_upserts(spark, warehouse, awkward_dir, run_disturbed):
    warehouse.replace(FEATURES, read_table(spark, awkward_dir, "feat_equity_daily"))
    run_disturbed(features.start_feature_upserts, ["feature_updates"], FEATURES)
    assert_table_matches(
        warehouse.read(FEATURES), streams.UPDATED_FEATURES_SQL, awkward_dir
    )
    assert warehouse.read(features.NULL_KEY_UPDATES).count() == 2


def test_quote_board(warehouse, awkward_dir, run_disturbed):
    run_disturbed(features.start_quote_board, ["equity_prices"], features.LATEST_QUOTES)
    assert_table_matches(
        warehouse.read(features.LATEST_QUOTES), streams.LATEST_QUOTES_SQL, awkward_dir
    )


def test_streams_with_separate_checkpoints_get_distinct_idempotency_tokens(
    spark, warehouse, awkward_dir
):
    tokens = []
    for job_name in ("one", "other"):
        runs_stream = stream_table(spark, awkward_dir, "loader_runs")
        start_job(
            job_name,
            runs_stream,
            lambda _, token: tokens.append(token),
            warehouse,
            interval=None,
        ).awaitTermination()
    assert len(set(tokens)) == 2
