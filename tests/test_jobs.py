"""Test batch job reports, input validation, idempotency and crash recovery. All input is synthetic."""

import dataclasses
import datetime

import pytest

from quotemill.errors import (
    InvalidKeyError,
    MalformedRowsError,
    MissingInputError,
    QualityGateError,
)
from quotemill.operators.returns import with_returns, with_row_returns
from quotemill.plans import features, prices
from quotemill.plans.daily import run_daily
from quotemill.plans.dashboard import Dashboard
from quotemill.plans.ingest import ingest_snapshots
from quotemill.plans.quality import FRESHNESS_CHECK, check_quality, run_quality_gate
from quotemill.schemas import (
    FACT_PRICES,
    FEATURE_SCHEMA,
    FEATURES,
    RAW_PRICES,
    REJECTED_FEEDS,
    REJECTED_ROWS,
)
from quotemill.sources.snapshots import publish_snapshots, read_snapshots
from quotemill.sources.tables import read_table
from quotemill.sources.vendor_files import create_loader_run
from quotemill.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, get_executed_plan
from tests.conftest import SimulatedCrash
from tests.made_up import (
    SINGLE_ROW_HEADER,
    day,
    make_df,
    make_time_series_df,
    make_weekdays,
    zigzag,
)

FIXED_TIMESTAMP = datetime.datetime(2024, 1, 5, 12)
FRIDAY = day("2024-01-05")


def lines(spark, *bars):
    """Build a snapshot_rows DataFrame from (snapshot date, symbol, date, close) tuples."""
    rows = [
        (
            line_id,
            1,
            day(snapshot_date),
            FIXED_TIMESTAMP,
            str(date),
            "1",
            "1",
            "1",
            str(close),
            "10",
            symbol,
        )
        for line_id, (snapshot_date, symbol, date, close) in enumerate(bars)
    ]
    return make_df(spark, rows, "snapshot_rows")


def make_rsi_df(spark, *rows):
    return make_df(
        spark,
        [(date and day(date), ticker, rsi, None, None) for date, ticker, rsi in rows],
        FEATURE_SCHEMA,
    )


def make_fact_df(spark, **closes):
    bars = with_returns(make_time_series_df(spark, **closes))
    return bars.selectExpr(
        "ticker AS symbol", "date", "close", "10L AS volume", "ret_1d"
    )


def column(df, name, *sort_cols):
    return [row[name] for row in df.orderBy(*(sort_cols or ["date"])).collect()]


class TestIngest:
    def ingest(self, warehouse, landing_dir, tickers):
        feeds = [
            (
                1,
                1,
                "aaa",
                FIXED_TIMESTAMP,
                SINGLE_ROW_HEADER,
                ["2024-01-04,1,2,3,4,5", "2024-01-05,1,2,3,oops,5"],
            ),
            (
                2,
                1,
                "BBB",
                FIXED_TIMESTAMP,
                SINGLE_ROW_HEADER,
                ["2024-01-04,1,2,3,6,5", "2024-01-05,1,2,3,7,5"],
            ),
            (
                3,
                1,
                "BAD",
                FIXED_TIMESTAMP,
                SINGLE_ROW_HEADER[:-1],
                ["2024-01-04,1,2,3,4"],
            ),
        ]
        spark = warehouse.spark
        run = create_loader_run(spark, FRIDAY, tickers)
        return ingest_snapshots(
            warehouse, run, make_df(spark, feeds, "vendor_feeds"), landing_dir
        )

    def test_reports_invalid_feeds_and_overwrites_snapshot_on_rerun(
        self, spark, warehouse, tmp_path
    ):
        report = self.ingest(warehouse, tmp_path, "AAA, bad,SILENT")
        assert (report.snapshot_days, report.rows_saved, report.malformed_lines) == (
            [FRIDAY],
            1,
            1,
        )
        assert sorted(
            report.skipped_feeds.select("symbol", "reason", "missing").collect()
        ) == [
            ("BAD", "missing_columns", "volume"),
            ("SILENT", "no_data", None),
        ]
        assert self.ingest(warehouse, tmp_path, "BBB").rows_saved == 2
        assert column(read_snapshots(spark, tmp_path), "symbol") == ["BBB", "BBB"]

    def test_writes_no_snapshot_when_all_feeds_are_rejected(self, warehouse, tmp_path):
        assert self.ingest(warehouse, tmp_path / "landing", "BAD").rows_saved == 0
        assert not (tmp_path / "landing").exists()


class TestPriceTables:
    def test_overlapping_snapshots_are_deduplicated_only_when_requested(
        self, spark, tmp_path
    ):
        older = [("2024-01-03", "a", f"2024-01-0{n}", 10 * n) for n in (1, 2, 3)]
        newer = [
            ("2024-01-04", "A", f"2024-01-0{n}", close)
            for n, close in ((2, 20), (3, 25), (4, 50), (5, "N/A"))
        ]
        publish_snapshots(lines(spark, *older, *newer), tmp_path / "landing")
        warehouse = Warehouse(spark, tmp_path / "warehouse", catalog_prefix="built_")

        report = prices.build_warehouse(warehouse, tmp_path / "landing")
        assert (report.total_rows, report.symbols, report.rows_set_aside) == (6, 1, 1)
        assert [row.ret_1d for row in report.preview] == [
            None,
            1,
            0,
            0.25,
            pytest.approx(0.2),
        ]
        with pytest.raises(InvalidKeyError):
            features.build_features(warehouse)
        with pytest.raises(InvalidKeyError):
            prices.merge_snapshots(warehouse, lines(spark, *newer))

        prices.build_warehouse(warehouse, tmp_path / "landing", newest_wins=True)
        assert column(spark.table("built_raw.equity_prices"), "close") == [
            10,
            20,
            25,
            50,
        ]
        assert column(spark.table("built_core.fct_prices_daily"), "ret_1d") == [
            None,
            1,
            0.25,
            1,
        ]
        [(snapshot_date, defect, file, line)] = warehouse.read(REJECTED_ROWS).collect()
        assert (snapshot_date, defect, line) == (
            day("2024-01-04"),
            "malformed_close",
            "2024-01-05,1,1,1,N/A,10,A",
        )
        assert "/landing/equity_prices_20240104/" in file

    def test_strict_load_fails_on_malformed_rows_and_leaves_table_unchanged(
        self, spark, warehouse
    ):
        valid = [("2024-01-05", "A", FRIDAY, 1), ("2024-01-05", "", FRIDAY, 2)]
        prices.build_raw_prices(
            warehouse, lines(spark, *valid), strict=True, newest_wins=True
        )
        with pytest.raises(MalformedRowsError, match="1 lines"):
            prices.build_raw_prices(
                warehouse,
                lines(spark, *valid, ("2024-01-05", "B", FRIDAY, "41.2d")),
                strict=True,
            )
        assert column(warehouse.read(RAW_PRICES), "close") == [1]

    def test_load_prices_prefers_fact_table_and_uses_stored_returns(
        self, spark, warehouse
    ):
        bars = make_time_series_df(spark, A=[100, None, 110])
        nonstandard_df = bars.selectExpr(
            "to_timestamp_ntz(date) AS date", "7 AS SYMBOL", "close AS Close"
        )
        warehouse.replace(RAW_PRICES, nonstandard_df)
        assert prices.load_prices(warehouse).orderBy("date").collect()[1] == (
            day("2024-01-02"),
            "7",
            None,
            0,
        )
        warehouse.replace(
            FACT_PRICES, bars.selectExpr("*", "'other' AS symbol", "0.5D AS ret_1d")
        )
        assert set(
            prices.load_prices(warehouse).select("ticker", "ret_1d").collect()
        ) == {("A", 0.5)}

    def test_jobs_fail_without_price_table_or_date_column(self, spark, warehouse):
        jobs = (
            features.build_features,
            Dashboard,
            lambda wh: run_quality_gate(wh, FRIDAY),
        )
        for job in jobs:
            with pytest.raises(MissingInputError, match="neither"):
                job(warehouse)
        warehouse.replace(RAW_PRICES, make_time_series_df(spark, A=[1]).drop("date"))
        for job in jobs:
            with pytest.raises(MissingInputError, match="no date column"):
                job(warehouse)

    def test_merge_snapshots_is_idempotent(self, spark, warehouse):
        warehouse.replace(FACT_PRICES, make_fact_df(spark, A=[10, 20, 40]))
        snapshot_df = lines(
            spark, ("2024-01-05", "A", "2024-01-02", 5), ("2024-01-05", "A", FRIDAY, 60)
        )
        for expected_changes in (
            ["unchanged", "updated", "unchanged", "inserted"],
            ["unchanged"] * 4,
        ):
            assert (
                column(prices.merge_snapshots(warehouse, snapshot_df), "change_type")
                == expected_changes
            )
            assert column(warehouse.read(FACT_PRICES), "ret_1d") == [None, -0.5, 7, 0.5]

    def test_merge_recomputes_next_return_and_rewrites_only_affected_partitions(
        self, spark, tmp_path
    ):
        warehouse = Warehouse(spark, tmp_path, catalog_prefix=None)
        prices.apply_revisions(warehouse, make_fact_df(spark, A=[10] * 80))
        files_before = set(warehouse.read(FACT_PRICES).inputFiles())
        merged_df = prices.merge_snapshots(
            warehouse, lines(spark, ("2024-05-01", "A", "2024-02-29", 20))
        )
        assert column(merged_df.filter("ret_1d != 0"), "ret_1d") == [1, -0.5]
        rewritten_files = set(warehouse.read(FACT_PRICES).inputFiles()) - files_before
        assert {path.split("/")[-2][-6:] for path in rewritten_files} == {
            "202402",
            "202403",
        }


class TestFeatureTable:
    def test_upserts_overwrite_even_with_null_and_never_delete(self, spark, warehouse):
        features.upsert_features(
            warehouse,
            make_rsi_df(spark, ("2024-01-01", "A", 10.0), ("2024-01-02", "A", 20.0)),
        )
        for _ in range(2):
            features.upsert_features(
                warehouse,
                make_rsi_df(
                    spark, ("2024-01-02", "A", None), ("2024-02-02", "A", 30.0)
                ),
            )
            assert column(warehouse.read(FEATURES), "rsi_14") == [10, None, 30]

    @pytest.mark.parametrize(
        "key", [(None, "A"), ("2024-01-02", None), ("2024-01-01", "A")]
    )
    def test_rejects_null_or_duplicate_keys_before_writing(self, spark, warehouse, key):
        with pytest.raises(InvalidKeyError):
            features.upsert_features(
                warehouse, make_rsi_df(spark, ("2024-01-01", "A", 1.0), (*key, 1.0))
            )
        assert not warehouse.root.exists()

    def test_build_features_returns_most_recent_rows(self, spark, warehouse):
        warehouse.replace(FACT_PRICES, make_fact_df(spark, B=zigzag(), A=zigzag(44)))
        recent_rows = features.build_features(warehouse)
        assert [row.ticker for row in recent_rows] == list("BABABABABA")
        assert features.build_features(warehouse) == recent_rows

    def test_reapplying_old_batches_is_a_no_op(
        self, spark, warehouse, awkward_dir, stop_before_publishing
    ):
        updates_df = read_table(spark, awkward_dir, "feature_updates")
        stop_before_publishing(FEATURES)
        with pytest.raises(SimulatedCrash):
            features.apply_feature_batches(warehouse, updates_df)
        assert column(
            features.apply_feature_batches(warehouse, updates_df),
            "batch_id",
            "batch_id",
        ) == [2, 7, 8]
        expected_df = warehouse.read(FEATURES)
        features.apply_feature_batches(warehouse, updates_df.filter("batch_id < 4"))
        assert_same_rows(warehouse.read(FEATURES), expected_df)

    @pytest.mark.parametrize(
        ("table", "broadcast_limit"), [(FACT_PRICES, 0), (FEATURES, 1000)]
    )
    def test_interrupted_refresh_completes_on_restart(
        self,
        spark,
        warehouse,
        stop_before_publishing,
        monkeypatch,
        table,
        broadcast_limit,
    ):
        monkeypatch.setattr(
            "quotemill.operators.incremental.MAX_BROADCAST_TICKERS", broadcast_limit
        )
        warehouse.replace(FACT_PRICES, make_fact_df(spark, A=zigzag(), B=zigzag()))
        features.build_features(warehouse)
        snapshot_df = lines(
            spark, ("2024-04-01", "A", make_weekdays("2024-01-01", 41)[-1], "nan")
        )
        stop_before_publishing(table)
        with pytest.raises(SimulatedCrash):
            features.refresh_changed_features(warehouse, snapshot_df)
        assert [
            features.refresh_changed_features(warehouse, snapshot_df).count()
            for _ in range(2)
        ] == [5, 0]
        features.build_features(warehouse, table="core.recomputed")
        assert_same_rows(warehouse.read(FEATURES), warehouse.read("core.recomputed"))


class TestQualityGate:
    @pytest.mark.parametrize(
        ("extra_row", "failures"),
        [
            (("B", FRIDAY, 1.0), {}),
            (("A", None, 1.0), {"null_date": 1}),
            ((None, FRIDAY, 1.0), {"null_ticker": 1}),
            (("B", FRIDAY, float("nan")), {"null_close": 1}),
            (("A", day("2023-12-01"), 0.0), {"null_ret_1d_excl_first": 1}),
            (("A", FRIDAY, 5.0), {"n_dupes": 1}),
            (("A", day("2024-01-16"), 5.0), {FRESHNESS_CHECK: 4}),
        ],
    )
    def test_each_defect_fails_its_own_check(self, spark, extra_row, failures):
        df = make_time_series_df(spark, A=range(1, 6)).union(
            make_df(spark, [extra_row], "ticker string, date date, close double")
        )
        report = check_quality(df, None, as_of=day("2024-01-10"))
        assert {check.check_name: check.value for check in report.failures} == failures
        assert report.verdict == (
            "verdict",
            len(failures),
            "hard",
            "fail" if failures else "pass",
        )

    def test_stored_and_derived_returns_give_the_same_report(self, spark, awkward_dir):
        raw_df = read_table(spark, awkward_dir, "equity_prices")
        report = check_quality(raw_df, None, FRIDAY)
        expected = dataclasses.replace(
            report, columns=report.columns | {"ret_1d": "ret_1d"}
        )
        assert (
            check_quality(with_row_returns(raw_df, "symbol"), None, FRIDAY) == expected
        )
        assert (len(report.worst_gaps), report.worst_gaps[0].ticker) == (10, "THIN")

    def test_skips_checks_for_missing_columns(self, spark):
        features_df = make_rsi_df(spark, ("2024-01-01", "A", None)).drop("vol_21d")
        report = check_quality(
            make_time_series_df(spark, A=range(5)).drop("close"), features_df, FRIDAY
        )
        skipped = {
            check.check_name for check in report.checks if check.status == "skipped"
        }
        assert skipped == {
            "null_close",
            "null_ret_1d_excl_first",
            "null_ret_1d_first_rows",
            "null_vol",
        }
        assert not report.failures

    def test_enforced_gate_raises_with_failed_check_name(self, spark, warehouse):
        warehouse.replace(
            RAW_PRICES, make_time_series_df(spark, A=range(5)).select("date")
        )
        report = run_quality_gate(warehouse, day("2024-01-10"), enforce=True)
        assert (report.first_date, report.last_date) == (day("2024-01-01"), FRIDAY)
        with pytest.raises(QualityGateError, match=f"{FRESHNESS_CHECK} is 4"):
            run_quality_gate(warehouse, day("2024-01-11"), enforce=True)


class TestDashboard:
    def test_latest_date_is_computed_per_table(self, spark, warehouse):
        warehouse.replace(
            FACT_PRICES, make_fact_df(spark, C=[1, 2, 3], B=[1, 2], A=[1, 2, 4])
        )
        warehouse.replace(
            FEATURES,
            make_rsi_df(spark, ("2024-01-02", "B", 2.0), ("2024-01-02", "A", 1.0)),
        )
        dashboard = Dashboard(warehouse)
        assert dashboard.latest_date().first()[0] == day("2024-01-03")
        assert [
            (row.ticker, row.ret_1d) for row in dashboard.latest_prices().collect()
        ] == [("A", 1), ("C", 0.5)]
        assert [row.rsi_14 for row in dashboard.latest_features().collect()] == [1, 2]
        assert [row.rsi_14 for row in dashboard.latest_day().collect()] == [None, None]
        assert dashboard.tickers().collect() == [("A", 1), ("B", 2), ("C", 3)]
        assert [row.close for row in dashboard.history().collect()] == [
            1,
            2,
            4,
            1,
            2,
            1,
            2,
            3,
        ]
        assert [row.rsi_14 for row in dashboard.ticker_history("A").collect()] == [
            None,
            1,
            None,
        ]
        plan = get_executed_plan(dashboard.ticker_history("A"))
        assert "EqualTo(symbol,A)" in plan and "EqualTo(ticker,A)" in plan

    def test_features_are_optional_but_ticker_and_close_are_required(
        self, spark, warehouse
    ):
        warehouse.replace(RAW_PRICES, make_time_series_df(spark, A=[1, 2]))
        dashboard = Dashboard(warehouse)
        assert not dashboard.has_features
        assert_same_rows(dashboard.latest_features(), make_rsi_df(spark))
        assert [(row.ret_1d, row.rsi_14) for row in dashboard.history().collect()] == [
            (None, None),
            (1, None),
        ]
        for name in ("ticker", "close"):
            warehouse.replace(
                RAW_PRICES, make_time_series_df(spark, A=[1, 2]).drop(name)
            )
            with pytest.raises(MissingInputError, match=f"no {name} column"):
                Dashboard(warehouse)


def test_daily_run_recovers_from_crash_at_each_stage(
    spark, awkward_dir, tmp_path, stop_before_publishing
):
    inputs = read_table(spark, awkward_dir, "loader_runs"), read_table(
        spark, awkward_dir, "vendor_feeds"
    )
    baseline, restarted = (
        Warehouse(spark, tmp_path / name, catalog_prefix=None)
        for name in ("calm", "troubled")
    )
    expected = run_daily(baseline, *inputs, tmp_path / "calm-landing")
    for table in (REJECTED_FEEDS, RAW_PRICES, FACT_PRICES, FEATURES):
        stop_before_publishing(table)
        with pytest.raises(SimulatedCrash):
            run_daily(restarted, *inputs, tmp_path / "troubled-landing")
    report = run_daily(restarted, *inputs, tmp_path / "troubled-landing")

    for table in baseline.table_names():
        assert sorted(restarted.read(table).collect(), key=repr) == sorted(
            baseline.read(table).collect(), key=repr
        )
    assert report.quality == expected.quality
    assert report.latest_day.collect() == expected.latest_day.collect() != []
