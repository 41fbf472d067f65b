"""Tests that jobs avoid redundant scans and recomputation. All input data is synthetic."""

import datetime
import itertools
import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotemill.errors import InvalidKeyError, MalformedRowsError
from quotemill.operators import incremental, serving
from quotemill.operators.indicators import with_features
from quotemill.operators.returns import with_returns
from quotemill.plans import features, prices
from quotemill.queries.restatements import rebase_adjusted_history
from quotemill.schemas import (
    FACT_PRICES,
    FEATURE_SCHEMA,
    FEATURES,
    RAW_PRICES,
    REJECTED_ROWS,
    SNAPSHOT_COLUMNS,
)
from quotemill.session import TASK_BYTES_CONF
from quotemill.sources import warehouse as storage
from quotemill.sources.snapshots import read_snapshots
from tests.compare import get_executed_plan
from tests.made_up import (
    NAN,
    day,
    make_df,
    make_time_series_df,
    make_weekdays,
    write_tables,
    zigzag,
)

FIXED_TIMESTAMP = datetime.datetime(2024, 6, 3, 12)


def snapshot_rows(*bars):
    """Build the rows of a single snapshot from (symbol, date, close) tuples."""
    return [
        (
            line_id,
            1,
            FIXED_TIMESTAMP.date(),
            FIXED_TIMESTAMP,
            date and str(date),
            "1",
            "1",
            "1",
            str(close),
            "10",
            symbol,
        )
        for line_id, (symbol, date, close) in enumerate(bars)
    ]


class TestRebasedHistory:
    DAYS = make_weekdays("2024-01-01", 7)

    @pytest.fixture
    def split_dir(self, tmp_path):
        """Write input tables with a 2-for-1 split of A. Both include duplicates, missing closes and null keys."""
        first_date = self.DAYS[0]
        stored_bars = [("A", date, 100.0) for date in self.DAYS]
        stored_bars += [
            ("A", first_date, 80.0),
            ("B", first_date, NAN),
            (None, first_date, 1.0),
            ("A", None, 1.0),
        ]
        snapshot_bars = [("a", date, 50) for date in self.DAYS[1:6]]
        snapshot_bars += [
            ("A", self.DAYS[6], "nan"),
            (None, first_date, 2),
            ("", first_date, 2),
            ("A", None, 2),
            ("A", first_date, "N/A"),
        ]
        price_rows = [
            (bar_id, date, 1.0, 1.0, 1.0, close, 10, symbol)
            for bar_id, (symbol, date, close) in enumerate(stored_bars)
        ]
        return write_tables(
            tmp_path,
            {
                "equity_prices": price_rows,
                "snapshot_rows": snapshot_rows(*snapshot_bars) * 2,
            },
        )

    @pytest.mark.parametrize("task_bytes", [500, 2**23])
    def test_each_table_is_scanned_once(self, spark, split_dir, task_bytes):
        session = spark.newSession()
        session.conf.set(TASK_BYTES_CONF, str(task_bytes))
        rebased_df = rebase_adjusted_history(session, split_dir)
        rebased_df.collect()
        assert (
            get_executed_plan(rebased_df)
            .partition("== Initial Plan ==")[0]
            .count("FileScan")
            == 2
        )

    def test_ignores_duplicates_and_rows_with_missing_keys(self, spark, split_dir):
        assert sorted(rebase_adjusted_history(spark, split_dir).collect()) == [
            ("A", day("2024-01-01"), 0.5, 40, None),
            ("A", day("2024-01-02"), 1, 50, 0.25),
            *[("A", date, 1, 50, 0) for date in self.DAYS[2:6]],
            ("A", day("2024-01-09"), 1, None, None),
            ("B", day("2024-01-01"), 1, None, None),
        ]


class TestFeatureRefresh:
    DAYS = make_weekdays("2024-01-01", 50)

    def fact_rows(self, spark, *keys):
        rows = [(*key, 10.0, 10, 0.0) for key in keys]
        return make_df(
            spark,
            rows,
            "symbol string, date date, close double, volume bigint, ret_1d double",
        )

    def refresh(self, warehouse, *bars):
        snapshot_df = make_df(warehouse.spark, snapshot_rows(*bars), "snapshot_rows")
        return features.refresh_changed_features(warehouse, snapshot_df)

    @pytest.fixture
    def stocked(self, spark, warehouse):
        """Seed the warehouse with A closing at 10 from January into March. One feature row has a null ticker."""
        warehouse.replace(
            FACT_PRICES, self.fact_rows(spark, *[("A", date) for date in self.DAYS])
        )
        keys = [*[(date, "A") for date in self.DAYS], (self.DAYS[-1], None)]
        warehouse.replace(
            FEATURES,
            make_df(spark, [(*key, 7.0, 7.0, 7.0) for key in keys], FEATURE_SCHEMA),
        )
        return warehouse

    def test_result_scans_only_refreshed_feature_partitions(self, stocked):
        input_files = set(self.refresh(stocked, ("A", self.DAYS[-1], 5)).inputFiles())
        assert input_files.isdisjoint(stocked.read(FACT_PRICES).inputFiles())
        feature_files = input_files.intersection(stocked.read(FEATURES).inputFiles())
        assert {Path(path).parent.name[-6:] for path in feature_files} == {"202403"}

    def test_fact_table_is_not_recounted_after_key_validation(
        self, stocked, monkeypatch
    ):
        original_rows_by_month = storage.rows_by_month
        counted_files = set()
        monkeypatch.setattr(
            storage,
            "rows_by_month",
            lambda *args: counted_files.update(args[0].inputFiles())
            or original_rows_by_month(*args),
        )
        fact_files = stocked.read(FACT_PRICES).inputFiles()
        self.refresh(stocked, ("A", self.DAYS[-1], 5))
        assert counted_files and counted_files.isdisjoint(fact_files)

    def test_output_files_are_sized_by_rewritten_row_counts(
        self, spark, stocked, monkeypatch
    ):
        original_in_file_groups = storage._in_file_groups
        row_counts = []
        monkeypatch.setattr(
            storage,
            "_in_file_groups",
            lambda *args: row_counts.append(args[-1]) or original_in_file_groups(*args),
        )
        for close in (5, 6):
            prices.merge_snapshots(
                stocked,
                make_df(
                    spark, snapshot_rows(("A", self.DAYS[-1], close)), "snapshot_rows"
                ),
            )
        assert row_counts == [{202401: 23, 202402: 21, 202403: 7}, {202403: 7}]

    def test_stale_row_counts_do_not_cause_data_loss(self, spark, stocked):
        revisions_df = self.fact_rows(spark, ("A", self.DAYS[-1]), ("B", self.DAYS[-1]))
        prices.apply_revisions(stocked, revisions_df, Counter({202312: 4}))
        assert [
            stocked.read(FACT_PRICES, months=[202401 + n]).count() for n in range(3)
        ] == [23, 21, 7]

    def test_duplicate_invalid_and_empty_input_leaves_other_rows_unchanged(
        self, stocked
    ):
        last_date = self.DAYS[-1]
        invalid_bars = [
            (None, last_date, 1),
            ("A", None, 1),
            ("A", self.DAYS[0], "N/A"),
        ]
        assert self.refresh(stocked).collect() == []
        assert sorted(
            self.refresh(
                stocked,
                *[("A", last_date, 5), ("NEW", last_date, "nan"), *invalid_bars] * 2,
            ).collect()
        ) == [
            (last_date, "A", 0, -0.5, pytest.approx(0.5 / 21**0.5)),
            (last_date, "NEW", None, None, None),
        ]
        assert Counter(row.rsi_14 for row in stocked.read(FEATURES).collect()) == {
            7: 50,
            0: 1,
            None: 1,
        }

    @pytest.mark.parametrize("key", [(None, DAYS[0]), ("A", None), ("A", DAYS[0])])
    def test_rejects_fact_table_with_null_or_duplicate_key(self, spark, warehouse, key):
        warehouse.replace(FACT_PRICES, self.fact_rows(spark, ("A", self.DAYS[0]), key))
        with pytest.raises(InvalidKeyError):
            self.refresh(warehouse, ("A", self.DAYS[-1], 5))
        assert warehouse.table_names() == [FACT_PRICES]


class TestAffectedFeatures:
    DAYS = make_weekdays("2024-01-01", 70)

    def histories(self, spark, changed_row, **closes):
        return with_returns(make_time_series_df(spark, **closes)).withColumn(
            "first_change", F.lit(self.DAYS[changed_row])
        )

    def test_full_history_is_recomputed_only_when_a_recent_close_is_null(
        self, spark, monkeypatch
    ):
        captured_dfs = []
        monkeypatch.setattr(
            incremental,
            "with_features",
            lambda df: captured_dfs.append(df) or with_features(df),
        )
        closes = {
            "WHOLE": zigzag(70),
            "OLD_HOLE": [None, *zigzag(69)],
            "NEW_HOLE": [*zigzag(69), None],
        }
        incremental.affected_features(self.histories(spark, 65, **closes))
        assert Counter(row.ticker for row in captured_dfs[0].collect()) == {
            "WHOLE": 26,
            "OLD_HOLE": 26,
            "NEW_HOLE": 70,
        }

    @pytest.mark.parametrize("changed_row", [0, 21, 22, 45, 69])
    def test_matches_full_recomputation_with_null_or_zero_close_at_any_position(
        self, spark, changed_row
    ):
        rng = random.Random(0)
        closes = {
            f"{edge_value} at {position}": [
                edge_value if i == position else rng.uniform(9, 11) for i in range(70)
            ]
            for edge_value, position in itertools.product([None, 0], range(71))
        }
        history_df = self.histories(
            spark, changed_row, **closes, SHORT=[1, 2], EMPTY=[None] * 70
        )
        refreshed_df = incremental.affected_features(history_df)
        expected_df = (
            with_features(history_df)
            .filter("date >= first_change")
            .select(refreshed_df.columns)
        )
        assert sorted(refreshed_df.collect()) == sorted(expected_df.collect())


class TestWarehouseBuild:
    # Synthetic input: a duplicated bar, two lines with a missing key, a malformed close and a malformed line.
    ODD_LINES = [
        *["2024-01-02,1,1,1,4,5,a"] * 2,
        ",1,1,1,4,5,A",
        "2024-01-02,1,1,1,4,5,",
        ",1,1,1,N/A,5,A",
        "1,2",
    ]

    def land(self, landing_dir, lines):
        (landing_dir / "equity_prices_20240603.csv").write_text(
            "\n".join([",".join(SNAPSHOT_COLUMNS), *lines])
        )
        return landing_dir

    def test_parsed_lines_are_scanned_only_to_quarantine_rejects_and_sort_valid_rows(
        self, spark, warehouse, monkeypatch
    ):
        original_computed_once = prices.computed_once
        read_count = spark.sparkContext.accumulator(0)
        count_reads_udf = F.udf(
            lambda: read_count.add(1) or True, "boolean"
        ).asNondeterministic()

        @contextmanager
        def computed_once_spy(df):
            with original_computed_once(df) as parsed_df:
                yield parsed_df.filter(count_reads_udf())

        monkeypatch.setattr(prices, "computed_once", computed_once_spy)
        prices.build_raw_prices(
            warehouse,
            make_df(spark, snapshot_rows(("A", "2024-01-02", 4)), "snapshot_rows"),
        )
        assert read_count.value == 3

    def test_preview_pushes_down_symbol_filter(self, warehouse, tmp_path, monkeypatch):
        original_preview_prices = prices.preview_prices
        captured_dfs = []
        monkeypatch.setattr(
            prices,
            "preview_prices",
            lambda df: captured_dfs.append(df) or original_preview_prices(df),
        )
        lines = [
            f"2024-01-0{n},1,1,1,{n},5,{symbol}" for symbol in "DCBA" for n in (4, 2, 1)
        ]
        report = prices.build_warehouse(warehouse, self.land(tmp_path, lines))
        assert [(row.symbol, row.close) for row in report.preview] == [
            ("A", 1),
            ("A", 2),
            ("A", 4),
            ("B", 1),
            ("B", 2),
        ]
        assert captured_dfs[
            0
        ].count() == 6 and "LessThanOrEqual(symbol,B)" in get_executed_plan(
            captured_dfs[0]
        )

    @pytest.mark.parametrize(
        "symbols",
        [[], [None] * 6, [*[None] * 5, "B", "A"], "GFEDCBA", "AAAAAAAB", "ＡＡＡＡ𝐀"],
    )
    def test_preview_of_candidates_matches_preview_of_full_table(self, spark, symbols):
        rows = [
            (symbol, day("2024-01-31", -n), n + 1.0, 5)
            for n, symbol in enumerate(symbols)
        ]
        fact_df = make_df(
            spark, rows, "symbol string, date date, close double, volume bigint"
        )
        expected = serving.preview_prices(fact_df).collect()
        assert (
            serving.preview_prices(serving.preview_candidates(fact_df)).collect()
            == expected
        )

    @pytest.mark.parametrize(
        ("lines", "newest_wins", "counts"),
        [
            (ODD_LINES, False, (6, 4, 2)),
            (ODD_LINES, True, (5, 1, 4)),
            ([], False, (0, 0, 0)),
            ([], True, (0, 0, 0)),
        ],
    )
    def test_load_report_matches_stored_row_counts(
        self, spark, warehouse, tmp_path, lines, newest_wins, counts
    ):
        snapshot_df = read_snapshots(spark, self.land(tmp_path, lines))
        assert prices.build_raw_prices(
            warehouse, snapshot_df, newest_wins=newest_wins
        ) == prices.LoadReport(*counts)
        assert (
            warehouse.read(RAW_PRICES).count(),
            warehouse.read(REJECTED_ROWS).count(),
        ) == counts[1:]

    @pytest.mark.parametrize("newest_wins", [False, True])
    def test_zero_byte_snapshot_loads_no_rows(self, warehouse, tmp_path, newest_wins):
        (tmp_path / "equity_prices_20240603.csv").touch()
        report = prices.build_warehouse(
            warehouse, tmp_path, strict=True, newest_wins=newest_wins
        )
        assert report == prices.WarehouseReport(0, 0, 0, [])

    @pytest.mark.parametrize("newest_wins", [False, True])
    def test_strict_load_counts_only_malformed_lines(
        self, warehouse, tmp_path, newest_wins
    ):
        with pytest.raises(MalformedRowsError, match="^2 lines"):
            prices.build_warehouse(
                warehouse, self.land(tmp_path, self.ODD_LINES), True, newest_wins
            )
