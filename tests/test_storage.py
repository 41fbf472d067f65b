"""Tests for CSV snapshots, warehouse tables and temporary storage. The corrupt fields and files are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.errors import MissingInputError, ConcurrentWriteError
from quotemill.operators.lines import classify_lines, parse_valid_bars
from quotemill.plans.features import build_features
from quotemill.plans.prices import LoadReport, build_fact_prices, build_raw_prices
from quotemill.schemas import (
    FACT_PRICES,
    FEATURES,
    RAW_PRICES,
    REJECTED_ROWS,
    SNAPSHOT_COLUMNS,
)
from quotemill.session import CHECKPOINT_DIR_CONF, computed_once, materialize
from quotemill.sources.files import Location
from quotemill.sources.snapshots import (
    current_snapshots,
    publish_snapshots,
    read_snapshots,
    write_snapshots,
)
from quotemill.sources.tables import read_table
from quotemill.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import SimulatedCrash
from tests.made_up import day, make_df

HEADER = "date,open,high,low,close,volume,symbol"
TABLE = "core.values"
KEY = ("date", "ticker")


def values(spark, *rows, schema="date date, ticker string, value int"):
    return make_df(spark, [(day(date), *rest) for date, *rest in rows], schema)


def test_csv_round_trip_preserves_all_fields(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing area"
    snapshot_df = read_table(spark, awkward_dir, "snapshot_rows")
    publish_snapshots(snapshot_df, landing_dir)
    columns = [
        F.nullif(F.col(name), F.lit("")).alias(name) for name in SNAPSHOT_COLUMNS
    ]
    columns.append("snapshot_date")
    assert_same_rows(
        read_snapshots(spark, landing_dir).select(columns), snapshot_df.select(columns)
    )


def test_snapshot_is_globally_sorted_and_each_file_has_a_header(spark, tmp_path):
    bars_df = spark.range(150_000).selectExpr(
        "DATE '2024-12-23' AS snapshot_date",
        "date_add(DATE '2024-01-01', pmod(hash(id), 90)) AS date",
        *[
            f"hash(id, '{name}') / 7 AS {name}"
            for name in ("open", "high", "low", "close")
        ],
        "id AS volume",
        "if(id % 3 = 0, 'HOT', hex(pmod(hash(-id), 999))) AS symbol",
    )
    assert write_snapshots(bars_df, tmp_path) == [day("2024-12-23")]
    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("equity_prices_20241223/*/*.csv"))
    ]
    assert len(lines_per_file) > 1
    assert {lines[0] for lines in lines_per_file} == {HEADER}
    keys = [
        (fields[6], fields[0])
        for lines in lines_per_file
        for fields in csv.reader(lines[1:])
    ]
    assert len(keys) == 150_000
    assert keys == sorted(keys)


def test_loads_single_file_snapshot_and_flags_malformed_lines(spark, tmp_path):
    lines = [
        HEADER,
        "2024-01-02,1,2,3,4,5,a",
        "2024-01-03,1,2",
        "2024-01-04,1,2,3,1,204.50,5,a",
    ]
    (tmp_path / "equity_prices_20240105.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "notes.csv").write_text("not a snapshot")
    rows = classify_lines(read_snapshots(spark, tmp_path)).collect()
    assert [row.defect for row in rows] == [None, "malformed_line", "malformed_line"]
    assert (rows[0].symbol, rows[0].snapshot_date) == ("A", day("2024-01-05"))
    assert [
        row.close for row in parse_valid_bars(read_snapshots(spark, tmp_path)).collect()
    ] == [4]


def test_unclosed_quote_rejects_only_the_affected_line(spark, warehouse, tmp_path):
    lines = [f"2024-01-02,1,2,3,4,5,T{n}" for n in range(1000)]
    lines[10] = '2024-01-02,1,2,3,"4,5,T10'
    (tmp_path / "equity_prices_20240105.csv").write_text("\n".join([HEADER, *lines]))
    assert build_raw_prices(warehouse, read_snapshots(spark, tmp_path)) == LoadReport(
        1000, 999, 1
    )
    [rejected_row] = warehouse.read(REJECTED_ROWS).collect()
    assert (Path(rejected_row.file).name, rejected_row.raw_line) == (
        "equity_prices_20240105.csv",
        lines[10],
    )


def test_only_fully_quoted_fields_are_unquoted(spark, tmp_path):
    expected_symbols = {
        '"a,b"': "a,b",
        '"a""b"': 'a"b',
        '""': None,
        '""""': '"',
        " #%0A\\ ": " #%0A\\ ",
        "\0": "\0",
    }
    malformed_fields = ['a"b', '"a"b', ' "a"', '"a""', '"a","b"']
    lines = [
        HEADER,
        *[f",,,,,,{field}" for field in (*expected_symbols, *malformed_fields)],
        HEADER,
        '"2024-01-02,,,,,,a',
        "#,,,,,,b",
    ]
    (tmp_path / "equity_prices_20240105.csv").write_text("\n".join(lines))
    rows = read_snapshots(spark, tmp_path).collect()
    assert [row.raw_line for row in rows] == lines[1:]
    assert [row.symbol for row in rows if not row.is_broken] == [
        *expected_symbols.values(),
        "symbol",
        "b",
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    lines = [f'2024-01-02,1,2,3,4,{n},"T,{n}"' for n in range(3000)]
    (tmp_path / "equity_prices_20240105.csv").write_text("\n".join([HEADER, *lines]))
    rows = (
        read_snapshots(session, tmp_path)
        .select("raw_line", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert (
        sorted(row.raw_line for row in rows) == sorted(lines)
        and len({row.task for row in rows}) > 3
    )


def test_revision_supersedes_earlier_revisions_but_not_external_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "equity_prices_20241223.csv").write_text(
        f"{HEADER}\n2024-01-02,1,2,3,4,5,FOREIGN"
    )
    snapshot_df = read_table(spark, awkward_dir, "snapshot_rows").filter(
        "symbol = 'LANDED'"
    )
    for _ in range(2):
        publish_snapshots(snapshot_df, tmp_path)
    (tmp_path / "equity_prices_20241223/revision-000003").mkdir()
    assert [Path(str(path)).name for path in current_snapshots(spark, tmp_path)[1]] == [
        "revision-000002"
    ]
    symbol_counts_df = read_snapshots(spark, tmp_path).groupBy("symbol").count()
    assert dict(symbol_counts_df.collect()) == {
        "FOREIGN": 1,
        "LANDED": snapshot_df.count(),
    }
    assert not list(tmp_path.glob("_drafts/*"))


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    (tmp_path / "equity_prices_20240103.csv").write_text("")
    (tmp_path / "equity_prices_20240104.csv").write_text(
        f"{HEADER}\n2024-01-02,1,2,3,4,5,A"
    )
    reordered_header = '\ufeffSymbol,note,"Date",CLOSE,high,low,open,volume'
    (tmp_path / "equity_prices_20240105.csv").write_text(
        f"{reordered_header}\nA,x,2024-01-02,4,2,3,1,5"
    )
    rows = read_snapshots(spark, tmp_path).select(*SNAPSHOT_COLUMNS).collect()
    assert rows == 2 * [("2024-01-02", "1", "2", "3", "4", "5", "A")]
    (tmp_path / "equity_prices_20240106.csv").write_text(
        "date,open,high,low,volume,symbol"
    )
    with pytest.raises(MissingInputError, match="20240106.csv lacks close"):
        read_snapshots(spark, tmp_path)


def test_conflicting_merge_fails_and_can_be_retried_without_data_loss(spark, warehouse):
    warehouse.replace(TABLE, values(spark, ("2024-01-05", "A", 1)))
    update_df = values(spark, ("2024-01-05", "B", 2))
    concurrent_update_df = values(spark, ("2024-01-05", "C", 3))

    def inject_concurrent_merge(df, _key):
        Warehouse(spark, warehouse.root, catalog_prefix=None).merge(
            TABLE, concurrent_update_df, KEY
        )
        return df

    with pytest.raises(ConcurrentWriteError):
        warehouse.merge(TABLE, update_df, KEY, inject_concurrent_merge)
    warehouse.merge(TABLE, update_df, KEY)
    assert [row.value for row in warehouse.read(TABLE).collect()] == [1, 2, 3]


def test_raw_fact_and_feature_files_are_sorted_by_key(spark, warehouse, sample_dir):
    for snapshot_filter in ("snapshot_date < '2024-12-10'", "true"):
        build_raw_prices(
            warehouse,
            read_table(spark, sample_dir, "snapshot_rows").filter(snapshot_filter),
            newest_wins=True,
        )
        build_fact_prices(warehouse, unique_keys=True)
        build_features(warehouse)
        for table_name, ticker_col in (
            (RAW_PRICES, "symbol"),
            (FACT_PRICES, "symbol"),
            (FEATURES, "ticker"),
        ):
            arrow_tables = [
                pq.read_table(path, columns=[ticker_col, "date"])
                for path in warehouse.read(table_name).inputFiles()
            ]
            assert arrow_tables and all(
                table
                == table.sort_by([(ticker_col, "ascending"), ("date", "ascending")])
                for table in arrow_tables
            )


def test_missing_snapshots_and_tables_raise(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError):
        read_snapshots(spark, tmp_path / "nowhere")
    with pytest.raises(MissingInputError):
        warehouse.read(TABLE)


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, catalog_prefix=None)
    warehouse.replace(
        TABLE,
        values(
            spark,
            ("2024-01-05", "A", 1),
            ("2024-02-05", "A", 2),
            ("2024-02-05", "B", 3),
        ),
    )
    warehouse.merge(TABLE, values(spark, ("2024-03-05", "A", 4)), KEY)
    files_before = set(warehouse.read(TABLE).inputFiles())

    warehouse.merge(TABLE, values(spark, ("2024-02-05", "A", None)), KEY)
    warehouse.merge(TABLE, values(spark), KEY)
    unchanged_files = files_before & set(warehouse.read(TABLE).inputFiles())
    assert sorted(Path(path).parent.name[-6:] for path in unchanged_files) == [
        "202401",
        "202403",
    ]
    assert [row.value for row in warehouse.read(TABLE).orderBy(*KEY).collect()] == [
        1,
        None,
        3,
        4,
    ]
    assert warehouse.read(TABLE, months=[202402]).count() == 2


def test_merge_is_atomic_and_readers_have_snapshot_isolation(
    spark, warehouse, stop_before_publishing
):
    warehouse.replace(TABLE, values(spark, ("2024-01-05", "A", 1)))
    original_df = warehouse.read(TABLE)
    update_df = values(spark, ("2024-01-05", "A", 2))

    with pytest.raises(Exception, match="trouble"):
        warehouse.merge(
            TABLE,
            update_df.repartition(2).withColumn(
                "value", F.expr("int(raise_error('trouble'))")
            ),
            KEY,
        )
    stop_before_publishing(TABLE)
    with pytest.raises(SimulatedCrash):
        warehouse.merge(TABLE, update_df, KEY)
    assert warehouse.read(TABLE).first().value == 1

    warehouse.merge(TABLE, update_df, KEY)
    assert (original_df.first().value, warehouse.read(TABLE).first().value) == (1, 2)


def test_appends_are_idempotent_and_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("quotemill.sources.warehouse.APPENDS_PER_FOLDER", 3)
    for token in "abbccdefg":
        warehouse.append_once(TABLE, values(spark, ("2024-01-05", token, 1)), token)
    assert sorted(row.ticker for row in warehouse.read(TABLE).collect()) == list(
        "abcdefg"
    )
    assert len({Path(path).parent for path in warehouse.read(TABLE).inputFiles()}) == 3


def test_sql_views_reflect_merges_and_schema_evolution(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, catalog_prefix="views_")
    warehouse.merge(TABLE, values(spark), KEY)
    assert spark.table("views_core.values").dtypes == [
        ("date", "date"),
        ("ticker", "string"),
        ("value", "int"),
    ]

    warehouse.merge(TABLE, values(spark, ("2024-01-05", "A", 1)), KEY)
    new_column_df = values(
        spark,
        ("2024-02-05", "A", "new"),
        schema="date date, ticker string, note string",
    )
    warehouse.merge(TABLE, new_column_df, KEY)
    warehouse.merge(TABLE, values(spark, ("2024-03-05", "A", 3)), KEY)
    rows = spark.sql(
        "SELECT value, note FROM views_core.values ORDER BY date"
    ).collect()
    assert rows == [(1, None), (None, "new"), (3, None)]
    assert Warehouse(spark, tmp_path).table_names() == [TABLE]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF)
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_computed_once_deletes_temporary_files_on_exit(spark):
    with computed_once(spark.range(3)) as materialized_df:
        files = [Location(spark, path) for path in materialized_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
