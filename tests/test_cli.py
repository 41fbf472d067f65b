"""End-to-end CLI tests of the daily pipeline, using synthetic vendor files."""

import pytest

from quotemill.cli import main
from tests.made_up import make_weekdays, zigzag

DAYS = make_weekdays("2024-01-01", 30)


def write_vendor_files(vendor_dir, days):
    bars = [f"{date},{close},110,90,100,5000" for date, close in zip(days, zigzag())]
    vendor_dir.mkdir()
    two_row_header = ["Date,Close,High,Low,Open,Volume", ",SPY,SPY,SPY,SPY,SPY"]
    (vendor_dir / "spy.csv").write_bytes(
        "\r\n".join([*two_row_header, *bars, ""]).encode("utf-8-sig")
    )
    (vendor_dir / "^A+B.csv").write_text(
        "\n".join(["Date,Close,High,Low,Open,Volume", "", *bars])
    )
    (vendor_dir / "EMPTY.csv").write_text("\n".join(two_row_header))
    run_args = ["--run-date", str(days[-1]), "--tickers", "SPY,^a+b,EMPTY"]
    return ["--vendor-files", str(vendor_dir), "--header-rows", "2", *run_args]


def test_runs_individual_stages_then_full_daily_pipeline(spark, tmp_path, capsys):
    warehouse = ["--warehouse", str(tmp_path / "warehouse")]
    landing = ["--landing", str(tmp_path / "landing")]
    assert main(["build", *warehouse, *landing]) == 1

    assert (
        main(
            [
                "ingest",
                *warehouse,
                *landing,
                *write_vendor_files(tmp_path / "first", DAYS[:-1]),
            ]
        )
        == 0
    )
    assert "no_data" in capsys.readouterr().out
    assert main(["build", *warehouse, *landing, "--strict"]) == 0
    assert main(["features", *warehouse]) == 0
    assert main(["features", *warehouse, "--momentum-lookback", "5"]) == 1
    assert main(["backfill", *warehouse, "--momentum-lookback", "5"]) == 0
    assert main(["compact", *warehouse, "core.feat_equity_daily"]) == 0
    assert main(["check", *warehouse, "--as-of", str(DAYS[-1])]) == 0
    assert main(["check", *warehouse, "--as-of", "2024-06-01"]) == 1

    assert (
        main(
            [
                "daily",
                *warehouse,
                *landing,
                *write_vendor_files(tmp_path / "second", DAYS),
            ]
        )
        == 0
    )
    assert f"|{DAYS[-1]}|^A+B  |116.0|" in capsys.readouterr().out
    assert main(["merge", *warehouse, *landing]) == 0
    assert main(["show", *warehouse, "--ticker", "SPY", "--rows", "99"]) == 0
    assert capsys.readouterr().out.count("SPY") == 30
    assert (
        main(
            [
                "sql",
                *warehouse,
                "SELECT concat('rows: ', count(*)) FROM core.feat_equity_daily",
            ]
        )
        == 0
    )
    assert "rows: 60" in capsys.readouterr().out
    assert (
        main(
            [
                "audit",
                *warehouse,
                *landing,
                *write_vendor_files(tmp_path / "rerun", DAYS),
            ]
        )
        == 0
    )
    assert "EMPTY" in capsys.readouterr().out
    assert main(["backtest", *warehouse, "--benchmark", "SPY"]) == 0
    assert "0.999|" in capsys.readouterr().out


def test_runs_stream_batch_and_replay_jobs_on_data_dir(
    spark, awkward_dir, tmp_path, capsys
):
    dir_args = ["--warehouse", str(tmp_path), "--data", awkward_dir]
    assert main(["stream", "quote-board", *dir_args]) == 0
    assert main(["stream", "feed-ingest", *dir_args]) == 0
    assert main(["apply-batches", *dir_args]) == 0
    for days in (["2024-12-03", "2024-12-04"], ["2024-12-05"]):
        assert main(["replay", *dir_args, "--days", *days]) == 0
    assert (
        main(
            [
                "sql",
                *dir_args[:2],
                "SELECT concat('days: ', count(DISTINCT run_day)) FROM core.replayed_runs",
            ]
        )
        == 0
    )
    assert "days: 3" in capsys.readouterr().out
    assert main(["sql", *dir_args[:2], "SELECT ticker FROM core.quote_board"]) == 0
    assert "WEEKENDS" in capsys.readouterr().out


def test_query_command_prints_or_saves_results(spark, awkward_dir, tmp_path, capsys):
    command = ["query", "quality.date_gaps", "--data", awkward_dir]
    assert main(command) == 0
    assert "THIN" in capsys.readouterr().out
    assert main([*command, "--output", str(tmp_path / "gaps")]) == 0
    assert spark.read.parquet(str(tmp_path / "gaps")).count() == 10
    with pytest.raises(SystemExit):
        main(["query", "quality.unheard_of", "--data", awkward_dir])
