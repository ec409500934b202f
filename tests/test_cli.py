"""End-to-end tests of the CLI commands, run in typical workflow order."""

import pyarrow.parquet as pq
import pytest

from platebook.cli import main
from platebook.schema import FEED_SCHEMA
from platebook.sources.releases import ReleaseStore
from tests.support import make_arrow_table, make_registration, rows


def test_load_merge_check_and_report(spark, tmp_path, capsys):
    for year in (2019, 2020):
        csv_text = f"Date,Maker,Model,State\n{year}-01-02,TAVRINO,QUILLO,x\n03/02/{year},OKKARO,A,x\n"
        (tmp_path / f"cars_{year}.csv").write_text(csv_text)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    path_args = [
        "--landing",
        str(tmp_path),
        "--staging",
        str(tmp_path / "staging"),
        *warehouse_args,
    ]

    assert main(["load", *path_args, "--years", "2019", "2019", "--dry-run"]) == 0
    assert "Tavrino" in capsys.readouterr().out
    assert main(["check", *warehouse_args]) == 1

    assert (
        main(["load", *path_args, "--years", "2019", "2019", "--database", "cli_test"])
        == 0
    )
    day_first_args = ["--date-format", "dd/MM/yyyy", "--database", "cli_test"]
    assert main(["merge", *path_args, "--years", "2020", "2020", *day_first_args]) == 0
    fuel_mix_df = spark.table("cli_test.vw_fuel_mix")
    assert rows(fuel_mix_df, "year", "registrations") == [(2019, 1), (2020, 2)]
    assert main(["check", *warehouse_args]) == 0

    assert main(["report", *warehouse_args, "--output", str(tmp_path / "report")]) == 0
    top_makers_df = ReleaseStore(spark, tmp_path / "report").read("report_top_makers")
    assert rows(top_makers_df) == [(1, "Tavrino", 2), (2, "Okkaro", 1)]


def test_reversed_year_range_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(
            ["load", "--landing", "in", "--warehouse", "out", "--years", "2026", "2019"]
        )
    assert "2026-2019 is not a range" in capsys.readouterr().err


def test_stream_processes_available_files_and_exits(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "counts"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table([make_registration("2020-01-01")] * 2, FEED_SCHEMA),
        input_dir / "cars.parquet",
    )
    assert (
        main(
            [
                "stream",
                "daily-counts",
                "--inbox",
                str(input_dir),
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    assert rows(
        ReleaseStore(spark, output_dir).read("daily_counts"), "registration_count"
    ) == [(2,)]
