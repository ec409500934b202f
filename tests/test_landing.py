"""Tests for reading and staging yearly files. All corrupt files are synthetic."""

import csv
import random
import shutil
from collections import Counter
from contextlib import suppress

import pandas as pd
import pytest
from pyspark.sql import functions as F

from platebook.errors import NoDataError, InvalidHeaderError
from platebook.operators.conform import Header
from platebook.plans.build import build_star
from platebook.quality.source_checks import validate_headers
from platebook.schema import SOURCE_COLUMNS
from platebook.settings import Grain
from platebook.sources.csv_files import parse_header
from platebook.sources.landing import LandingFolder
from platebook.sources.staging import StagingArea
from tests.awkward_data import HEADERS
from tests.support import counted, make_df, rows


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, folder)


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, tmp_path / "staging")


def deliver(folder, year, file_format, maker, copies=1):
    registrations_pdf = pd.DataFrame(
        {
            "date_reg": f"{year}-01-02",
            "maker": [maker] * copies,
            "model": "m",
            "state": "s",
        }
    )
    path = folder / f"cars_{year}.{file_format}"
    getattr(registrations_pdf, f"to_{file_format}")(path, index=False)
    return path


def taken(delivery):
    return rows(delivery.rows(), "file_year", "file_format", "action", "maker")


def test_prefers_parquet_and_falls_back_to_csv(folder, landing, caplog):
    for year in (2019, 2020, 2021):
        deliver(folder, year, "csv", "from csv")
    deliver(folder, 2019, "parquet", "from parquet")
    (folder / "cars_2020.parquet").write_bytes(b"PAR1 cut short")
    (folder / "cars_2022.csv").write_text('date,maker\n2022-01-01,"cut sh')
    (folder / "cars_2023.csv").write_bytes(b"date,maker,model,state\n\xff\xfe\n")
    (folder / "cars_2024.parquet").write_bytes(b"")
    (folder / "cars_2024.csv").write_bytes(b"")

    assert taken(landing.read(range(2019, 2026))) == [
        (2019, "parquet", "read", "from parquet"),
        (2020, "csv", "read", "from csv"),
        (2021, "csv", "read", "from csv"),
    ]
    assert "2020: parquet file unusable" in caplog.text
    assert (
        "2022 skipped: no parquet file; csv file unusable: 1 lines are badly"
        in caplog.text
    )
    assert "2025 skipped: no parquet file; no csv file" in caplog.text


def test_delivery_report_has_one_row_per_year(folder, landing):
    deliver(folder, 2019, "parquet", "a", copies=2)
    deliver(folder, 2020, "csv", "a", copies=3)
    (folder / "cars_2020.parquet").write_bytes(b"PAR1 cut short")
    assert rows(landing.read([2019, 2020, 2021]).report()) == [
        (2019, "parquet", "read", 2, ""),
        (2020, "csv", "read", 3, "parquet file unusable: the file is cut short"),
        (2021, None, "skipped", 0, "no parquet file; no csv file"),
    ]


def test_raises_when_no_year_is_readable(landing):
    with pytest.raises(NoDataError, match="no csv file"):
        landing.read([2019]).require_a_year()


def test_invalid_header_raises_only_for_selected_file(spark, folder, landing):
    (folder / "cars_2019.csv").write_text("date,make,model,state\n")
    with pytest.raises(
        InvalidHeaderError, match=r"cars_2019.csv lacks .*'maker'.*'make'"
    ):
        landing.read([2019])
    assert LandingFolder(spark, folder, skip_rejected=True).read([2019]).taken == []
    deliver(folder, 2019, "parquet", "a")
    assert taken(landing.read([2019])) == [(2019, "parquet", "read", "a")]


def test_csv_columns_are_mapped_by_name_and_keep_raw_values(folder, landing):
    lines = [
        '\N{BYTE ORDER MARK}"STATE", "Maker" ,"office" ,model,Date',
        ' s ,"a, ""b""",x,17" m\\,2019-01-02,surplus',
        "",
        "   ",
        '#N/A,"NULL",, NA',
        "\t",
    ]
    (folder / "cars_2019.csv").write_text("\r\n".join(lines))
    assert rows(
        landing.read([2019]).rows(), "state", "maker", "model", "date_reg", "fuel"
    ) == [
        (None, None, " NA", None, "Unknown"),
        ("\t", None, None, None, "Unknown"),
        (" s ", 'a, "b"', '17" m\\', "2019-01-02", "Unknown"),
    ]


@pytest.mark.parametrize(
    "controls", ["", "\t\0"], ids=["printable", "control characters"]
)
def test_parsing_random_valid_lines_matches_strict_csv_reader(
    folder, landing, controls
):
    rng = random.Random(4)
    lines = ["date,maker,model,state"]
    expected = Counter()
    for _ in range(20_000):
        line = "".join(rng.choices('a ,,""\\#\'é' + controls, k=rng.randint(1, 12)))
        with suppress(csv.Error):
            fields = [field or None for field in next(csv.reader([line], strict=True))]
            lines.append(line)
            expected[tuple(fields + [None] * 3)[:4]] += bool(line.strip(" "))
    (folder / "cars_2019.csv").write_text("\n".join(lines))
    parsed_df = landing.read([2019]).rows()
    assert counted(parsed_df, "date_reg", "maker", "model", "state") == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_quoted_line_breaks_are_read_across_input_splits(
    folder, landing, session_settings, line_end
):
    session_settings({"spark.sql.files.maxPartitionBytes": "1k"})
    rng = random.Random(6)

    def make_field():
        return "".join(
            rng.choices(["a", " ", ",", '"', "\n", "\r\n"], k=rng.randint(0, 6))
        )

    records = [[str(i), make_field(), make_field(), make_field()] for i in range(400)]
    records[200][2] = "a value of several splits\n\n" * 150
    with open(folder / "cars_2019.csv", "w", newline="") as file:
        file.write(
            f'date,maker,model,state{line_end}stray,17" wheels,,{line_end}{line_end}'
        )
        csv.writer(file, lineterminator=line_end).writerows(records)
    delivery = landing.read([2019])
    records.append(["stray", '17" wheels', "", ""])
    expected = Counter(tuple(value or None for value in record) for record in records)
    assert counted(delivery.rows(), "date_reg", "maker", "model", "state") == expected
    assert rows(delivery.report(), "row_count") == [(401,)]


@pytest.mark.parametrize(
    "rest", ["never closed\nx,y,z,w\n", 'closed\nin the" middle,z,w\n']
)
def test_malformed_multiline_quote_marks_file_as_corrupt(folder, landing, rest):
    (folder / "cars_2019.csv").write_text(
        f'date,maker,model,state\nx,"a\nb",z,w\nx,"{rest}'
    )
    (outcome,) = landing.read([2019]).outcomes
    assert outcome.rows is None and "badly quoted" in outcome.problems[-1]


def test_one_invalid_part_file_invalidates_directory(folder, landing):
    for file_format in ("parquet", "csv"):
        parts_dir = folder / f"cars_2019.{file_format}"
        parts_dir.mkdir()
        deliver(parts_dir, 2019, file_format, f"from {file_format}")
    (folder / "cars_2019.parquet/more.parquet").write_bytes(b"PAR1 cut short")
    assert taken(landing.read([2019])) == [(2019, "csv", "read", "from csv")]
    (folder / "cars_2019.csv/more.csv").write_text(
        "state,model,maker,date_reg\ns,m,a,2019-01-01\n"
    )
    with pytest.raises(InvalidHeaderError, match="more.csv"):
        landing.read([2019])


def test_reads_nanosecond_timestamps_from_pandas(folder, landing):
    timestamps = pd.to_datetime(["2019-03-04 23:59:59.999999999", None])
    registrations_pdf = pd.DataFrame(
        {"date": timestamps, "maker": "a", "model": "m", "state": "s"}
    )
    registrations_pdf.to_parquet(folder / "cars_2019.parquet")
    assert rows(landing.read([2019]).rows(), "date_reg") == [
        (None,),
        ("2019-03-04 23:59:59",),
    ]


def test_header_validation_matches_reader(spark):
    files = [(year, "csv", header) for year, header in HEADERS.items()]
    headers_df = make_df(
        spark, files, "file_year INT, file_format STRING, header_line STRING"
    )
    for result in validate_headers(headers_df).collect():
        header = Header.of(parse_header(HEADERS[result.file_year]))
        assert result.column_names == ",".join(header.names)
        assert result.accepted == (not header.missing and not header.repeated)


def test_staged_years_are_reused_until_refreshed(folder, landing, staging, tmp_path):
    for year in (2019, 2020, 2021):
        deliver(folder, year, "csv", "old")
    staging.stage(landing, [2019, 2020, 2021])
    staged_files = set((tmp_path / "staging").rglob("*"))
    deliver(folder, 2019, "csv", "new")
    deliver(folder, 2020, "parquet", "new")
    (folder / "cars_2021.csv").write_text('date,maker\n"cut sh')

    second_run = taken(staging.stage(landing, range(2019, 2023)))
    assert second_run == [(year, "csv", "reused", "old") for year in (2019, 2020, 2021)]
    assert set((tmp_path / "staging").rglob("*")) == staged_files
    assert taken(staging.stage(landing, range(2019, 2023), refresh=[2020, 2021])) == [
        (2019, "csv", "reused", "old"),
        (2020, "parquet", "staged", "new"),
        (2021, "csv", "reused", "old"),
    ]


def test_uncommitted_files_do_not_count_as_staged(folder, landing, staging, tmp_path):
    deliver(folder, 2019, "csv", "half-written")
    staging.stage(landing, [2019])
    staging_dir = tmp_path / "staging"
    shutil.copytree(
        staging_dir / "2019/registrations", staging_dir / "2020/registrations"
    )
    deliver(folder, 2020, "csv", "whole")
    assert taken(staging.stage(landing, [2020])) == [(2020, "csv", "staged", "whole")]


def test_corrupt_parquet_with_valid_footer_falls_back_to_csv(folder, landing, staging):
    path = deliver(folder, 2019, "parquet", "from parquet")
    path.write_bytes(b"PAR1" + b"\xff" * 40 + path.read_bytes()[44:])
    deliver(folder, 2019, "csv", "from csv")
    assert taken(staging.stage(landing, [2019])) == [
        (2019, "csv", "staged", "from csv")
    ]
    delivery = landing.read([2019])
    assert taken(delivery) == [(2019, "csv", "read", "from csv")]
    assert rows(delivery.report(), "problems") == [
        ("parquet file unusable: FAILED_READ_FILE",)
    ]


def test_errors_unrelated_to_source_file_propagate(folder, landing):
    deliver(folder, 2019, "parquet", "a")

    def fail(df, file_format):
        return df.select(*SOURCE_COLUMNS, F.raise_error("no space left")).collect()

    with pytest.raises(Exception, match="no space left"):
        landing.take(2019, keep=fail)


@pytest.mark.parametrize("staged", [False, True])
def test_transaction_order_is_preserved_across_input_splits(
    folder, landing, staging, session_settings, staged
):
    session_settings({"spark.sql.files.maxPartitionBytes": "3k"})
    days = [
        f"2020-{month:02}-{day:02}"
        for day in range(28, 0, -1)
        for month in range(1, 13)
    ]
    days_by_year = {2019: days[::-1], 2020: days}
    for year, file_days in days_by_year.items():
        lines = (f"{day},a,b,c\npending,a,b,c\n" for day in file_days)
        (folder / f"cars_{year}.csv").write_text(
            "date,maker,model,state\n" + "".join(lines)
        )

    delivery = (
        staging.stage(landing, days_by_year) if staged else landing.read(days_by_year)
    )
    fact_df = build_star(delivery.rows(), grain=Grain.TRANSACTION).star.fact
    expected = (
        int(day.replace("-", "")) for day in days_by_year[2019] + days_by_year[2020]
    )
    assert rows(fact_df, "registration_key", "date_key") == list(enumerate(expected, 1))


def test_multiline_records_across_part_files_are_numbered_in_natural_order(
    folder, landing
):
    (folder / "cars_2019.csv").mkdir()
    for part in (1, 2, 10):
        records = (
            f'2019-{part:02}-{day:02},"two\nlines",b,c\n' for day in range(1, 12)
        )
        text = "date,maker,model,state\n" + "".join(records)
        (folder / f"cars_2019.csv/part-{part}.csv").write_text(text)
    fact_df = build_star(landing.read([2019]).rows(), grain=Grain.TRANSACTION).star.fact
    date_keys = [
        date_key for _, date_key in rows(fact_df, "registration_key", "date_key")
    ]
    assert len(date_keys) == 33 and date_keys == sorted(date_keys)
