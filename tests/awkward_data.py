"""Generate a small test dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed labels and CSV lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platebook.schema import LABEL_COLUMNS
from platebook.sources.tables import SCHEMAS
from tests.support import make_arrow_table, date_range

# The calendar starts in mid-month and ends on a 28 February that follows a leap year.
FIRST_DAY = date(2014, 11, 20)
LAST_DAY = date(2017, 2, 28)

MEMBERS = {
    "type": ["Saloon", "Pick Up"],
    "maker": ["Tavrino", "Tavrino ", "Okkaro", "Hesko Varn", "Mirévo", "Unknown", ""],
    "model": [
        "Quillo",
        "Dovrin",
        'Devrik 17" Sport',
        "Nothun 2,0T",
        "Ｚ",
        "𝒳",
        "Unknown",
        "",
    ],
    "colour": ["White", "Silver", "Unknown", ""],
    "fuel": [
        "Petrol",
        "Diesel",
        "Electric",
        "Hybrid Petrol",
        "Hybrid Diesel",
        "Unknown",
    ],
    "state": ["Caldrith", "F.D. Port", "Sévrane", "Dealer Portal", "Unknown", ""],
}

BAD_DATES = [
    None,
    "",
    "pending",
    "2023-02-29",
    "2024-05",
    "2024-5-1",
    "\t2024-05-01",
    "0000-01-01",
]

HEADERS = {
    2016: None,
    2017: "date,maker,Maker ,model,state",
    2018: "date,make,model,state",
    2019: "date_reg,type,maker,model,colour,fuel,state",
    2020: "date,maker",
    2021: '"STATE","MAKER","MODEL","DATE"',
    2022: "state,maker,model,date,fuel,colour,type,date_reg,",
    2023: "\N{NO-BREAK SPACE}Date,MAKER,MODEL,State, Colour ",
    2024: "date,maker,model,state",
}

LEGACY_SCHEMA = (
    "file_year INT, date TIMESTAMP_NTZ, state STRING, maker STRING, model STRING, colour STRING, "
    "remarks STRING"
)


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = (
        _generate_source_tables(rng)
        | _generate_landing_tables(rng)
        | _generate_warehouse_tables(rng)
    )
    for name, table_rows in tables.items():
        _write_table(
            folder, name, make_arrow_table(table_rows, SCHEMAS.get(name, LEGACY_SCHEMA))
        )


def write_empty_tables(folder: Path) -> None:
    for name, schema in (SCHEMAS | {"legacy_registrations": LEGACY_SCHEMA}).items():
        _write_table(folder, name, make_arrow_table([], schema))


def _write_table(folder: Path, name: str, table: pa.Table) -> None:
    pq.write_table(table, folder / f"{name}.parquet")


def _random_raw_label(rng: random.Random, column: str) -> str | None:
    label = rng.choice(MEMBERS[column])
    malformed = [
        None,
        f"\t{label}\N{EM SPACE}",
        f"-{label}",
        label.replace(" ", "_-"),
        label * 300,
    ]
    return rng.choice(
        malformed if rng.random() < 0.2 else [label.upper(), label.lower()]
    )


def _random_raw_date(rng: random.Random, file_year: int) -> str | None:
    day = date(file_year, 3, 2) - timedelta(rng.choice([0, 1, 2, 3, 61, 62, 430]))
    if rng.random() < 0.15:
        return rng.choice([*BAD_DATES, "9999-12-31"])
    return rng.choice(["{}", "{}", "  {} ", "{}T23:59:59+09:00", "{} noon"]).format(day)


def _random_raw_row(rng: random.Random, file_year: int) -> tuple:
    return (
        _random_raw_date(rng, file_year),
        *(_random_raw_label(rng, column) for column in LABEL_COLUMNS),
    )


def _generate_source_tables(rng: random.Random) -> dict[str, list[tuple]]:
    years = [2018, 2019, 2020, 2021, 2023, 2025, 2026, 2027]
    current_rows = [
        (year, *_random_raw_row(rng, year)) for year in years for _ in range(50)
    ]
    duplicate_rows = [
        (
            2021,
            "2021-03-02",
            "saloon",
            "TAVRINO",
            "QUILLO",
            "white",
            "petrol",
            "Caldrith",
        )
    ]
    reissues = [(2022, 5), (2025, 9), (2025, 3), (2026, 4)]
    reissued_rows = [
        (year, date(2027, month, 1), *_random_raw_row(rng, year))
        for _ in range(30)
        for year, month in reissues
    ]
    # The latest reissue of 2020 has no valid rows, but still supersedes the older one.
    reissued_rows += [
        (2020, date(2027, 1, 1), *duplicate_rows[0][1:]),
        (2020, date(2027, 2, 1), *[None] * 7),
    ]
    timestamps = [
        None,
        datetime(2018, 3, 25, 2, 30, 0, 999_999),
        datetime(2017, 12, 31, 23, 59),
    ]
    legacy_rows = [
        (
            year,
            rng.choice(timestamps),
            *(
                _random_raw_label(rng, column)
                for column in ("state", "maker", "model", "colour")
            ),
            rng.choice([None, "seen twice"]),
        )
        for year in (2017, 2018, 2019)
        for _ in range(20)
    ]
    return {
        "registrations": current_rows + duplicate_rows * 200,
        "reissued_registrations": reissued_rows,
        "legacy_registrations": legacy_rows,
    }


def _random_csv_line(rng: random.Random, year: int) -> str:
    def random_field(name: str) -> str:
        column = name.strip().strip('"').lower()
        if rng.random() < 0.1:
            return rng.choice(["NA", '"NULL"', "#N/A", " NA", '""', "17\\", 'a "b" c'])
        text = (
            _random_raw_label(rng, column)
            if column in LABEL_COLUMNS
            else _random_raw_date(rng, year)
        )
        if text and ("," in text or '"' in text or rng.random() < 0.2):
            return '"' + text.replace('"', '""') + '"'
        return text or ""

    header = HEADERS[year] or "date"
    fields = [random_field(name) for name in header.split(",")]
    malformed_lines = [
        "",
        "   ",
        " \t",
        ",,,",
        header,
        ",".join(fields[:2]),
        ",".join(fields * 2),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.25 else ",".join(fields)


def _generate_landing_tables(rng: random.Random) -> dict[str, list[tuple]]:
    files = [
        (year, year, "csv", year != 2020, header) for year, header in HEADERS.items()
    ]
    parquet_intact_by_year = {
        2019: True,
        2020: False,
        2021: False,
        2022: True,
        2025: True,
    }
    files += [
        (-year, year, "parquet", intact, None)
        for year, intact in parquet_intact_by_year.items()
    ]
    file_lines = [
        (year, _random_csv_line(rng, year))
        for _ in range(60)
        for year in HEADERS
        if year != 2024
    ]
    file_lines += [(2020, line) for line in ('a,"b', '"a"b,c', '"""', '"a,""",b')]
    numbered_lines = [
        (3 * index, *file_line) for index, file_line in enumerate(file_lines)
    ]
    rng.shuffle(numbered_lines)
    return {"landing_files": files, "csv_lines": numbered_lines}


def _make_calendar_row(key: int, day: date) -> tuple:
    quarter = (day.month + 2) // 3
    month_fields = (day.month, f"{day:%b}", f"{day:%b %Y}", day.year * 100 + day.month)
    weekday_fields = (f"{day:%a}", day.weekday() > 4)
    return (
        key,
        day,
        day.year,
        quarter,
        f"Q{quarter}",
        *month_fields,
        day.day,
        *weekday_fields,
    )


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    days = date_range(FIRST_DAY, LAST_DAY)
    # Date keys decrease over time and collide with the yyyyMMdd values of later years.
    date_keys = {day: 20_190_900 - index for index, day in enumerate(days)}
    maker_model_pairs = [
        (maker, model) for maker in MEMBERS["maker"] for model in MEMBERS["model"][:5]
    ]
    tables = {
        "wh_date": [_make_calendar_row(key, day) for day, key in date_keys.items()],
        "wh_model": [
            (2 * index, *pair) for index, pair in enumerate(maker_model_pairs)
        ],
    } | {
        f"wh_{name}": [
            (2 * index, label) for index, label in enumerate([*MEMBERS[name], "Idle"])
        ]
        for name in ("state", "colour", "fuel")
    }

    def random_foreign_key(table: str) -> int:
        orphan_key = rng.choice([-1, 3, 500])
        return orphan_key if rng.random() < 0.03 else rng.choice(tables[table][:-1])[0]

    boundary_dates = [
        day
        for day in days
        if day.day in (1, 28, 29, 31) and day.month in (1, 2, 3, 6, 12)
    ]
    fact_rows = [
        (
            rng.randrange(2_000),
            rng.choice([*map(date_keys.get, boundary_dates), 20_210_302]),
            *map(random_foreign_key, ("wh_model", "wh_state", "wh_colour", "wh_fuel")),
            rng.choice([1, 1, 1, 2, 23]),
        )
        for _ in range(500)
    ]
    date_bounds = [None] * 10 + boundary_dates + [date(2010, 1, 1), date(2030, 1, 1)]
    filter_rows = [
        (
            filter_id,
            rng.choice(date_bounds),
            rng.choice(date_bounds),
            *(
                rng.choice([*MEMBERS[name], "tavrino"]) if rng.random() < 0.2 else None
                for name in ("maker", "model", "state", "colour", "fuel")
            ),
        )
        for filter_id in range(120)
    ]
    filter_rows += [
        (-index - 1, day, day, *[None] * 5) for index, day in enumerate(boundary_dates)
    ]
    return tables | {
        "wh_fact": fact_rows + fact_rows[:1] * 250,
        "report_filters": filter_rows,
    }
