"""Shared fragments of the DuckDB reference SQL that defines each query's expected result."""

from platebook.schema import LABEL_COLUMNS

FACT_KEYS_SQL = "date_key, model_key, state_key, colour_key, fuel_key"
FACT_COLUMNS_SQL = f"registration_key, {FACT_KEYS_SQL}, registration_count"
SOURCE_COLUMNS_SQL = "date_reg, type, maker, model, colour, fuel, state"
DAILY_GRAIN_SQL = "date_reg, maker, model, state, colour, fuel"

VOLUME_SQL = "sum(registration_count)::BIGINT"
FOCUS_VOLUME_SQL = "(sum(registration_count) FILTER (maker = 'Tavrino'))::BIGINT"

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalise_label_sql(expr: str) -> str:
    """Return SQL that normalises the string expression `expr` to a title-case label."""
    stripped = strip_sql(f"coalesce({expr}, 'Unknown')")
    collapsed = f"regexp_replace(translate({stripped}, '_-', '  '), '{_WHITESPACE_PATTERN}+', ' ', 'g')"
    tokens = (
        f"regexp_extract_all({collapsed}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    )
    return f"coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], ''), '')"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses the string expression `expr` as a date, or null if invalid."""
    date_part = f"regexp_extract(trim({expr}, ' '), '^[^ T]*')"
    is_valid = rf"regexp_full_match({date_part}, '\d{{4}}-\d\d-\d\d') AND {date_part} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({date_part} AS DATE) END"


def percent_sql(part: str, total: str) -> str:
    """Return SQL for `part` as a percentage of `total`, rounded half away from zero to 2 places."""
    return f"sign({part}) * ((20000 * abs({part}) + {total}) // nullif(2 * {total}, 0)) / 100.0"


def growth_sql(current: str, prior: str) -> str:
    return f"(coalesce({current}, 0) - {prior}) / nullif({prior}, 0)"


def prior_period_sql(start: str, end: str) -> str:
    """Return BETWEEN bounds for the period from `start` to `end`, shifted back one year."""
    shifted = f"({end} - INTERVAL 1 YEAR)::DATE"
    prior_end = f"if({start} < {end} AND {end} = last_day({end}), last_day({shifted}), {shifted})"
    return f"({start} - INTERVAL 1 YEAR)::DATE AND {prior_end}"


def cleaned_sql(
    source: str = "registrations", first_year: int = 2019, last_year: int = 2026
) -> str:
    """Return a subquery that cleans `source` and filters it to the given year range."""
    label_exprs = ", ".join(
        f"{normalise_label_sql(name)} AS {name}" for name in LABEL_COLUMNS
    )
    return f"""(
        SELECT * REPLACE ({label_exprs})
        FROM (SELECT * REPLACE ({parse_date_sql("date_reg")} AS date_reg) FROM {source})
        WHERE year(date_reg) BETWEEN {first_year} AND {last_year}
    )"""


def keyed_sql(cleaned: str) -> str:
    """Return a subquery that adds the five dimension keys to `cleaned`, as a full load would."""
    return f"""(
        SELECT *,
               strftime(date_reg, '%Y%m%d')::INT AS date_key,
               dense_rank() OVER (ORDER BY maker, model) AS model_key,
               dense_rank() OVER (ORDER BY state) AS state_key,
               dense_rank() OVER (ORDER BY colour) AS colour_key,
               dense_rank() OVER (ORDER BY fuel) AS fuel_key
        FROM {cleaned}
    )"""


def rolled_up_sql(cleaned: str) -> str:
    """Return a subquery that aggregates `cleaned` to the daily fact grain, keeping its labels."""
    return f"""(
        SELECT row_number() OVER (ORDER BY {FACT_KEYS_SQL}) AS registration_key,
               {FACT_KEYS_SQL}, {DAILY_GRAIN_SQL}, count(*) AS registration_count
        FROM {keyed_sql(cleaned)}
        GROUP BY {FACT_KEYS_SQL}, {DAILY_GRAIN_SQL}
    )"""


def star_join_sql(*dimensions: str) -> str:
    """Return SQL that inner-joins the stored fact table to the named dimensions."""
    return "wh_fact" + "".join(
        f" JOIN wh_{name} USING ({name}_key)" for name in dimensions
    )


CLEANED_SQL = cleaned_sql()
WHOLE_STAR_SQL = star_join_sql("date", "model", "state", "colour", "fuel")

NEWEST_EDITIONS_SQL = """(
    SELECT * FROM reissued_registrations
    QUALIFY issued_on = max(issued_on) OVER (PARTITION BY file_year)
)"""

CURRENT_FEED_SQL = f"""(
    SELECT * FROM registrations ANTI JOIN reissued_registrations USING (file_year)
    UNION ALL BY NAME SELECT * EXCLUDE (issued_on) FROM {NEWEST_EDITIONS_SQL}
)"""
