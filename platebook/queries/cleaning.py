"""Queries that conform, clean and profile the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from platebook.operators.cleaning import clean
from platebook.operators.conform import conform_and_union
from platebook.quality import source_checks
from platebook.queries.sql_parts import (
    CLEANED_SQL,
    SOURCE_COLUMNS_SQL,
    parse_date_sql,
    normalise_label_sql,
    strip_sql,
)
from platebook.schema import SOURCE_COLUMNS
from platebook.sources.tables import read_feed, read_layouts, read_table


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV header against the required and optional columns."""
    return source_checks.validate_headers(read_table(spark, data_dir, "landing_files"))


_UNQUOTED_SQL = r"""regexp_replace(name, '^"(.*)"$', '\1')"""

CONFORM_COLUMNS_SQL = f"""
WITH split AS (
  SELECT file_year,
         [lower({strip_sql(_UNQUOTED_SQL)})
          FOR name IN coalesce(string_split(nullif(header_line, ''), ','), [])] AS given
  FROM landing_files WHERE file_format = 'csv'
), renamed AS (
  SELECT file_year,
         'date' IN given AND 'date_reg' NOT IN given AS date_renamed,
         [if(name = 'date' AND date_renamed, 'date_reg', name) FOR name IN given] AS names
  FROM split
), absent AS (
  SELECT *,
         [name FOR name IN ['date_reg', 'maker', 'model', 'state'] IF name NOT IN names] AS missing,
         [name FOR name IN ['colour', 'fuel', 'type'] IF name NOT IN names] AS optional
  FROM renamed
)
SELECT file_year, coalesce(array_to_string(names, ','), '') AS column_names, date_renamed,
       coalesce(array_to_string(missing, ','), '') AS missing_required,
       coalesce(array_to_string(optional, ','), '') AS defaulted,
       len(missing) = 0 AND list_unique(names) = len(names) AS accepted
FROM absent
"""


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, badly quoted, too long, too short and valid lines in each CSV file."""
    files_df = read_table(spark, data_dir, "landing_files")
    return source_checks.audit_csv_lines(
        files_df, read_table(spark, data_dir, "csv_lines")
    )


CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|),'

CSV_LINE_AUDIT_SQL = f"""
WITH classified AS (
  SELECT file_year,
         coalesce(len(string_split(nullif(header_line, ''), ',')), 0) AS width,
         len(regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN}')) AS fields,
         CASE WHEN line_text IS NULL THEN NULL
              WHEN trim(line_text, ' ') = '' THEN 'blank'
              WHEN NOT regexp_full_match(line_text || ',', '({CSV_FIELD_PATTERN})*') THEN 'quotes'
              WHEN fields > width THEN 'long'
              WHEN fields < width THEN 'short'
              ELSE 'sound' END AS class
  FROM landing_files LEFT JOIN csv_lines USING (file_id)
  WHERE file_format = 'csv'
)
SELECT file_year, count(class) AS line_count,
       count(*) FILTER (class = 'blank') AS blank, count(*) FILTER (class = 'quotes') AS bad_quotes,
       count(*) FILTER (class = 'long') AS too_long, count(*) FILTER (class = 'short') AS too_short,
       count(*) FILTER (class = 'sound') AS sound
FROM classified GROUP BY file_year
"""


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly data in the legacy and current schemas by column name."""
    unioned_df = conform_and_union(read_layouts(spark, data_dir))
    leading_cols = ["file_year", *SOURCE_COLUMNS]
    return unioned_df.select(
        *leading_cols,
        *(name for name in unioned_df.columns if name not in leading_cols),
    )


UNION_YEARS_SQL = f"""
SELECT file_year, strftime(date, '%Y-%m-%d %H:%M:%S') AS date_reg, 'Unknown' AS type,
       maker, model, colour, 'Unknown' AS fuel, state, remarks
FROM legacy_registrations
UNION ALL SELECT file_year, {SOURCE_COLUMNS_SQL}, NULL FROM registrations
"""


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date, which is null if it is invalid."""
    return source_checks.profile_date_parsing(read_feed(spark, data_dir))


CLEAN_DATES_SQL = f"""
SELECT date_reg AS raw_date, {parse_date_sql("date_reg")} AS parsed_date, count(*) AS row_count
FROM registrations GROUP BY date_reg
"""


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the six label columns with its normalised label."""
    return source_checks.label_spellings(read_feed(spark, data_dir))


_RAW_VALUES_SQL = """registrations UNPIVOT INCLUDE NULLS
    (raw_value FOR column_name IN (type, maker, model, colour, fuel, state))"""

CLEAN_LABELS_SQL = f"""
SELECT column_name, raw_value, {normalise_label_sql("raw_value")} AS clean_value, count(*) AS row_count
FROM {_RAW_VALUES_SQL} GROUP BY column_name, raw_value
"""


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per yearly file that are kept, late-arriving or dropped by the date filter."""
    return source_checks.classify_rows_by_year(read_feed(spark, data_dir))


FILTER_YEARS_SQL = f"""
SELECT file_year, row_year,
       CASE WHEN row_year = 0 THEN 'bad_date'
            WHEN row_year BETWEEN 2019 AND 2026 THEN 'kept'
            ELSE 'out_of_window' END AS outcome,
       row_year BETWEEN 1 AND file_year - 1 AS is_late, count(*) AS row_count
FROM (SELECT *, coalesce(year({parse_date_sql("date_reg")}), 0)::INT AS row_year FROM registrations)
GROUP BY file_year, row_year
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per registration with a valid date in the year range."""
    return clean(read_feed(spark, data_dir)).select(*SOURCE_COLUMNS)


CLEAN_TRANSACTIONS_SQL = f"SELECT {SOURCE_COLUMNS_SQL} FROM {CLEANED_SQL}"


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and maximum length per yearly file and label column."""
    return source_checks.label_profile(read_feed(spark, data_dir))


SOURCE_PROFILE_SQL = f"""
SELECT file_year, column_name, count(*) AS row_count,
       count(*) FILTER (raw_value IS NULL) AS null_rows,
       count(*) FILTER (clean_value = '') AS blank_rows,
       count(DISTINCT raw_value) AS raw_values, count(DISTINCT clean_value) AS clean_values,
       max(length(raw_value))::INT AS max_length
FROM (SELECT *, {normalise_label_sql("raw_value")} AS clean_value FROM {_RAW_VALUES_SQL})
GROUP BY file_year, column_name
"""
