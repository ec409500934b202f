"""Read yearly CSV files whose headers, column order, quoting and null tokens vary."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platebook.errors import InvalidHeaderError, UnreadableFileError
from platebook.functions.csv_text import has_malformed_quotes, split_fields
from platebook.operators.conform import Header
from platebook.runtime.location import StoragePath
from platebook.schema import SOURCE_COLUMNS
from platebook.sources.csv_records import read_records
from platebook.sources.yearly import with_input_split

# Values read as null, in addition to the empty string.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Spark's CSV reader loses NUL characters, and drops a line of tabs as if it were blank.
_ALTERED_BY_SPARK_PATTERN = r"\A(?:[^\x00]*+\x00| *+[\x00-\x20]++\z)"


def parse_header(line: str | None) -> list[str]:
    """Split a header line into column names, which may be quoted but cannot contain commas."""
    return (
        [re.sub(r'\A\s*"(.*)"\s*\Z', r"\1", name) for name in line.split(",")]
        if line
        else []
    )


def read_csv(
    file: StoragePath,
    extra_columns: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read the source columns of a CSV file, or a folder of part files, as strings.

    All part files must have the same header. Values are not trimmed, missing trailing fields are
    null and extra fields are dropped. Quoted values may contain line breaks.
    """
    first_lines = (
        part.first_line() for part in (file.entries() if file.is_folder() else [file])
    )
    header_line = next(filter(None, first_lines), "")
    lines_df = with_input_split(file.spark.read.text(file.uri))
    stats = _collect_line_stats(lines_df, header_line)
    if not stats.parts:
        raise UnreadableFileError("the file is empty")
    if stats.garbled:
        raise UnreadableFileError(f"{stats.garbled} lines are not UTF-8")
    if stats.never_closed:
        raise UnreadableFileError(f"{stats.never_closed} lines are badly quoted")
    needs_custom_parser = stats.open_quotes or stats.needs_exact_split
    records_df = read_records(file) if needs_custom_parser else None
    names = parse_header(header_line)
    header = Header.of(names)
    header.require_usable(file)
    if stats.without_header:
        example_parts = sorted(filter(None, (stats.with_header, stats.without_header)))
        raise InvalidHeaderError(
            f"parts of {file} differ in their headers: {example_parts}"
        )

    if records_df is None:
        schema = StructType([StructField(name, StringType()) for name in names])
        parsed_df = with_input_split(
            file.spark.read.csv(file.uri, schema, header=True, escape='"')
        )
    else:
        parsed_df = records_df.select(
            split_fields(F.col("record")).alias("fields"), "source_block"
        )
        parsed_df = parsed_df.select(
            *(F.get("fields", i) for i in range(len(names))), "source_block"
        )
    renamed_df = parsed_df.toDF(*header.names, "source_block")
    selected_columns = [
        name for name in header.names if name in (*SOURCE_COLUMNS, *extra_columns)
    ]
    return renamed_df.select(*selected_columns, "source_block").replace(
        ["", *null_tokens], None
    )


def _collect_line_stats(lines_df: DataFrame, header_line: str) -> Row:
    """Aggregate per-line quoting, encoding and header checks into one row for all part files."""
    line = F.col("value")
    part_stats_df = lines_df.groupBy("source_block.part").agg(
        F.count_if((line != header_line) & has_malformed_quotes(line)).alias(
            "open_quotes"
        ),
        F.bool_or(
            line.contains('"') & ~has_malformed_quotes(F.concat(F.lit('"'), line))
        ).alias("closes"),
        F.count_if(~F.is_valid_utf8(line)).alias("garbled"),
        F.bool_or(line.rlike(_ALTERED_BY_SPARK_PATTERN)).alias("needs_exact_split"),
        F.bool_or(line == header_line).alias("has_header"),
    )
    return part_stats_df.selectExpr(
        "count(*) AS parts",
        "sum(open_quotes) AS open_quotes",
        "sum(open_quotes) FILTER (WHERE NOT closes) AS never_closed",
        "sum(garbled) AS garbled",
        "bool_or(needs_exact_split) AS needs_exact_split",
        "min(part) FILTER (WHERE has_header) AS with_header",
        "min(part) FILTER (WHERE NOT has_header) AS without_header",
    ).first()
