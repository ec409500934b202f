"""Column expressions for validating and parsing raw CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the matcher from backtracking or recursing on very long fields.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def has_malformed_quotes(line: Column) -> Column:
    """Check for a quoted field that is not closed right before a comma or the end of the line."""
    remainder = _remove_quoted_fields(line)
    return F.concat(F.lit(","), remainder).contains(',"')


def count_fields(line: Column) -> Column:
    """Count the fields in a correctly quoted line."""
    remainder = _remove_quoted_fields(line)
    return (
        F.octet_length(remainder) - F.octet_length(F.replace(remainder, F.lit(","))) + 1
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into an array of unquoted values."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _remove_quoted_fields(line: Column) -> Column:
    return F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
