"""Handle schema drift by conforming the yearly files to a common schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampNTZType, TimestampType

from platebook.errors import InvalidHeaderError
from platebook.operators.frames import union_by_name
from platebook.schema import (
    DATE_ALIAS,
    LABEL_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    UNKNOWN,
)


@dataclass(frozen=True)
class Header:
    """Column names after stripping, lower-casing and resolving the date alias."""

    names: tuple[str, ...]

    @classmethod
    def of(cls, raw_names: Iterable[str]) -> Header:
        names = [name.strip().lower() for name in raw_names]
        aliases = {} if "date_reg" in names else {DATE_ALIAS: "date_reg"}
        return cls(tuple(aliases.get(name, name) for name in names))

    @property
    def missing(self) -> list[str]:
        return [name for name in REQUIRED_COLUMNS if name not in self.names]

    @property
    def defaulted(self) -> list[str]:
        return [name for name in OPTIONAL_COLUMNS if name not in self.names]

    @property
    def repeated(self) -> list[str]:
        return sorted({name for name in self.names if self.names.count(name) > 1})

    def require_usable(self, origin: object) -> None:
        """Raise `InvalidHeaderError` if a required column is missing or a name is duplicated."""
        checks = {
            "lacks required columns": self.missing,
            "repeats columns": self.repeated,
        }
        errors = [f"{message} {names}" for message, names in checks.items() if names]
        if errors:
            raise InvalidHeaderError(
                f"{origin} {' and '.join(errors)}; present are {list(self.names)}"
            )


def conform_schema(df: DataFrame, origin: object = "the source") -> DataFrame:
    """Conform `df` to the seven source columns as strings; other columns pass through.

    Missing optional columns default to Unknown. Validation only inspects the schema, so it does
    not trigger a Spark job. `origin` identifies the source in the error message.
    """
    header = Header.of(df.columns)
    header.require_usable(origin)
    renamed_df = df.toDF(*header.names)
    label_exprs = {
        name: F.lit(UNKNOWN) if name in header.defaulted else F.col(name).cast("string")
        for name in LABEL_COLUMNS
    }
    return renamed_df.withColumns(
        {
            "date_reg": _date_as_string(renamed_df.schema["date_reg"].dataType),
            **label_exprs,
        }
    )


def conform_and_union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Conform each DataFrame, then union them by column name, keeping duplicate rows."""
    return union_by_name(conform_schema(df) for df in dfs)


def normalise_date_formats(
    conformed_df: DataFrame, formats: Sequence[str]
) -> DataFrame:
    """Convert dates matching one of `formats`, such as `dd/MM/yyyy`, to ISO format for cleaning.

    Formats are never inferred, because a value like `05/01/2024` is ambiguous.
    """
    if not formats:
        return conformed_df
    parsed_dates = (
        F.try_to_date(F.trim("date_reg"), pattern).cast("string") for pattern in formats
    )
    return conformed_df.withColumn("date_reg", F.coalesce(*parsed_dates, "date_reg"))


def _date_as_string(data_type: DataType) -> Column:
    """Cast `date_reg` to a string, without fractional seconds or time zone conversion."""
    value = F.col("date_reg")
    if isinstance(data_type, LongType):
        # Spark reads nanosecond timestamps as longs.
        value = F.expr(
            "timestampadd(MICROSECOND, date_reg DIV 1000, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )
    if isinstance(data_type, (LongType, TimestampType, TimestampNTZType)):
        return F.substring_index(value.cast("string"), ".", 1)
    return value.cast("string")
