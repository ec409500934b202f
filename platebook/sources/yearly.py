"""Sources that provide registrations as one file per year."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.errors import NoDataError, UnreadableFileError
from platebook.operators.conform import conform_and_union
from platebook.operators.frames import empty_dataframe, union_by_name
from platebook.runtime.concurrency import map_concurrently
from platebook.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from platebook.settings import YearRange

log = logging.getLogger(__name__)

# Spark uses these error conditions for both corrupt and unreachable files, so a file is treated as
# corrupt only if the root cause was thrown by a decoder. Any other failure, such as a storage outage
# or a lost executor, must fail the job instead of silently skipping a year.
_READ_ERROR_CONDITIONS = ("CANNOT_READ_FILE_FOOTER", "FAILED_READ_FILE")
_DECODER_PREFIXES = (
    "com.github.luben.zstd.",
    "io.airlift.compress.",
    "java.util.zip.",
    "org.apache.hadoop.io.compress.",
    "org.apache.parquet.",
    "org.apache.spark.sql.execution.datasources.parquet.",
    "org.xerial.snappy.",
    "shaded.parquet.",
)
_JDK_PREFIXES = (
    "java.lang.",
    "java.nio.Buffer",
    "java.nio.HeapByteBuffer",
    "java.util.",
    "jdk.",
)


@dataclass
class YearLoadResult:
    """The result of loading one year: `action` is read, staged, reused or skipped."""

    year: int
    action: str = "skipped"
    file_format: str | None = None
    rows: DataFrame | None = None
    problems: list[str] = field(default_factory=list)

    def columns(self) -> list[Column]:
        """Return the year, format and action as literal columns."""
        return [
            F.lit(self.year).alias("file_year"),
            F.lit(self.file_format).cast("string").alias("file_format"),
            F.lit(self.action).alias("action"),
        ]


@dataclass
class LoadResult:
    """The result of loading a range of years."""

    spark: SparkSession
    outcomes: Sequence[YearLoadResult]

    @property
    def taken(self) -> list[YearLoadResult]:
        return [outcome for outcome in self.outcomes if outcome.rows is not None]

    def require_a_year(self) -> LoadResult:
        """Raise `NoDataError`, listing each year's problems, if all years were skipped."""
        if not self.taken:
            problems_by_year = {
                outcome.year: outcome.problems for outcome in self.outcomes
            }
            raise NoDataError(f"no year could be read: {problems_by_year}")
        return self

    def rows(self) -> DataFrame:
        """Union the loaded years, adding `file_year`, `file_format` and `action` columns."""
        if not self.taken:
            schema = (
                f"file_year INT, file_format STRING, action STRING, {SOURCE_SCHEMA}"
            )
            return empty_dataframe(self.spark, schema)
        return union_by_name(
            outcome.rows.select(*outcome.columns(), "*") for outcome in self.taken
        )

    def report(self) -> DataFrame:
        """Return one row per year with its file format, action, row count and any problems."""

        def summarise_year(outcome: YearLoadResult) -> DataFrame:
            df = (
                empty_dataframe(self.spark, SOURCE_SCHEMA)
                if outcome.rows is None
                else outcome.rows
            )
            return df.agg(
                *outcome.columns(),
                F.count("*").alias("row_count"),
                F.lit("; ".join(outcome.problems)).alias("problems"),
            )

        return union_by_name(map(summarise_year, self.outcomes))


class YearlySource(ABC):
    """Base class for yearly sources. `formats` lists the file formats in order of preference."""

    spark: SparkSession
    formats: Sequence[str]

    @abstractmethod
    def open(self, year: int, file_format: str) -> DataFrame | None:
        """Read and conform one file, or return None if it does not exist.

        The result has the seven source columns plus `source_block`, which orders its input splits.
        """

    def verify(self, df: DataFrame, file_format: str) -> None:
        """Raise if a DataFrame returned by `open` cannot be fully decoded."""

    def read(self, years: Iterable[int]) -> LoadResult:
        """Load each year from its first readable file, in order of format preference."""
        return LoadResult(
            self.spark, list(map_concurrently(self.spark, self.take, years).values())
        )

    def rows(self, years: YearRange) -> DataFrame:
        """Return the union of all rows for `years`, with a `file_year` column."""
        return self.read(years).require_a_year().rows()

    def take(
        self, year: int, keep: Callable[[DataFrame, str], DataFrame] | None = None
    ) -> YearLoadResult:
        """Load one year, trying each format until one is readable; formats are never combined.

        Spark reads lazily, so corruption inside a file only surfaces when an action runs. The rows
        are therefore verified, or written by the `keep` callback, while a fallback is still possible.
        """
        problems = []
        for file_format in self.formats:
            try:
                with _translate_read_errors():
                    df = self.open(year, file_format)
                    if df is None:
                        problems.append(f"no {file_format} file")
                    elif keep is None:
                        self.verify(df, file_format)
                        return YearLoadResult(year, "read", file_format, df, problems)
                    else:
                        staged_df = keep(df, file_format)
                        return YearLoadResult(
                            year, "staged", file_format, staged_df, problems
                        )
            except UnreadableFileError as exc:
                problems.append(f"{file_format} file unusable: {exc}")
                log.warning("%s: %s", year, problems[-1])
        log.warning("%s skipped: %s", year, "; ".join(problems))
        return YearLoadResult(year, problems=problems)


class YearlyTables(YearlySource):
    """A source backed by tables whose schemas may differ; `file_year` identifies the source file."""

    formats = ("table",)

    def __init__(self, *tables: DataFrame) -> None:
        self.spark = tables[0].sparkSession
        self._rows = conform_and_union(tables)

    def years(self) -> list[int]:
        """List the years that have at least one row."""
        return sorted(
            year for (year,) in self._rows.select("file_year").distinct().collect()
        )

    def rows(self, years: YearRange) -> DataFrame:
        """Return the rows for `years` in a single scan, since no format fallback is needed."""
        return self._rows.filter(F.col("file_year").between(years.first, years.last))

    def open(self, year: int, file_format: str) -> DataFrame | None:
        df = self._rows.filter(F.col("file_year") == year)
        source_block_sql = (
            "struct('' AS part, bigint(spark_partition_id()) AS start) AS source_block"
        )
        return (
            None if df.isEmpty() else df.selectExpr(*SOURCE_COLUMNS, source_block_sql)
        )


def with_input_split(scan_df: DataFrame) -> DataFrame:
    """Add `source_block`, the file name and byte offset of each row's input split, to a file scan."""
    metadata = scan_df.metadataColumn("_metadata")
    split = F.struct(
        metadata["file_name"].alias("part"), metadata["file_block_start"].alias("start")
    )
    return scan_df.withColumn("source_block", split)


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        conditions = [
            condition for condition in _READ_ERROR_CONDITIONS if condition in str(exc)
        ]
        if conditions and _is_decoder_error(exc):
            raise UnreadableFileError(conditions[0]) from exc
        raise


def _is_decoder_error(exc: Py4JJavaError | PySparkException) -> bool:
    cause = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None)
    if cause is None:
        return False
    while cause.getCause() is not None:
        cause = cause.getCause()
    # Out-of-memory errors and dropped connections also surface in decoders, but are not corruption.
    if cause.getClass().getName().endswith(("Error", "EOFException")):
        return False
    classes = (frame.getClassName() for frame in cause.getStackTrace())
    candidates = (
        c
        for c in classes
        if c.startswith(_DECODER_PREFIXES) or not c.startswith(_JDK_PREFIXES)
    )
    return next(candidates, "").startswith(_DECODER_PREFIXES)
