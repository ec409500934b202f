"""Stage one conformed Parquet copy per source year, written once and reused by later loads."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.runtime.concurrency import map_concurrently
from platebook.schema import SOURCE_COLUMNS
from platebook.sources.releases import DraftRelease, Release, ReleaseStore
from platebook.sources.yearly import (
    LoadResult,
    YearlySource,
    YearLoadResult,
    with_input_split,
)

_TABLE = "registrations"


class StagingArea:
    """Staged yearly data. Years commit independently, so an interrupted run keeps completed ones."""

    def __init__(self, spark: SparkSession, folder: object) -> None:
        self.spark = spark
        self.folder = str(folder)

    def stage(
        self, source: YearlySource, years: Iterable[int], refresh: Collection[int] = ()
    ) -> LoadResult:
        """Stage any years that are not staged yet, and load all requested years from staging.

        A staged year is reused even if the source has changed, unless it is listed in `refresh`.
        If the source has no readable file for a year being refreshed, the stale copy stays in use.
        """

        def stage_year(year: int) -> YearLoadResult:
            release = self.year_folder(year).current()
            problems = []
            if _TABLE not in release or year in refresh:
                result = source.take(year, keep=partial(self._keep, year))
                if result.rows is not None or _TABLE not in release:
                    return result
                problems = result.problems
            return YearLoadResult(
                year, "reused", release.notes["format"], _rows(release), problems
            )

        return LoadResult(
            self.spark, list(map_concurrently(self.spark, stage_year, years).values())
        )

    def year_folder(self, year: int) -> ReleaseStore:
        return ReleaseStore(self.spark, f"{self.folder}/{year}")

    def write_year(self, draft: DraftRelease, year: int, df: DataFrame) -> None:
        """Write one year's rows to `draft`; the year is committed only after this returns."""
        draft.write(_TABLE, df.withColumnRenamed("source_block", "delivered_block"))

    def _keep(self, year: int, df: DataFrame, file_format: str) -> DataFrame:
        with self.year_folder(year).publish(format=file_format) as draft:
            self.write_year(draft, year, df)
        return _rows(draft)


def _rows(release: Release) -> DataFrame:
    """Read the staged rows with a `source_block` that preserves the source file's order."""
    source_block = F.struct("delivered_block", "source_block").alias("source_block")
    return with_input_split(release.read(_TABLE)).select(*SOURCE_COLUMNS, source_block)
