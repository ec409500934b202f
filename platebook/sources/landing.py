"""The landing folder, where yearly files arrive as `cars_<year>.parquet` or `.csv`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.errors import InvalidHeaderError, UnreadableFileError
from platebook.operators.conform import conform_schema, normalise_date_formats
from platebook.runtime.location import StoragePath
from platebook.schema import SOURCE_COLUMNS
from platebook.sources.csv_files import read_csv
from platebook.sources.yearly import YearlySource, with_input_split

_FILE_PREFIX = "cars_"

# Trailing magic bytes of plaintext and encrypted Parquet files.
_PARQUET_MAGIC_BYTES = (b"PAR1", b"PARE")


def file_name(year: int, file_format: str) -> str:
    return f"{_FILE_PREFIX}{year}.{file_format}"


def read_parquet(file: StoragePath) -> DataFrame:
    """Read a Parquet file or folder with schema merging. Every part's footer must be readable."""
    if not file.is_folder() and not any(map(file.ends_with, _PARQUET_MAGIC_BYTES)):
        raise UnreadableFileError("the file is cut short")
    return with_input_split(file.spark.read.parquet(file.uri, mergeSchema=True))


class LandingFolder(YearlySource):
    """A source of yearly files, each read with its own schema and conformed by column name.

    A header that lacks a required column fails the job, since it usually means that the
    publisher changed the schema; with `skip_rejected` the file is skipped instead.
    `date_formats` lists Spark datetime patterns to accept in addition to `yyyy-MM-dd`. Besides the
    seven source columns, only `extra_columns` are kept, as strings; they are null if a file lacks
    them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        formats: Sequence[str] = ("parquet", "csv"),
        skip_rejected: bool = False,
        date_formats: Sequence[str] = (),
        extra_columns: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        self.formats = formats
        self.skip_rejected = skip_rejected
        self.date_formats = date_formats
        self.extra_columns = extra_columns

    def years(self) -> list[int]:
        """List the years that have a file in the landing folder."""
        names = (
            file.name.removeprefix(_FILE_PREFIX) for file in self.folder.children()
        )
        name_parts = (name.partition(".") for name in names)
        return sorted(
            {
                int(year)
                for year, _, suffix in name_parts
                if year.isdecimal() and suffix in self.formats
            }
        )

    def open(self, year: int, file_format: str) -> DataFrame | None:
        file = self.folder / file_name(year, file_format)
        if not file.exists():
            return None
        if file.is_folder() and not any(file.entries()):
            raise UnreadableFileError("the folder holds no parts")
        try:
            is_csv = file_format == "csv"
            raw_df = (
                read_csv(file, self.extra_columns) if is_csv else read_parquet(file)
            )
            conformed_df = conform_schema(raw_df, origin=file)
        except InvalidHeaderError as exc:
            if self.skip_rejected:
                raise UnreadableFileError(str(exc)) from exc
            raise
        extra_exprs = (
            (F.col(name) if name in conformed_df.columns else F.lit(None))
            .cast("string")
            .alias(name)
            for name in self.extra_columns
        )
        normalised_df = normalise_date_formats(conformed_df, self.date_formats)
        return normalised_df.select(*SOURCE_COLUMNS, *extra_exprs, "source_block")

    def verify(self, df: DataFrame, file_format: str) -> None:
        """Scan a Parquet file to detect corruption. CSV files are already fully checked by `open`."""
        if file_format == "parquet":
            df.write.format("noop").mode("append").save()
