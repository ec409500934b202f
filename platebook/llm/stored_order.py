"""Recover the write order of a Parquet table, which a scan does not preserve."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.llm.tasks import store
from platebook.operators.lookup import join_lookup
from platebook.operators.numbering import natural_sort_key


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add a zero-based `position`, ordered by file name and then by row index within the file.

    Only the per-file row counts are sorted, not the rows. Positions do not depend on how the scan
    is split, and filtered-out rows leave gaps. A DataFrame that is not read directly from Parquet
    files is materialised first. Duplicate rows get distinct positions.
    """
    try:
        rows_df = _with_file_metadata(df)
    except AnalysisException:
        rows_df = _with_file_metadata(store(df, "ordered"))
    file_sizes_df = rows_df.groupBy("path", "file").agg(
        (F.max("place") + 1).alias("size")
    )
    end_offset = F.sum("size").over(Window.orderBy(natural_sort_key("path"), "path"))
    offsets_df = store(
        file_sizes_df.select("file", (end_offset - F.col("size")).alias("start")),
        "file-starts",
    )
    row = F.col("row").withField("position", F.col("start") + F.col("place"))
    return (
        join_lookup(rows_df.drop("path"), offsets_df, ["file"])
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct("*").alias("row"),
        metadata["file_path"].alias("path"),
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("place"),
    )
