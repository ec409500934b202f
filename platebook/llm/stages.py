"""Run resumable pipeline stages, so that an interrupted run loses only the stage in progress."""

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm.queries import read_corpus_table
from platebook.sources.releases import ReleaseStore

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def publish_stages(
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: ReleaseStore,
    rerun: Collection[str] = (),
) -> dict[str, int]:
    """Run the stages on `documents`, publish each result under its name, and return row counts.

    A stage is skipped if `output` already holds its result for the current input files. A second
    run therefore resumes the first, while changed documents go through all stages again. List a
    stage in `rerun` after changing its code or settings; downstream stages rerun automatically.
    """
    spark, row_counts = output.spark, {}
    documents = read_corpus_table(spark, data_dir)
    for name, stage in stages:
        input_hash = _hash_input_files(documents)
        if name in rerun or output.current().notes.get(name) != input_hash:
            with output.publish(**{name: input_hash}) as draft:
                draft.write(name, stage(spark, documents, data_dir))
        documents = output.read(name)
        row_counts[name] = documents.count()
        log.info("%s: %s rows", name, row_counts[name])
    return row_counts


def _hash_input_files(df: DataFrame) -> int:
    """Hash the paths, sizes and modification times of the files that contain the rows of `df`."""
    metadata = df.metadataColumn("_metadata")
    metadata_cols = (
        metadata[name] for name in ("file_path", "file_size", "file_modification_time")
    )
    file_hashes_df = df.select(F.xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes_df.agg(F.bit_xor("file")).first()[0] or 0
