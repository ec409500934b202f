"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the columns of `documents` and pass through any extra input columns.

The first stage drops null and empty texts, and the second drops duplicate rows. A null id, language
or source is passed through, and empty input yields empty output. Each stage also accepts such rows
when run standalone, as documented by its operator. This file belongs to `platebook.llm`.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm.band_fitting import fit_compression_bands
from platebook.llm.mixing import compute_capped_weights, mix_sources
from platebook.llm.packing import pack_documents
from platebook.llm.passages import remove_repeated_passages
from platebook.llm.quality import filter_by_quality
from platebook.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
)
from platebook.llm.simhash import drop_near_duplicates
from platebook.llm.stages import publish_stages
from platebook.llm.stored_order import with_stored_position
from platebook.llm.tasks import store
from platebook.runtime.scratch import drop_materialised
from platebook.runtime.session import build_session
from platebook.sources.releases import ReleaseStore


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, incompressible, or repetitive for this corpus."""
    return filter_by_quality(docs, fit_compression_bands(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute `n_chars`."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling large ones to their target weight."""
    return mix_sources(docs, compute_capped_weights(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its placement.

    Sequence ids follow the storage order of `docs`, which is the order set by source mixing.
    """
    positioned_df = with_stored_position(docs)
    packed_df = pack_documents(
        positioned_df, PACKING_TOKENIZER, END_OF_DOCUMENT_ID, position="position"
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    previous_outputs = []
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
        drop_materialised(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish the result of every stage in a folder. A stopped run is resumed by repeating it."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results")
    parser.add_argument("--local-cores", type=int, help="run on this machine")
    parser.add_argument(
        "--redo", choices=dict(STAGES), help="run again from this stage on"
    )
    args = parser.parse_args(arguments)
    release_store = ReleaseStore(build_session(args.local_cores), args.output)
    redo_stages = [args.redo] if args.redo else []
    for name, row_count in publish_stages(
        STAGES, args.data_dir, release_store, redo_stages
    ).items():
        print(f"{name}: {row_count} rows in {release_store.current().folders(name)[0]}")


if __name__ == "__main__":
    main()
