"""Queries that run the operators with production settings, each taking `(spark, data_dir)`.

`data_dir` contains the `documents`, `labels`, `embeddings` and `pages` tables as `<table>.parquet`.
Tokenizer files are loaded from the directory given by the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm.band_fitting import fit_compression_bands
from platebook.llm.embeddings import find_near_duplicate_vectors
from platebook.llm.language_model import fit_language_model, score_documents
from platebook.llm.main_text import extract_main_text
from platebook.llm.mixing import compute_capped_weights, schedule_sources
from platebook.llm.packing import pack_documents
from platebook.llm.quality import evaluate_quality
from platebook.llm.simhash import find_near_duplicate_groups
from platebook.llm.token_counts import count_tokens
from platebook.llm.toxicity import fit_toxicity_model, score_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def query_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near-duplicates with the same label."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def query_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, compression band and `kept` flag."""
    texts_df = _read_document_texts(spark, data_dir)
    return evaluate_quality(texts_df, fit_compression_bands(texts_df)).drop("text")


def query_source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix whose source weights are capped at the average."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "source")
    return schedule_sources(documents, compute_capped_weights(documents))


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's location in the training sequences and a checksum of its ids."""
    documents = read_corpus_table(spark, data_dir)
    packed_df = pack_documents(documents, PACKING_TOKENIZER, END_OF_DOCUMENT_ID)
    return packed_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a quarter of the labels."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    texts_df = _read_document_texts(spark, data_dir)
    model = fit_toxicity_model(
        texts_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(texts_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "evidence"
    )


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts_df = count_tokens(
        _read_document_texts(spark, data_dir), COUNTING_TOKENIZER
    ).drop("text")
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def query_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def query_pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    texts_df = _read_document_texts(spark, data_dir)
    return score_documents(texts_df, fit_language_model(texts_df))


def query_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
