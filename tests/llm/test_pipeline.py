"""End-to-end tests of the five pipeline stages, on a corpus with one test case per stage."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pytest import approx
from tokenizers import Tokenizer

import corpus_pipeline
from platebook.llm.queries import PACKING_TOKENIZER
from tests.llm.support import prose
from tests.support import make_arrow_table, rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_documents(folder, documents):
    records = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, (text, source) in enumerate(documents)
    ]
    pq.write_table(make_arrow_table(records, SCHEMA), folder / "documents.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    clean_text = prose(0, 700)
    shared_passage = prose("passage", 70)
    unique_text = prose("own", 200)
    small_source_texts = [
        clean_text,
        f"{prose(1, 200)} {shared_passage}",
        f"{unique_text} {shared_passage}",
    ]
    small_source_texts += [
        f"{clean_text} Fin",
        "no " * 99,
        None,
        *(prose(seed, 60) for seed in range(2, 19)),
    ]
    documents = [(text, "small") for text in small_source_texts]
    documents += [(prose(("hot", seed), 60), "hot") for seed in range(60)]

    def with_input_checks(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.schema.toDDL().replace(",", ", ") == SCHEMA
            assert docs.filter("n_chars != length(text)").isEmpty()
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [
        (name, with_input_checks(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, documents))

    token_ids_by_doc = defaultdict(list)
    for doc_id, _, piece_bytes in rows(packed_df, "doc_id", "piece", "ids"):
        token_ids_by_doc[doc_id] += np.frombuffer(piece_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert [decoded_texts.pop(doc_id, None) for doc_id in range(6)] == [
        *small_source_texts[:2],
        unique_text,
        None,
        None,
        None,
    ]
    # With sources of 20 and 60 documents, the larger is downsampled to about the mean size of 40.
    source_counts = Counter(documents[doc_id][1] for doc_id in token_ids_by_doc)
    assert source_counts == {"small": 20, "hot": approx(40, abs=4)}
    assert all(text == documents[doc_id][0] for doc_id, text in decoded_texts.items())


def test_packing_preserves_source_mixing_order(spark, as_if_large, tmp_path):
    # Each text fills more than half a sequence, so every document starts a new sequence.
    documents = [(f"{i}" + " a" * 600, "abc"[i // 40]) for i in range(120)]
    docs_df = spark.read.parquet(write_documents(tmp_path, documents))
    corpus_pipeline.source_mixing(spark, docs_df, "").write.parquet(
        str(tmp_path / "mix")
    )
    packed_df = corpus_pipeline.best_fit_packing(
        spark, spark.read.parquet(str(tmp_path / "mix")), ""
    )
    source_order = [
        documents[doc_id][1] for _, doc_id in rows(packed_df, "sequence_id", "doc_id")
    ]
    assert "".join(source_order) == "aaaabbbbcccc" * 10


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
