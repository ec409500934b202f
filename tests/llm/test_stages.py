"""Test which stages rerun after an interruption, an input change or an explicit request."""

import pyarrow.parquet as pq
import pytest

from platebook.llm.stages import publish_stages
from platebook.sources.releases import ReleaseStore
from tests.support import make_arrow_table, rows


def test_only_incomplete_or_stale_stages_run(spark, tmp_path):
    output_store = ReleaseStore(spark, tmp_path / "output")

    def write_input(n_documents):
        table = make_arrow_table(zip(range(n_documents)), "doc_id BIGINT")
        pq.write_table(table, tmp_path / "documents.parquet")

    def run_pipeline(rerun=(), interrupt_at=None):
        executed_stages = []

        def make_filter_stage(name, divisor):
            def stage(spark, docs, data_dir):
                if name == interrupt_at:
                    raise InterruptedError
                executed_stages.append(name)
                return docs.filter(f"doc_id % {divisor} = 0")

            return name, stage

        stages = [make_filter_stage("twos", 2), make_filter_stage("threes", 3)]
        return executed_stages, publish_stages(
            stages, str(tmp_path), output_store, rerun
        )

    write_input(12)
    with pytest.raises(InterruptedError):
        run_pipeline(interrupt_at="threes")
    assert run_pipeline() == (["threes"], {"twos": 6, "threes": 2})
    assert run_pipeline() == ([], {"twos": 6, "threes": 2})
    assert run_pipeline(rerun=["twos"])[0] == ["twos", "threes"]
    assert rows(output_store.read("threes")) == [(0,), (6,)]
    write_input(0)
    assert run_pipeline() == (["twos", "threes"], {"twos": 0, "threes": 0})
