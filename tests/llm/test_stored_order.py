"""Test that row positions match the order in which the rows were written."""

import pyarrow.parquet as pq

from platebook.llm.stored_order import with_stored_position
from tests.llm.support import make_corpus, with_conflicting_columns
from tests.support import make_arrow_table, get_executed_plan, rows


def test_positions_follow_file_order_without_shuffle(spark, session_settings, tmp_path):
    values_by_part = {
        2: range(5),
        9: range(5, 5),
        10: range(5, 3_000),
        100_000: range(3_000, 3_040),
    }
    for part, values in values_by_part.items():
        table = make_arrow_table(
            [(n, "extra") for n in values], "n BIGINT, _metadata STRING"
        )
        pq.write_table(table, tmp_path / f"part-{part}.parquet", row_group_size=500)
    session_settings({"spark.sql.files.maxPartitionBytes": "8k"})
    positioned_df = with_stored_position(spark.read.parquet(str(tmp_path)))
    assert rows(positioned_df) == [(n, "extra", n) for n in range(3_040)]
    assert "Exchange" not in get_executed_plan(positioned_df).replace(
        "BroadcastExchange", ""
    )


def test_handles_in_memory_and_empty_dataframes(spark):
    docs_df = make_corpus(spark, ["b", "b", None, "a"], [7, 7, None, 1])
    positioned_df = with_stored_position(
        with_conflicting_columns(docs_df, "row file place start position")
    )
    assert rows(positioned_df, "position", "doc_id") == list(enumerate([7, 7, None, 1]))
    assert rows(with_stored_position(docs_df.limit(0))) == []
