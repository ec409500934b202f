"""Shared helpers for the near-duplicate operators: dual-tree traversal and component labelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.llm.tasks import store
from platebook.operators.components import find_connected_components
from platebook.operators.skew import salted_join
from platebook.runtime.scratch import drop_materialised


def expand_child_pairs(parent_pairs: DataFrame | None, nodes: DataFrame) -> DataFrame:
    """Descend one level of a dual-tree traversal by expanding `parent_pairs` into child pairs.

    `nodes` has one row per `node` with its `parent`, and the number of children per parent is
    bounded. Each output pair holds two such rows as the structs `one` and `other`. Pairs appear in
    one order only and include self-pairs. If `parent_pairs` is None, each root is paired only with
    itself.
    """
    left_nodes = nodes.select(F.col("parent").alias("left"), F.struct("*").alias("one"))
    right_nodes = nodes.select(
        F.col("parent").alias("right"), F.struct("*").alias("other")
    )
    if parent_pairs is None:
        pairs = left_nodes.join(right_nodes, F.col("left") == F.col("right"))
    else:
        pairs = (
            select_node_names(parent_pairs)
            .join(left_nodes, "left")
            .join(right_nodes, "right")
        )
    return pairs.filter("left != right OR one.node <= other.node").select(
        "one", "other"
    )


def select_node_names(pairs: DataFrame) -> DataFrame:
    """Select each pair's node names as `left` and `right`."""
    return pairs.select(
        F.col("one.node").alias("left"), F.col("other.node").alias("right")
    )


def with_component_roots(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `root` column shared by all rows whose `node_col` values are connected by `edges`."""
    roots = find_connected_components(edges)
    joined = salted_join(df, roots.toDF(node_col, "root"), [node_col], "left")
    with_roots = store(
        joined.withColumn("root", F.coalesce("root", node_col)), "groups"
    )
    drop_materialised(roots)
    return with_roots


def with_component_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id`, the minimum `id_col` value among the rows with the same `root`."""
    component_ids = df.groupBy("root").agg(F.min(id_col).alias("component_id"))
    return salted_join(df, component_ids, ["root"])
