"""Find connected components with alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each pass uses only
aggregations and joins, so no task holds a node's adjacency list in memory, and even a long chain
converges in a logarithmic number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.skew import salted_join
from platebook.runtime.scratch import drop_materialised, materialise


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, `root`. Roots get no row of their own.

    `input_edges_df` must have two columns of the same orderable type.
    """
    src_col, dst_col = input_edges_df.columns
    edges_df = input_edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialise(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialise(_small_star(_large_star(edges_df)), "links")
        drop_materialised(previous_df)
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined_df = salted_join(edges_df, min_neighbour_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(min_neighbour_df, "node")
        .select(src_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "role", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("role").alias("role")
    )
    return degrees_df.filter("role = 'node' AND edges > 1").isEmpty()
