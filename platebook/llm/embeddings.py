"""Near-duplicate embedding detection: an exact cosine similarity self-join using cover trees.

Each label has one tree. Spark builds the upper levels by splitting every node around sampled
centres and by halving radii, until the nodes are cells small enough to fit in a task. Joins then
traverse these levels in node pairs, pruning pairs that are too far apart and accepting those
entirely within the threshold. Neighbouring cells are grouped into tiles, and the candidate cell
pairs between two tiles go to a single task, which continues the search in the per-cell trees. A
cell is therefore shuffled once per tile it is compared with. Links are counted and merged in the
task that finds them, so the full list of pairs is never materialised.

Pruning effectiveness depends on the data. As with any exact method, vectors spread uniformly over
many dimensions require comparing most pairs of a label's cells.
"""

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.llm.arrays import lengths_to_offsets, sum_range_weights, union_sets
from platebook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    linked_nodes,
)
from platebook.llm.linking import (
    expand_child_pairs,
    select_node_names,
    with_component_ids,
    with_component_roots,
)
from platebook.llm.tasks import Columns, map_groups, force_repartition, store
from platebook.operators.frames import union_by_name
from platebook.operators.numbering import add_row_numbers
from platebook.operators.skew import salted_join
from platebook.runtime.scratch import drop_materialised

MIN_COSINE = 0.98
MAX_CELL_POINTS = 2048
# Maximum size of a tile's vectors, unless a single cell exceeds it. A task holds two tiles.
TILE_BYTES = 32 << 20

_MAX_CENTRES = 16
_IS_VALID_VECTOR_SQL = (
    "label IS NOT NULL AND exists(vector, x -> x != 0) "
    "AND forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
)
# Rescale by a power of two, which preserves cosines and prevents overflow when squaring.
_RESCALED_VECTOR_SQL = (
    "transform(array(pow(2, least(floor(log2(array_max(transform(vector, x -> abs(x))))), 1023))), "
    "scale -> transform(vector, x -> x / scale))[0]"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_points: int = MAX_CELL_POINTS,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the link count and connected component of each (`vec_id`, `label`, `embedding`) row.

    Two rows are linked if they share a label and their double-precision cosine similarity is at
    least `min_cosine`. The result has `vec_id`, `n_links` (the number of other rows linked
    directly), `component_id` (the minimum `vec_id` in the component) and `kept` (whether that is
    the row's own id).

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different lengths never link. Duplicate rows are all returned
    and link to each other. A row with a null id can link, but is never kept and never supplies a
    component id. `cell_points` and `tile_bytes` bound the work per task and do not affect the result.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    content_hash = F.when(
        F.expr(_IS_VALID_VECTOR_SQL), F.md5(F.to_json(F.struct("label", "vector")))
    )
    rows = embeddings.select("vec_id", "label", vector).withColumn(
        "content", content_hash
    )
    points, levels = _build_levels(_deduplicate_vectors(rows), min_cosine, cell_points)
    candidate_pairs, matched_pairs = _traverse_levels(levels, min_cosine)
    tile_pairs = _plan_tile_pairs(
        candidate_pairs, _assign_tiles(levels[-1], tile_bytes)
    )
    links = _search_cells(points, tile_pairs, min_cosine).unionByName(
        _link_fully_matched_nodes(points, matched_pairs)
    )
    links = store(links, "vector-links")

    match_counts = links.groupBy("point").agg(F.sum("reached").alias("reached"))
    point_counts = points.select("point", "content", "first_id").join(
        match_counts, "point"
    )
    components = with_component_roots(
        point_counts, "point", links.select("point", "partner")
    )
    drop_materialised(links, points, *levels)
    row_hashes = store(rows.select("vec_id", "content"), "vector-ids")
    joined = salted_join(
        row_hashes, with_component_ids(components, "first_id"), ["content"], "left"
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(reached - 1, 0) AS n_links",
        "bigint(coalesce(component_id, vec_id)) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept",
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Collapse identical vectors into one `point` id, assigned to the root `node` of its label."""
    copies = rows.filter(_IS_VALID_VECTOR_SQL).groupBy("content", "label", "vector")
    distinct_vectors = copies.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points = distinct_vectors.selectExpr(
        "monotonically_increasing_id() AS point",
        "content",
        "copies",
        "first_id",
        f"{_RESCALED_VECTOR_SQL} AS vector",
        "md5(to_json(struct(label, size(vector)))) AS node",
        "CAST(array() AS ARRAY<STRING>) AS path",
    )
    return store(points, "points")


def _build_levels(
    points: DataFrame, min_cosine: float, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points assigned to their cells, and the nodes of each level from the top down."""
    levels = []
    while not levels or levels[-1].filter(F.col("points") > cell_points).count():
        centres = store(_sample_centres(points, cell_points), "centres")
        previous_points = points
        points = store(_assign_to_children(points, centres, min_cosine), "points")
        nodes = points.groupBy("node", "parent", "choice").agg(
            F.count("*").alias("points"),
            F.sum("copies").alias("copies"),
            F.min("point").alias("member"),
            F.max("distance").alias("radius"),
        )
        exploded_centres = centres.select("node", F.posexplode("centres")).toDF(
            "parent", "choice", "centre"
        )
        levels.append(
            store(nodes.join(exploded_centres, ["parent", "choice"]), "nodes")
        )
        drop_materialised(previous_points, centres)
    return points, levels


def _sample_centres(points: DataFrame, cell_points: int) -> DataFrame:
    """Sample each node's centres by hash: one if the node fits in a cell, otherwise up to 16."""
    hashed = points.withColumn("lot", F.xxhash64("node", "content"))
    samples = hashed.groupBy("node", F.pmod("lot", 4 * _MAX_CENTRES)).agg(
        F.min(F.struct("lot", "vector")).alias("drawn"), F.count("*").alias("points")
    )
    nodes = samples.groupBy("node").agg(
        F.sort_array(F.collect_list("drawn")).alias("drawn"),
        F.sum("points").alias("points"),
    )
    centre_count_sql = f"least(ceil(2 * points / {cell_points}), {_MAX_CENTRES})"
    centres_sql = f"slice(drawn.vector, 1, IF(points <= {cell_points}, 1, int({centre_count_sql})))"
    normalise_sql = f"transform(array(sqrt({_dot_product_sql('v', 'v')})), norm -> transform(v, x -> x / norm))[0]"
    return nodes.selectExpr(
        "node", f"transform({centres_sql}, v -> {normalise_sql}) AS centres"
    )


def _assign_to_children(
    points: DataFrame, centres: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign each point to the child with the nearest centre and the smallest covering radius.

    Ties are broken by hash so that even parallel vectors are split. Radii stop halving once they
    are small enough for all points in a node to be linked to each other.
    """
    cosines_sql = (
        f"transform(centres, centre -> {_dot_product_sql('vector', 'centre')} / norm)"
    )
    sort_key_sql = (
        "struct(round(cosine, 13), xxhash64(node, content, choice), choice, cosine)"
    )
    ranked_sql = f"transform({cosines_sql}, (cosine, choice) -> {sort_key_sql})"
    nearest_sql = f"transform(array(sqrt({_dot_product_sql('vector', 'vector')})), norm -> array_max({ranked_sql}))[0]"
    assigned = salted_join(points, centres, ["node"]).withColumn(
        "nearest", F.expr(nearest_sql)
    )
    assigned = assigned.withColumn(
        "distance", F.expr(_cosine_to_distance_sql("nearest.cosine"))
    )
    min_radius = max(cosine_to_distance(min_cosine) / 4, DISTANCE_TOLERANCE)
    scale_sql = (
        f"IF(size(centres) > 1, ceil(log2(greatest(distance, {min_radius}D))), 1)"
    )
    child_sql = f"concat_ws('/', node, nearest.choice, {scale_sql})"
    return assigned.selectExpr(
        *(
            "point",
            "content",
            "copies",
            "first_id",
            "vector",
            "distance",
            "nearest.choice",
        ),
        "node AS parent",
        f"{child_sql} AS node",
        f"array_append(path, {child_sql}) AS path",
    )


def _traverse_levels(
    levels: list[DataFrame], min_cosine: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate cell pairs to search, and the node pairs whose points are all linked."""
    max_distance = float(cosine_to_distance(min_cosine))
    distance = F.expr(
        _cosine_to_distance_sql(_dot_product_sql("one.centre", "other.centre"))
    )
    radii = F.col("one.radius") + F.col("other.radius") + DISTANCE_TOLERANCE
    candidate_pairs, matched_pairs = None, []
    for level in levels:
        pairs = expand_child_pairs(candidate_pairs, level)
        matched_pairs.append(pairs.filter(distance + radii <= max_distance))
        candidate_pairs = pairs.filter(
            (distance + radii > max_distance) & (distance - radii <= max_distance)
        )
    return select_node_names(candidate_pairs), union_by_name(matched_pairs)


def _link_fully_matched_nodes(points: DataFrame, matched_pairs: DataFrame) -> DataFrame:
    """Return matching row counts (`reached`) and `partner` links for points in fully matched nodes."""
    edge_template = "struct({0}.node, {0}.member, {1}.copies, {1}.member AS partner)"
    edges_sql = f"array_distinct(array({edge_template.format('one', 'other')}, {edge_template.format('other', 'one')}))"
    edges = store(matched_pairs.selectExpr(f"inline({edges_sql})"), "linked-nodes")
    match_counts = edges.groupBy("node", "member").agg(F.sum("copies").alias("reached"))
    members = salted_join(
        points.select("point", F.explode("path").alias("node")), match_counts, ["node"]
    )
    cross_node_links = edges.selectExpr("member AS point", "0L AS reached", "partner")
    return members.selectExpr("point", "reached", "member AS partner").unionByName(
        cross_node_links
    )


def _assign_tiles(cells: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each cell a `tile`. Node names are tree paths, so sorting keeps subtrees together."""
    max_cell_bytes = cells.agg(F.expr("max(8 * points * size(centre))")).first()[0] or 1
    numbered = add_row_numbers(cells.select("node"), ["node"], "number", after=-1)
    return numbered.selectExpr(
        "node", f"number DIV {max(tile_bytes // max_cell_bytes, 1)} AS tile"
    )


def _plan_tile_pairs(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """List the cells each tile pair (`meeting`) needs, and the `partners` to compare each with."""
    tiled_pairs = pairs.join(tiles.toDF("left", "one"), "left")
    tiled_pairs = tiled_pairs.join(tiles.toDF("right", "other"), "right")
    unpivoted = tiled_pairs.selectExpr(
        "shiftleft(least(one, other), 32) | greatest(one, other) AS meeting",
        "stack(2, left, right, right, NULL) AS (node, partner)",
    )
    return unpivoted.groupBy("meeting", "node").agg(
        F.collect_list("partner").alias("partners")
    )


def _search_cells(
    points: DataFrame, tile_pairs: DataFrame, min_cosine: float
) -> DataFrame:
    members = points.select("node", "point", "copies", "vector")
    cells = map_groups(members, "node", _build_cover_tree, "node STRING, cell BINARY")
    search_inputs = force_repartition(tile_pairs.join(cells, "node"), "meeting")
    schema = "point BIGINT, reached BIGINT, partner BIGINT"
    return map_groups(search_inputs, "meeting", partial(_search, min_cosine), schema)


def _build_cover_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    cell = pa.concat_batches(list(batches))
    tree = CoverTree(cell["vector"].flatten().to_numpy().reshape(len(cell), -1))
    points, copies = (cell[name].to_numpy()[tree.order] for name in ("point", "copies"))
    yield {"node": cell["node"][:1], "cell": [pickle.dumps((tree, points, copies))]}


def _search(min_cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Search the candidate cell pairs of one tile pair and emit one row per linked point."""
    cells, partners = {}, {}
    for batch in batches:
        for node, partner_nodes, cell in zip(
            *batch.select(["node", "partners", "cell"]).columns
        ):
            cells[node.as_py()], partners[node.as_py()] = (
                pickle.loads(cell.as_py()),
                partner_nodes.as_py(),
            )
    trees, points, copies = zip(*cells.values())
    trees_with_offsets = dict(
        zip(cells, zip(trees, lengths_to_offsets([len(ids) for ids in points])))
    )
    points, accumulator = np.concatenate(points), _LinkAccumulator(
        np.concatenate(copies)
    )
    for node, partner_nodes in partners.items():
        for partner in partner_nodes:
            accumulator.search(
                *trees_with_offsets[node], *trees_with_offsets[partner], min_cosine
            )
    linked = np.flatnonzero(accumulator.reached)
    yield {
        "point": points[linked],
        "reached": accumulator.reached[linked],
        "partner": points[accumulator.roots[linked]],
    }


class _LinkAccumulator:
    """Tracks each point's matching row count (`reached`) and union-find root across several trees."""

    def __init__(self, copies: np.ndarray) -> None:
        self._copies_before = lengths_to_offsets(copies)
        self.reached = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))

    def search(
        self,
        left: CoverTree,
        left_offset: int,
        right: CoverTree,
        right_offset: int,
        min_cosine: float,
    ) -> None:
        """Add the links between two trees, or within one, whose points start at the given offsets."""
        for left_nodes, right_nodes in linked_nodes(left, right, min_cosine):
            if len(left_nodes) == 0:
                continue
            left_ranges = (
                left.first[left_nodes] + left_offset,
                left.end[left_nodes] + left_offset,
            )
            right_ranges = (
                right.first[right_nodes] + right_offset,
                right.end[right_nodes] + right_offset,
            )
            union_sets(self.roots, left_ranges[0], right_ranges[0])
            self._reach(*left_ranges, *right_ranges)
            if left is not right:
                self._reach(*right_ranges, *left_ranges)

    def _reach(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        partner_starts: np.ndarray,
        partner_ends: np.ndarray,
    ) -> None:
        low, high = starts.min(), ends.max()
        partner_copies = (
            self._copies_before[partner_ends] - self._copies_before[partner_starts]
        )
        self.reached[low:high] += sum_range_weights(
            high - low, starts - low, ends - low, partner_copies
        )
        inner_indices = low + np.flatnonzero(
            sum_range_weights(high - low, starts - low + 1, ends - low)
        )
        union_sets(self.roots, inner_indices - 1, inner_indices)


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"


def _cosine_to_distance_sql(cosine: str) -> str:
    return f"sqrt(greatest(2 - 2 * {cosine}, 0))"
