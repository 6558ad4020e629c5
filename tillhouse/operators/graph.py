"""Algorithms on undirected graphs. Each edge is a row with integer node IDs ``a`` and ``b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize, materialize_with_count

_EDGES_PER_LANE = 100_000
_ITERATIONS_PER_PLAN = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``other``, keeping its other columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), "*").drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with the ID of its connected ``component``."""
    merge_maps, empty_edges = contract_graph(edges)
    return propagate_labels(merge_maps.pop() if merge_maps else empty_edges, merge_maps)


def contract_graph(
    edges: DataFrame, max_edges: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Contract the graph to at most ``max_edges`` edges. Return the merge maps and remaining edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the node
    with the lowest hash among itself and its neighbours. With a new hash at each iteration, the
    graph shrinks by a constant factor regardless of topology, so even a long chain needs only
    O(log n) iterations.
    """
    edges, edge_count = materialize_with_count(edges.select("a", "b"))
    merge_maps = []
    while edge_count > max_edges:
        candidates = symmetrize_edges(edges).select(
            "node", F.explode(F.array("node", "other")).alias("into")
        )
        representative = F.min_by(
            "into", F.xxhash64("into", F.lit(len(merge_maps)))
        ).alias("into")
        merge_map = materialize(candidates.groupBy("node").agg(representative))
        remapped_edges = edges.join(merge_map.toDF("a", "x"), "a").join(
            merge_map.toDF("b", "y"), "b"
        )
        contracted_edges = remapped_edges.filter("x <> y").select(
            F.least("x", "y"), F.greatest("x", "y")
        )
        edges, edge_count = materialize_with_count(
            contracted_edges.toDF("a", "b").distinct()
        )
        merge_maps.append(merge_map)
    return merge_maps, edges


def propagate_labels(labels: DataFrame, merge_maps: list[DataFrame]) -> DataFrame:
    """Propagate the ``component`` of each contracted ``node`` to the nodes merged into it."""
    labels = labels.toDF("node", "component")
    for merge_map in reversed(merge_maps):
        joined = merge_map.join(labels.toDF("into", "component"), "into", "left")
        labels = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def pagerank(
    edges: DataFrame, weight_col: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and weighted PageRank ``score``.

    To avoid skew, the edges of a high-degree node are salted and its score is replicated for each
    salt value (``lane``), so no single task has to process all of its edges.
    """
    directed_edges = symmetrize_edges(materialize(edges.select("a", "b", weight_col)))
    nodes, node_count = materialize_with_count(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum(weight_col).alias("total")
        )
    )
    num_salts = F.ceil(F.col("neighbours") / _EDGES_PER_LANE)
    target_degrees = nodes.select(
        F.col("node").alias("other"), F.col("neighbours").alias("reach")
    )
    salted_edges = materialize(
        directed_edges.join(nodes, "node")
        .join(target_degrees, "other")
        .select(
            "node",
            F.pmod(F.xxhash64("other"), num_salts).alias("lane"),
            "other",
            "reach",
            (F.col(weight_col) / F.col("total")).alias("share"),
        )
    )

    uniform_score = 1 / max(node_count, 1)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    scores = nodes.select("node", "neighbours", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        contributions = salted_edges.join(
            scores.select("node", "score", all_salts), ["node", "lane"]
        )
        scores = (
            contributions.groupBy("other", "reach")
            .agg(updated_score)
            .toDF("node", "neighbours", "score")
        )
    return scores
