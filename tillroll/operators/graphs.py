"""Node ranking for graphs stored as edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import balanced_join
from tillroll.storage.scratch import materialize

# Materialize scores after this many iterations to truncate lineage and limit rework on failure.
_STEPS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute weighted, undirected PageRank, returning `node`, `neighbors`, `strength`, `score`.

    `edges` has one row per pair of distinct nodes `a` and `b`, with a positive `weight`. Power
    iteration runs until the L1 error of the scores is at most `tolerance`.
    """
    directed_edges = symmetrize_edges(edges)
    degree_aggs = [F.count("*").alias("neighbors"), F.sum("weight").alias("strength")]
    nodes = materialize(directed_edges.groupBy("node").agg(*degree_aggs))
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    # Initialize with the undamped solution so the iteration starts close to convergence.
    scores = nodes.select(
        "node", (F.col("strength") / (total_strength or 1)).alias("score")
    )
    if not node_count:
        return nodes.join(scores, "node")

    normalized_edges = balanced_join(directed_edges, nodes, "node").select(
        "node", "neighbour", (F.col("weight") / F.col("strength")).alias("share")
    )
    # Zero-weight self-loops expose each node's previous score without another join.
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbour"), F.lit(0.0).alias("share")
    )
    transitions = materialize(normalized_edges.unionByName(self_loops))

    score = (1 - damping) / node_count + damping * F.sum(
        F.col("score") * F.col("share")
    )
    previous_score = F.max(F.when(F.col("node") == F.col("neighbour"), F.col("score")))
    error = 2.0
    while error > tolerance:
        for _ in range(_STEPS_PER_PASS):
            scores = (
                transitions.join(scores, "node")
                .groupBy("neighbour")
                .agg(
                    score.alias("score"), F.abs(score - previous_score).alias("change")
                )
                .withColumnRenamed("neighbour", "node")
            )
        scores = materialize(scores)
        delta = scores.agg(F.sum("change")).first()[0]
        error = min(error * damping**_STEPS_PER_PASS, delta * damping / (1 - damping))
    return nodes.join(scores.select("node", "score"), "node")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (`a`, `b`) in both directions as `node`, `neighbour`, with other columns."""

    def make_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))

    return edges.select(
        F.inline(F.array(make_edge("a", "b"), make_edge("b", "a"))), "*"
    ).drop("a", "b")
