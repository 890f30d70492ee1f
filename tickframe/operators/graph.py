"""Iterative algorithms on an undirected graph, stored as one ``src``/``dst`` row per edge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tickframe.operators.lookup import lookup_join
from tickframe.workspace import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 40
_EDGES_PER_PARTITION = 100_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(inline(directions), *edges.drop("src", "dst").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary node in that component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbor with the lowest hash, so even a long chain contracts in a logarithmic number of iterations.
    """
    remaining_edges = materialize(edges.select("src", "dst"))
    mappings = []
    while not mappings or not remaining_edges.isEmpty():
        representatives = materialize(
            _choose_representatives(remaining_edges, seed=len(mappings))
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, representatives))
        mappings.append(representatives)
    labels = mappings.pop()
    for representatives in reversed(mappings):
        merged = lookup_join(
            representatives,
            labels.toDF("component", "merged_into"),
            ["component"],
            ["node"],
            "left",
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_column: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_column).alias("hash"),
            col(node_column).alias("node"),
        )

    representative = F.min(least(priority("src"), priority("dst")))
    return (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(representative.node.alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    src_mapped = lookup_join(edges, representatives.toDF("src", "a"), ["src"], ["dst"])
    return (
        lookup_join(src_mapped, representatives.toDF("dst", "b"), ["dst"], ["src"])
        .where(col("a") != col("b"))
        .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        .distinct()
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute each node's degree as ``neighbors`` and its total edge ``weight`` as ``link_weight``."""
    by_node = symmetrize_edges(edges).groupBy(col("src").alias("node"))
    return by_node.agg(
        count("*").alias("neighbors"), F.sum("weight").alias("link_weight")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``degrees`` plus each node's weighted PageRank ``score``, accurate to the relative ``tolerance``.

    Iteration stops once no node's residual exceeds ``tolerance`` times the teleport probability, which bounds every
    score's relative error by ``tolerance``. An undirected graph has a real spectrum, so Chebyshev acceleration
    applies and converges in under a third of the steps that plain power iteration may need.
    """
    nodes = materialize(degrees(edges))
    node_count, mean_weight = nodes.agg(count("*"), avg("link_weight")).first()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    # Salt the edges of high-degree nodes to avoid skew. The node's score is replicated to each salt bucket.
    salted = nodes.withColumn("parts", ceil(col("neighbors") / _EDGES_PER_PARTITION))
    weights = lookup_join(
        symmetrize_edges(edges),
        salted.withColumnRenamed("node", "src"),
        ["src"],
        ["dst"],
    ).selectExpr(
        "src AS node",
        "pmod(xxhash64(dst), parts) AS part",
        "dst",
        "weight / link_weight AS share",
        "false AS is_loop",
    )
    # A zero-weight self-loop carries each node's last two scores forward, avoiding a second join per step.
    transitions = materialize(
        weights.union(nodes.selectExpr("node", "0L", "node AS dst", "0D", "true"))
    )
    # PageRank on an undirected graph closely tracks degree, so initialize the scores from the weighted degrees.
    initial_score = (
        f"1 - {damping}D + {damping}D * link_weight / {mean_weight}D AS score"
    )
    state = salted.selectExpr(
        "node",
        "parts",
        initial_score,
        "double(NULL) AS previous",
        "double(NULL) AS boost",
    )
    for _ in range(_MAX_CHECKPOINTS):
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = _pagerank_step(state, transitions, damping)
        state = checkpoint(state)
        (residual,) = state.agg(F.max(F.abs(col("updated") - col("previous")))).first()
        if residual <= tolerance * (1 - damping):
            return nodes.join(
                state.select("node", (col("updated") / node_count).alias("score")),
                "node",
            )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} with a damping of {damping}."
    )


def _pagerank_step(
    state: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Run one power iteration on scores scaled to a mean of 1, then extrapolate from the scores two steps back.

    The Chebyshev coefficient ``boost`` is a column, not a literal, so every step reuses the same generated code.
    """
    return (
        state.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .hint("shuffle_hash")
        .join(transitions, ["node", "part"])
        .groupBy("dst")
        .agg(
            expr(f"1 - {damping}D + {damping}D * sum(score * share) AS updated"),
            expr("max(score) FILTER (WHERE is_loop) AS latest"),
            expr("max(previous) FILTER (WHERE is_loop) AS older"),
            expr("max(parts) FILTER (WHERE is_loop) AS parts"),
            expr("max(boost) AS last_boost"),
        )
        .selectExpr(
            "dst AS node",
            "parts",
            "updated",
            "latest AS previous",
            f"coalesce(1 / (1 - {damping**2 / 4}D * last_boost), 2) AS boost",
            "coalesce(older + boost * (updated - older), updated) AS score",
        )
    )
