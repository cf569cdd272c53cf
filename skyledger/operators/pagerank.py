"""Join-based weighted PageRank with a configurable error tolerance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import ScratchDir

_ITERATIONS_PER_CHECKPOINT = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each ``node``'s ``score`` from edges with ``source``, ``target`` and ``weight`` > 0.

    Each iteration propagates the damped scores along the edges and distributes the remainder
    uniformly (teleportation), including the full score of dangling nodes. Any constant teleport
    score converges to a multiple of the same result, so it is only recomputed at checkpoints.
    Each iteration scales the error by at most ``damping``, so the change between two checkpoints
    bounds the remaining L1 error.
    """
    scratch = ScratchDir(nodes.sparkSession)
    out_weights = edges.groupBy("source").agg(F.expr("sum(weight) AS total"))
    transitions = scratch.keep(
        lookup_join(edges, out_weights, ["source"]).selectExpr(
            "source AS node", "target", f"{damping}D * weight / total AS share"
        )
    )
    source_nodes = out_weights.selectExpr("source AS node", f"{damping}D AS passed")
    state = nodes.join(source_nodes, "node", "left").fillna({"passed": 0})
    state = scratch.keep(
        state.selectExpr("*", "1D AS score", "double('inf') AS before")
    )
    contraction = damping**_ITERATIONS_PER_CHECKPOINT
    metric_exprs = (
        "sum(score)",
        "sum(abs(score - before))",
        "avg(score * (1 - passed))",
    )
    while True:
        total, delta, teleport_score = state.selectExpr(*metric_exprs).first()
        if not total or delta * contraction / (1 - contraction) <= tolerance * total:
            return state.select("node", (F.col("score") / total).alias("score"))
        state = scratch.keep(_run_iteration(state, transitions, teleport_score))


def _run_iteration(
    state: DataFrame, transitions: DataFrame, teleport_score: float
) -> DataFrame:
    base_scores = state.selectExpr(
        "node", "passed", f"{teleport_score}D AS score", "score AS before"
    )
    for _ in range(_ITERATIONS_PER_CHECKPOINT):
        contributions = lookup_join(transitions, state, ["node"]).selectExpr(
            "target AS node", "0D AS passed", "score * share AS score", "0D AS before"
        )
        sums = (F.sum(column).alias(column) for column in ("passed", "score", "before"))
        state = union_all([contributions, base_scores]).groupBy("node").agg(*sums)
    return state
