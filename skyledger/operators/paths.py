"""Shortest paths by hop count or cost, computed for many origins at once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import ScratchDir

_ENDPOINT_COLUMNS = ("origin", "destination")
_HOPS_PER_CHECKPOINT = 3


def find_min_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to every other reachable ``destination``.

    Uses path doubling: given all shortest paths up to length n, extending those of length n by any
    known path covers all lengths up to 2n. The iteration count is logarithmic in the diameter.
    """
    scratch = ScratchDir(edges.sparkSession)
    not_self_loop = "origin <> destination"
    direct_paths = edges.toDF(*_ENDPOINT_COLUMNS).filter(not_self_loop).distinct()
    shortest = scratch.keep(direct_paths.selectExpr("*", "1 AS hops"))
    max_hops = 1
    while not (frontier := shortest.filter(f"hops = {max_hops}")).isEmpty():
        suffixes = shortest.selectExpr(
            "origin AS via", "destination", f"hops + {max_hops} AS hops"
        )
        extended = lookup_join(
            frontier.selectExpr("origin", "destination AS via"), suffixes, ["via"]
        )
        paths = union_all([shortest, extended.drop("via").filter(not_self_loop)])
        shortest = scratch.keep(
            paths.groupBy(*_ENDPOINT_COLUMNS).agg(F.expr("min(hops) AS hops"))
        )
        max_hops *= 2
    return shortest


def find_min_cost_paths(
    initial_paths: DataFrame, extend: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to every reachable ``destination``.

    ``initial_paths`` has those three columns. ``extend`` adds one hop to such paths and must not
    reduce their cost. Only newly improved paths are extended, until convergence; there is no
    iteration limit.
    """
    scratch = ScratchDir(initial_paths.sparkSession)
    best = scratch.keep(initial_paths.selectExpr("*", "TRUE AS improved"))
    while not (frontier := best.filter("improved").drop("improved")).isEmpty():
        candidates = [best.selectExpr(*_ENDPOINT_COLUMNS, "cost", "cost AS known")]
        for _ in range(_HOPS_PER_CHECKPOINT):
            frontier = (
                extend(frontier)
                .groupBy(*_ENDPOINT_COLUMNS)
                .agg(F.expr("min(cost) AS cost"))
            )
            candidates.append(frontier.selectExpr("*", "NULL AS known"))
        merged = (
            union_all(candidates)
            .groupBy(*_ENDPOINT_COLUMNS)
            .agg(
                F.expr("min(cost) AS cost"),
                F.expr("NOT min(cost) <=> min(known) AS improved"),
            )
        )
        best = scratch.keep(merged)
    return best.drop("improved")
