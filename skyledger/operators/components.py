"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node gets a pseudorandom hash and is merged into the nearby node with the lowest
hash. The graph shrinks by a constant factor in expectation, so even a long chain needs only a
logarithmic number of iterations. Neighbours are aggregated rather than collected into arrays, so
there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import unnest
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import ScratchDir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` label, omitting nodes with only self-loops.

    ``edges`` must have two non-null columns of the same type. The label is an arbitrary node of
    the component.
    """
    scratch = ScratchDir(edges.sparkSession)
    label_stack: list[DataFrame] = []
    edges = scratch.keep(_to_undirected(edges.toDF("a", "b")))
    while not edges.isEmpty():
        representatives = scratch.keep(
            _find_representatives(edges, seed=len(label_stack))
        )
        label_stack.append(representatives)
        contracted_edges = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges = scratch.keep(_to_undirected(contracted_edges))
    if not label_stack:
        return edges.toDF("node", "component")
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), "component", labels)
    return scratch.keep(labels)


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or to that node's, whichever has the lower hash."""
    directed_edges = unnest(
        edges, [], ["a AS node, b AS neighbour", "b AS node, a AS neighbour"]
    )
    hashed_neighbour = f"struct(xxhash64(neighbour, {seed}) AS draw, neighbour)"
    min_neighbours = directed_edges.groupBy("node").agg(
        F.expr(f"min({hashed_neighbour}) AS lowest")
    )
    first_hop = min_neighbours.selectExpr(
        "node", "lowest AS near", "lowest.neighbour AS via"
    )
    second_hop = min_neighbours.selectExpr("node AS via", "lowest AS far")
    return lookup_join(first_hop, second_hop, ["via"]).selectExpr(
        "node", "least(near, far).neighbour AS component"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled_df = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return labelled_df.selectExpr(
        *(f"coalesce(_label, {c}) AS {c}" if c == column else c for c in df.columns)
    )
