"""Find the nearest rows with a smaller or equal value, regardless of the number of rows per key.

Rows are grouped into blocks of bounded size, and the block minima are grouped recursively to form
a tree. Each row searches its own block, moves up the tree until it finds a block with a small
enough value, and then descends into that block. Every step is a join, and five levels are enough
for a key with a trillion rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import ScratchDir

BLOCK_ROWS = 256


def nearest_not_greater(
    rows: DataFrame, key: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Return each row once per ``side`` (-1 for before, 1 for after), with its match in ``found``.

    ``rows`` is read twice. It must have a zero-based ``position`` within each key, the key's row
    count as ``size``, a non-null ``value`` and a ``payload``. ``found`` holds the position, value
    and payload of the nearest row on that side with a smaller or equal value, or null if none.
    """
    side_expr = "explode(array(-1, 1)) AS side"
    queries = rows.selectExpr(*key, "position", "size", "value", "payload", side_expr)
    return _resolve_nearest(queries, rows, key, 1, scratch)


def _resolve_nearest(
    queries: DataFrame,
    items: DataFrame,
    key: Sequence[str],
    span: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Find each query's nearest matching item, excluding its own. Each item covers ``span`` rows."""
    blocks = scratch.keep(
        items.groupBy(*key, F.expr(f"position DIV {BLOCK_ROWS} AS block")).agg(
            F.expr(
                "sort_array(collect_list(struct(position, value, payload))) AS items"
            ),
            F.expr("min(value) AS least"),
            F.expr("max(size) AS size"),
        )
    )

    def search_block(query_df: DataFrame, block_expr: str) -> DataFrame:
        is_candidate = (
            f"item.value <= value AND (item.position - position DIV {span}) * side > 0"
        )
        nearest_expr = f"IF(least <= value, try_element_at(filter(items, item -> {is_candidate}), side), NULL)"
        keyed_df = query_df.selectExpr(*queries.columns, f"{block_expr} AS block")
        joined_df = lookup_join(keyed_df, blocks.drop("size"), [*key, "block"])
        return joined_df.selectExpr(*queries.columns, f"{nearest_expr} AS found")

    block_span = span * BLOCK_ROWS
    local_results = scratch.keep(search_block(queries, f"position DIV {block_span}"))
    is_unresolved = f"found IS NULL AND size > {block_span}"
    if local_results.filter(is_unresolved).isEmpty():
        return local_results
    block_minima = blocks.filter(f"size > {block_span}").selectExpr(
        *key,
        "block AS position",
        "size",
        "least AS value",
        "items[0].payload AS payload",
    )
    parent_results = _resolve_nearest(
        local_results.filter(is_unresolved).drop("found"),
        block_minima,
        key,
        block_span,
        scratch,
    )
    refined_results = scratch.keep(
        search_block(parent_results.filter("found IS NOT NULL"), "found.position")
    )
    return (
        local_results.filter(f"NOT ({is_unresolved})")
        .union(parent_results.filter("found IS NULL"))
        .union(refined_results)
    )
