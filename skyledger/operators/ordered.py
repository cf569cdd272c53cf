"""Skew-resistant window operations that never send all rows of a key to one task.

A plain window shuffles an entire key to one task. Here the caller provides ``slice_by``, an
expression that is constant over contiguous ranges of the sort order, such as the day of a
timestamp. Each slice is processed independently, and only one or two boundary rows per slice are
grouped to propagate values across slices. The input is read once, and no join is needed.

If no expression bounds the size of a slice, pass ``slice_by=None``. The rows are then
range-partitioned into slices of roughly equal row count, at the cost of one extra shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

# Maximum number of rows per key that a plain window can safely handle.
MAX_WINDOW_ROWS = 4096

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}


def over_clause(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Spark keeps one row per key and task before the shuffle."""
    numbered = df.selectExpr(
        "*", f"row_number() {over_clause(key, order_by)} AS _position"
    )
    return numbered.filter("_position = 1").drop("_position")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_per_key(df, key, [f"{column} DESC" for column in order_by])


def with_lag_lead(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slice_by: str | None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add columns computed from the previous (``lag``) and next (``lead``) row of the same key.

    ``order_by`` must have no ties within a key.
    """
    if slice_by is None:
        ranged = _with_range_id(df, [*key, *order_by])
        return with_lag_lead(ranged, key, order_by, "_range", previous, following).drop(
            "_range"
        )
    exprs_by_func = {"lag": previous or {}, "lead": following or {}}
    structs = {
        func: f"struct({', '.join(f'{expr} AS {name}' for name, expr in exprs.items()) or 1})"
        for func, exprs in exprs_by_func.items()
    }
    slice_window = over_clause([*key, slice_by], order_by)
    sliced = df.selectExpr(
        "*",
        *(
            f"{func}({structs[func]}) {slice_window} AS _{func}"
            for func in exprs_by_func
        ),
    )
    # The first and last rows of all slices share one window partition, where they are adjacent.
    boundary_window = over_clause(
        [*key, f"IF(_lag IS NULL OR _lead IS NULL, NULL, {slice_by})"], order_by
    )
    neighbour_exprs = [
        f"coalesce(_{func}, {func}({structs[func]}) {boundary_window}) AS _{func}"
        for func in exprs_by_func
        if exprs_by_func[func]
    ]
    return sliced.selectExpr(*df.columns, *neighbour_exprs).selectExpr(
        *df.columns, *(f"_{func}.*" for func in exprs_by_func if exprs_by_func[func])
    )


def with_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slice_by: str | None,
    agg_func: str,
    value_expr: str,
) -> DataFrame:
    """Add the ``sum`` or ``max`` of a value over each key's preceding rows and over all its rows.

    The new columns are ``preceding`` and ``overall``. On the first row, ``preceding`` is 0 for
    ``sum`` and null for ``max``. ``order_by`` must have no ties within a key.
    """
    if slice_by is None:
        ranged = _with_range_id(df, [*key, *order_by])
        return with_running_aggregate(
            ranged, key, order_by, "_range", agg_func, value_expr
        ).drop("_range")
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    slice_key = [*key, "_slice"]
    head_key = [*key, "IF(_is_head, NULL, _slice)"]
    with_slice_totals = df.selectExpr("*", f"{slice_by} AS _slice").selectExpr(
        "*",
        f"row_number() {over_clause(slice_key, order_by)} = 1 AS _is_head",
        f"{agg_func}({value_expr}) {over_clause(slice_key, order_by, full_frame)} AS _slice_total",
    )
    # Aggregate the slice totals on each slice's first row, then propagate to the rest of the slice.
    with_offsets = with_slice_totals.selectExpr(
        "*",
        f"{agg_func}(_slice_total) {over_clause(head_key, order_by, preceding_frame)} AS _before_slice",
        f"{agg_func}(_slice_total) {over_clause(head_key, order_by, full_frame)} AS _overall",
    )
    preceding_expr = _COMBINE_TEMPLATES[agg_func].format(
        f"first(_before_slice) {over_clause(slice_key, order_by, full_frame)}",
        f"{agg_func}({value_expr}) {over_clause(slice_key, order_by, preceding_frame)}",
    )
    return with_offsets.selectExpr(
        *df.columns,
        f"{preceding_expr} AS preceding",
        f"first(_overall) {over_clause(slice_key, order_by, full_frame)} AS overall",
    )


def _with_range_id(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by ascending ``columns`` and add the partition ID as ``_range``.

    The input is materialized because Spark reads it an extra time to sample the range bounds.
    """
    ranged = materialize(df).repartitionByRange(*columns)
    return ranged.withColumn("_range", F.spark_partition_id())
