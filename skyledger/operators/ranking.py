"""Exact ranks and medians without sorting an entire group in one task.

Rows are first counted per distinct value, so ties add no cost. Cumulative counts over slices of the
value range then determine the position of each value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import with_running_aggregate


def _compute_rank_offsets(
    df: DataFrame, key: Sequence[str], value_col: str, direction: str, slice_width: int
) -> DataFrame:
    counts = df.groupBy(*key, value_col).agg(F.expr("count(*) AS ties"))
    slice_by = f"floor({value_col} / {slice_width})"
    return with_running_aggregate(
        counts, key, [f"{value_col} {direction}"], slice_by, "sum", "ties"
    )


def with_rank(
    df: DataFrame, value_col: str, slice_width: int, key: Sequence[str] = ()
) -> DataFrame:
    """Add ``ahead`` (count of rows with a greater value) and ``population`` (row count) per key.

    ``value_col`` must be a non-null exact numeric column. Each task sorts the distinct values in
    one range of ``slice_width`` units at a time. ``df`` is read twice.
    """
    offsets = _compute_rank_offsets(df, key, value_col, "DESC", slice_width)
    ranks = offsets.selectExpr(
        *key, value_col, "preceding AS ahead", "overall AS population"
    )
    return lookup_join(df, ranks, [*key, value_col])


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, slice_width: int
) -> DataFrame:
    """Return the ``median`` of each key's non-null values, averaging the middle two if needed."""
    offsets = _compute_rank_offsets(
        df.filter(f"{value_col} IS NOT NULL"), key, value_col, "ASC", slice_width
    )
    middle_values = offsets.filter(
        "2 * preceding <= overall AND overall <= 2 * (preceding + ties)"
    )
    return middle_values.groupBy(*key).agg(F.expr(f"avg({value_col}) AS median"))
