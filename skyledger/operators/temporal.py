"""Temporal operators on versioned rows, valid over ``[load_date, load_end_date)``.

A null ``load_end_date`` marks an open version. Versions of the same key don't overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import (
    lookup_join,
    conditional_lookup_join,
    split_hot_keys,
)
from skyledger.operators.ordered import MAX_WINDOW_ROWS, over_clause

# ``slice_by`` expressions for the operators in ``ordered``. A key has at most one version per
# load date, so a slice holds at most 2^16 or 2^19 rows regardless of data volume.
HISTORY_SLICES = {
    "second": "shiftright(unix_seconds(load_date), 16)",
    "millisecond": "shiftright(unix_millis(load_date), 19)",
}

# A key with more versions than this is hot, and is split into cells (time bins) of about this size.
VERSIONS_PER_CELL = 32

# Additional join key for temporal joins. All rows of a non-hot key fall into a single cell.
_CELL_KEY = ("_slice", "_cell")
_SLICE_EXPR = "IF(_grid IS NULL, 0, _slice) AS _slice"


def open_versions(versions: DataFrame) -> DataFrame:
    return versions.filter("load_end_date IS NULL")


def is_valid_at(time: str) -> str:
    return (
        f"(load_date <= {time} AND (load_end_date IS NULL OR load_end_date > {time}))"
    )


def as_of_join(
    rows: DataFrame, time: str, versions: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join each row to the version of its key that is valid at the row's ``time``.

    ``versions`` is read twice.
    """
    grids = _build_time_grids(versions, on)
    is_valid = f"_start <= {time} AND (_end IS NULL OR _end > {time})"
    probes = conditional_lookup_join(rows, grids, on, is_valid, "left").selectExpr(
        *rows.columns, _SLICE_EXPR, f"{_cell(time)} AS _cell"
    )
    joined = conditional_lookup_join(
        probes,
        _explode_to_cells(versions, grids, on),
        [*on, *_CELL_KEY],
        is_valid,
        "left",
    )
    return joined.drop(*_CELL_KEY, "_start", "_end")


def overlap_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join versions whose validity intervals overlap, and narrow the validity to the intersection.

    ``on`` is the key of ``right``, which is read twice.
    """
    grids = _build_time_grids(right, on)
    start = "greatest(load_date, _start)"
    end = "least(load_end_date, _end)"
    overlaps = f"({end} IS NULL OR {start} < {end})"
    probes = conditional_lookup_join(left, grids, on, overlaps, "left").selectExpr(
        *left.columns, "_grid", _SLICE_EXPR, _explode_cells_expr()
    )
    # A pair matches in every shared cell. Keep only the overlap's first cell to avoid duplicates.
    join_condition = f"{overlaps} AND _cell = {_cell(start)}"
    joined = conditional_lookup_join(
        probes, _explode_to_cells(right, grids, on), [*on, *_CELL_KEY], join_condition
    )
    intersected = joined.withColumns(
        {"load_date": F.expr(start), "load_end_date": F.expr(end)}
    )
    return intersected.drop(*_CELL_KEY, "_grid", "_start", "_end")


def _build_time_grids(versions: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the time range and cell grid for each slice of a hot key's history.

    A join can then scan a hot key's slices and one cell's versions instead of its full history.
    """
    slices = versions.groupBy(*on, F.expr(f"{HISTORY_SLICES['second']} AS _slice")).agg(
        F.expr("min(load_date) AS _start"),
        F.expr("max_by(load_end_date, load_date) AS _end"),
        F.expr("unix_micros(min(load_date)) AS first"),
        F.expr("unix_micros(max(load_date)) AS last"),
        F.expr("count(*) AS size"),
    )
    width_expr = f"(last - first) DIV ceil(size / {VERSIONS_PER_CELL}) + 1 AS width"
    return (
        slices.selectExpr(
            "*", f"sum(size) {over_clause(on)} > {VERSIONS_PER_CELL} AS is_busy"
        )
        .filter("is_busy")
        .selectExpr(
            *on,
            "_slice",
            "_start",
            "_end",
            f"struct(first, last, {width_expr}) AS _grid",
        )
    )


def _explode_to_cells(
    versions: DataFrame, grids: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Explode each version into one row per cell it covers within its own slice."""
    data_cols = [c for c in versions.columns if c not in ("load_date", "load_end_date")]
    sliced = versions.selectExpr("*", f"{HISTORY_SLICES['second']} AS _slice")
    return lookup_join(sliced, grids, [*on, "_slice"], "left").selectExpr(
        *data_cols,
        _SLICE_EXPR,
        _explode_cells_expr(),
        "load_date AS _start",
        "load_end_date AS _end",
    )


def _cell(time: str) -> str:
    """Build SQL for the cell index nearest to ``time``: the last for null, 0 without a grid."""
    clamped = f"greatest(least(unix_micros({time}), _grid.last), _grid.first)"
    return f"coalesce(({clamped} - _grid.first) DIV _grid.width, 0)"


def _explode_cells_expr() -> str:
    return f"explode(sequence({_cell('load_date')}, {_cell('load_end_date')})) AS _cell"


def merge_adjacent_versions(
    versions: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions that have identical values.

    Both input and output have a ``version_count``, so the merge is idempotent. Hot keys are merged
    within time slices first; only the first and last run of each slice are compared across slices.
    ``versions`` is read more than once and must be cheap to rescan.
    """
    slice_by = HISTORY_SLICES["second"]
    hot, cold = split_hot_keys(versions, key, MAX_WINDOW_ROWS)
    runs = _merge_within_groups(
        hot.selectExpr("*", f"{slice_by} AS _group"), key, value_cols
    )
    runs = runs.withColumn("_group", F.expr("IF(_is_edge, NULL, _group)")).drop(
        "_is_edge"
    )
    regrouped = runs.union(cold.selectExpr("*", "NULL AS _group").select(*runs.columns))
    return _merge_within_groups(regrouped, key, value_cols).drop("_group", "_is_edge")


def _merge_within_groups(
    versions: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    window = over_clause([*key, "_group"], ["load_date"])
    running_window = over_clause(
        [*key, "_group"], ["load_date"], "ROWS UNBOUNDED PRECEDING"
    )
    values_sql = ", ".join(value_cols)
    start = f"struct(load_date AS at, {values_sql})"
    end = f"struct(load_end_date AS at, {values_sql})"
    flagged = versions.selectExpr(
        "*",
        f"NOT lag({end}) {window} <=> {start} AS _starts",
        f"NOT lead({start}) {window} <=> {end} AS _ends",
        f"lead(load_date) {window} IS NULL AS _is_last",
        f"sum(version_count) {running_window} AS _counted",
    )
    runs = flagged.selectExpr(
        "*",
        f"max(IF(_starts, load_date, NULL)) {running_window} AS _run_start",
        f"max(IF(_starts, _counted - version_count, NULL)) {running_window} AS _counted_before",
    )
    return runs.filter("_ends").selectExpr(
        *key,
        "_run_start AS load_date",
        "load_end_date",
        *value_cols,
        "_counted - _counted_before AS version_count",
        "_group",
        "_is_last OR _counted_before = 0 AS _is_edge",
    )
