"""Build version history from changes, tolerating duplicate and out-of-order delivery."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.records import (
    CHANGE_ORDER,
    ENTITY_KEY,
    LOAD_DATE_EXPRESSIONS,
    TEXT_KEY,
    with_hash_key,
)
from skyledger.operators.joins import (
    find_hot_key_hashes,
    lookup_join,
    split_by_key_hashes,
)
from skyledger.operators.ordered import last_per_key, over_clause, with_lag_lead
from skyledger.operators.temporal import HISTORY_SLICES

VERSION_KEY = (*ENTITY_KEY, "load_date")
_TEXT_VERSION_KEY = (*TEXT_KEY, "load_date")
CHANGE_KEY = (*VERSION_KEY, *CHANGE_ORDER)
STARTS_VERSION = "operation <> 'delete'"
SLICE_WINDOW = over_clause([*ENTITY_KEY, "slice"], ["load_date"])

# A key's history is split into time slices only if its hash bucket exceeds this row count.
MAX_UNSLICED_ROWS = 1 << 16
_KEY_BUCKET = f"pmod(xxhash64({', '.join(TEXT_KEY)}), {1 << 16})"


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key and load date, pre-aggregating before the shuffle."""
    return last_per_key(changes, VERSION_KEY, CHANGE_ORDER)


def find_collision_hashes(changes: DataFrame) -> DataFrame:
    """Return a hash of each (key, load date) pair that has multiple changes.

    Pass the result as ``collision_hashes`` so that each step doesn't have to recompute it.
    """
    return find_hot_key_hashes(changes, _TEXT_VERSION_KEY)


def _split_colliding_changes(
    changes: DataFrame, collision_hashes: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    collision_hashes = (
        find_collision_hashes(changes) if collision_hashes is None else collision_hashes
    )
    return split_by_key_hashes(changes, _TEXT_VERSION_KEY, collision_hashes)


def overruled_changes(
    changes: DataFrame, collision_hashes: DataFrame | None = None
) -> DataFrame:
    """Return the distinct superseded changes that ``deduplicate_changes`` drops.

    ``changes`` is scanned multiple times.
    """
    order, (colliding, _) = F.struct(*CHANGE_ORDER), _split_colliding_changes(
        changes, collision_hashes
    )
    order_bounds = colliding.groupBy(*_TEXT_VERSION_KEY).agg(F.min(order), F.max(order))
    conflicts = (
        order_bounds.toDF(*_TEXT_VERSION_KEY, "first", "last")
        .filter("first < last")
        .drop("first")
    )
    superseded = lookup_join(colliding, conflicts, _TEXT_VERSION_KEY).filter(
        order < F.col("last")
    )
    deduplicated = last_per_key(
        superseded, (*_TEXT_VERSION_KEY, *CHANGE_ORDER), ["received_at"]
    )
    return with_hash_key(deduplicated).select(*changes.columns)


def add_end_dates(
    deduplicated: DataFrame,
    precision: str = "second",
    lag_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``load_end_date`` (the key's next load date) and ``lag_columns`` from its previous change."""
    lead_columns = {"load_end_date": "load_date"}
    slice_by = HISTORY_SLICES[precision]
    return with_lag_lead(
        deduplicated, ENTITY_KEY, ["load_date"], slice_by, lag_columns, lead_columns
    )


def timeline(changes: DataFrame, precision: str = "second") -> DataFrame:
    """Return the deduplicated changes, including deletes, each end-dated by the key's next change."""
    return add_end_dates(deduplicate_changes(changes), precision)


def deduplicate_stored_changes(
    changes: DataFrame, collision_hashes: DataFrame | None = None
) -> DataFrame:
    """Like ``deduplicate_changes``, for input that is cheap to rescan. Shuffles only colliding rows."""
    colliding, non_colliding = _split_colliding_changes(changes, collision_hashes)
    return with_hash_key(
        non_colliding.union(last_per_key(colliding, _TEXT_VERSION_KEY, CHANGE_ORDER))
    )


def repartition_by_time_slice(
    rows: DataFrame,
    load_dates: DataFrame,
    precision: str,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Range-partition rows by source table, hash key and time ``slice`` in a single shuffle.

    The result can be end-dated over ``SLICE_WINDOW`` and written without another shuffle. To allow
    this, each slice is padded with otherwise null boundary rows at the first load dates of the key's
    previous and next slices. These come from ``load_dates``, which has the rows' keys and load dates.

    A key known to have few rows uses a single slice and needs no boundary rows. ``defaults`` maps
    columns to expressions over the other columns; a value is shuffled only if it differs from its
    default.
    """
    bucket_counts = load_dates.groupBy(F.expr(f"{_KEY_BUCKET} AS _crowded")).count()
    hot_buckets = F.broadcast(
        bucket_counts.filter(f"count > {MAX_UNSLICED_ROWS}").drop("count")
    )
    in_hot_bucket = F.expr(f"{_KEY_BUCKET} = _crowded")
    hot_key_dates = load_dates.join(hot_buckets, in_hot_bucket, "left_semi")
    slice_expr = f"{HISTORY_SLICES[precision]} AS slice"
    slice_starts = hot_key_dates.groupBy(*TEXT_KEY, F.expr(slice_expr)).agg(
        F.expr("min(load_date) AS load_date")
    )
    key_window = over_clause(TEXT_KEY, ["load_date"])
    adjacent_starts = (
        f"array(lag(load_date) {key_window}, lead(load_date) {key_window}) AS around"
    )
    boundary_rows = slice_starts.selectExpr(
        *TEXT_KEY, slice_expr, adjacent_starts
    ).selectExpr(*TEXT_KEY, "slice", "explode(array_compact(around)) AS load_date")
    sliced = (
        rows.drop("hash_key")
        .join(hot_buckets, in_hot_bucket, "left")
        .selectExpr(
            "* EXCEPT (_crowded)",
            f"nvl2(_crowded, {HISTORY_SLICES[precision]}, 0) AS slice",
        )
    )
    padded = sliced.unionByName(boundary_rows, allowMissingColumns=True)
    default_exprs = {name: F.expr(value) for name, value in (defaults or {}).items()}
    sparse = padded.withColumns(
        {name: F.nullif(name, value) for name, value in default_exprs.items()}
    )
    repartitioned = sparse.repartitionByRange(
        "source_table", F.md5("key_text"), "slice"
    )
    restored = repartitioned.withColumns(
        {name: F.coalesce(name, value) for name, value in default_exprs.items()}
    )
    return with_hash_key(restored)


def build_stored_timeline(
    changes: DataFrame,
    precision: str = "second",
    collision_hashes: DataFrame | None = None,
) -> DataFrame:
    """Like ``timeline``, for input that is cheap to rescan. ``is_first`` flags each key's first change.

    The output is range-partitioned by ``repartition_by_time_slice``.
    """
    deduplicated = deduplicate_stored_changes(changes, collision_hashes)
    defaults = {"load_date": LOAD_DATE_EXPRESSIONS[precision]}
    end_dated = repartition_by_time_slice(
        deduplicated, changes, precision, defaults
    ).selectExpr(
        *changes.columns,
        f"lead(load_date) {SLICE_WINDOW} AS load_end_date",
        f"lag(load_date) {SLICE_WINDOW} IS NULL AS is_first",
    )
    return end_dated.filter("operation IS NOT NULL")


def build_versions(changes: DataFrame, precision: str = "second") -> DataFrame:
    """Return every version of each key. A delete closes a version without opening a new one."""
    return timeline(changes, precision).filter(STARTS_VERSION)


def build_stored_versions(changes: DataFrame, precision: str = "second") -> DataFrame:
    """Like ``build_versions``, for input that is cheap to rescan. Uses ``build_stored_timeline``."""
    return (
        build_stored_timeline(changes, precision)
        .filter(STARTS_VERSION)
        .drop("is_first")
    )


def build_transitions(changes: DataFrame, precision: str = "second") -> DataFrame:
    """Return the timeline with ``old_record``, the record of the version each change closes, if any."""
    lag_columns = {"old_record": f"IF({STARTS_VERSION}, record, NULL)"}
    return add_end_dates(deduplicate_changes(changes), precision, lag_columns)


def build_closed_versions(changes: DataFrame, precision: str = "second") -> DataFrame:
    """Return the closed versions, with the operation that closed each one in ``ended_by``."""
    lag_columns = {"began": f"IF({STARTS_VERSION}, load_date, NULL)"}
    closing_changes = add_end_dates(
        deduplicate_changes(changes), precision, lag_columns
    ).filter("began IS NOT NULL")
    return closing_changes.selectExpr(
        *ENTITY_KEY,
        "began AS load_date",
        "load_date AS load_end_date",
        "operation AS ended_by",
    )
