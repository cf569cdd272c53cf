"""Merge changes into the change log, using partition pruning to limit reads.

The log is partitioned by source table, hash key prefix, and period (open, or the month in which the
entry was closed). A change can only fall within an entry that ends after it, so a batch reads only
its keys' buckets, and scans each one back only as far as that bucket's oldest incoming change.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.records import CHANGE_ORDER, ENTITY_KEY, TEXT_KEY, with_hash_key
from skyledger.functions import literals
from skyledger.operators import joins
from skyledger.operators.frames import union_all, unnest
from skyledger.operators.joins import (
    ApproximateKeyFilter,
    broadcast_if_small,
    lookup_join,
)
from skyledger.operators.temporal import HISTORY_SLICES
from skyledger.sources.partitions import AffectedBucket
from skyledger.vault.history import (
    SLICE_WINDOW,
    STARTS_VERSION,
    VERSION_KEY,
    add_end_dates,
    repartition_by_time_slice,
    deduplicate_stored_changes,
)
from skyledger.vault.stored import CHANGE_LOG, Vault, log_period

# The ordering columns come first, so max() over a struct of these columns picks the latest change.
CHANGE_COLUMNS = (*CHANGE_ORDER, "operation", "key_text", "record", "received_at")

_PREVIOUS_COLUMNS = {"previous_load_date": "load_date"}
_MAY_BE_FIRST = "is_first IS NOT FALSE"
# Load dates are never before 1970, so this sentinel can't collide with a real slice number.
_ALL_SLICES = -1


def affected_periods(changes: DataFrame, precision: str) -> DataFrame:
    """Return the range of each key's incoming load dates, per time slice and across all slices."""
    slices_expr = f"explode(array({HISTORY_SLICES[precision]}, {_ALL_SLICES})) AS slice"
    return with_hash_key(
        changes.selectExpr(*TEXT_KEY, "load_date", slices_expr)
        .groupBy(*TEXT_KEY, "slice")
        .agg(F.expr("min(load_date) AS since"), F.expr("max(load_date) AS until"))
    )


def read_adjacent_entries(vault: Vault, periods: DataFrame) -> Iterator[DataFrame]:
    """Yield log entries that overlap ``affected_periods``, plus each key's first entry if it is later.

    Entries are yielded in batches, to be evaluated sequentially. The batches cover disjoint buckets,
    each batch with few enough keys to filter on during the scan. Regardless of input size, no
    partition is read twice, and very few entries for unrelated keys are shuffled.

    A non-first entry that starts and ends in the same slice joins only to that slice's period. So
    however many versions a key has, a change selects the one it falls within and at most one per
    other slice.
    """
    partitioning = vault.partitioning
    start_slice = HISTORY_SLICES[vault.precision]
    end_slice = start_slice.replace("load_date", "load_end_date")
    slice_expr = f"IF({start_slice} = {end_slice} AND NOT is_first, {start_slice}, {_ALL_SLICES})"
    batches = _split_into_batches(partitioning.touched(periods, log_period("since")))
    for batch in batches:
        batch_periods = periods
        row_count = sum(bucket.rows for bucket in batch)
        if len(batches) > 1:
            bucket_literals = literals.texts(bucket for bucket, _, _ in batch)
            batch_periods = periods.filter(
                f"{partitioning.bucket} IN ({bucket_literals})"
            )
        keys = batch_periods.filter(f"slice = {_ALL_SLICES}").select(*ENTITY_KEY)
        logged = vault.read(
            CHANGE_LOG,
            ApproximateKeyFilter(keys, row_count, partitioning.within(batch)),
        )
        sliced = logged.selectExpr("*", f"{slice_expr} AS slice")
        period_lookup = broadcast_if_small(batch_periods.drop("hash_key"), row_count)
        matched = lookup_join(sliced, period_lookup, [*TEXT_KEY, "slice"]).filter(
            "(load_end_date IS NULL OR load_end_date > since) AND (load_date <= until OR is_first)"
        )
        yield with_hash_key(matched).select(
            *VERSION_KEY, "load_end_date", *CHANGE_COLUMNS, "is_first"
        )


def _split_into_batches(buckets: list[AffectedBucket]) -> list[list[AffectedBucket]]:
    batches, row_count = [[]], 0
    for bucket in buckets:
        if row_count and row_count + bucket.rows > joins.MAX_SIFTED_KEYS:
            batches.append([])
            row_count = 0
        batches[-1].append(bucket)
        row_count += bucket.rows
    return batches


def compare_logged_and_new(
    logged: DataFrame, changes: DataFrame, keep_condition: str = "TRUE"
) -> DataFrame:
    """Return the logged change (``old``) and the latest change (``new``) per key and load date.

    A logged change is a candidate for ``new`` only if it satisfies ``keep_condition``. Its successor
    need not be in ``logged``, because a placeholder row is added at its end date.
    """
    return _compared(_candidates(logged, changes, keep_condition))


def merge_log_entries(
    logged: DataFrame,
    changes: DataFrame,
    precision: str,
    collision_hashes: DataFrame | None = None,
) -> DataFrame:
    """Return the log entries that ``changes`` adds or modifies.

    Equivalent to ``compare_logged_and_new`` followed by ``find_changed_entries``, but the only wide
    shuffle is the one in ``repartition_by_time_slice``.
    """
    candidates = _candidates(
        logged, deduplicate_stored_changes(changes, collision_hashes)
    )
    compared = _compared(
        repartition_by_time_slice(candidates, _candidates(logged, changes), precision),
        "slice",
    )
    end_dated = compared.selectExpr(
        "*",
        f"lag(load_date) {SLICE_WINDOW} AS previous_load_date",
        f"lead(load_date) {SLICE_WINDOW} AS load_end_date",
    )
    return _filter_changed(end_dated, _MAY_BE_FIRST)


def _candidates(
    logged: DataFrame, changes: DataFrame, keep_condition: str = "TRUE"
) -> DataFrame:
    change_struct = f"struct({', '.join(CHANGE_COLUMNS)})"
    old_columns = (f"{change_struct} AS old", "load_end_date AS old_end", "is_first")
    null_old_columns = ("NULL AS old", "NULL AS old_end", "NULL AS is_first")
    existing = unnest(
        logged,
        (*ENTITY_KEY, "key_text"),
        [
            f"load_date, IF({keep_condition}, {change_struct}, NULL) AS new, {', '.join(old_columns)}",
            f"load_end_date AS load_date, NULL AS new, {', '.join(null_old_columns)}",
        ],
    )
    incoming = changes.selectExpr(
        *VERSION_KEY, "key_text", f"{change_struct} AS new", *null_old_columns
    )
    return union_all([existing.filter("load_date IS NOT NULL"), incoming])


def _compared(candidates: DataFrame, *extra_group_columns: str) -> DataFrame:
    aggregations = (
        F.max(column).alias(column) for column in ("new", "old", "old_end", "is_first")
    )
    return candidates.groupBy(*VERSION_KEY, *extra_group_columns).agg(*aggregations)


def find_changed_entries(
    compared: DataFrame, precision: str, may_be_first: str = _MAY_BE_FIRST
) -> DataFrame:
    """End-date the output of ``compare_logged_and_new`` and return the new or changed entries.

    ``old_period`` is the log period that previously held the entry, or null for a new entry.
    """
    return _filter_changed(
        add_end_dates(compared, precision, _PREVIOUS_COLUMNS), may_be_first
    )


def _filter_changed(end_dated: DataFrame, may_be_first: str) -> DataFrame:
    was_version = f"old.{STARTS_VERSION}"
    is_version = f"new.{STARTS_VERSION}"
    action = f"""CASE
        WHEN ({was_version}) IS NOT TRUE THEN IF({is_version}, 'added', NULL)
        WHEN NOT {is_version} THEN 'removed'
        WHEN NOT (new.record = old.record AND load_end_date <=> old_end) THEN 'changed' END"""
    return (
        end_dated.selectExpr(
            "*", f"previous_load_date IS NULL AND ({may_be_first}) AS now_first"
        )
        .filter("new IS NOT NULL")
        .filter(
            "NOT (new <=> old AND load_end_date <=> old_end AND now_first <=> is_first)"
        )
        .selectExpr(
            *VERSION_KEY,
            "load_end_date",
            "new.*",
            "now_first AS is_first",
            "now_first AND is_first IS NOT TRUE AS starts_hub_row",
            f"{action} AS action",
            f"IF({was_version}, old_end, NULL) AS old_end_date",
            "FALSE AS is_vacated",
            f"IF(old IS NULL, NULL, {log_period('old_end')}) AS old_period",
        )
    )
