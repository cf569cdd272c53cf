"""Bitemporal history: track arrival time alongside valid time so past reports can be reproduced.

A bitemporal row is a version as it was known during an interval of arrival time. It depends only on
the change that starts the version and the next known change. An arriving change becomes adjacent to
the nearest earlier and later changes already received, so it produces at most two bitemporal rows
and the history never has to be recomputed per point in time.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.records import (
    CHANGE_ORDER,
    MESSAGE_KEY,
    TEXT_KEY,
    select_entity_rows,
    with_hash_key,
)
from skyledger.functions import literals
from skyledger.model import Entity, Model
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join, split_hot_keys
from skyledger.operators.nearest import nearest_not_greater
from skyledger.operators.ordered import (
    first_per_key,
    over_clause,
    with_lag_lead,
    with_running_aggregate,
)
from skyledger.operators.temporal import HISTORY_SLICES, is_valid_at
from skyledger.session import run_concurrently
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import Store
from skyledger.vault.history import STARTS_VERSION

BITEMPORAL_COLUMNS = (
    "source_table",
    "key_text",
    "load_date",
    "load_end_date",
    *MESSAGE_KEY,
    "known_from",
    "known_to",
)

# For keys with at most this many changes, each change is compared directly with all later ones.
FEW_CHANGES = 16

_CHANGE_ID_COLUMNS = (*TEXT_KEY, *CHANGE_ORDER)
_VERSION_START_KEY = (*TEXT_KEY, "position")


def bitemporal_table_name(entity_name: str) -> str:
    return f"beliefs_{entity_name}"


def write_bitemporal_tables(
    changes: DataFrame, model: Model, store: Store, precision: str = "second"
) -> None:
    """Overwrite each entity's bitemporal table, including its typed columns, in a single commit."""

    def write_entity(entity: Entity) -> None:
        entity_rows = select_entity_rows(keyed_rows, entity).sortWithinPartitions(
            "known_to", "load_end_date"
        )
        store.replace(bitemporal_table_name(entity.name), entity_rows)

    with ScratchDir(store.spark) as scratch, store.refresh().transaction():
        bitemporal_rows = beliefs(changes, scratch, precision).drop("hash_key")
        keyed_rows = with_hash_key(scratch.keep(bitemporal_rows, "source_table"))
        run_concurrently(
            store.spark, [partial(write_entity, entity) for entity in model]
        )


def as_known(
    store: Store, entity_name: str, valid_at: datetime, known_at: datetime
) -> DataFrame:
    """Return an entity's rows valid at ``valid_at``, based on changes received by ``known_at``."""
    known_at_sql = literals.timestamp(known_at)
    was_known = f"known_from <= {known_at_sql} AND (known_to IS NULL OR known_to > {known_at_sql})"
    was_valid = is_valid_at(literals.timestamp(valid_at))
    return store[bitemporal_table_name(entity_name)].filter(
        f"{was_known} AND {was_valid}"
    )


def find_late_corrections(
    store: Store, model: Model, report_time: datetime
) -> DataFrame:
    """Find keys whose state as reported at ``report_time`` was corrected by late-arriving changes.

    ``correction`` is 'missed' if the report lacked the row, 'deleted' if it should not have
    included the row, and 'outdated' if a different change was actually in effect.
    """

    def find_entity_corrections(entity: Entity) -> DataFrame:
        join_keys = ["source_table", "key_text"]
        change_id = "struct(load_date, topic, seq)"
        reported, actual = (
            as_known(store, entity.name, report_time, known_at).selectExpr(
                *join_keys, f"{change_id} AS {alias}"
            )
            for alias, known_at in (("reported", report_time), ("actual", datetime.max))
        )
        return (
            reported.join(actual, join_keys, "full")
            .filter("NOT reported <=> actual")
            .selectExpr(
                *join_keys,
                "nvl2(reported, nvl2(actual, 'outdated', 'deleted'), 'missed') AS correction",
                "reported.load_date AS reported_load_date",
                "actual.load_date",
            )
        )

    return union_all(map(find_entity_corrections, model))


def beliefs(
    changes: DataFrame, scratch: ScratchDir, precision: str = "second"
) -> DataFrame:
    """Build bitemporal rows: one per version and end date it has had, with when that was known.

    ``known_to`` is null for rows that are still current knowledge. Changes received at the same
    instant take effect together, and a duplicate change counts from its first arrival.
    """
    staged = scratch.keep(
        changes.select(
            *_CHANGE_ID_COLUMNS, "load_date", "received_at", "operation", "record"
        )
    )
    hot_key_rows, small_key_rows = split_hot_keys(staged, TEXT_KEY, FEW_CHANGES)
    combined = union_all(
        [
            _bitemporal_rows_for_small_keys(small_key_rows),
            _bitemporal_rows_for_hot_keys(hot_key_rows, scratch, precision),
        ]
    )
    nonempty_intervals = combined.filter("NOT load_end_date <=> load_date")
    return with_hash_key(nonempty_intervals).select(
        *BITEMPORAL_COLUMNS, "hash_key", "record"
    )


def _bitemporal_rows_for_small_keys(changes: DataFrame) -> DataFrame:
    """Build bitemporal rows by comparing each change with all later changes of its key.

    An end date applies from the first arrival of that date until an earlier end date arrives.
    """
    deduplicated = first_per_key(
        changes.repartition(*TEXT_KEY), _CHANGE_ID_COLUMNS, ["received_at"]
    )
    following_window = over_clause(
        TEXT_KEY, CHANGE_ORDER, "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    )
    later_changes = (
        f"collect_list(struct(load_date, received_at)) {following_window} AS later"
    )
    end_dates = (
        "explode(array_append(array_distinct(later.load_date), NULL)) AS load_end_date"
    )
    first_arrival_expr = "array_min(filter(later, other -> {}).received_at)".format
    end_arrival = first_arrival_expr("other.load_date = load_end_date")
    earlier_end_arrival = first_arrival_expr(
        "other.load_date < load_end_date OR load_end_date IS NULL"
    )
    return (
        deduplicated.selectExpr("*", later_changes)
        .filter(STARTS_VERSION)
        .selectExpr("*", end_dates)
        .selectExpr("*", f"greatest(received_at, {end_arrival}) AS known_from")
        .selectExpr("*", f"{earlier_end_arrival} AS known_to")
        .filter("(known_to <= known_from) IS NOT TRUE")
        .select(*BITEMPORAL_COLUMNS, "record")
    )


def _bitemporal_rows_for_hot_keys(
    changes: DataFrame, scratch: ScratchDir, precision: str
) -> DataFrame:
    deduplicated = first_per_key(changes, _CHANGE_ID_COLUMNS, ["received_at"])
    slices = HISTORY_SLICES[precision]
    numbered = with_running_aggregate(
        deduplicated, TEXT_KEY, CHANGE_ORDER, None, "sum", "1"
    )
    numbered = scratch.keep(numbered.withColumnRenamed("preceding", "position"))
    arrivals = numbered.selectExpr(
        *_VERSION_START_KEY,
        "overall AS size",
        "received_at AS value",
        "load_date AS payload",
    )
    neighbours = nearest_not_greater(arrivals, TEXT_KEY, scratch)
    adjacent_pairs = neighbours.filter("side > 0 OR found IS NOT NULL").selectExpr(
        *TEXT_KEY,
        "IF(side > 0, position, found.position) AS position",
        "IF(side > 0, found.payload, payload) AS load_end_date",
        "value",
    )
    end_dates = adjacent_pairs.groupBy(*_VERSION_START_KEY, "load_end_date").agg(
        F.min("value").alias("known_from")
    )
    end_date_slices = slices.replace("load_date", "load_end_date")
    lead_columns = {"known_to": "known_from"}
    known_intervals = with_lag_lead(
        end_dates,
        _VERSION_START_KEY,
        ["known_from"],
        end_date_slices,
        following=lead_columns,
    )
    return lookup_join(
        known_intervals, numbered.filter(STARTS_VERSION), _VERSION_START_KEY
    ).select(*BITEMPORAL_COLUMNS, "record")
