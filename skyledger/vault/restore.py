"""Point-in-time restore of the source database from a vault."""

from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from skyledger.functions import keys
from skyledger.model import Entity
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.session import run_concurrently
from skyledger.sources.store import Store
from skyledger.vault.stored import Vault


def restore(vault: Vault, target_path: str, as_of_time: datetime) -> DataFrame:
    """Write each source table as of a timestamp, keeping only rows whose foreign keys all resolve.

    ``candidates_<table>`` holds every row valid at that time, with its ``outcome``: 'restored',
    'orphan' if a foreign key matches no valid row, or otherwise 'parent_withheld' if one matches a
    row that isn't restored. ``blocked_by`` lists the parent tables of those foreign keys.

    Returns the stored outcomes. Foreign keys must not form a cycle.
    """
    target = Store(vault.spark, target_path)

    def restore_entity(entity: Entity) -> None:
        target.replace(
            _candidates(entity.name),
            _classify_restore_rows(vault, target, entity, as_of_time),
            "outcome",
        )
        restored_df = target[_candidates(entity.name)].filter("outcome = 'restored'")
        target.replace(
            entity.name, restored_df.drop("load_date", "outcome", "blocked_by")
        )

    sorter = TopologicalSorter(
        {e.name: {link.parent for link in e.links} for e in vault.model}
    )
    sorter.prepare()
    with target.transaction():
        while ready := sorter.get_ready():
            run_concurrently(
                vault.spark,
                [partial(restore_entity, vault.model[name]) for name in ready],
            )
            sorter.done(*ready)
    return union_all(
        target[_candidates(entity.name)].selectExpr(
            f"'{entity.name}' AS source_table",
            f"{keys.key_text(entity.key_columns)} AS key_text",
            "load_date",
            "outcome",
            "blocked_by",
        )
        for entity in vault.model
    )


def _candidates(entity_name: str) -> str:
    return f"candidates_{entity_name}"


def _classify_restore_rows(
    vault: Vault, target: Store, entity: Entity, as_of_time: datetime
) -> DataFrame:
    snapshot_df = vault.packed().as_of(entity.name, as_of_time)
    checked_df = snapshot_df.selectExpr(
        "*", "FALSE AS _is_orphan", "array()::array<string> AS _blockers"
    )
    for link in entity.links:
        parent_df = target[_candidates(link.parent)].select(
            *vault.model[link.parent].key, "outcome"
        )
        fk_not_null = " AND ".join(f"{column} IS NOT NULL" for column in link.columns)
        is_blocked = f"{fk_not_null} AND NOT _parent <=> 'restored'"
        checked_df = lookup_join(
            checked_df, parent_df.toDF(*link.columns, "_parent"), link.columns, "left"
        )
        checked_df = checked_df.selectExpr(
            *snapshot_df.columns,
            f"_is_orphan OR ({fk_not_null} AND _parent IS NULL) AS _is_orphan",
            f"IF({is_blocked}, array_union(_blockers, array('{link.parent}')), _blockers) AS _blockers",
        )
    return checked_df.selectExpr(
        *snapshot_df.columns,
        """CASE WHEN _is_orphan THEN 'orphan'
                WHEN size(_blockers) > 0 THEN 'parent_withheld'
                ELSE 'restored' END AS outcome""",
        "nullif(array_join(sort_array(_blockers), ','), '') AS blocked_by",
    )
