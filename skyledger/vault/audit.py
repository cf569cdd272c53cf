"""Data quality checks and audit trails for the vault's history."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.decode import MESSAGE_DIGEST
from skyledger.cdc.latest import current_rows
from skyledger.cdc.records import CHANGE_ORDER, to_change_records, field
from skyledger.cdc.snapshot import export_to_changes
from skyledger.functions import keys, literals
from skyledger.model import Entity, Link, Model
from skyledger.operators.frames import select_once, union_all, unnest
from skyledger.operators.joins import KeyFilter, lookup_join, split_hot_keys
from skyledger.operators.ordered import with_lag_lead
from skyledger.operators.temporal import HISTORY_SLICES
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Export
from skyledger.vault.history import STARTS_VERSION, VERSION_KEY, build_transitions
from skyledger.vault.stored import Vault
from skyledger.vault.tables import key_column, link_rows, parent_column, explode_links

_CONTINUES_VERSION = f"{STARTS_VERSION} AND old_record IS NOT NULL"


def findings(vault: Vault) -> dict[str, DataFrame]:
    """Run the integrity checks on a stored vault and return the violations by check name."""
    satellites = [
        entity.satellite(name) for entity in vault.model for name in entity.attributes
    ]
    versions = vault.rows().filter(F.col("vault_table").isin(satellites))
    violations = {
        "key_problems": key_problems(vault),
        "interval_problems": interval_problems(versions, table="vault_table"),
    }
    if vault.is_loaded and any(entity.links for entity in vault.model):
        violations["orphan_links"] = orphan_links(vault.timeline(), vault.model)
    return violations


def key_problems(vault: Vault) -> DataFrame:
    """Find duplicate hub and satellite keys and dangling hub references, using only stored tables.

    Returns a ``row_count`` per ``vault_table``, ``problem``, ``hash_key`` and ``load_date``.
    """
    id_columns = ("vault_table", "hash_key", "load_date")
    stored = select_once(
        vault.rows(f"{_required_hub_references(vault.model)} AS needs"),
        *id_columns,
        "needs",
    )
    is_hub = F.col("vault_table").isin([entity.hub for entity in vault.model])
    non_link_rows = stored.filter("size(needs) < 2").withColumn(
        "version", F.when(~is_hub, stored.load_date)
    )
    unique_key = ("vault_table", "hash_key", "version")
    duplicate_candidates, _ = split_hot_keys(non_link_rows, unique_key)
    key_counts = duplicate_candidates.groupBy(*unique_key, "needs").agg(
        F.expr("min(load_date) AS load_date"), F.expr("count(*) AS row_count")
    )
    duplicates = key_counts.filter("row_count > 1").select(*id_columns, "row_count")
    references = stored.selectExpr(*id_columns, "inline(needs)")
    hub_keys = stored.filter(is_hub).selectExpr(
        "vault_table AS hub", "hash_key AS hub_key"
    )
    referenced_keys = references.select("hub_key", "hub").distinct()
    # Wrap the reference in a struct to make the comparison null-safe.
    target_expr = "struct(hub_key, hub) AS target"
    missing_keys = materialize(
        referenced_keys.join(hub_keys, referenced_keys.columns, "left_anti").selectExpr(
            target_expr
        )
    )
    dangling = KeyFilter(missing_keys, missing_keys.count()).narrow(
        references.selectExpr("*", target_expr)
    )
    violations = [
        duplicates.selectExpr("*", "'duplicate_key' AS problem"),
        dangling.groupBy(*id_columns, "problem").agg(F.expr("count(*) AS row_count")),
    ]
    return union_all(violations).select(
        "vault_table", "problem", "hash_key", "load_date", "row_count"
    )


def _required_hub_references(model: Model) -> str:
    """Build SQL listing a row's hub references, each with the problem to report if it's missing."""

    def reference_expr(problem: str, hub: str, column: str) -> str:
        return f"struct('{problem}' AS problem, '{hub}' AS hub, {column} AS hub_key)"

    empty_array = (
        "array()::array<struct<problem: string, hub: string, hub_key: string>>"
    )
    branches = [f"WHEN '{entity.hub}' THEN {empty_array}" for entity in model]
    for entity in model:
        owner_ref = reference_expr("no_hub_row", entity.hub, key_column(entity.hub))
        branches += [
            f"WHEN '{entity.satellite(a)}' THEN array({owner_ref})"
            for a in entity.attributes
        ]
        for link in entity.links:
            parent_ref = reference_expr(
                "no_other_hub_row", link.parent_hub, parent_column(entity, link)
            )
            branches.append(f"WHEN '{link.name}' THEN array({owner_ref}, {parent_ref})")
    return f"CASE table_name {' '.join(branches)} END"


def orphan_links(timeline: DataFrame, model: Model) -> DataFrame:
    """Find link rows whose parent was never loaded, and open link rows whose parent is deleted."""
    parent_names = literals.texts(
        sorted({link.parent for owner in model for link in owner.links})
    )
    parents = timeline.filter(
        f"load_end_date IS NULL AND source_table IN ({parent_names})"
    ).selectExpr(
        "hash_key AS other_hash_key", "source_table AS other_table", "operation"
    )
    links = link_rows(timeline, model, "load_date", "load_end_date")
    return (
        lookup_join(links, parents, ["other_hash_key", "other_table"], "left")
        .filter("operation IS NULL OR (load_end_date IS NULL AND operation = 'delete')")
        .selectExpr(
            "link_table",
            "link_key",
            "load_date",
            "owner_hash_key",
            "other_hash_key",
            "IF(operation IS NULL, 'no_hub_row', 'parent_deleted') AS problem",
        )
    )


def link_reassignments(changes: DataFrame, model: Model) -> DataFrame:
    """Return each reassignment of a link to another parent, with the old and new key text."""

    def parent_key_exprs(owner: Entity, link: Link) -> str:
        columns = owner.pick(link.columns)
        old_key = keys.key_text(columns, partial(field, record="old_record"))
        return f"{old_key} AS old_key, {keys.key_text(columns, field)} AS new_key"

    updates = build_transitions(changes).filter(_CONTINUES_VERSION)
    return (
        explode_links(updates, model, ["key_text", "load_date"], parent_key_exprs)
        .filter("old_key <> new_key")
        .selectExpr(
            "link_table",
            "key_text AS owner_key",
            "load_date AS changed_at",
            "old_key",
            "new_key",
        )
    )


def attribute_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per attribute changed by an update, with its old and new values as strings."""
    entity_changes = changes.filter(f"source_table = '{entity.name}'")
    return unnest(
        build_transitions(entity_changes).filter(_CONTINUES_VERSION),
        [
            *(f"{field(c)} AS {c.name}" for c in entity.key_columns),
            "load_date AS changed_at",
        ],
        (
            f"""'{column.name}' AS column_name,
                string({field(column, "old_record")}) AS old_value,
                string({field(column)}) AS new_value"""
            for column in entity.pick(entity.attributes)
        ),
    ).filter("NOT old_value <=> new_value")


def key_status(changes: DataFrame) -> DataFrame:
    """Summarize every key: load date range, version count, times created, and if it is active."""
    return (
        build_transitions(changes)
        .groupBy("source_table", "hash_key", "key_text")
        .agg(
            F.expr("min(load_date) AS load_date"),
            F.expr("max(load_date) AS last_load_date"),
            F.expr(f"count_if({STARTS_VERSION}) AS version_count"),
            F.expr(f"count_if({STARTS_VERSION} AND old_record IS NULL) AS life_count"),
            F.expr(f"bool_or({STARTS_VERSION} AND load_end_date IS NULL) AS is_live"),
        )
    )


def key_collisions(decoded: DataFrame, model: Model) -> DataFrame:
    """Find keys with multiple changes at the same load date, and the change that takes effect."""
    changes = to_change_records(
        decoded.filter("fault IS NULL"), model, "second", f"{MESSAGE_DIGEST} AS digest"
    )
    messages = changes.select(
        *VERSION_KEY, "digest", *CHANGE_ORDER, "operation"
    ).distinct()
    digest_counts = messages.groupBy(*VERSION_KEY, "digest").agg(
        F.expr("count(*) AS sent"),
        F.expr(f"max(struct({', '.join(CHANGE_ORDER)}, operation)) AS latest"),
    )
    return (
        digest_counts.groupBy(*VERSION_KEY)
        .agg(
            F.expr("sum(sent) AS change_count"),
            F.expr("count(*) AS distinct_messages"),
            F.expr("max(latest) AS winner"),
        )
        .filter("change_count > 1")
        .selectExpr(
            "source_table",
            "* EXCEPT (source_table, winner)",
            "winner.seq AS winning_seq",
            "winner.operation AS winning_operation",
        )
    )


def interval_problems(versions: DataFrame, table: str = "source_table") -> DataFrame:
    """Find stored versions that end before they start or overlap their key's next version."""
    with_next_version = with_lag_lead(
        versions,
        ["hash_key", table],
        ["load_date"],
        HISTORY_SLICES["second"],
        following={"next_load_date": "load_date"},
    )
    problem_expr = """CASE
        WHEN load_end_date < load_date THEN 'reversed'
        WHEN next_load_date IS NULL THEN NULL
        WHEN load_end_date IS NULL OR load_end_date > next_load_date THEN 'overlap' END"""
    return with_next_version.selectExpr(
        table,
        "hash_key",
        "load_date",
        "load_end_date AS stored_end_date",
        "next_load_date",
        f"{problem_expr} AS problem",
    ).filter("problem IS NOT NULL")


def reconcile_export(
    export: Export, changes: DataFrame, export_time: datetime
) -> DataFrame:
    """Find keys where an export differs from the change history as of ``export_time``."""
    mismatch_exprs = (
        f"IF({field(column, 'exported')} <=> {field(column, 'loaded')}, NULL, '{column.name}')"
        for column in export.model.kept_columns
    )
    differing_columns = (
        f"concat_ws(',', sort_array(array({', '.join(mismatch_exprs)})))"
    )
    join_keys = ["key_text", "source_table"]
    source_rows = export_to_changes(export, export_time).selectExpr(
        *join_keys, "record AS exported"
    )
    vault_rows = current_rows(
        changes.filter(f"load_date <= {literals.timestamp(export_time)}")
    )
    problem_expr = """CASE
        WHEN loaded IS NULL THEN 'missing_in_vault'
        WHEN exported IS NULL THEN 'missing_in_source'
        ELSE 'differs' END"""
    return (
        source_rows.join(
            vault_rows.selectExpr(*join_keys, "record AS loaded"), join_keys, "full"
        )
        .filter("NOT exported <=> loaded")
        .selectExpr(
            "source_table",
            "key_text",
            f"{problem_expr} AS problem",
            f"IF(exported <> loaded, {differing_columns}, NULL) AS differing_columns",
        )
    )
