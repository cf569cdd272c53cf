"""Validate an export against all rules of its model, and load only the valid rows into a vault."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values, keys
from skyledger.model import Entity
from skyledger.operators.frames import union_all
from skyledger.operators.joins import with_match_flag
from skyledger.quality import rules
from skyledger.session import run_concurrently
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import Store
from skyledger.sources.tables import Export
from skyledger.vault.load import load_tables
from skyledger.vault.stored import Vault


def check_and_load(
    export: Export, findings_path: str, vault: Vault, load_time: datetime
) -> DataFrame:
    """Load valid rows and report ``violations`` per rule, with ``row_count`` and ``hub_rows``.

    Failing rows are first written to ``offending_<table>``, with the violated rules in ``broken``.
    Rows that violate only foreign key rules are still loaded, since the parent may arrive late.
    """
    model = export.model
    scratch = ScratchDir(export.spark)
    findings = Store(export.spark, findings_path)
    tables = {
        entity.name: export[entity.name].selectExpr(
            *(
                f"{keys.trim_char_padding(c, c.name)} AS {c.name}"
                for c in entity.columns
            )
        )
        for entity in model
    }

    def validate_entity(entity: Entity) -> DataFrame:
        df = tables[entity.name]
        duplicate_keys = (
            df.groupBy(*entity.key).agg(F.expr("count(*) AS _rows")).filter("_rows > 1")
        )
        df = with_match_flag(
            df, entity.key, duplicate_keys.drop("_rows"), "_shares_key"
        )
        df = rules.join_parents(df, entity, tables, model)
        violations = ", ".join(
            f"IF({predicate}, {rule}, NULL)"
            for rule, predicate in _rules(entity).items()
        )
        df = scratch.keep(
            df.selectExpr(
                *entity.column_names, f"array_compact(array({violations})) AS broken"
            )
        )
        findings.replace(f"offending_{entity.name}", df.filter("size(broken) > 0"))
        return df

    with findings.transaction():
        validated = run_concurrently(
            export.spark, [partial(validate_entity, entity) for entity in model]
        )
    loadable = (
        df.filter("forall(broken, b -> b.rule = 'reference')") for df in validated
    )
    loadable = Export(
        export.spark, export.folder, model, dict(zip(model.names, loadable))
    )
    load_tables(vault, loadable, load_time)
    return union_all(
        _summarize_violations(df, entity, vault) for df, entity in zip(validated, model)
    )


def _rules(entity: Entity) -> dict[str, str]:
    """Map each rule, as a SQL struct of its kind and columns, to its violation predicate."""

    def build_rule(kind: str, *names: str) -> str:
        ordered_names = ",".join(name for name in entity.column_names if name in names)
        return f"struct('{kind}' AS rule, '{ordered_names}' AS column_names)"

    predicates = {build_rule("key", *entity.key): "_shares_key"}
    for column in entity.columns:
        name = column.name
        if not column.nullable:
            predicates[build_rule("not_null", name)] = f"{name} IS NULL"
        if column.width:
            predicates[build_rule("width", name)] = f"length({name}) > {column.width}"
        if column.kind == "json":
            predicates[build_rule("json", name)] = (
                f"{name} IS NOT NULL AND NOT {json_values.is_json(name)}"
            )
    return predicates | {
        build_rule("reference", *link.columns): rules.is_orphan(link)
        for link in entity.links
    }


def _summarize_violations(
    validated: DataFrame, entity: Entity, vault: Vault
) -> DataFrame:
    count_exprs = ", ".join(
        f"struct({rule} AS checked, count_if(array_contains(broken, {rule})) AS violations)"
        for rule in _rules(entity)
    )
    counts = validated.selectExpr(
        "count(*) AS row_count", f"array({count_exprs}) AS tallies"
    )
    return counts.selectExpr("row_count", "inline(tallies)").select(
        F.lit(entity.name).alias("source_table"),
        "checked.*",
        "row_count",
        "violations",
        vault[entity.hub].selectExpr("count(*)").scalar().alias("hub_rows"),
    )
