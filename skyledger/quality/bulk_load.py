"""Insert uploaded lines under the source database's constraints, and quarantine rejected lines."""

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import literals
from skyledger.model import Entity, Model
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.quality import rules
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store
from skyledger.sources.tables import Export

UPLOADS_TABLE = "uploads"


def bulk_load(
    export: Export, uploads: Mapping[str, DataFrame], target_path: str
) -> DataFrame:
    """Append valid lines to stored copies of their tables, and return every line's outcome.

    A table is copied from the export on its first load. Parents are loaded before their children.
    Rejected lines are appended to ``rejected_<table>`` with an ``upload_id``, a hash of the entire
    upload. ``UPLOADS_TABLE`` records these IDs, so a resubmitted upload isn't quarantined twice.
    """
    model = export.model
    store = Store(export.spark, target_path)

    new_upload_ids = []

    def read_table(name: str) -> DataFrame:
        return store[name] if name in store else export[name]

    def load_entity(entity: Entity) -> DataFrame:
        if entity.name not in store:
            store.replace(entity.name, export[entity.name])
        tables = {
            name: read_table(name)
            for name in (entity.name, *(link.parent for link in entity.links))
        }
        validated = materialize(
            validate_lines(uploads[entity.name], entity, tables, model)
        )
        store.append(
            entity.name,
            validated.filter("outcome = 'accepted'").select(*entity.column_names),
        )
        upload_id = _compute_upload_id(validated.drop("outcome"), entity)
        if (
            UPLOADS_TABLE not in store
            or store[UPLOADS_TABLE].filter(F.col("upload_id") == upload_id).isEmpty()
        ):
            with_upload_id = validated.withColumn("upload_id", F.lit(upload_id))
            store.append(
                f"rejected_{entity.name}",
                with_upload_id.filter("outcome <> 'accepted'"),
            )
            new_upload_ids.append(upload_id)
        return validated.selectExpr(
            f"'{entity.name}' AS target_table", "line_no", "outcome"
        )

    sorter = TopologicalSorter(
        {
            name: {link.parent for link in model[name].links} & set(uploads)
            for name in uploads
        }
    )
    sorter.prepare()
    outcomes = []
    with store.transaction():
        while ready := sorter.get_ready():
            outcomes += run_concurrently(
                export.spark, [partial(load_entity, model[name]) for name in ready]
            )
            sorter.done(*ready)
        if new_upload_ids:
            upload_ids_sql = (
                f"SELECT explode(array({literals.texts(new_upload_ids)})) AS upload_id"
            )
            store.append(UPLOADS_TABLE, export.spark.sql(upload_ids_sql))
    return union_all(outcomes)


def _compute_upload_id(lines: DataFrame, entity: Entity) -> str:
    digest_expr = "hex(bit_xor(xxhash64(to_json(struct(*)))))"
    count, digest = lines.selectExpr("count(*)", digest_expr).first()
    return f"{entity.name}-{count}-{digest or 0}"


def validate_lines(
    lines: DataFrame, entity: Entity, tables: Mapping[str, DataFrame], model: Model
) -> DataFrame:
    """Strip padding and add an ``outcome``. Only the first valid line per key is accepted."""
    violations = ", ".join(map(rules.violation, entity.columns))
    any_orphan = " OR ".join(map(rules.is_orphan, entity.links)) or "FALSE"
    rejection_reason = f"""CASE
        WHEN coalesce({violations}) IS NOT NULL THEN 'bad_column'
        WHEN {any_orphan} THEN 'orphan'
        WHEN _in_target THEN 'duplicate_key' END"""
    checked = rules.join_parents(
        rules.strip_padding(lines, entity), entity, tables, model
    )
    existing_keys = tables[entity.name].select(*entity.key)
    checked = rules.with_match_flag(
        checked, entity.key, existing_keys, "_in_target"
    ).selectExpr("line_no", *entity.column_names, f"{rejection_reason} AS _refusal")
    first_valid_lines = checked.groupBy(*entity.key).agg(
        F.expr("min(line_no) FILTER (WHERE _refusal IS NULL) AS _winner")
    )
    return lookup_join(checked, first_valid_lines, entity.key, "left").selectExpr(
        "line_no",
        *entity.column_names,
        "coalesce(_refusal, IF(line_no = _winner, 'accepted', 'duplicate_key')) AS outcome",
    )
