"""Column, primary key and foreign key constraint checks that report the violating lines.

Input lines have a unique ``line_no`` and the columns of their target entity.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values, keys
from skyledger.model import Column, Entity, Link, Model
from skyledger.operators.frames import unnest
from skyledger.operators.joins import with_match_flag


def strip_padding(lines: DataFrame, entity: Entity) -> DataFrame:
    trim_exprs = (
        f"{keys.trim_char_padding(c, c.name)} AS {c.name}" for c in entity.columns
    )
    return lines.selectExpr("line_no", *trim_exprs)


def violation(column: Column) -> str:
    """Build SQL that checks an unpadded value: 'null', 'too_long', 'bad_json', or NULL if valid."""
    null_result = "string(NULL)" if column.nullable else "'null'"
    cases = [f"WHEN {column.name} IS NULL THEN {null_result}"]
    if column.width:
        cases.append(f"WHEN length({column.name}) > {column.width} THEN 'too_long'")
    if column.kind == "json":
        cases.append(f"WHEN NOT {json_values.is_json(column.name)} THEN 'bad_json'")
    return f"CASE {' '.join(cases)} END"


def find_column_violations(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per line and column whose value the target table would reject."""
    return unnest(
        strip_padding(lines, entity),
        [f"'{entity.name}' AS target_table", "line_no"],
        (
            f"'{c.name}' AS column_name, {violation(c)} AS violation"
            for c in entity.columns
        ),
    ).filter("violation IS NOT NULL")


def find_duplicate_keys(
    lines: DataFrame, target: DataFrame, entity: Entity
) -> DataFrame:
    """Return keys that appear on multiple lines or already exist in the target table."""
    key_counts = (
        strip_padding(lines, entity)
        .dropna(subset=list(entity.key))
        .groupBy(*entity.key)
        .agg(F.expr("count(*) AS line_count"), F.expr("min(line_no) AS first_line_no"))
    )
    return (
        with_match_flag(key_counts, entity.key, target.select(*entity.key), "in_target")
        .filter("line_count > 1 OR in_target")
        .selectExpr(
            f"'{entity.name}' AS target_table",
            f"{_concat_columns_expr(entity.key)} AS key_value",
            "line_count",
            "first_line_no",
            "in_target",
        )
    )


def find_orphans(
    lines: DataFrame, entity: Entity, parents: Mapping[str, DataFrame], model: Model
) -> DataFrame:
    """Return one row per line and non-null foreign key that has no match in its parent table."""
    with_parent_flags = join_parents(
        strip_padding(lines, entity), entity, parents, model
    )
    return unnest(
        with_parent_flags,
        [f"'{entity.name}' AS target_table", "line_no"],
        (
            f"'{','.join(link.columns)}' AS column_name, "
            f"IF({is_orphan(link)}, {_concat_columns_expr(link.columns)}, NULL) AS missing_key"
            for link in entity.links
        ),
    ).filter("missing_key IS NOT NULL")


def join_parents(
    lines: DataFrame, entity: Entity, parents: Mapping[str, DataFrame], model: Model
) -> DataFrame:
    """Add a ``_has_<role>`` match flag per foreign key to unpadded lines, for ``is_orphan``."""
    for link in entity.links:
        parent_keys = parents[link.parent].select(*model[link.parent].key).distinct()
        lines = with_match_flag(lines, link.columns, parent_keys, f"_has_{link.role}")
    return lines


def is_orphan(link: Link) -> str:
    return " AND ".join(
        [f"NOT _has_{link.role}", *(f"{c} IS NOT NULL" for c in link.columns)]
    )


def _concat_columns_expr(columns: Sequence[str]) -> str:
    return f"concat_ws(',', {', '.join(columns)})"
