"""Hub, link and satellite definitions, each a projection of its entity's history."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.cdc.records import case_by_entity, field
from skyledger.functions import keys
from skyledger.model import Entity, Link, Model
from skyledger.sources.partitions import Partitioning
from skyledger.vault.history import STARTS_VERSION

_VALIDITY_COLUMNS = {
    "load_date": "load_date",
    "load_end_date": "load_end_date",
    "record_source": "source_table",
}


@dataclass(frozen=True)
class VaultTable:
    """A table definition: its columns, as SQL expressions over history rows, and its primary key.

    History rows that fail the ``has_row`` predicate are excluded from the table.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    has_row: str = "TRUE"

    @property
    def is_hub(self) -> bool:
        return "load_end_date" not in self.columns

    @property
    def own_key(self) -> str:
        """The name of the hash key column, or of the link key column for a link."""
        return next(iter(self.columns))

    @property
    def hub_key(self) -> str:
        """The name of the column holding the owning entity's hash key."""
        return self.key[0]

    def partitioning(self, digits: int) -> Partitioning:
        return Partitioning(self.hub_key, digits=digits)

    @property
    def projection(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]


def key_column(table_name: str) -> str:
    """Return the column name for a foreign key to a hub, or for a link's own key."""
    return f"{table_name}_hash_key"


def parent_column(entity: Entity, link: Link) -> str:
    column = key_column(link.parent_hub)
    return f"parent_{column}" if link.parent_hub == entity.hub else column


def hub_table(entity: Entity) -> VaultTable:
    """Define a hub with one row per business key. A composite key is also stored as one string."""
    columns = {
        "hash_key": "hash_key",
        "record_source": "source_table",
        "load_date": "load_date",
    }
    if len(entity.key) > 1:
        columns["_".join(entity.key)] = "key_text"
    columns |= {name: field(entity[name]) for name in entity.key}
    return VaultTable(entity.hub, columns, ("hash_key",))


def satellite_table(entity: Entity, attribute: str) -> VaultTable:
    """Define a single-attribute satellite with one row per version."""
    hub_key = key_column(entity.hub)
    columns = {
        hub_key: "hash_key",
        **_VALIDITY_COLUMNS,
        attribute: field(entity[attribute]),
    }
    return VaultTable(
        entity.satellite(attribute), columns, (hub_key, "load_date"), STARTS_VERSION
    )


def link_table(entity: Entity, link: Link) -> VaultTable:
    """Define a link with one row per owner version, so a foreign key change closes the old row."""
    hub_key = key_column(entity.hub)
    columns = {
        key_column(link.name): keys.link_key(entity, link, field),
        **_VALIDITY_COLUMNS,
        hub_key: "hash_key",
        parent_column(entity, link): keys.parent_hash_key(entity, link, field),
    }
    fk_not_null = " AND ".join(
        f"{field(entity[name])} IS NOT NULL" for name in link.columns
    )
    return VaultTable(
        link.name,
        columns,
        (hub_key, "load_date"),
        f"{STARTS_VERSION} AND {fk_not_null}",
    )


def entity_tables(entity: Entity) -> list[VaultTable]:
    return [
        hub_table(entity),
        *(satellite_table(entity, attribute) for attribute in entity.attributes),
        *(link_table(entity, link) for link in entity.links),
    ]


def explode_links(
    versions_df: DataFrame,
    model: Model,
    keep_columns: list[str],
    build_columns: Callable[[Entity, Link], str],
) -> DataFrame:
    """Return one row per version and non-null link, with ``link_table`` and the given columns."""

    def build_link_struct(owner: Entity, link: Link) -> str:
        has_row = link_table(owner, link).has_row
        return f"struct('{link.name}' AS link_table, {has_row} AS is_set, {build_columns(owner, link)})"

    owner_model = Model(tuple(entity for entity in model if entity.links))
    links_expr = case_by_entity(
        owner_model,
        lambda e: f"array({', '.join(build_link_struct(e, k) for k in e.links)})",
    )
    return (
        versions_df.selectExpr(*keep_columns, f"inline({links_expr})")
        .filter("is_set")
        .drop("is_set")
    )


def link_rows(versions_df: DataFrame, model: Model, *keep_columns: str) -> DataFrame:
    """Return the rows of all links in one DataFrame with a common schema."""

    def build_columns(owner: Entity, link: Link) -> str:
        return f"""
            {keys.link_key(owner, link, field)} AS link_key,
            '{link.parent}' AS other_table,
            {keys.parent_hash_key(owner, link, field)} AS other_hash_key"""

    return explode_links(
        versions_df, model, ["hash_key AS owner_hash_key", *keep_columns], build_columns
    )


def satellite_views(versions_df: DataFrame, model: Model) -> dict[str, DataFrame]:
    """Project every satellite directly from versions that aren't stored in a vault."""
    satellites = {}
    for entity in model:
        entity_df = versions_df.filter(f"source_table = '{entity.name}'")
        tables = (satellite_table(entity, attribute) for attribute in entity.attributes)
        satellites |= {
            table.name: entity_df.selectExpr(*table.projection) for table in tables
        }
    return satellites
