"""Run each vault loading step in isolation, to trace a stored row to the step that produced it."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP
from skyledger.cdc.snapshot import export_to_changes
from skyledger.inputs import (
    read_input_changes,
    build_vault_from_export,
    build_vault_from_feed,
    read_input_versions,
)
from skyledger.operators.frames import union_all
from skyledger.operators.temporal import open_versions
from skyledger.sources.tables import Export
from skyledger.vault import history
from skyledger.vault.tables import link_rows


def vault_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table in the model from the export and return per-table summary statistics."""
    return build_vault_from_export(spark, data_dir, *AIRLINE_MODEL.names).summary()


def hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the eight hubs and return each key with its first-seen timestamp."""
    hub_vault = build_vault_from_feed(
        spark, data_dir, *(entity.hub for entity in AIRLINE_MODEL)
    )
    return hub_vault.rows().drop("load_end_date")


def satellite_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket satellites and return the per-attribute rows split from each wide row."""
    tickets = AIRLINE_MODEL["tickets"]
    attribute_by_satellite = {
        tickets.satellite(attribute): attribute for attribute in tickets.attributes
    }
    vault = build_vault_from_feed(spark, data_dir, *attribute_by_satellite)
    return union_all(
        vault[name].selectExpr(
            f"'{name}' AS vault_table",
            "hub_tickets_hash_key",
            "load_date",
            f"{attribute} AS value",
        )
        for name, attribute in attribute_by_satellite.items()
    )


def satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one satellite. Every change adds a row, even if the value stays null."""
    return build_vault_from_feed(spark, data_dir, "sat_flights_actual_arrival")[
        "sat_flights_actual_arrival"
    ]


def link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one link, with its link key and both hub keys."""
    return build_vault_from_feed(spark, data_dir, "link_flights_ticket_flights")[
        "link_flights_ticket_flights"
    ]


def stage_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link key and both hub keys for every foreign key in the export."""
    model = AIRLINE_MODEL.links_only()
    return link_rows(
        export_to_changes(Export(spark, data_dir, model), EXPORT_TIMESTAMP), model
    )


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of all eight links."""
    link_names = [link.name for entity in AIRLINE_MODEL for link in entity.links]
    versions_df = read_input_versions(spark, data_dir, *link_names)
    return link_rows(
        versions_df, AIRLINE_MODEL.only(*link_names), "load_date", "load_end_date"
    )


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open-ended) rows of all satellites and links."""
    vault_df = build_vault_from_feed(spark, data_dir, *AIRLINE_MODEL.names).rows()
    return open_versions(
        vault_df.filter(~vault_df.vault_table.isin([e.hub for e in AIRLINE_MODEL]))
    )


def close_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions closed by a newer version, across all source tables."""
    closed_df = history.build_closed_versions(
        read_input_changes(spark, data_dir, AIRLINE_MODEL.keys_only())
    )
    return closed_df.filter("ended_by <> 'delete'")


def close_on_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions closed by a delete, across all source tables."""
    closed_df = history.build_closed_versions(
        read_input_changes(spark, data_dir, AIRLINE_MODEL.keys_only())
    )
    return closed_df.filter("ended_by = 'delete'")
