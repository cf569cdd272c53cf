"""Entry points for vault jobs that run against a directory of airline tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP, RUN_TIMESTAMP
from skyledger.cdc import decode
from skyledger.cdc.records import ENTITY_KEY, MESSAGE_KEY, field, select_entity_rows
from skyledger.functions import literals
from skyledger.inputs import (
    read_input_changes,
    build_vault_from_export,
    read_input_feed,
    build_vault_from_feed,
    read_input_versions,
)
from skyledger.model import Model
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import ScratchDir, materialize
from skyledger.sources.store import Store, write_table
from skyledger.sources.tables import (
    Export,
    feed_path,
    read_erasure_requests,
    table_path,
)
from skyledger.vault import (
    audit,
    bitemporal,
    derived,
    erasure,
    history,
    load,
    repair,
    restore,
)
from skyledger.vault.lookup import key_history
from skyledger.vault.stored import Vault
from skyledger.vault.tables import key_column, satellite_views

LOOK_BACK_TIME = datetime(2025, 4, 1, tzinfo=UTC)
RESTORE_TIME = datetime(2025, 4, 15, tzinfo=UTC)
FIRST_SNAPSHOT_DAY = date(2025, 3, 1)
LOOKUP_TIME = datetime(2025, 4, 30, tzinfo=UTC)
BAD_LOAD_WINDOW = (datetime(2025, 4, 26, tzinfo=UTC), datetime(2025, 4, 27, tzinfo=UTC))

_BEFORE_EXPORT = f"received_at < {literals.timestamp(EXPORT_TIMESTAMP)}"

# A second schema for the same loader: orders and the customers who placed them.
SALES_DECLARATION = {
    "entities": [
        {
            "name": "customer",
            "key": ["c_custkey"],
            "columns": {"c_custkey": "bigint", "c_name": "string?"},
        },
        {
            "name": "orders",
            "key": ["o_orderkey"],
            "columns": {
                "o_orderkey": "bigint",
                "o_custkey": "bigint?",
                "o_orderstatus": "string?",
                "o_totalprice": "double?",
            },
            "attributes": ["o_orderstatus", "o_totalprice"],
            "links": [
                {
                    "name": "link_orders_customer",
                    "parent": "customer",
                    "columns": ["o_custkey"],
                }
            ],
        },
    ]
}


def _load_full_vault(spark: SparkSession, data_dir: str) -> Vault:
    return load.load_feed(spark, feed_path(data_dir), ScratchDir(spark).path("vault"))


def vault_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 43 tables from the feed and return their rows."""
    return _load_full_vault(spark, data_dir).rows()


def vault_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 43 tables from the export and return their rows."""
    return build_vault_from_export(spark, data_dir, *AIRLINE_MODEL.names).rows()


def vault_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pre-export messages, merge the remaining ones, and return the affected versions."""
    vault = Vault(spark, ScratchDir(spark).path("vault"))
    feed = read_input_feed(spark, data_dir)
    load.merge_feed(vault, feed.filter(_BEFORE_EXPORT))
    return load.merge_feed(vault, feed.filter(f"NOT {_BEFORE_EXPORT}"))


def vault_export_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, repair it from the export, and return each version with its key's repair."""
    vault = _load_full_vault(spark, data_dir)
    repair.repair_from_export(vault, Export(spark, data_dir), EXPORT_TIMESTAMP)
    repairs = vault.timeline().filter(f"topic = '{repair.REPAIR_TOPIC}'")
    repairs = repairs.selectExpr(*ENTITY_KEY, "operation AS repair")
    return lookup_join(vault.version_spans(), repairs, ENTITY_KEY, "left").drop(
        "hash_key"
    )


def cdc_dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, repair and replay its quarantined messages, and return each one's outcome."""
    amount_fields = ", ".join(
        field(column) for column in AIRLINE_MODEL.columns if column.kind == "decimal"
    )
    return repair.replay_quarantine(_load_full_vault(spark, data_dir)).selectExpr(
        *MESSAGE_KEY,
        "fault",
        "remaining_fault",
        "source_table",
        "operation",
        "key_text",
        "load_date",
        f"IF({history.STARTS_VERSION}, coalesce({amount_fields}), NULL) AS amount",
        "starts_version",
        "load_end_date",
    )


def vault_erase_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply passenger erasure requests at export time, resume loading, and return ticket history."""
    vault = Vault(spark, ScratchDir(spark).path("vault"))
    feed = read_input_feed(spark, data_dir)
    load.merge_feed(vault, feed.filter(_BEFORE_EXPORT))
    erasure.erase_passengers(
        vault, read_erasure_requests(spark, table_path(data_dir, "erasure_requests"))
    )
    load.merge_feed(vault, feed.filter(f"NOT {_BEFORE_EXPORT}"))
    return vault.history("tickets").selectExpr(
        "hash_key",
        "load_date",
        "load_end_date",
        *AIRLINE_MODEL["tickets"].column_names,
        "passenger_id IS NULL AS erased",
    )


def vault_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history stored as of ``LOOKUP_TIME`` for keys that receive changes from then on."""
    vault = Vault(spark, ScratchDir(spark).path("vault"), key_digits=1)
    feed = read_input_feed(spark, data_dir)
    before_lookup = f"received_at < {literals.timestamp(LOOKUP_TIME)}"
    load.merge_feed(vault, feed.filter(before_lookup))
    incoming = decode.read_changes(
        feed.filter(f"NOT {before_lookup}"), AIRLINE_MODEL.keys_only()
    )
    return key_history(vault, incoming)


def _build_bitemporal_store(spark: SparkSession, data_dir: str, model: Model) -> Store:
    store = Store(spark, ScratchDir(spark).path("beliefs"))
    bitemporal.write_bitemporal_tables(
        read_input_changes(spark, data_dir, model), model, store
    )
    return store


def vault_bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bitemporal history: every version as known at each point in the feed."""
    store = _build_bitemporal_store(spark, data_dir, AIRLINE_MODEL)
    return union_all(
        store[name].select(*bitemporal.BITEMPORAL_COLUMNS) for name in store.names
    )


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose state as reported at ``LOOK_BACK_TIME`` was corrected by late changes."""
    model = AIRLINE_MODEL.keys_only()
    return bitemporal.find_late_corrections(
        _build_bitemporal_store(spark, data_dir, model), model, LOOK_BACK_TIME
    )


def source_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the source tables as of ``RESTORE_TIME`` and return the outcome for each valid row."""
    vault = build_vault_from_feed(spark, data_dir, *AIRLINE_MODEL.names)
    return restore.restore(vault, ScratchDir(spark).path("restored"), RESTORE_TIME)


def _entity_history(spark: SparkSession, data_dir: str, entity_name: str) -> DataFrame:
    return build_vault_from_feed(spark, data_dir, entity_name).history(entity_name)


def vault_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the booking hub and satellites, and rebuild every booking version from them."""
    return _entity_history(spark, data_dir, "bookings")


def vault_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket hub, satellites and booking link, and rebuild every version from them."""
    return _entity_history(spark, data_dir, "tickets")


def vault_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport hub and satellites, and rebuild every airport version from them."""
    return _entity_history(spark, data_dir, "airports")


def vault_aircrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the aircraft hub and satellites, and rebuild every aircraft version from them."""
    return _entity_history(spark, data_dir, "aircrafts")


def vault_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seat hub, satellite and aircraft link, and rebuild every version from them."""
    return _entity_history(spark, data_dir, "seats")


def vault_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight hub, satellites and three links, and rebuild every version from them."""
    return _entity_history(spark, data_dir, "flights")


def vault_ticket_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segment hub, satellites and two links, and rebuild every version from them."""
    return _entity_history(spark, data_dir, "ticket_flights")


def vault_boarding_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the boarding pass hub, satellites and link, and rebuild every version from them."""
    return _entity_history(spark, data_dir, "boarding_passes")


def vault_declared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and customers into a separate vault, and rebuild the orders from it."""
    model = Model.from_dict(SALES_DECLARATION)
    vault = load.load_export(
        spark, data_dir, ScratchDir(spark).path("vault"), EXPORT_TIMESTAMP, model
    )
    customers = vault.current("customer").selectExpr(
        "hash_key AS customer_hash_key", "c_name"
    )
    return lookup_join(
        vault.history("orders"), customers, ["customer_hash_key"], "left"
    ).selectExpr(
        "o_orderkey",
        "hash_key AS order_hash_key",
        "load_date",
        "o_orderstatus",
        "o_totalprice",
        "customer_link_key AS link_key",
        "customer_hash_key",
        "c_name",
    )


def vault_millisecond_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions at millisecond precision, including those lost at second precision."""
    changes = decode.read_changes(
        read_input_feed(spark, data_dir), AIRLINE_MODEL.keys_only(), "millisecond"
    )
    versions = history.build_versions(changes, "millisecond")
    return versions.select(
        "source_table", "hash_key", "load_date", "load_end_date", "seq"
    )


def vault_add_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``edited_by`` ticket satellite to a loaded vault and return the new satellite."""
    vault = build_vault_from_feed(spark, data_dir, "tickets")
    vault = load.add_satellite(
        vault, read_input_feed(spark, data_dir), "tickets", "edited_by", "string"
    )
    return vault["sat_tickets_edited_by"].withColumnRenamed(
        "hub_tickets_hash_key", "hash_key"
    )


def vault_orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link rows whose parent was never loaded or has been deleted."""
    model = AIRLINE_MODEL.links_only()
    timeline = materialize(history.timeline(read_input_changes(spark, data_dir, model)))
    return audit.orphan_links(timeline, model)


def vault_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with multiple changes in the same second, and the change that takes precedence."""
    model = AIRLINE_MODEL.keys_only()
    return audit.key_collisions(
        decode.decode(read_input_feed(spark, data_dir), model), model
    )


def source_vault_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export against the feed's history and return the mismatched keys."""
    changes = read_input_changes(spark, data_dir, AIRLINE_MODEL)
    return audit.reconcile_export(Export(spark, data_dir), changes, EXPORT_TIMESTAMP)


def hub_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every business key in the feed and whether it is active, deleted or reinserted."""
    return audit.key_status(
        read_input_changes(spark, data_dir, AIRLINE_MODEL.keys_only())
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level ticket changes with their timestamps and old and new values."""
    model = AIRLINE_MODEL.only("tickets")
    return audit.attribute_changes(
        read_input_changes(spark, data_dir, model), model["tickets"]
    )


def link_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link reassignments: tickets moved between bookings, aircraft swaps and diversions.

    A link made only of its owner's key columns can't be reassigned, so it isn't read.
    """
    reassignable_links = [
        k.name
        for e in AIRLINE_MODEL
        for k in e.links
        if not set(k.columns) <= set(e.key)
    ]
    model = AIRLINE_MODEL.only(*reassignable_links)
    return audit.link_reassignments(read_input_changes(spark, data_dir, model), model)


def entity_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tickets with their bookings, rebuilt from hub, link and open satellite rows."""
    return derived.current_tickets(
        build_vault_from_feed(spark, data_dir, *derived.CURRENT_TICKET_TABLES)
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each booking before ``LOOK_BACK_TIME``."""
    bookings = select_entity_rows(
        read_input_versions(spark, data_dir, "bookings"), AIRLINE_MODEL["bookings"]
    )
    return derived.latest_versions_before(bookings, LOOK_BACK_TIME).select(
        "book_ref",
        "load_date",
        "load_end_date",
        "book_date",
        "total_amount",
        "still_valid",
    )


def point_in_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a point-in-time (PIT) table with the version of each flight valid at every midnight."""
    versions = read_input_versions(
        spark, data_dir, "sat_flights_status", "sat_flights_scheduled_departure"
    )
    flights = select_entity_rows(versions, AIRLINE_MODEL["flights"]).select(
        "flight_id",
        "hash_key",
        "load_date",
        "load_end_date",
        "status",
        "scheduled_departure",
    )
    snapshots = derived.daily_snapshots(
        flights, FIRST_SNAPSHOT_DAY, RUN_TIMESTAMP.date()
    )
    pit_table = snapshots.drop("load_end_date").hint("rebalance", "snapshot_date")
    return write_table(
        pit_table, ScratchDir(spark).path("derived"), "pit_flights", "snapshot_date"
    )


def journey_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bridge table of hash keys, from booking to boarding pass, for each current segment."""
    bridge = derived.journey_bridge(
        build_vault_from_feed(spark, data_dir, *derived.BRIDGE_TABLES)
    )
    return write_table(bridge, ScratchDir(spark).path("derived"), "bridge_journeys")


def satellite_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all satellites with consecutive unchanged versions merged, and return their rows."""
    scratch = ScratchDir(spark)
    changes = scratch.keep(
        read_input_changes(spark, data_dir, AIRLINE_MODEL.only(*AIRLINE_MODEL.names))
    )
    versions = scratch.keep(history.build_stored_versions(changes), "source_table")
    store = Store(spark, scratch.path("compact"))
    derived.write_compacted_satellites(satellite_views(versions, AIRLINE_MODEL), store)
    hash_key_expr = f"coalesce({', '.join(key_column(entity.hub) for entity in AIRLINE_MODEL)}) AS hash_key"
    columns = (
        "table_name AS vault_table",
        hash_key_expr,
        "load_date",
        "load_end_date",
        "version_count",
    )
    return store.stacked(
        store.names, columns, key=("hash_key", "load_date", "vault_table")
    )
