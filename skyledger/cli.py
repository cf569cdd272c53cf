"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger import catalog, session
from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc import replica
from skyledger.marts import refresh
from skyledger.model import Model
from skyledger.plans import warehouse
from skyledger.quality.bulk_load import bulk_load
from skyledger.quality.export_check import check_and_load
from skyledger.sources.jdbc import jdbc_sink
from skyledger.sources.store import RECENT_COMMITS, Store
from skyledger.sources.streams import read_kafka_stream, read_file_stream
from skyledger.sources.tables import Export, read_feed, read_erasure_requests
from skyledger.streaming.archive import start_archive
from skyledger.streaming.loader import start_loader
from skyledger.vault import (
    audit,
    bitemporal,
    erasure,
    load,
    lookup,
    repair,
    restore,
    rollback,
)
from skyledger.vault.bucketed import write_bucketed
from skyledger.vault.stored import Vault

_BROKER_SCHEME = "kafka://"


def _read_model(path: str) -> Model:
    return Model.from_dict(json.loads(Path(path).read_text()))


_OPTIONS = {
    "feed": {
        "help": f"Parquet feed files; for a stream also {_BROKER_SCHEME}<servers>"
    },
    "export": {"help": "folder with one <table>.parquet per source table"},
    "data": {"help": "folder with the export, the uploads and change_feed.parquet"},
    "vault": {"help": "the vault's folder"},
    "marts": {"help": "the marts' folder"},
    "warehouse": {"help": "folder for the vault, the marts and the stream's progress"},
    "progress": {"help": "folder for the stream's checkpoints"},
    "target": {"help": "folder to write to"},
    "requests": {"help": "Parquet files of erasure requests"},
    "keys": {"help": "Parquet files with the columns source_table and key_text"},
    "beliefs": {"help": "the folder that record-beliefs wrote"},
    "since": {"type": datetime.fromisoformat, "help": "start of a period of arrival"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "its end, which isn't part of it",
    },
    "known_at": {
        "type": datetime.fromisoformat,
        "help": "count what had arrived by this time",
    },
    "key_digits": {
        "type": int,
        "default": 0,
        "help": "least hash digits to partition a vault by",
    },
    "keep": {
        "type": int,
        "default": RECENT_COMMITS,
        "help": "latest commits that are still read",
    },
    "name": {"help": "a name that the subcommand 'list' shows"},
    "entity": {"help": "a source table"},
    "attribute": {"help": "a field of that table's messages"},
    "type": {"default": "string", "help": "the field's column type"},
    "jdbc_url": {"help": "the database to deliver to"},
    "time": {
        "type": datetime.fromisoformat,
        "help": "logical time, ISO 8601, by default in UTC",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "the first day that isn't published yet",
    },
    "every": {
        "default": None,
        "help": "e.g. '1 minute'; without it, stop when caught up",
    },
    "model": {
        "type": _read_model,
        "default": AIRLINE_MODEL,
        "help": "JSON file that declares a model",
    },
    "precision": {"choices": ["second", "millisecond"], "default": "second"},
    "vault_schema": {"default": "vault"},
    "mart_schema": {"default": "marts"},
}


def _open_vault(spark: SparkSession, args: argparse.Namespace) -> Vault:
    return Vault(spark, args.vault, args.model, args.precision, args.key_digits)


def _open_feed_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.feed.startswith(_BROKER_SCHEME):
        return read_kafka_stream(
            spark, args.feed.removeprefix(_BROKER_SCHEME), args.model
        )
    return read_file_stream(spark, args.feed)


def load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or rebuild the vault from a whole feed."""
    load.load_feed(spark, args.feed, args.vault, args.model, args.precision)


def load_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an export of the source tables into the vault."""
    load.load_export(
        spark, args.export, args.vault, args.time, args.model, args.precision
    )


def merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a slice of the feed into the vault, and count the versions affected."""
    report_df = load.merge_feed(_open_vault(spark, args), read_feed(spark, args.feed))
    report_df.groupBy("action").count().show()


def stream_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the vault up to date from the feed as a stream."""
    feed_df = _open_feed_stream(spark, args)
    vault = _open_vault(spark, args)
    start_loader(feed_df, vault, args.progress, args.every).awaitTermination()


def add_satellite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track one more attribute and backfill it. Afterwards, declare it in the model as lenient."""
    feed_df = read_feed(spark, args.feed)
    load.add_satellite(
        _open_vault(spark, args), feed_df, args.entity, args.attribute, args.type
    )


def audit_vault(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored vault's keys, intervals and links, and store the findings."""
    findings_store = Store(spark, args.target)
    with findings_store.transaction():
        for name, df in audit.findings(_open_vault(spark, args)).items():
            findings_store.replace(name, df)
            print(f"{name}: {findings_store[name].count()}")


def check_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store an export's offending rows, load the others, and show the broken rules."""
    export = Export(spark, args.export, args.model)
    report_df = check_and_load(export, args.target, _open_vault(spark, args), args.time)
    report_df.filter("violations > 0").show(1000, truncate=False)


def repair_vault(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the differences between the vault and the export that was taken at --time."""
    export = Export(spark, args.export, args.model)
    repairs_df = repair.repair_from_export(_open_vault(spark, args), export, args.time)
    repairs_df.groupBy("source_table", "operation").count().show(1000)


def replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the vault's quarantined messages, and merge those that are recovered."""
    repair.replay_quarantine(_open_vault(spark, args)).groupBy(
        "fault", "remaining_fault"
    ).count().show()


def erase_passengers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the requesting passengers, and print the old folders that must still be deleted."""
    requests_df = read_erasure_requests(spark, args.requests)
    print(*erasure.erase_passengers(_open_vault(spark, args), requests_df), sep="\n")


def restore_source(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the source tables from the vault as of --time, and count the outcomes."""
    outcomes_df = restore.restore(_open_vault(spark, args), args.target, args.time)
    outcomes_df.groupBy("source_table", "outcome").count().show(1000)


def key_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the full history of the given business keys as Parquet to a new folder."""
    keys_df = spark.read.parquet(args.keys)
    lookup.key_history(_open_vault(spark, args), keys_df).write.parquet(args.target)


def withdraw_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the changes that arrived in a time range, and count the effects on the vault."""
    rollback.withdraw(_open_vault(spark, args), args.since, args.until).groupBy(
        "effect"
    ).count().show()


def record_beliefs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the vault's bitemporal history: every version as known at each point in time."""
    vault = _open_vault(spark, args)
    store = Store(spark, args.target)
    bitemporal.write_bitemporal_tables(
        vault.changes(), vault.model, store, vault.precision
    )


def as_known(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table's rows at --time, as known at --known-at, as Parquet to a new folder."""
    bitemporal_store = Store(spark, args.beliefs)
    bitemporal.as_known(
        bitemporal_store, args.entity, args.time, args.known_at
    ).write.parquet(args.target)


def bucket_vault(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the vault to a new folder, bucketed so that a hub's tables join without a shuffle."""
    write_bucketed(_open_vault(spark, args), args.target)


def archive_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the streamed feed by topic and day."""
    start_archive(
        _open_feed_stream(spark, args), args.target, args.progress, args.every
    ).awaitTermination()


def frequent_flyers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the frequent flyer mart."""
    refresh.refresh_frequent_flyers(_open_vault(spark, args), args.marts, args.time)


def pair_traffic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the airport pair mart, partitioned by day."""
    refresh.refresh_pair_traffic(
        _open_vault(spark, args), args.marts, args.time, by_day=True
    )


def pair_traffic_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the previous day to the daily airport pair mart."""
    refresh.load_previous_day(_open_vault(spark, args), args.marts, args.time)


def restate_pair_traffic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the published days of the airport pair mart that have changed."""
    refresh.restate_pair_traffic(
        _open_vault(spark, args), args.marts, args.time, args.before
    )


def daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the vault and both marts from a whole feed."""
    warehouse.run_daily_load(spark, args.feed, args.warehouse, args.time)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catch up with the streamed feed, refresh the marts and copy all tables to a database."""
    sinks = (
        jdbc_sink(args.jdbc_url, schema)
        for schema in (args.vault_schema, args.mart_schema)
    )
    warehouse.run_incremental_load(
        _open_feed_stream(spark, args), args.warehouse, args.time
    ).deliver(*sinks)


def replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the feed to a replica of the export that was taken at --time."""
    replica_store = Store(spark, args.target)
    if not replica_store.names:
        replica_store = replica.create_replica(
            Export(spark, args.export, args.model), args.target
        )
    replica.apply_feed(
        replica_store, read_feed(spark, args.feed), args.model, args.time
    )


def load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the uploads into copies of their tables, and count the outcomes."""
    export = Export(spark, args.data)
    outcomes_df = bulk_load(export, export.uploads(), args.target)
    outcomes_df.groupBy("target_table", "outcome").count().show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the pending edits of a store's tables, and print the folders that it no longer uses."""
    store = Store(spark, args.target)
    with store.transaction():
        for name in store.names:
            store.compact(name)
    print(*store.unused_folders(args.keep), sep="\n")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and write its result as Parquet to a new folder."""
    catalog.queries()[args.name](spark, args.data).write.parquet(args.target)


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], str] = {
    load_feed: "feed vault model precision",
    load_export: "export vault time model precision",
    merge_feed: "feed vault model precision key_digits",
    stream_feed: "feed vault progress every model precision key_digits",
    add_satellite: "feed vault entity attribute type model precision",
    audit_vault: "vault target model",
    check_export: "export vault target time model precision",
    repair_vault: "export vault time model precision",
    replay_quarantine: "vault model precision",
    erase_passengers: "vault requests model precision",
    restore_source: "vault target time model",
    key_history: "vault keys target model",
    withdraw_load: "vault since until model precision",
    record_beliefs: "vault target model precision",
    as_known: "beliefs entity time known_at target",
    bucket_vault: "vault target model",
    archive_feed: "feed target progress every model",
    frequent_flyers: "vault marts time",
    pair_traffic: "vault marts time",
    pair_traffic_daily: "vault marts time",
    restate_pair_traffic: "vault marts time before",
    daily_run: "feed warehouse time",
    deliver: "feed warehouse time jdbc_url vault_schema mart_schema",
    replicate: "export feed target time model",
    load_uploads: "data target",
    compact: "target keep",
    query: "name data target",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger")
    parser.set_defaults(model=AIRLINE_MODEL, precision="second", key_digits=0, job=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for job, options in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            settings = _OPTIONS[option]
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, required="default" not in settings, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.job:
        args.job(session.start(), args)
        return
    for name, query_fn in catalog.queries().items():
        print(f"{name:<28} {inspect.getdoc(query_fn).splitlines()[0]}")
