"""Data quality entry points that run on a directory containing the airline tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP
from skyledger.operators.frames import union_all
from skyledger.quality import audits, rules
from skyledger.quality.bulk_load import bulk_load
from skyledger.quality.export_check import check_and_load
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.tables import Export
from skyledger.vault.stored import Vault


def source_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three uploads into copies of their tables, and report each line's outcome."""
    export = Export(spark, data_dir)
    return bulk_load(export, export.uploads(), ScratchDir(spark).path("loaded"))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every null, width and JSON violation in the uploads."""
    uploads = Export(spark, data_dir).uploads()
    return union_all(
        rules.find_column_violations(lines, AIRLINE_MODEL[name])
        for name, lines in uploads.items()
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary keys that are duplicated within an upload or already exist in its table."""
    export = Export(spark, data_dir)
    return union_all(
        rules.find_duplicate_keys(lines, export[name], AIRLINE_MODEL[name])
        for name, lines in export.uploads().items()
    )


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the uploads that match neither a stored row nor an uploaded line."""
    export = Export(spark, data_dir)
    uploads = export.uploads()
    parents = {
        link.parent: export[link.parent]
        for name in uploads
        for link in AIRLINE_MODEL[name].links
    }
    for name in parents.keys() & uploads.keys():
        uploaded_parents = rules.strip_padding(uploads[name], AIRLINE_MODEL[name]).drop(
            "line_no"
        )
        parents[name] = parents[name].unionByName(uploaded_parents)
    return union_all(
        rules.find_orphans(lines, AIRLINE_MODEL[name], parents, AIRLINE_MODEL)
        for name, lines in uploads.items()
    )


def check_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the union of the export and uploads against each rule, and load the valid rows."""
    export = Export(spark, data_dir)
    scratch = ScratchDir(spark)
    overrides = {
        name: export[name].union(lines.drop("line_no"))
        for name, lines in export.uploads().items()
    }
    combined_export = Export(spark, data_dir, instead=overrides)
    vault = Vault(spark, scratch.path("vault"))
    return check_and_load(
        combined_export, scratch.path("findings"), vault, EXPORT_TIMESTAMP
    )


def booking_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings whose total differs from the sum of their segment amounts."""
    export = Export(spark, data_dir)
    return audits.find_booking_total_mismatches(
        *export.tables("bookings", "tickets", "ticket_flights")
    )


def boarding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boarding passes with a duplicate number, a duplicate seat or a nonexistent seat."""
    export = Export(spark, data_dir)
    return audits.find_conflicting_passes(
        *export.tables("boarding_passes", "flights", "seats")
    )
