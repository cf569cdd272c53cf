"""Partition tables by hash key prefix, so that partition pruning limits a lookup to a few files.

Partition values have the form ``<group>-<prefix>@<period>``, where the part before the period is
the bucket. The number of hex digits in the prefix scales with table size. It is stored as the suffix
of the partition column name, so readers always use the prefix length the table was written with.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import literals
from skyledger.operators.joins import KeyFilter, ApproximateKeyFilter
from skyledger.sources.store import Store

# The prefix grows by one digit when a table exceeds this many rows per prefix.
ROWS_PER_PREFIX = 1 << 22
MAX_PREFIX_DIGITS = 4

_PARTITION_COLUMNS = [f"_part_{digits}" for digits in range(MAX_PREFIX_DIGITS + 1)]
_DEFAULT_GROUP_EXPR = "'key'"


class AffectedBucket(NamedTuple):
    """A bucket, the number of input rows that map to it, and the earliest period they require."""

    bucket: str
    rows: int
    since: str

    @property
    def group(self) -> str:
        return self.bucket.partition("-")[0]

    def ungrouped(self) -> Self:
        """Return the bucket with the same prefix in an ungrouped table."""
        return self._replace(bucket=f"key-{self.bucket.partition('-')[2]}")


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: SQL expressions for the hex hash, group and period, plus the prefix length.

    A small ungrouped table would have a single partition, so it has no partition column.
    """

    hashed: str
    group: str = _DEFAULT_GROUP_EXPR
    period: str = "'all'"
    digits: int = 0

    @property
    def column(self) -> str | None:
        return (
            _PARTITION_COLUMNS[self.digits]
            if self.digits or self.group != _DEFAULT_GROUP_EXPR
            else None
        )

    @property
    def bucket(self) -> str:
        return f"concat({self.group}, '-', left({self.hashed}, {self.digits}))"

    @property
    def label(self) -> str:
        return f"concat({self.bucket}, '@', {self.period})"

    def sized(self, rows: int) -> Self:
        """Return a copy with a prefix long enough for the row count. The prefix never shrinks."""
        sufficient_digits = (
            n
            for n in range(self.digits, MAX_PREFIX_DIGITS)
            if rows <= ROWS_PER_PREFIX * 16**n
        )
        return replace(self, digits=next(sufficient_digits, MAX_PREFIX_DIGITS))

    def as_stored(self, store: Store, name: str) -> Self:
        """Return a copy with the prefix length of the stored table."""
        columns = store.last_written(name).columns
        stored_partitioning = replace(
            self,
            digits=next(
                (n for n, c in enumerate(_PARTITION_COLUMNS) if c in columns), 0
            ),
        )
        if stored_partitioning.column not in (*columns, None):
            raise ValueError(f"{name} isn't partitioned by key, and has to be rebuilt")
        return stored_partitioning

    def labelled(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.column, F.expr(self.label)) if self.column else rows

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column before writing. Spark splits oversized partitions."""
        return df.hint("rebalance", self.column) if self.column else df

    def touched(self, rows: DataFrame, since: str = "''") -> list[AffectedBucket]:
        """Collect the buckets that the rows map to, at most ``16 ** MAX_PREFIX_DIGITS`` per group."""
        bucket_stats = rows.groupBy(F.expr(self.bucket)).agg(
            F.count("*"), F.expr(f"min({since})")
        )
        return sorted(AffectedBucket(*row) for row in bucket_stats.collect())

    def within(self, affected_buckets: Iterable[AffectedBucket]) -> str:
        """Build a partition filter that matches each bucket from its ``since`` period onward."""
        if not self.column:
            return "TRUE"
        buckets_by_period = defaultdict(list)
        for bucket, _, since in affected_buckets:
            buckets_by_period[since].append(bucket)
        bucket, period = (
            f"substring_index({self.column}, '@', {count})" for count in (1, -1)
        )
        predicates = (
            f"{period} >= {literals.text(since)} AND {bucket} IN ({literals.texts(bucket_names)})"
            for since, bucket_names in buckets_by_period.items()
        )
        return (
            f"array_contains(array({', '.join(predicates)}), TRUE)"
            if buckets_by_period
            else "FALSE"
        )

    def in_group(self, name: str) -> str:
        return f"startswith({self.column}, {literals.text(f'{name}-')})"


def drop_partition_column(table: DataFrame) -> DataFrame:
    """Return the table without its partition column."""
    return table.drop(*_PARTITION_COLUMNS)


def record_row_count(store: Store, name: str, rows: int) -> None:
    store.properties[f"{name}.rows"] = str(rows)


def grow(
    store: Store, name: str, partitioning: Partitioning, rows_written: int
) -> Partitioning:
    """Update a table's estimated row count and return the partitioning for its new size.

    Upserts may replace existing rows and inflate the estimate, so the table is recounted once the
    estimate exceeds twice the capacity of the current partitioning.
    """
    row_count = int(store.properties.get(f"{name}.rows", 0)) + rows_written
    if partitioning.sized(row_count // 2) != partitioning:
        row_count = store[name].count()
        partitioning = partitioning.sized(row_count)
    record_row_count(store, name, row_count)
    return partitioning


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports lookups and upserts by key. A row's key determines its partition."""

    name: str
    key: tuple[str, ...]
    partitioning: Partitioning

    def matching(
        self, store: Store, lookup_keys: DataFrame, loosely: bool = False
    ) -> DataFrame:
        """Return the rows whose key columns match ``lookup_keys``, which must be cheap to re-read.

        Setting ``loosely`` avoids a shuffle but may return a few false positives.
        """
        partitioning = self.partitioning.as_stored(store, self.name)
        affected_buckets = partitioning.touched(lookup_keys)
        key_count = sum(bucket.rows for bucket in affected_buckets)
        key_filter = (ApproximateKeyFilter if loosely else KeyFilter)(
            lookup_keys, key_count, partitioning.within(affected_buckets)
        )
        return drop_partition_column(store.read(self.name, key_filter))

    def group(self, store: Store, name: str) -> DataFrame:
        """Return all rows in the given group."""
        partitioning = self.partitioning.as_stored(store, self.name)
        return drop_partition_column(
            store[self.name].filter(partitioning.in_group(name))
        )

    def upsert(self, store: Store, edits: DataFrame, at_most: int) -> None:
        """Upsert ``edits``, and repartition the table if it outgrows its prefix length.

        ``at_most`` is an upper bound on the number of rows in ``edits``.
        """
        is_new_table = self.name not in store
        partitioning = self.partitioning
        partitioning = (
            partitioning.sized(at_most)
            if is_new_table
            else partitioning.as_stored(store, self.name)
        )
        merge_key = (
            (*self.key, partitioning.column) if partitioning.column else self.key
        )
        store.upsert(
            self.name,
            partitioning.clustered(partitioning.labelled(edits)),
            merge_key,
            partitioning.column,
        )
        if (
            new_partitioning := grow(store, self.name, partitioning, at_most)
        ) != partitioning:
            df = new_partitioning.labelled(drop_partition_column(store[self.name]))
            store.replace(
                self.name, new_partitioning.clustered(df), new_partitioning.column
            )
