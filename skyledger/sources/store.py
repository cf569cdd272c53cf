"""A transactional store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and a vault load touches dozens of tables. Every write therefore
goes to a new layer directory, ``<root>/<table>/_layer=<id>``, and only becomes visible once a JSON
commit file in ``<root>/_commits`` references it. A failed job leaves the last commit intact, and
readers get snapshot isolation. Upserts are merge-on-read: they write only the changed rows, as an
edit layer on top of the table's base layers.

Each table supports one writer at a time. Files are never overwritten, and files from earlier runs
are never deleted: see ``Store.unused_folders``.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skyledger import session
from skyledger.operators.frames import union_all
from skyledger.operators.joins import (
    MAX_SIFTED_KEYS,
    KeyFilter,
    find_hot_key_hashes,
    split_by_key_hashes,
)
from skyledger.operators.ordered import last_per_key, over_clause
from skyledger.sources.files import HadoopFileSystem, write_folder

DELETED_COLUMN = "_deleted"

_LAYER_COLUMN = "_layer"
_COMMITS_DIR = "_commits"

# Once a table has this many edit layers, they are merged into one. If their size relative to the
# base layers has reached the threshold, the whole table is compacted instead.
MAX_EDIT_LAYERS = 16
_COMPACTION_THRESHOLD = 0.25
# Spark broadcasts edits up to roughly this size. Larger edits would force a shuffle of the table.
SMALL_EDIT_BYTES = 10_000_000

# Number of recent commits to retain, since readers may still be using their snapshots.
RECENT_COMMITS = 10
_MAX_TRACKED_WRITES = 10_000


class WriteConflict(RuntimeError):
    """Another job modified a table during the transaction, so the transaction must be retried."""


@dataclass(frozen=True)
class _TableMetadata:
    """A table's entry in a commit, including its base (``rows``) and edit directories."""

    types: Mapping[str, str]
    key: list[str] = field(default_factory=list)
    partition_by: str | None = None
    rows: list[str] = field(default_factory=list)
    edits: list[str] = field(default_factory=list)

    @property
    def last_layer(self) -> str:
        return (self.edits or self.rows)[-1]

    @property
    def layers(self) -> set[str]:
        return {folder.partition("/")[0] for folder in (*self.rows, *self.edits)}

    @property
    def commits(self) -> tuple[list[int], list[int]]:
        return list(map(_parse_layer_commit, self.rows)), list(
            map(_parse_layer_commit, self.edits)
        )


class Store:
    """A snapshot of the tables under ``root``, as of the last open, ``refresh`` or own commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.configure(spark)
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._tables: dict[str, _TableMetadata] = {}
        self._writing = False
        self._writes = count()
        self.properties: dict[str, str] = {}
        self._own_layers: deque[str] = deque(maxlen=_MAX_TRACKED_WRITES)
        self.version = 0
        self.refresh()

    def refresh(self) -> Self:
        """Load the latest commit. Long-lived writers should call this before each unit of work."""
        if (version := self._last_version()) > self.version:
            self._tables, self.properties = self._read_commit(version)
            self.version = version
        return self

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def has_edits(self, name: str) -> bool:
        return bool(self._table(name).edits)

    def read(self, name: str, among: KeyFilter | None = None) -> DataFrame:
        """Read a table with its edits merged. The ``among`` filter is applied before any shuffle."""
        table = self._table(name)
        apply_filter = among.narrow if among else lambda rows: rows
        base_df = apply_filter(self._scan(name, table.rows).selectExpr(*table.types))
        if not table.edits:
            return base_df
        # An edit can change a non-key column, so only filters on key columns can be pushed down.
        is_key_filter = among and set(among.values.columns) <= set(table.key)
        edits_df = (
            apply_filter(self._edits(name)) if is_key_filter else self._edits(name)
        )
        candidates_df, unmatched_dfs = base_df, []
        if not among and self._size(name, table.edits) > SMALL_EDIT_BYTES:
            candidates_df, *unmatched_dfs = KeyFilter(
                edits_df.select(*table.key), MAX_SIFTED_KEYS
            ).sift(base_df)
        unchanged_df = union_all(
            [candidates_df.join(edits_df, table.key, "left_anti"), *unmatched_dfs]
        )
        unchanged_df = unchanged_df.selectExpr(*base_df.columns)
        latest_df = (
            _get_latest_records(edits_df, table.key)
            if len(table.edits) > 1
            else edits_df
        )
        latest_df = latest_df.filter(f"NOT {DELETED_COLUMN}").selectExpr(
            *base_df.columns
        )
        return unchanged_df.union(
            latest_df if is_key_filter else apply_filter(latest_df)
        )

    def read_partitions(self, name: str, values: Iterable[object]) -> DataFrame:
        """Read the given partitions of a table with no edits, listing only their files."""
        selected = set(map(str, values))
        folders = [
            folder
            for folder in self._all_partitions(name)
            if _parse_partition_value(folder) in selected
        ]
        return self._scan(name, folders).drop(_LAYER_COLUMN)

    def stacked(
        self,
        names: Sequence[str],
        columns: Sequence[str],
        key: Sequence[str],
        follows: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Select expressions from the union of several tables, using one scan for all of them.

        The expressions can reference ``table_name`` and any column, which is null for tables that
        lack it. ``key`` names the expressions that together uniquely identify a row.

        ``follows`` maps a table to a leader table that receives at least the same keys in every
        commit, ignoring the last part of ``key``, which must then be the table name. Only the
        leader is searched for rewritten keys.
        """
        tables = {name: self._table(name) for name in names}
        types = {DELETED_COLUMN: "boolean"}
        for table in tables.values():
            types |= table.types
        table_path, layer = (
            f"substring_index(_metadata.file_path, '/{_LAYER_COLUMN}=', {side})"
            for side in (1, -1)
        )
        source_exprs = (
            f"substring_index({table_path}, '/', -1) AS table_name",
            f"{layer} AS {_LAYER_COLUMN}",
        )

        def scan(paths: Iterable[str], *extra_columns: str) -> DataFrame:
            df = self.spark.read.schema(_to_ddl(types)).parquet(
                *paths, recursiveFileLookup=True
            )
            return df.selectExpr("*", *source_exprs).selectExpr(
                *columns, *extra_columns
            )

        def scan_base_layers(names: Sequence[str]) -> DataFrame:
            return scan(
                self._path(name, f) for name in names for f in tables[name].rows
            )

        def scan_all_layers(names: Sequence[str]) -> DataFrame:
            base_df = scan_base_layers(names).selectExpr(
                "*", f"FALSE AS {DELETED_COLUMN}", f"'' AS {_LAYER_COLUMN}"
            )
            edit_paths = (
                self._path(name, f) for name in names for f in tables[name].edits
            )
            return base_df.union(scan(edit_paths, DELETED_COLUMN, _LAYER_COLUMN))

        synced_followers = {
            n
            for n, leader in (follows or {}).items()
            if tables[n].commits == tables[leader].commits
        }
        tables_to_search = [
            name
            for name in names
            if tables[name].edits and name not in synced_followers
        ]
        if not tables_to_search:
            return scan_base_layers(names)
        shared_key, group_columns = (
            (key[:-1], key[-1:]) if synced_followers else (key, ())
        )
        rewritten_hashes = find_hot_key_hashes(
            scan_all_layers(tables_to_search), shared_key, per=group_columns
        )
        candidates_df, unique_df = split_by_key_hashes(
            scan_all_layers(names), shared_key, rewritten_hashes
        )
        ranked_df = candidates_df.selectExpr(
            "*", f"rank() {over_clause(key, [f'{_LAYER_COLUMN} DESC'])} AS _rank"
        )
        latest_df = unique_df.union(ranked_df.filter("_rank = 1").drop("_rank"))
        return latest_df.filter(f"NOT {DELETED_COLUMN}").drop(
            DELETED_COLUMN, _LAYER_COLUMN
        )

    def publish(self, names: Iterable[str] | None = None) -> None:
        """Register tables as temporary views for SQL queries."""
        for name in self.names if names is None else names:
            self[name].createOrReplaceTempView(name)

    def unused_folders(self, recent_commits: int = RECENT_COMMITS) -> list[str]:
        """List the layers that a retention job can safely delete, based on the current commit log.

        A layer qualifies if no recent commit references it and it was started before a committed
        layer of the same table. If its writer is still running, that writer can only fail with a
        ``WriteConflict``.
        """
        last_version = self._last_version()
        snapshots = [
            self._read_commit(v)[0]
            for v in range(last_version, max(last_version - recent_commits, 0), -1)
        ]
        unused = []
        for name in snapshots[0] if snapshots else ():
            used = {
                layer
                for tables in snapshots
                if name in tables
                for layer in tables[name].layers
            }
            max_version = max(map(_parse_layer_commit, used))
            layers = (
                n
                for n in self._files.names(self._path(name))
                if n.startswith(f"{_LAYER_COLUMN}=")
            )
            unused += [
                self._path(name, n)
                for n in set(layers) - used
                if _parse_layer_commit(n) <= max_version
            ]
        return sorted(unused)

    def discard_own_unused(self, names: Iterable[str]) -> list[str]:
        """Delete the tables' superseded layers written by this instance, even if still being read.

        Returns the remaining superseded layers, which only a retention job may delete.
        """
        table_paths = {self._path(name) for name in names}
        unused = {
            path
            for path in self.unused_folders(1)
            if path.rpartition("/")[0] in table_paths
        }
        for path in self._own_layers:
            if path in unused:
                self._files.remove_own_folder(path)
        return sorted(unused.difference(self._own_layers))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes atomically on exit. Reads in the block see its own writes."""
        committed, version = self._tables, self.version
        self._tables = dict(committed)
        self._writing, self._writes = True, count()
        try:
            yield
            if self._tables != committed:
                self._commit(committed)
        except BaseException:
            self._tables, self.version = committed, version
            raise
        finally:
            self._writing = False

    def drop(self, names: Iterable[str]) -> None:
        """Drop tables by omitting them from the transaction's commit."""
        for name in names:
            del self._tables[name]

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create a table, or replace all of its rows."""
        layer = self._write(name, rows, partition_by)
        self._tables[name] = _TableMetadata(
            _get_column_types(rows), partition_by=partition_by, rows=[layer]
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows to a table with no edits, creating the table if it doesn't exist."""
        table = self._tables.get(name) or _TableMetadata(
            _get_column_types(rows), partition_by=partition_by
        )
        if table.edits:
            raise ValueError(f"{name} has edits; compact it first")
        layer = self._write(name, rows, table.partition_by)
        self._tables[name] = replace(table, rows=[*table.rows, layer])

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions in ``values``, including those with no new rows.

        A table that has edits or is partitioned differently is first rewritten by ``partition_by``.
        """
        if name in self:
            if (
                self._tables[name].partition_by != partition_by
                or self._tables[name].edits
            ):
                self.replace(
                    name, self[name].hint("rebalance", partition_by), partition_by
                )
            replaced = set(map(str, values))
            retained = [
                p
                for p in self._all_partitions(name)
                if _parse_partition_value(p) not in replaced
            ]
            self._tables[name] = replace(self._tables[name], rows=retained)
        self.append(name, rows, partition_by)

    def fold_partitions(self, name: str) -> None:
        """Compact partitions once appends have fragmented them across too many directories."""
        folder_counts = Counter(map(_parse_partition_value, self._all_partitions(name)))
        if folder_counts.total() - len(folder_counts) >= MAX_EDIT_LAYERS:
            fragmented = [value for value, count in folder_counts.items() if count > 1]
            partition_column = self._tables[name].partition_by
            df = self.read_partitions(name, fragmented).hint(
                "rebalance", partition_column
            )
            self.replace_partitions(name, df, partition_column, fragmented)

    def upsert(
        self,
        name: str,
        edits: DataFrame,
        key: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        """Upsert rows by key, deleting those where ``DELETED_COLUMN`` is true.

        ``edits`` must have one row per key and no null keys. A column that is new to the table is
        null in all other rows.
        """
        if DELETED_COLUMN not in edits.columns:
            edits = edits.selectExpr("*", f"FALSE AS {DELETED_COLUMN}")
        if name not in self:
            self.replace(
                name,
                edits.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN),
                partition_by,
            )
            return
        if len(self._tables[name].edits) >= MAX_EDIT_LAYERS:
            self._fold_edits(name)
        table = self._tables[name]
        layers = [*table.edits, self._write(name, edits, table.partition_by)]
        self._tables[name] = replace(
            table, types=_get_column_types(edits), key=list(key), edits=layers
        )

    def compact(self, name: str) -> None:
        """Rewrite a multi-layer table as one layer of evenly sized files, with its edits applied."""
        table = self._table(name)
        if len(table.rows) + len(table.edits) > 1:
            partition_columns = [table.partition_by] if table.partition_by else []
            self.replace(
                name,
                self[name].hint("rebalance", *partition_columns),
                table.partition_by,
            )

    def last_written(self, name: str) -> DataFrame:
        """Read back the rows or edits from the most recent write to a table."""
        return self._scan(name, [self._table(name).last_layer]).drop(_LAYER_COLUMN)

    def _fold_edits(self, name: str) -> None:
        table = self._tables[name]
        if self._size(name, table.edits) >= _COMPACTION_THRESHOLD * self._size(
            name, table.rows
        ):
            self.compact(name)
        else:
            merged_df = _get_latest_records(self._edits(name), table.key)
            layer = self._write(name, merged_df, table.partition_by)
            self._tables[name] = replace(table, edits=[layer])

    def _size(self, name: str, folders: Iterable[str]) -> int:
        return sum(self._files.size(self._path(name, folder)) for folder in folders)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise KeyError(f"no table {name} in {self.root}")
        return self._tables[name]

    def _path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def _partitions(self, name: str, folder: str) -> list[str]:
        if "/" in folder:
            return [folder]
        return [
            f"{folder}/{n}"
            for n in self._files.names(self._path(name, folder))
            if "=" in n
        ]

    def _all_partitions(self, name: str) -> list[str]:
        return [
            p
            for folder in self._table(name).rows
            for p in self._partitions(name, folder)
        ]

    def _scan(self, name: str, folders: Sequence[str], **extra_types: str) -> DataFrame:
        types = {**self._tables[name].types, **extra_types, _LAYER_COLUMN: "string"}
        reader = self.spark.read.schema(_to_ddl(types)).option(
            "basePath", self._path(name)
        )
        return reader.parquet(*(self._path(name, folder) for folder in folders))

    def _edits(self, name: str) -> DataFrame:
        return self._scan(name, self._tables[name].edits, **{DELETED_COLUMN: "boolean"})

    def _write(self, name: str, rows: DataFrame, partition_by: str | None) -> str:
        if not self._writing:
            raise RuntimeError("tables can only be written inside Store.transaction()")
        layer = f"{_LAYER_COLUMN}={self.version + 1:010d}-{next(self._writes):04d}-{uuid.uuid4().hex[:8]}"
        write_folder(rows, self._path(name, layer), partition_by)
        self._own_layers.append(self._path(name, layer))
        return layer

    def _commit_path(self, version: int) -> str:
        return self._path(_COMMITS_DIR, f"{version:010d}.json")

    def _read_commit(
        self, version: int
    ) -> tuple[dict[str, _TableMetadata], dict[str, str]]:
        commit = json.loads(self._files.read_text(self._commit_path(version)))
        return {
            name: _TableMetadata(**t) for name, t in commit["tables"].items()
        }, commit["properties"]

    def _last_version(self) -> int:
        """Find the latest commit by exponential search, which relies on consecutive versions."""
        version, step = self.version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _commit(self, before: Mapping[str, _TableMetadata]) -> None:
        if self._files.exists(self._commit_path(self.version + 1)):
            self._catch_up(before)
        temp_path = self._path(_COMMITS_DIR, f"draft-{uuid.uuid4().hex}")
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        commit = {"properties": self.properties, "tables": tables}
        self._files.create_text(temp_path, json.dumps(commit, indent=1))
        self._files.rename(temp_path, self._commit_path(self.version + 1))
        self.version += 1

    def _catch_up(self, before: Mapping[str, _TableMetadata]) -> None:
        """Rebase onto concurrent commits, or raise ``WriteConflict`` if they wrote the same tables."""
        latest = Store(self.spark, self.root)
        ours, theirs = (
            {name for name in {*before, *after} if before.get(name) != after.get(name)}
            for after in (self._tables, latest._tables)
        )
        if ours & theirs:
            raise WriteConflict(
                f"another job has changed {', '.join(sorted(ours & theirs))}"
            )
        other_tables = {
            name: table for name, table in latest._tables.items() if name not in ours
        }
        self._tables = other_tables | {
            name: self._tables[name] for name in ours if name in self
        }
        self.version = latest.version


def write_table(
    rows: DataFrame, root: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Create or replace a table in the store at ``root`` (created if missing) and read it back."""
    store = Store(rows.sparkSession, root)
    with store.transaction():
        store.replace(name, rows, partition_by)
    return store[name]


def _get_column_types(rows: DataFrame) -> dict[str, str]:
    return {name: type_ for name, type_ in rows.dtypes if name != DELETED_COLUMN}


def _parse_partition_value(partition: str) -> str:
    return unquote(partition.rpartition("=")[2])


def _parse_layer_commit(layer: str) -> int:
    """Return the commit version that was next when the layer was written."""
    return int(layer.partition("=")[2].partition("-")[0])


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {type_}" for column, type_ in types.items())


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return last_per_key(df, key, [_LAYER_COLUMN]).drop(_LAYER_COLUMN)
