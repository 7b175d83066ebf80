"""Atomic publishing of Parquet tables, so that readers never see a partial write.

Spark's own overwrite mode deletes a table before it writes the new one, and handles one table at a
time. Here every write goes to a new folder, and one small manifest file, created last, maps each
table to its folders::

    <root>/tables/<table>/<snapshot>/*.parquet
    <root>/manifests/0000000007.json

A job that stops before writing its manifest commits nothing. A store supports one writer at a
time and any number of readers.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.session import run_concurrently
from martwright.sources.folders import Folder
from martwright.sources.scratch import get_parquet_codec, get_shared_folder

# The partition column for partitioned writes.
PARTITION_COLUMN = "part"

# Compaction threshold: the number of folders at which a table or partition counts as fragmented.
MAX_PIECES = 64

# The Spark config key for how long a running job retains a snapshot that it has replaced.
RETENTION_SETTING = "spark.martwright.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 6 * 3600


@dataclass
class _Manifest:
    version: int = 0
    id: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def snapshots(self) -> set[str]:
        """Return the snapshot folders referenced either directly or through a partition."""
        return {
            folder.partition(f"/{PARTITION_COLUMN}=")[0]
            for folders in self.folders.values()
            for folder in folders
        }


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: _Manifest):
        self.spark = spark
        self._folder = folder
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest.folders

    @property
    def version(self) -> int:
        return self._manifest.version

    @property
    def id(self) -> str:
        """The snapshot ID, unique across all versions and stores."""
        return self._manifest.id

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest.schemas)

    @property
    def marks(self) -> dict[str, Any]:
        """Small metadata values committed together with the tables, such as a batch ID.

        An entry keyed by a table name describes its current rows, and is dropped when they change.
        """
        return self._manifest.marks

    def paths(self, name: str) -> list[str]:
        """Return the folder paths of a table or a saved model."""
        if name not in self:
            raise KeyError(f"{self._folder.root} holds nothing named {name}")
        return [self._folder.path(folder) for folder in self._manifest.folders[name]]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        paths = [
            path
            for path in self.paths(name)
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        return self._read(name, paths)

    def fragmented(self, name: str) -> list[str]:
        """Return the partitions that need compaction. An unpartitioned table counts as one."""
        folder_counts = Counter(
            map(_parse_partition_value, self._manifest.folders.get(name, []))
        )
        return [
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_PIECES
        ]

    def register(self, database: str) -> None:
        """Register each table as a catalog view ``<database>.<table>``, for SQL and BI tools."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name in self.tables:
            # The first SELECT defines the schema, even for a table that has no files.
            selects = [self._no_rows(name)]
            columns = ", ".join(f"`{column}`" for column in self._schema(name).names)
            for folder in self._manifest.folders[name]:
                selects.append(
                    f"SELECT {columns} FROM parquet.`{self._folder.uri(folder)}`"
                )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {' UNION ALL '.join(selects)}"
            )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._manifest.schemas[name])

    def _types(self, name: str) -> list[tuple[str, str]]:
        return [
            (column.name, column.dataType.simpleString())
            for column in self._schema(name)
        ]

    def _no_rows(self, name: str) -> str:
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in self._types(name)
        )
        return f"SELECT {', '.join(nulls)} WHERE false"

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(self._no_rows(name))
        return self.spark.read.schema(self._schema(name)).parquet(*paths)


class Transaction(Snapshot):
    """A set of changes committed to a store atomically. Reads see the transaction's own writes.

    Different tables may be written from different threads.
    """

    abandoned = False

    def abandon(self) -> None:
        """Mark the transaction for rollback, so its writes are deleted when the block exits."""
        self.abandoned = True

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, and return the stored rows."""
        return self._write(name, df, kept=[])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, and return the stored tables."""
        stored = run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, stored))

    def append(
        self,
        name: str,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return only the newly stored rows.

        A fragmented table is first compacted with :meth:`compact`.
        """
        if name in self and self._types(name) != df.dtypes:
            raise ValueError(f"the appended rows do not have the columns of {name}")
        if self.fragmented(name):
            self.compact(name, merge)
        return self._write(name, df, kept=self._manifest.folders.get(name, []))

    def compact(self, name: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Compact a table's small folders into one, passing their rows through ``merge``.

        A folder larger than all smaller ones combined is skipped. This limits write amplification:
        a row is only rewritten when its folder doubles, a few times over the life of a table.
        """
        by_size = sorted(
            (self._folder.size(folder), folder)
            for folder in self._manifest.folders[name]
        )
        sizes, folders = zip(*by_size)
        cutoffs = [
            n
            for n, total in enumerate(accumulate(sizes), 1)
            if 2 * sizes[n - 1] <= total
        ]
        count = max(cutoffs, default=2)
        to_compact = self._read(
            name, [self._folder.path(folder) for folder in folders[:count]]
        )
        self._write(name, merge(to_compact), kept=list(folders[count:]))

    def replace_parts(
        self, name: str, df: DataFrame, outdated: Collection[str] = ()
    ) -> None:
        """Drop a table's ``outdated`` partitions, and append ``df`` partitioned by ``part``.

        Other partitions are not rewritten, so the cost depends on the change, not the table size.
        """
        folders = self._manifest.folders.get(name, [])
        retained = [
            folder
            for folder in folders
            if _parse_partition_value(folder) not in outdated
        ]
        written = self._write_parts(self._new_snapshot(name), df)
        self._record(name, df.drop(PARTITION_COLUMN).schema, retained + written)

    def split(
        self, df: DataFrame, table_columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Overwrite several tables in one pass over ``df``, and return all stored rows.

        The ``part`` column routes each row to a table; ``table_columns`` lists the columns of each.
        """
        snapshot = self._new_snapshot(next(iter(table_columns)))
        written = self._write_parts(snapshot, df)
        for name, columns in table_columns.items():
            schema = StructType([df.schema[column] for column in columns])
            self._record(
                name,
                schema,
                [
                    folder
                    for folder in written
                    if _parse_partition_value(folder) == name
                ],
            )
        return self.spark.read.schema(df.schema).parquet(self._folder.path(snapshot))

    def drop(self, name: str) -> None:
        """Drop a table from the manifest if it exists. Its files remain for earlier snapshots."""
        for entries in (self._manifest.folders, self._manifest.schemas, self.marks):
            entries.pop(name, None)

    def reserve(self, name: str) -> str:
        """Reserve a new path where the caller can save a non-table artifact, such as a model."""
        self._manifest.folders[name] = [self._new_snapshot(name)]
        return self.paths(name)[0]

    def _write(self, name: str, df: DataFrame, kept: list[str]) -> DataFrame:
        snapshot = self._new_snapshot(name)
        df.write.parquet(
            self._folder.path(snapshot), compression=get_parquet_codec(self.spark)
        )
        self._record(name, df.schema, [*kept, snapshot])
        return self._read(name, [self._folder.path(snapshot)])

    def _write_parts(self, snapshot: str, df: DataFrame) -> list[str]:
        path = self._folder.path(snapshot)
        df.write.partitionBy(PARTITION_COLUMN).parquet(
            path, compression=get_parquet_codec(self.spark)
        )
        children = [f"{snapshot}/{child}" for child in self._folder.children(snapshot)]
        return [folder for folder in children if _parse_partition_value(folder)]

    def _new_snapshot(self, name: str) -> str:
        return self._folder.new_name(f"tables/{name}/v{self._manifest.version}-")

    def _record(self, name: str, schema: StructType, folders: list[str]) -> None:
        self._manifest.schemas[name] = schema.jsonValue()
        self._manifest.folders[name] = folders
        self.marks.pop(name, None)


class Store:
    """A folder of tables with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._last_seen = 0
        self._replaced_at: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, isolated from later writes; see :meth:`prune`."""
        return Snapshot(self.spark, self.folder, self._latest())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` in one transaction, and return the stored table."""
        with self.transaction() as txn:
            return txn.replace(name, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        manifest = self._latest()
        manifest.version += 1
        manifest.id = uuid.uuid4().hex
        retained = self.folder.own_names()
        txn = Transaction(self.spark, self.folder, manifest)
        try:
            yield txn
            if txn.abandoned:
                return
            retained |= manifest.snapshots()
        finally:
            for name in self.folder.own_names() - retained:
                self.folder.discard(name)
        self.folder.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )

    def prune(self) -> None:
        """Delete superseded snapshots written by this instance once their retention has expired.

        The retention period starts when this method first finds a snapshot superseded. It is set
        by the session's ``RETENTION_SETTING``, and should exceed the longest read.
        """
        now = time.monotonic()
        retention_seconds = float(
            self.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        for name in self.folder.own_names() - self._latest().snapshots():
            if now - self._replaced_at.setdefault(name, now) >= retention_seconds:
                self.folder.discard(name)
                del self._replaced_at[name]

    def superseded(self) -> list[str]:
        """Return the snapshot and partition paths that the latest manifest does not reference.

        The store never deletes those of earlier runs, as a reader may still use them. This list is
        for a retention job, which must not run alongside a writer: it includes uncommitted folders.
        """
        manifest = self._latest()
        in_use = manifest.snapshots()
        candidates = {
            f"tables/{table}/{snapshot}"
            for table in self.folder.children("tables")
            for snapshot in self.folder.children(f"tables/{table}")
        }
        children = (
            f"{name}/{child}" for name in in_use for child in self.folder.children(name)
        )
        candidates.update(filter(_parse_partition_value, children))
        unused = candidates.difference(in_use, *manifest.folders.values())
        return [self.folder.path(name) for name in sorted(unused)]

    def _latest(self) -> _Manifest:
        """Load the latest manifest.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = self._last_seen, 1
        while step:
            if self.folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        if not version:
            return _Manifest()
        return _Manifest(**json.loads(self.folder.read_text(_manifest_name(version))))


def resolve_warehouse_root(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, defaulting to a new path in the shared scratch folder for a trial run."""
    if target is not None:
        return str(target).rstrip("/")
    scratch = get_shared_folder(spark)
    return scratch.path(scratch.new_name("warehouse-"))


def open_layer(spark: SparkSession, target: str | None, layer: str) -> Store:
    """Open one layer of the warehouse at ``target``, such as ``raw`` or ``analytics``."""
    return Store(spark, f"{resolve_warehouse_root(spark, target)}/{layer}")


def open_layers(spark: SparkSession, target: str) -> dict[str, Store]:
    """Open every existing layer of the warehouse at ``target``."""
    return {
        name: open_layer(spark, target, name)
        for name in Folder(spark, target).children(".")
    }


def register_warehouse(spark: SparkSession, target: str) -> None:
    """Register the published tables as SQL views, such as ``analytics.daily_metrics``."""
    for name, layer in open_layers(spark, target).items():
        snapshot = layer.snapshot()
        if snapshot.tables:
            snapshot.register(name)


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/")[2].partition(f"{PARTITION_COLUMN}=")[2]
