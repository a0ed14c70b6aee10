"""Versioned Parquet tables with atomic multi-table commits.

Spark's save modes are not atomic: a failed job can leave a partial append or a deleted table.
Every write therefore goes to a new folder, and a small JSON manifest then lists the folders that
make up each table::

    <root>/<table>/<version>-<token>/[_part=<part>/]part-*.parquet
    <root>/_versions/<version>.json

Readers use the latest manifest and only scan plain files. A table may be partitioned, for example by day, and its
partitions can be read and replaced individually. A store supports only one writer at a time.
"""

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabinpulse.sources.files import Folder

# Writes are partitioned by this column when it is present.
PARTITION_COLUMN = "_part"
_VERSIONS_DIR = "_versions"
_SMALL_FOLDER_BYTES = 64 << 20
# Retention is short because readers need a manifest only briefly and every commit lists all manifests.
_MANIFEST_RETENTION_SECONDS = 60


@dataclass
class _Table:
    schema: dict
    parts: dict[str, list[str]] = field(
        default_factory=dict
    )  # Folders per partition, oldest first.


class Snapshot:
    """One version of a store: its tables and the `notes` metadata in which jobs record their progress."""

    def __init__(self, spark: SparkSession, root: Folder, version: int):
        manifest = (
            json.loads(root.read_bytes(_manifest_name(version))) if version else {}
        )
        self.version = version
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self._spark = spark
        self._root = root

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(name) if name in self._tables else None

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if name not in self._tables:
            raise LookupError(f"there is no table {name!r} in {self._root.uri}")
        partition_folders = self._tables[name].parts
        selected = partition_folders if partitions is None else partitions
        return self._scan(
            name,
            [
                folder
                for partition in selected
                for folder in partition_folders.get(partition, [])
            ],
        )

    def read_last_write(self, name: str) -> DataFrame:
        """Read the most recent write to an unpartitioned table without listing its other files."""
        return self._scan(name, self._tables[name].parts[""][-1:])

    def tables(self) -> dict[str, list[str]]:
        """Return the partition names of each table."""
        return {name: list(table.parts) for name, table in self._tables.items()}

    def folders(self) -> set[str]:
        """Return the folders containing at least one partition that this version references."""
        partition_folders = [
            folders
            for table in self._tables.values()
            for folders in table.parts.values()
        ]
        return {
            folder.partition(f"/{PARTITION_COLUMN}=")[0]
            for folders in partition_folders
            for folder in folders
        }

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        return self._spark.read.schema(schema).parquet(*map(self._root.path, folders))


class Commit(Snapshot):
    """An open transaction that builds the next version of a store.

    Each write returns a DataFrame backed by the new files, so downstream steps avoid recomputation.
    Columns prefixed with '_' are written to the files but excluded from the table schema.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, base_version: int, merge_after: int
    ):
        super().__init__(spark, root, base_version)
        self.version = base_version + 1
        self.written: set[str] = set()
        self.cancelled = False
        self._merge_after = merge_after

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table, or validate that the existing table matches `schema`."""
        schema = StructType([column for column in schema if column.name[0] != "_"])
        table = self._tables.setdefault(name, _Table(schema.jsonValue()))
        stored_schema = StructType.fromJson(table.schema).simpleString()
        new_schema = schema.simpleString()
        if stored_schema != new_schema:
            raise ValueError(f"{name} is {stored_schema}, not {new_schema}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`."""
        self.drop(name)
        return self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating the table if it does not exist."""
        self.declare(name, df.schema)
        folder = self._write(name, df)
        written = {"": folder}
        if PARTITION_COLUMN in df.columns:
            subfolders = [
                entry
                for entry in self._root.names(folder)
                if entry.startswith(f"{PARTITION_COLUMN}=")
            ]
            written = {
                entry.partition("=")[2]: f"{folder}/{entry}" for entry in subfolders
            }
        for partition, partition_folder in written.items():
            folders = self._tables[name].parts.setdefault(partition, [])
            self._gather(name, folders)
            folders.append(partition_folder)
        return self._spark.read.schema(df.drop(PARTITION_COLUMN).schema).parquet(
            *map(self._root.path, written.values())
        )

    def drop(self, name: str, partitions: Iterable[str] | None = None) -> None:
        """Drop a table, or only the given partitions, from this version."""
        if partitions is None:
            self._tables.pop(name, None)
        elif name in self._tables:
            for partition in partitions:
                self._tables[name].parts.pop(partition, None)

    def cancel(self) -> None:
        """Abort the commit, leaving the store unchanged."""
        self.cancelled = True

    def new_folder(self, name: str) -> str:
        """Generate a unique folder path for this version."""
        return f"{name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"

    def manifest(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"tables": tables, "notes": self.notes}, indent=1)

    def _gather(self, name: str, folders: list[str]) -> None:
        """Compact a partition's latest small folders into one, so streaming writes do not accumulate small files."""
        if len(folders) < self._merge_after:
            return
        sizes = list(
            takewhile(
                lambda size: size < _SMALL_FOLDER_BYTES,
                map(self._root.size, reversed(folders)),
            )
        )
        if len(sizes) >= self._merge_after:
            to_compact = self._scan(name, folders[-len(sizes) :])
            folders[-len(sizes) :] = [
                self._write(
                    name, to_compact.coalesce(1 + sum(sizes) // _SMALL_FOLDER_BYTES)
                )
            ]

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self.new_folder(name)
        self.written.add(folder)
        df.write.parquet(
            self._root.path(folder),
            partitionBy=PARTITION_COLUMN if PARTITION_COLUMN in df.columns else None,
        )
        return folder


class TableStore:
    """A group of versioned tables under one root folder.

    Folders written by this instance are deleted once they have been superseded for `retention_seconds`, which
    gives running queries time to finish. Data written by earlier runs is never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge_after: int = 32,
        retention_seconds: float = 3600,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self._merge_after = merge_after
        self._retention_seconds = retention_seconds
        self._in_use: set[str] = set()
        self._expiry: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._newest_version())

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Write the next version, which becomes visible to readers only if the block exits without an error."""
        commit = Commit(
            self.spark, self.root, self._newest_version(), self._merge_after
        )
        yield commit
        if commit.cancelled:
            for folder in commit.written:
                self.root.remove(folder)
            return
        manifest_path = _manifest_name(commit.version)
        self.root.write_bytes(manifest_path, commit.manifest().encode())
        self._retire(
            made=commit.written | {manifest_path},
            needed=commit.folders() | {manifest_path},
        )

    def _newest_version(self) -> int:
        manifests = [
            name for name in self.root.names(_VERSIONS_DIR) if name.endswith(".json")
        ]
        return max((int(name.removesuffix(".json")) for name in manifests), default=0)

    def _retire(self, made: set[str], needed: set[str]) -> None:
        now = time.monotonic()
        owned_paths = self._in_use | made
        self._in_use = owned_paths & needed
        for path in owned_paths - needed:
            is_manifest = path.startswith(_VERSIONS_DIR)
            self._expiry[path] = now + (
                _MANIFEST_RETENTION_SECONDS if is_manifest else self._retention_seconds
            )
        for path in [path for path, expiry in self._expiry.items() if expiry <= now]:
            self.root.remove(path)
            del self._expiry[path]


def _manifest_name(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"
