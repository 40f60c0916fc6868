"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, ``<table>/write=<id>``. A commit then adds a small JSON manifest
to ``_commits`` that lists each table's current subfolders. A job that fails before committing
therefore leaves no visible changes, and data is never overwritten or deleted.
Only one job may write to a warehouse at a time; readers need no coordination.

Outputs for readers that do not use this library are *published*: after the commit, their staging folder moves to
the fixed path ``published/<name>``, and the previous version becomes a retired folder.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.sources.filesystem import Location
from rollbook.sources.scratch import scratch_path

PUBLISHED = "published"


class Snapshot:
    """A view of the warehouse tables as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = Location(spark, f"{root}/_commits")
        self.version = int(
            (self._commits.last_name("[0-9]*.json") or "0").removesuffix(".json")
        )
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._notes: dict[str, dict] = manifest.get("notes", {})

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(
                f"{self.root} has no table {table}; it holds {list(self)}"
            )
        return self._tables[table]

    def folders(self, table: str) -> list[str]:
        """Return the current data folders of ``table``, for tools that read Parquet directly."""
        return [f"{self.root}/{folder}" for folder in self._entry(table)["folders"]]

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", f"{self.root}/{table}")
        return reader.parquet(*folders).selectExpr(*schema.names)

    def read(self, table: str) -> DataFrame:
        return self._read_folders(table, self.folders(table))

    def read_last_write(self, table: str) -> DataFrame:
        """Read the rows added to ``table`` by the latest append."""
        return self._read_folders(table, self.folders(table)[-1:])

    def published(self, name: str) -> str:
        """Return the fixed path of a published output."""
        return f"{self.root}/{PUBLISHED}/{name}"

    def notes(self, namespace: str) -> dict[str, Any]:
        """Return the metadata for ``namespace``, such as a table's last id. Edits commit with the transaction."""
        return self._notes.setdefault(namespace, {})

    def retired_folders(self) -> list[str]:
        """List the folders of replaced or abandoned writes. They are safe to delete once no job is running."""
        referenced = {
            folder for entry in self._tables.values() for folder in entry["folders"]
        }
        referenced |= set(self.notes(PUBLISHED).values())
        partitioned_writes = {
            dirname(folder)
            for folder in referenced
            if not basename(folder).startswith("write=")
        }
        root = Location(self.spark, self.root)
        existing = {
            f"{name}/{write}"
            for name in root.names("*")
            for write in (root / name).names("write=*")
        }
        existing |= {
            f"{write}/{partition}"
            for write in partitioned_writes
            for partition in (root / write).names("*=*")
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(existing - referenced - partitioned_writes)
        ]


class Change(Snapshot):
    """Pending writes on top of a snapshot. A transaction reads its own writes; others see them after `commit`."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._initial_state = self._state()

    def _state(self) -> str:
        metadata = {
            namespace: properties
            for namespace, properties in self._notes.items()
            if properties
        }
        return json.dumps({"tables": self._tables, "notes": metadata})

    def _new_folder(self, name: str) -> str:
        """Return a unique folder for a write to ``name``, relative to the warehouse root."""
        return f"{name}/write=w{uuid4().hex}"

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = self._new_folder(table)
        path = f"{self.root}/{folder}"
        df.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, path).names(f"{partition_by}=*")
        ]

    def _stored_folders(self, table: str, df: DataFrame) -> list[str]:
        """Return the existing folders of ``table``, after validating that ``df`` matches its schema."""
        if table not in self:
            return []
        table_schema = StructType.fromJson(self._tables[table]["schema"])
        if {
            field.name: field.dataType.simpleString() for field in table_schema
        } != dict(df.dtypes):
            raise ValueError(
                f"{table} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return self._tables[table]["folders"]

    def _record(self, table: str, df: DataFrame, folders: list[str]) -> None:
        self._tables[table] = {"schema": df.schema.jsonValue(), "folders": folders}

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self._tables[table] = {
                "schema": StructType.fromDDL(schema).jsonValue(),
                "folders": [],
            }

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the entire table with ``df``."""
        self._record(table, df, self._write(table, df, partition_by))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        self._record(
            table, df, self._stored_folders(table, df) + self._write(table, df, None)
        )

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Replace or add only the partitions present in ``df`` (dynamic partition overwrite)."""
        existing_folders = self._stored_folders(table, df)
        new_folders = self._write(table, df, partition_by)
        affected_partitions = {basename(folder) for folder in new_folders}
        self._record(
            table,
            df,
            [
                folder
                for folder in existing_folders
                if basename(folder) not in affected_partitions
            ]
            + new_folders,
        )

    def compact(self, table: str) -> None:
        """Compact a table built from many small appends into one folder of evenly sized files."""
        if (
            sum(basename(folder).startswith("write=") for folder in self.folders(table))
            > 1
        ):
            self.replace(table, self.read(table).hint("rebalance"))

    def drop(self, *tables: str) -> None:
        """Remove the tables and their metadata from the manifest, so that the next append recreates them."""
        for table in tables:
            self._tables.pop(table, None)
            self._notes.pop(table, None)

    def draft(self, name: str) -> str:
        """Return a unique staging path whose contents are `published` under ``name`` on commit."""
        self.notes(PUBLISHED)[name] = self._new_folder(name)
        return f"{self.root}/{self.notes(PUBLISHED)[name]}"

    def _publish_drafts(self) -> None:
        """Publish committed staging folders, including any left by a job that failed right after its commit."""
        root = Location(self.spark, self.root)
        for name, folder in self.notes(PUBLISHED).items():
            if (staging_folder := root / folder).exists():
                (root / PUBLISHED).make_folder()
                target = root / f"{PUBLISHED}/{name}"
                if target.exists():
                    target.move_to(root / self._new_folder(name))
                staging_folder.move_to(target)

    def commit(self) -> None:
        """Commit pending changes, if any. Raise `FileExistsError` if another job has committed in the meantime."""
        if self._state() != self._initial_state:
            staged_manifest = self._commits / f"{uuid4().hex}.draft"
            staged_manifest.write_text(self._state())
            try:
                staged_manifest.move_to(self._commit_file(self.version + 1))
            except FileExistsError as conflict:
                conflict.add_note(
                    f"Another job has changed {self.root} in the meantime; run this one again."
                )
                raise
        self._publish_drafts()


class Warehouse:
    """Entry point for reading and writing the data layers stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Change:
        """Begin a transaction for the caller to commit or abandon."""
        return Change(self.spark, self.root)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Yield a transaction and commit it if the block exits without an exception."""
        txn = self.begin()
        yield txn
        txn.commit()
