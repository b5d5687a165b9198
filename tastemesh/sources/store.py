"""Versioned Parquet tables with atomic, incremental commits.

A commit writes each table's changed rows to a new data directory (a "piece"), then publishes a
small JSON manifest listing the active pieces. Readers use the latest manifest, so an interrupted
commit leaves every table unchanged, and tables committed together stay consistent. Files are never
overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemesh.concurrency import run_concurrently
from tastemesh.sources.filesystem import StoragePath
from tastemesh.sources.workspace import write_parquet

DELETED = "_deleted"
_VERSION = "_version"
# This suffix appears in a piece's name once per compaction level.
_MERGED = ".merged"


class TableStore:
    """Named tables in one directory. Tables in ``keys`` are upserted; the rest are append-only.

    A keyed table is sorted by key within each file, and compacted into one piece once it exceeds
    ``max_pieces``. An append-only table compacts every ``max_pieces`` pieces of the same level, so
    its piece count grows logarithmically with the number of commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        keys: Mapping[str, Sequence[str]] | None = None,
        max_pieces: int = 64,
    ):
        self.spark = spark
        self.folder = store_dir.rstrip("/")
        self._keys = keys or {}
        self._max_pieces = max_pieces
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "properties": {}}
        file_names = StoragePath(spark, f"{self.folder}/_commits").children()
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        if versions:
            self._state = json.loads(self._commit_file(max(versions)).read_text())

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def properties(self) -> Mapping[str, Any]:
        """Small metadata values committed with the tables, such as model settings."""
        return self._state["properties"]

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        key, schema, (base_path, *delta_paths) = self._describe(name)
        if not key or not delta_paths:
            return self.read_versions(name)
        change_schema = (
            StructType([*schema]).add(_VERSION, "long").add(DELETED, "boolean")
        )
        changes_df = self.spark.read.schema(change_schema).parquet(*delta_paths)
        latest_version = F.max(_VERSION).over(Window.partitionBy(*key))
        upserted_df = changes_df.withColumn("_newest", latest_version).where(
            (F.col(_VERSION) == F.col("_newest")) & ~F.col(DELETED).eqNullSafe(True)
        )
        unchanged_df = (
            self.spark.read.schema(schema)
            .parquet(base_path)
            .join(changes_df, key, "left_anti")
        )
        return upserted_df.select(*schema.names).unionByName(unchanged_df)

    def read_versions(self, name: str) -> DataFrame:
        """Scan a table without merging. Keyed tables may include superseded or deleted rows."""
        _, schema, paths = self._describe(name)
        return self.spark.read.schema(schema).parquet(*paths)

    def _describe(self, name: str) -> tuple[list[str], StructType, list[str]]:
        """Return a table's key columns, schema and data paths (oldest first)."""
        if name not in self:
            raise FileNotFoundError(f"no table {name!r} in {self.folder}")
        table = self._state["tables"][name]
        paths = [f"{self.folder}/{piece}" for piece in table["pieces"]]
        return table["key"], StructType.fromJson(table["schema"]), paths

    def commit(self, changes: Mapping[str, DataFrame], **properties: Any) -> None:
        """Atomically apply changes to multiple tables, creating any that do not exist.

        Changes to a keyed table must have unique keys. Rows whose optional ``DELETED`` column is
        true are tombstones that delete their key.
        """
        self._publish(changes, properties, self._state["tables"])
        for name in changes:
            table = self._state["tables"][name]
            if table["key"] and len(table["pieces"]) > self._max_pieces:
                self.replace({name: self.read(name)})
            elif not table["key"]:
                self._merge_appended(name)

    def _merge_appended(self, name: str) -> None:
        merge_factor = max(self._max_pieces, 2)
        while True:
            table = self._state["tables"][name]
            retained, candidates = (
                table["pieces"][:-merge_factor],
                table["pieces"][-merge_factor:],
            )
            levels = {piece.count(_MERGED) for piece in candidates}
            if len(candidates) < merge_factor or len(levels) > 1:
                return
            reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
            df = reader.parquet(*(f"{self.folder}/{piece}" for piece in candidates))
            compacted_piece = f"{name}/{uuid4().hex}{_MERGED * (levels.pop() + 1)}"
            write_parquet(df, f"{self.folder}/{compacted_piece}")
            table = table | {"pieces": [*retained, compacted_piece]}
            self._publish({}, {}, self._state["tables"] | {name: table})

    def replace(self, tables: Mapping[str, DataFrame], **properties: Any) -> None:
        """Atomically replace the contents of multiple tables."""
        other_tables = {
            name: table
            for name, table in self._state["tables"].items()
            if name not in tables
        }
        self._publish(tables, properties, other_tables)

    def _publish(
        self, changes: Mapping[str, DataFrame], properties: dict, base_tables: dict
    ) -> None:
        version = self._state["version"] + 1
        write_tasks = [
            partial(self._write_piece, name, df, version, base_tables.get(name))
            for name, df in changes.items()
        ]
        manifest = {
            "version": version,
            "tables": base_tables
            | dict(zip(changes, run_concurrently(self.spark, *write_tasks))),
            "properties": {**self.properties, **properties},
        }
        self._commit_file(version).publish_text(json.dumps(manifest, indent=1))
        self._state = manifest

    def _write_piece(
        self, name: str, df: DataFrame, version: int, table: dict | None
    ) -> dict:
        if table is None:
            if DELETED in df.columns:
                df = df.where(~F.col(DELETED).eqNullSafe(True)).drop(DELETED)
            key = (
                self._state["tables"][name]["key"]
                if name in self
                else self._keys.get(name, [])
            )
            table = {"key": list(key), "schema": df.schema.jsonValue(), "pieces": []}
        else:
            columns = [F.col(field["name"]) for field in table["schema"]["fields"]]
            if table["key"]:
                is_deleted = F.col(DELETED) if DELETED in df.columns else F.lit(False)
                columns += [
                    F.lit(version).cast("long").alias(_VERSION),
                    is_deleted.alias(DELETED),
                ]
            df = df.select(*columns)
        piece = f"{name}/{version:08d}-{uuid4().hex}"
        df = df.sortWithinPartitions(*table["key"]) if table["key"] else df
        write_parquet(df, f"{self.folder}/{piece}")
        return {**table, "pieces": [*table["pieces"], piece]}

    def _commit_file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/_commits/{version:08d}.json")
