"""Parquet table storage with atomic multi-table commits.

Overwriting Parquet in place loses data if a job fails midway. Instead, each write goes to a new
folder under ``tables/``, and a versioned manifest under ``commits/`` then lists the folders that
make up each table. No changes are visible until the manifest is published. Upserts are
merge-on-read: only changed rows are written, and they take precedence at read time. Replacing a
table with its own contents compacts it, so later reads skip the merge.

A store supports one writer at a time and never deletes data. A retention job can use
:meth:`Store.unused_folders` to find folders to remove.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from tidelex.support.files import Location
from tidelex.support.frames import empty_frame, union_all
from tidelex.support.joins import null_safe_join
from tidelex.support.sieves import split_match_candidates

# Compact this many folders of the same generation into one to limit read amplification.
FOLDERS_PER_GENERATION = 8


@dataclass(frozen=True)
class Table:
    """A table definition. With ``keys``, the table has one row per key, using null-safe equality.

    Filters on ``partition_by`` use partition pruning. Alternatively, ``sort_by`` sorts rows on
    write so that filters on its first column can skip files. Set ``mostly_unchanged`` when upserts
    affect few rows, so that reads avoid shuffling most of the unchanged rows.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    mostly_unchanged: bool = False

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema by column name, filling missing columns with null."""
        return df.to(StructType.fromDDL(self.schema))


class Store:
    """A versioned collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return (self.root / "commits").count_children()

    @property
    def progress(self) -> dict:
        """The writer's progress metadata as of the latest commit."""
        return self._manifest(self.version)["progress"]

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._manifest(self.version)["tables"]

    def read(self, *tables: Table, where: Column | None = None) -> DataFrame:
        """Read and union the latest snapshots of ``tables``, treating unwritten tables as empty.

        ``where`` is applied to each folder before merging, so for keyed tables it must reference
        only key columns. Later commits do not affect the returned DataFrame.
        """
        parts_by_table = self._manifest(self.version)["tables"]
        return union_all(
            _read_merged_parts(
                self.root, table, parts_by_table.get(table.name, []), where
            )
            for table in tables
        )

    @contextmanager
    def commit(self, **progress) -> Iterator["Changes"]:
        """Stage changes and atomically commit them with ``progress`` if the block succeeds."""
        version = self.version
        manifest = self._manifest(version)
        yield Changes(self.root, manifest["tables"])
        manifest["progress"].update(progress)
        staging_file = self.root / f"drafts/{uuid.uuid4().hex}.json"
        staging_file.write_text(json.dumps(manifest))
        staging_file.rename_to(self._commit_file(version + 1))

    def unused_folders(self) -> list[str]:
        """List folders not in the latest commit, either superseded or orphaned by a failed job."""
        tables = self._manifest(self.version)["tables"]
        referenced = {part["folder"] for parts in tables.values() for part in parts}
        existing = (self.root / "tables").child_names()
        return [
            _folder_path(self.root, name) for name in existing if name not in referenced
        ]

    def _commit_file(self, version: int) -> Location:
        return self.root / f"commits/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self._commit_file(version).read_text())


class Changes:
    """Staged writes for one commit. Each write returns its rows, read back from the new folder."""

    def __init__(self, root: Location, tables: dict[str, list[dict]]):
        self._root = root
        self._tables = tables

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``. The new folder is excluded from automatic compaction."""
        self._tables[table.name] = [self._write(table, df, generation=None)]
        return _read_merged_parts(self._root, table, self._tables[table.name])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table without keys."""
        if table.keys:
            raise ValueError(f"Table {table.name} has keys; use upsert")
        return self._add(table, df)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        if not table.keys:
            raise ValueError(f"Table {table.name} has no keys; use append")
        return self._add(table, df)

    def _add(self, table: Table, df: DataFrame) -> DataFrame:
        new_part = self._write(table, df, generation=0)
        parts = self._tables.setdefault(table.name, [])
        parts.append(new_part)
        compaction_slice = slice(-FOLDERS_PER_GENERATION, None)
        generation = 0
        while (
            sum(part["generation"] == generation for part in parts)
            >= FOLDERS_PER_GENERATION
        ):
            generation += 1
            merged = _read_merged_parts(self._root, table, parts[compaction_slice])
            parts[compaction_slice] = [self._write(table, merged, generation)]
        return _read_merged_parts(self._root, table, [new_part])

    def _write(self, table: Table, df: DataFrame, generation: int | None) -> dict:
        folder = f"{table.name}-{uuid.uuid4().hex}"
        df = table.conform(df)
        if table.partition_by:
            # Rebalance to avoid every task writing a small file to every partition.
            df = df.hint("rebalance", *table.partition_by)
        elif table.sort_by:
            df = df.orderBy(*table.sort_by)
        df.write.partitionBy(*table.partition_by).parquet(
            _folder_path(self._root, folder)
        )
        return {"folder": folder, "generation": generation}


def _folder_path(root: Location, folder: str) -> str:
    return f"{root.path}/tables/{folder}"


def _read_merged_parts(
    root: Location, table: Table, parts: list[dict], where: Column | None = None
) -> DataFrame:
    """Read and merge ``parts`` (ordered oldest first). Keyed tables keep the latest row per key."""
    dfs = [
        root.spark.read.schema(table.schema).parquet(_folder_path(root, part["folder"]))
        for part in parts
    ]
    if not dfs:
        return empty_frame(root.spark, table.schema)
    if where is not None:
        dfs = [df.filter(where) for df in dfs]
    if len(dfs) == 1 or not table.keys:
        return union_all(dfs)
    base = dfs[0]
    merged = _deduplicate_by_key(dfs[1:], table.keys)
    changed_keys = merged.select(*table.keys)
    if table.mostly_unchanged:
        unchanged, base = split_match_candidates(
            base, changed_keys, xxhash64(*table.keys)
        )
        merged = unchanged.unionByName(merged)
    return null_safe_join(base, changed_keys, table.keys, "left_anti").unionByName(
        merged
    )


def _deduplicate_by_key(dfs: list[DataFrame], keys: tuple[str, ...]) -> DataFrame:
    if len(dfs) == 1:
        return dfs[0]
    values = struct(*(name for name in dfs[0].columns if name not in keys))
    return (
        union_all(df.withColumn("_order", lit(order)) for order, df in enumerate(dfs))
        .groupBy(*keys)
        .agg(max_by(values, "_order").alias("_values"))
        .select(*keys, "_values.*")
    )
