"""Parquet tables with atomic commits, stored in a job's output directory.

Overwriting a Parquet directory loses data if the job fails midway. Instead, every write goes to a
new directory, ``<table>/load=<id>/``, and a small JSON manifest in ``_commits/``, written last,
lists the directories that make up each table. Readers use the latest manifest. Nothing is deleted:
loads that it no longer references can be expired once their history is no longer needed.
A store supports only one writer job at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockscope.concurrency import run_concurrently
from stockscope.sources import scratch
from stockscope.sources.files import Folder

LOADS_PER_MERGE = 8

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "snapshot_date"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """The tables and progress metadata in one output directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the store at ``path``, or a new one in the shared scratch directory if omitted."""
        self.spark = spark
        self.folder = Folder(spark, path or scratch.new_scratch_dir(spark, "output"))
        self._last_seen: int | None = None

    def has(self, table: str) -> bool:
        """Return whether the table exists in the latest commit."""
        return table in self._latest()["tables"]

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest commit."""
        entry = self._latest()["tables"].get(table)
        if entry is None:
            raise FileNotFoundError(
                f"no table {table} has been written to {self.folder.path}"
            )
        return self.read_folders(
            table, StructType.fromJson(entry["schema"]), entry["folders"]
        )

    def read_folders(
        self, table: str, schema: StructType, folders: list[str]
    ) -> DataFrame:
        """Read the given data directories of a table."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder / table)
        # A single scan can't mix partitioned and unpartitioned loads.
        partitioned = [
            self.folder / name for name in folders if f"/{_PARTITION_COLUMN}=" in name
        ]
        unpartitioned = [
            self.folder / name
            for name in folders
            if f"/{_PARTITION_COLUMN}=" not in name
        ]
        scans = [
            reader.parquet(*paths) for paths in (partitioned, unpartitioned) if paths
        ]
        return reduce(DataFrame.union, (scan.select(*schema.names) for scan in scans))

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value recorded by an earlier commit."""
        return self._latest()["notes"].get(key, default)

    def weeks(self, table: str) -> list[date]:
        """Return the sorted dates of the weekly runs marked complete for the table."""
        return [
            date.fromisoformat(week) for week in self._latest()["weeks"].get(table, [])
        ]

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error."""
        txn = Transaction(self, self._latest())
        yield txn
        temp_path = f"{_COMMITS_DIR}/{txn.load_id}.draft"
        self.folder.write_text(temp_path, json.dumps(txn.state, indent=1))
        self.folder.rename(temp_path, _commit_path(txn.state["number"]))

    def _latest(self) -> dict[str, Any]:
        """Load the latest manifest.

        The commit directory is listed only once, because a stream creates thousands of commits.
        """
        version = self._last_seen
        if version is None:
            names = [
                name
                for name in self.folder.names(_COMMITS_DIR)
                if name.endswith(".json")
            ]
            version = int(names[-1].removesuffix(".json")) if names else 0
        while self.folder.has(_commit_path(version + 1)):
            version += 1
        self._last_seen = version
        if version == 0:
            return {"number": 0, "tables": {}, "weeks": {}, "notes": {}}
        return json.loads(self.folder.read_text(_commit_path(version)))


def _commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:010d}.json"


class Transaction:
    """The writes of one commit. Tables with a ``snapshot_date`` column are partitioned by it."""

    def __init__(self, store: TableStore, state: dict[str, Any]):
        self._store = store
        self._folder = store.folder
        self.state = {**state, "number": state["number"] + 1}
        self.load_id = f"{self.state['number']:06d}-{uuid.uuid4().hex[:8]}"

    def append(self, table: str, df: DataFrame, loads_to_compact: int = 0) -> None:
        """Append rows, compacting the latest ``loads_to_compact`` loads into the new load."""
        folders = self._folders(table)
        latest_loads = sorted({name.split("/")[1] for name in folders}, reverse=True)[
            :loads_to_compact
        ]
        if to_compact := [
            name for name in folders if name.split("/")[1] in latest_loads
        ]:
            df = df.unionByName(self._store.read_folders(table, df.schema, to_compact))
        self._write(table, df, kept=folders[: len(folders) - len(to_compact)])

    def append_undivided(self, table: str, df: DataFrame) -> None:
        """Append rows as one file per task, unpartitioned until the table is next overwritten.

        Partitioning would cost each task a sort and one file per week. ``replace_weeks`` operates
        on partition directories, so it does not affect these rows.
        """
        self._write(table, df, kept=self._folders(table), by_week=False)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several append-only tables concurrently.

        Loads are compacted in tiers: eight into one, eight of those into one, and so on. This
        keeps both the number of loads per table and the write amplification logarithmic.
        """

        def append_table(table: str) -> None:
            count = self.state["notes"].get(f"{table}.appends", 0) + 1
            self.note(f"{table}.appends", count)
            loads_to_compact = 0
            while count % LOADS_PER_MERGE == 0:
                count = count // LOADS_PER_MERGE
                loads_to_compact = loads_to_compact + LOADS_PER_MERGE - 1
            self.append(table, tables[table], loads_to_compact)

        run_concurrently(self._store.spark, append_table, tables)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(table, df, kept=[])

    def replace_weeks(self, table: str, df: DataFrame, weeks: Iterable[date]) -> None:
        """Overwrite the partitions for the given weeks and mark those weeks complete.

        The null partition is also overwritten. Each week uses as few files as its size allows.
        """
        weeks = list(weeks)
        replaced_partitions = tuple(
            f"/{_PARTITION_COLUMN}={week}" for week in (*weeks, _NULL_PARTITION)
        )
        retained_folders = [
            name
            for name in self._folders(table)
            if not name.endswith(replaced_partitions)
        ]
        self._write(table, df.hint("rebalance", _PARTITION_COLUMN), retained_folders)
        self.record_weeks(table, weeks)

    def record_weeks(self, table: str, weeks: Iterable[date]) -> None:
        """Mark weekly runs as complete for the table."""
        completed = self.state["weeks"].get(table, [])
        self.state["weeks"][table] = sorted(
            {*completed, *(week.isoformat() for week in weeks)}
        )

    def note(self, key: str, value: Any) -> None:
        """Record a small JSON metadata value, such as a job's progress."""
        self.state["notes"][key] = value

    def _folders(self, table: str) -> list[str]:
        return self.state["tables"].get(table, {}).get("folders", [])

    def _write(
        self, table: str, df: DataFrame, kept: list[str], by_week: bool = True
    ) -> None:
        load_dir = f"{table}/load={self.load_id}"
        if by_week and _PARTITION_COLUMN in df.columns:
            df.write.partitionBy(_PARTITION_COLUMN).parquet(self._folder / load_dir)
            partitions = [
                name
                for name in self._folder.names(load_dir)
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
            new_folders = [f"{load_dir}/{partition}" for partition in partitions]
        else:
            df.write.parquet(self._folder / load_dir)
            new_folders = [load_dir]
        self.state["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "folders": kept + new_folders,
        }
