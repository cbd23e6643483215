"""Base classes for streaming jobs: file sources, checkpointing and result storage.

A row belongs to its weekly run however late it arrives, so these jobs set no watermark and never
evict a key. Their state is therefore kept on disk in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockscope.sources.feeds import TABLE_SCHEMAS, Feeds, conform_to_schema, read_feeds
from stockscope.sources.files import Folder
from stockscope.sources.store import TableStore
from stockscope.streaming.upserts import UpsertTable

MAX_BATCH_BYTES = 64 * 2**30
# By default Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamSource(NamedTuple):
    """A source directory and its approximate micro-batch size in bytes."""

    folder: str
    batch_bytes: int = MAX_BATCH_BYTES


class StreamJob(ABC):
    """Base class for jobs that stream files from ``<inbox_dir>/<table>.parquet`` directories.

    The batch jobs read the same layout, so both can share an input directory. Results and
    checkpoints are stored in ``output_dir``. A new job with the same two directories resumes from
    the last checkpoint.
    """

    tables: ClassVar[tuple[str, ...]]
    """Tables that the job reads as streams."""
    lookups: ClassVar[tuple[str, ...]] = ()
    """Lookup tables that the job assumes are static."""

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        fixed: Feeds | None = None,
        source_overrides: Mapping[str, StreamSource] | None = None,
    ):
        """Use the inbox unless ``fixed`` supplies lookups or ``source_overrides`` supplies streams."""
        self.spark = spark
        self.store = TableStore(spark, output_dir)
        inbox = Folder(spark, inbox_dir)

        def read_table(table: str) -> DataFrame:
            if table not in self.tables:
                return (fixed or read_feeds(spark, inbox_dir))[table]
            source = (source_overrides or {}).get(
                table, StreamSource(inbox / f"{table}.parquet")
            )
            if Folder(spark, source.folder).names(""):
                # A stream would read a missing column as null, so validate the existing files.
                conform_to_schema(spark.read.parquet(source.folder), table)
            reader = spark.readStream.schema(TABLE_SCHEMAS[table])
            reader = reader.options(
                maxBytesPerTrigger=source.batch_bytes, maxFileAge=MAX_FILE_AGE
            )
            return reader.parquet(source.folder)

        self.feeds = Feeds(read_table)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. ``"1 minute"``) or availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = dict(STATE_STORE_CONF)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each of the default 200 shuffle partitions would open a state store in every batch.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _apply_default_conf(self.spark, settings):
            return [
                writer.trigger(**trigger).start() for writer in self._resumable_writers
            ]

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def compact(self) -> None:
        """Compact the stored result to speed up reads. The job must not be running."""

    @cached_property
    def _resumable_writers(self) -> list[DataStreamWriter]:
        return [
            writer.option("checkpointLocation", self.store.folder / f"_progress/{name}")
            for name, writer in self.writers().items()
        ]


class AggregateJob(StreamJob):
    """A job that maintains a running aggregate by upserting each batch's changed rows."""

    stored_table: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    @abstractmethod
    def aggregate(self) -> DataFrame:
        """Build the streaming aggregation, with one row per ``key``."""

    @property
    def stored(self) -> UpsertTable:
        """The table that persists the aggregate."""
        return UpsertTable(self.store, self.stored_table, self.key)

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = self.aggregate().writeStream.outputMode("update")
        return {self.stored_table: writer.foreachBatch(self.stored.upsert)}

    def result(self) -> DataFrame:
        return self.stored.read()

    def compact(self) -> None:
        self.stored.compact()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user hasn't set; a query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
