"""A merge-on-read table for streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.sources.store import TableStore

BATCHES_PER_COMPACTION = 50


class UpsertTable:
    """A table with one row per key, taken from the latest batch that updated the key.

    Each batch appends only its changed rows, so write cost is independent of table size. Reads
    filter out superseded rows, and periodic compaction rewrites the table without them. Rows are
    partitioned by week only during compaction.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        key: Sequence[str],
        compact_every: int = BATCHES_PER_COMPACTION,
    ):
        self._store = store
        self._name = name
        self._key = key
        self._compact_every = compact_every
        self._progress = f"{name}.last_batch"
        self._compacted = f"{name}.last_compacted_batch"

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch with one row per key. Already committed batches are skipped."""
        if batch_id <= self._store.note(self._progress, -1):
            # Spark commits a batch's aggregation state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        versioned_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        with self._store.commit() as txn:
            txn.append_undivided(self._name, versioned_df)
            txn.note(self._progress, batch_id)
        if self._loose_batches() >= self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table, keeping only the latest row for each key."""
        if self._loose_batches():
            with self._store.commit() as txn:
                txn.replace(self._name, self._current_rows())
                txn.note(self._compacted, self._store.note(self._progress))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current_rows().drop("batch_id")

    def _loose_batches(self) -> int:
        """Return the number of batches since the last compaction."""
        return self._store.note(self._progress, -1) - self._store.note(
            self._compacted, -1
        )

    def _current_rows(self) -> DataFrame:
        # The stream may commit concurrently, so read its last batch ID after resolving the files.
        compacted_batch_id = self._store.note(self._compacted)
        stored_df = self._store.read(self._name)
        if self._store.note(self._progress) == compacted_batch_id:
            return stored_df
        values = F.struct(
            *(name for name in stored_df.columns if name not in self._key)
        )
        # Keys are unique within a load, so map-side aggregation would sort without reducing rows.
        grouped = stored_df.repartition(*self._key).groupBy(*self._key)
        latest_df = grouped.agg(F.max_by(values, "batch_id").alias("latest"))
        return latest_df.select(*self._key, "latest.*")
