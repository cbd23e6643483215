"""Streaming ingestion of workbook files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockscope.functions.numbers import or_zero
from stockscope.operators.skew import salted_join, task_count
from stockscope.sources import scratch, workbooks
from stockscope.streaming.job import StreamJob

FILES = "files"
CONTENTS = "contents"
CELLS = "cells"
_LAST_BATCH_KEY = "files.last_batch"


class WorkbookIntake(StreamJob):
    """Ingests workbooks, deduplicating by content hash so each distinct one is decoded once.

    Writes three tables with the content ``digest`` as their join key: ``files`` has one row per
    file, ``contents`` has each digest's sheet and cell counts or the ``reason`` it is unreadable,
    and ``cells`` has the cell values.
    """

    tables = ("workbooks",)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {FILES: self.feeds["workbooks"].writeStream.foreachBatch(self._take_in)}

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to all three tables atomically, unless it is already committed."""
        if batch_id <= self.store.note(_LAST_BATCH_KEY, -1):
            return
        hashed_df = batch_df.withColumns(
            {
                "size_bytes": F.length("content").cast("long"),
                "digest": F.sha2("content", 256),
            }
        )
        with (
            scratch.staged_briefly(hashed_df.drop("content")) as files_df,
            scratch.staged_briefly(self._decode_unseen(batch_df, files_df)) as rows_df,
            self.store.commit() as txn,
        ):
            contents_df = rows_df.groupBy("digest").agg(
                F.max("error").isNull().alias("readable"),
                or_zero(F.max("sheet_no")).alias("sheets"),
                or_zero(F.sum(F.array_size(F.array_compact("cells")))).alias("cells"),
                F.max("error").alias("reason"),
            )
            cells_df = workbooks.cells(rows_df, "digest")
            txn.append_all({FILES: files_df, CONTENTS: contents_df, CELLS: cells_df})
            txn.note(_LAST_BATCH_KEY, batch_id)

    def _decode_unseen(self, batch_df: DataFrame, files_df: DataFrame) -> DataFrame:
        # Pick one file per new digest. Join on the unique file ID to avoid skew: joining on the
        # digest would shuffle every copy of a frequently resent file to one task.
        new_digests_df = files_df.groupBy("digest").agg(
            F.min("file_id").alias("file_id")
        )
        if self.store.has(CONTENTS):
            new_digests_df = new_digests_df.join(
                self.store.read(CONTENTS), "digest", "left_anti"
            )
        deduplicated_df = (
            batch_df.select("file_id", "content")
            .repartition(task_count(batch_df), "file_id")
            .join(new_digests_df, "file_id")
        )
        return workbooks.explode_blocks(
            workbooks.decode(deduplicated_df.select("digest", "content"))
        )

    def result(self) -> DataFrame:
        """Return each file's size, the lowest file ID with the same content, and content stats."""
        return self._files().select(
            "file_id", "size_bytes", "first_file_id", "readable", "sheets", "cells"
        )

    def unreadable_files(self) -> DataFrame:
        """Return the files that could not be decoded, with the failure reason."""
        unreadable_df = self._files().filter(~F.col("readable"))
        return unreadable_df.select(
            "file_id", "snapshot_date", "report", "file_path", "reason"
        )

    def _files(self) -> DataFrame:
        files_df = self.store.read(FILES)
        first_ids_df = files_df.groupBy("digest").agg(
            F.min("file_id").alias("first_file_id")
        )
        contents_df = first_ids_df.join(self.store.read(CONTENTS), "digest")
        salt = F.pmod(F.xxhash64("file_id"), F.lit(task_count(files_df)))
        return salted_join(files_df, contents_df, ["digest"], salt)
