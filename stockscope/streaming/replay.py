"""Incrementally replay stored tables through a streaming job.

Directory tables are streamed in place, and the job's checkpoint determines which files are new.
A stream reads whole files, so single-file tables are split by ingestion time into the job's own
inbox; if the file changes, only its new rows are added. Processed rows can't be retracted, so
inputs must be append-only: an input with deleted or modified rows is rejected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockscope.concurrency import run_concurrently
from stockscope.operators.relational import append
from stockscope.operators.skew import task_count
from stockscope.sources.feeds import Feeds, InputError, read_feeds
from stockscope.sources.files import Folder
from stockscope.sources.listing import list_visible_files
from stockscope.sources.store import TableStore
from stockscope.streaming.job import MAX_BATCH_BYTES, StreamSource, StreamJob

NUM_REPLAY_BATCHES = 3
TRACKED_FILES_TABLE = "followed_files"
INBOX_DIR = "inbox"
MIN_ROWS_PER_FILE = 50_000
_STAGED_KEY = "replay.packed"
_INPUT_MANIFEST_FILE = "inputs.json"


def replay(
    spark: SparkSession,
    job_type: type[StreamJob],
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Bring a job up to date with the tables in ``data_dir`` and return its stored result.

    The tables are processed in about ``num_batches`` batches, or more if they are very large. A
    failed replay resumes from its checkpoint on the next call.
    """
    store = TableStore(spark, output_dir)
    folder = Folder(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    manifest = _build_input_manifest(folder, feeds, job_type)
    staging_dir = store.note(_STAGED_KEY)
    previous_manifest = (
        json.loads(store.folder.read_text(f"{staging_dir}/{_INPUT_MANIFEST_FILE}"))
        if staging_dir
        else None
    )
    if previous_manifest:
        _validate_append_only(previous_manifest, manifest)

    source_overrides = {}
    for table, size in _track_new_files(store, folder, manifest["folders"]).items():
        batch_bytes = max(1, math.ceil(size / num_batches))
        source_overrides[table] = StreamSource(
            folder / f"{table}.parquet", min(batch_bytes, MAX_BATCH_BYTES)
        )
    job = job_type(
        spark, store.folder / INBOX_DIR, store.folder.path, feeds, source_overrides
    )

    _replay_staged_batches(store, job)
    if manifest != previous_manifest:
        processed_files = previous_manifest["files"] if previous_manifest else {}
        new_rows = {
            table: (
                _get_new_rows(store, table, feeds[table])
                if table in processed_files
                else feeds[table]
            )
            for table, file_metadata in manifest["files"].items()
            if file_metadata != processed_files.get(table)
        }
        _stage_batches(store, new_rows, manifest, num_batches)
    if not _replay_staged_batches(store, job):
        job.catch_up()
    job.compact()
    return job.result()


def _build_input_manifest(
    folder: Folder, feeds: Feeds, job_type: type[StreamJob]
) -> dict:
    """Build a manifest of directory tables, single-file sizes and mtimes, and lookup fingerprints."""
    manifest = {"files": {}, "folders": [], "lookups": {}}
    for table in job_type.tables:
        name = f"{table}.parquet"
        if not folder.has(name):
            raise InputError(f"feed {table} is not in {folder.path}")
        if folder.is_file(name):
            (file,) = folder.walk(name)
            manifest["files"][table] = {file.path: [file.size, file.modified]}
        else:
            manifest["folders"].append(table)
    for table in job_type.lookups:
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
        manifest["lookups"][table] = str(
            feeds[table].select(F.sum_distinct(row_hash)).first()[0]
        )
    return manifest


def _validate_append_only(previous: dict, current: dict) -> None:
    changed_tables = [
        table for table in previous["files"] if table not in current["files"]
    ]
    changed_tables += [
        table for table, _ in previous["lookups"].items() - current["lookups"].items()
    ]
    changed_tables += [
        table for table in previous["folders"] if table not in current["folders"]
    ]
    if changed_tables:
        raise _input_changed_error(changed_tables[0])


def _track_new_files(
    store: TableStore, folder: Folder, tables: Sequence[str]
) -> dict[str, int]:
    """Record new files in ``followed_files`` and return each table's size in bytes.

    Every previously tracked file must still exist with the same size and modification time.
    """
    if not tables:
        return {}
    listings = {
        table: list_visible_files(store.spark, folder / f"{table}.parquet")
        for table in tables
    }
    current_df = append(
        *(df.withColumn("table", F.lit(name)) for name, df in listings.items())
    )
    tracked_df = (
        store.read(TRACKED_FILES_TABLE)
        if store.has(TRACKED_FILES_TABLE)
        else current_df.limit(0)
    )
    joined_df = current_df.withColumn("present", F.lit(True)).join(
        tracked_df.withColumn("known", F.lit(True)), current_df.columns, "full"
    )
    stats_df = joined_df.groupBy("table").agg(
        F.sum("size").alias("size"),
        F.bool_or(F.isnull("present")).alias("has_lost"),
        F.bool_or(F.isnull("known")).alias("has_gained"),
    )
    table_stats = stats_df.collect()
    if changed_tables := [row.table for row in table_stats if row.has_lost]:
        raise _input_changed_error(min(changed_tables))
    if any(row.has_gained for row in table_stats):
        new_files_df = joined_df.filter(F.isnull("known")).select(*current_df.columns)
        with store.commit() as txn:
            txn.append_all({TRACKED_FILES_TABLE: new_files_df})
    return dict.fromkeys(tables, 0) | {row.table: row.size for row in table_stats}


def _get_new_rows(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Return the rows of a rewritten file that are not yet in the inbox."""
    ingested_df = read_feeds(store.spark, store.folder / INBOX_DIR)[table]
    if not ingested_df.exceptAll(df).isEmpty():
        raise _input_changed_error(table)
    return df.exceptAll(ingested_df)


def _input_changed_error(table: str) -> InputError:
    return InputError(
        f"{table} no longer holds what the stream took in; use a new output folder"
    )


def _stage_batches(
    store: TableStore, tables: Mapping[str, DataFrame], manifest: dict, num_batches: int
) -> None:
    """Save the manifest and stage rows partitioned by batch, split into files for parallel reads."""
    with store.commit() as txn:
        staging_dir = f"replay/{txn.load_id}"
        store.folder.write_text(
            f"{staging_dir}/{_INPUT_MANIFEST_FILE}", json.dumps(manifest)
        )
        txn.note(_STAGED_KEY, staging_dir)
        if not tables:
            return
        load_times_df = append(*(df.select("loaded_at") for df in tables.values()))
        min_time = F.min("loaded_at").alias("first")
        max_time = F.max("loaded_at").alias("last")
        time_range = load_times_df.select(
            min_time, max_time, F.count("*").alias("n")
        ).first()
        rows_per_file = max(
            MIN_ROWS_PER_FILE,
            time_range.n // (2 * num_batches * task_count(load_times_df)),
        )

        def stage_table(table: str) -> None:
            df = tables[table]
            table_dir = f"{staging_dir}/{table}"
            writer = df.withColumn(
                "delivery", _assign_batch(time_range, num_batches)
            ).write
            writer = writer.partitionBy("delivery").option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(store.folder / table_dir)
            if not store.folder.names(table_dir):
                # An empty file still triggers a batch, which produces an empty result.
                df.write.parquet(
                    store.folder / f"{table_dir}/delivery={_format_batch_id(0)}"
                )

        run_concurrently(store.spark, stage_table, tables)


def _assign_batch(time_range: Row, num_batches: int) -> Column:
    """Assign a batch ID by bucketing ``loaded_at`` into ``num_batches`` equal time intervals."""
    batch_id = F.lit(_format_batch_id(0))
    for index in range(1, num_batches if time_range.n else 0):
        start = (
            time_range.first
            + (time_range.last - time_range.first) * index / num_batches
        )
        at_or_after_start = F.col("loaded_at") >= F.lit(start.isoformat()).cast(
            "timestamp_ntz"
        )
        batch_id = F.when(at_or_after_start, _format_batch_id(index)).otherwise(
            batch_id
        )
    return batch_id


def _format_batch_id(index: int) -> str:
    return f"{index:04d}"


def _replay_staged_batches(store: TableStore, job: StreamJob) -> bool:
    """Move each staged batch to the inbox and run the job. Return whether any were pending."""
    output = store.folder
    staging_dir = store.note(_STAGED_KEY)
    pending_files: dict[str, list[tuple[str, str]]] = {}
    for table in job.tables if staging_dir else ():
        for partition in output.names(f"{staging_dir}/{table}"):
            for name in output.names(f"{staging_dir}/{table}/{partition}"):
                pending_files.setdefault(partition, []).append((table, name))
    for partition, files in sorted(pending_files.items()):
        for table, name in files:
            # File names repeat across partitions, so prefix them with the batch ID.
            inbox = f"{INBOX_DIR}/{table}.parquet"
            batch_id = partition.rpartition("=")[2]
            output.make(inbox)
            output.rename(
                f"{staging_dir}/{table}/{partition}/{name}",
                f"{inbox}/{batch_id}-{name}",
            )
        job.catch_up()
    return bool(pending_files)
