"""Recursive file listing and reading on the executors, including hidden files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockscope.sources import scratch
from stockscope.sources.direct import DirectFileClient
from stockscope.sources.files import HIDDEN_PATH_PATTERN, Folder

FOLDERS_PER_TASK = 256
FETCH_BATCH_BYTES = 32 * 2**20

_FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**16


def resolve_root_paths(spark: SparkSession, folders: str | Sequence[str]) -> list[str]:
    """Return fully qualified paths, dropping duplicate and nested ones. All paths must exist."""
    roots = set()
    for path in [folders] if isinstance(folders, str) else folders:
        if not Folder(spark, path).has(""):
            raise FileNotFoundError(path)
        roots.add(Folder(spark, path).full_path())
    return sorted(
        root
        for root in roots
        if not root.startswith(tuple(f"{other}/" for other in roots))
    )


def list_files(
    spark: SparkSession,
    folders: str | Sequence[str],
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """List files recursively, with one row of ``path``, ``size`` and ``modified`` (ms) per file.

    Each task lists up to ``folders_per_task`` directories. The rest are repartitioned for the next
    pass, so a small tree takes one pass and a wide one uses the whole cluster. The listing is
    materialized, so it does not change as new files arrive.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for entries in batched(
            DirectFileClient().explore(paths, folders_per_task), _ENTRIES_PER_BATCH
        ):
            yield pa.record_batch(
                list(map(list, zip(*entries))), schema=_FILE_ENTRY_SCHEMA
            )

    roots = resolve_root_paths(spark, folders)
    pending_df = spark.createDataFrame(pa.table({"path": pa.array(roots, pa.string())}))
    is_dir = F.col("size").isNull()
    file_dfs = []
    num_pending = max(len(roots), 1)
    while num_pending:
        repartitioned_df = pending_df.repartition(
            min(num_pending, spark.sparkContext.defaultParallelism), "path"
        )
        entries_df = repartitioned_df.mapInArrow(
            list_partition, from_arrow_schema(_FILE_ENTRY_SCHEMA)
        )
        entries_df, num_pending = scratch.save_and_count(
            entries_df, is_dir, scratch.stage
        )
        file_dfs.append(entries_df.where(~is_dir))
        pending_df = entries_df.where(is_dir).select("path")
    return reduce(DataFrame.union, file_dfs)


def list_visible_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files like ``list_files``, excluding those that Spark's readers treat as hidden."""
    (root,) = resolve_root_paths(spark, directory)
    if not DirectFileClient().reaches(root):
        entries = [
            file._asdict() for file in Folder(spark, root).walk() if not file.hidden
        ]
        return spark.createDataFrame(pa.Table.from_pylist(entries, _FILE_ENTRY_SCHEMA))
    relative_path = F.substr("path", F.lit(len(root) + 1))
    return list_files(spark, root).where(~relative_path.rlike(HIDDEN_PATH_PATTERN))


def read_files(
    spark: SparkSession, folders: str | Sequence[str], **options
) -> DataFrame:
    """Return ``list_files`` plus a ``content`` column, null for files deleted since the listing.

    Content is read lazily, only if the query keeps the file's row and uses the column.
    """
    roots = resolve_root_paths(spark, folders)
    if not all(map(DirectFileClient().reaches, roots)):
        return _read_files_with_hadoop(spark, roots)

    def fetch_content(paths: pa.Array) -> pa.Array:
        return pa.array(map(DirectFileClient().read, paths.to_pylist()), pa.binary())

    files_df = list_files(spark, roots, **options)
    (total_cost_bytes,) = files_df.select(
        F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    ).first()
    repartitioned_df = files_df.repartition(
        (total_cost_bytes or 0) // FETCH_BATCH_BYTES + 1, "path"
    )
    return repartitioned_df.withColumn(
        "content", F.arrow_udf(fetch_content, "binary")("path")
    )


def _read_files_with_hadoop(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read files through Hadoop, a slower fallback when only it has the connector or credentials.

    Spark skips hidden files, so they are copied to the scratch directory and read from there.
    """
    copies_dir = Folder(spark, scratch.new_scratch_dir(spark, "copies"))
    copies_dir.make("")
    entries = []
    for file in (file for root in roots for file in Folder(spark, root).walk()):
        source = (
            copies_dir.copy_in(file.path, str(len(entries)))
            if file.hidden
            else file.path
        )
        entries.append({**file._asdict(), "source": source})
    schema = _FILE_ENTRY_SCHEMA.append(pa.field("source", pa.string()))
    listing_df = spark.createDataFrame(pa.Table.from_pylist(entries, schema))
    content_df = spark.read.format("binaryFile").load(
        [*roots, copies_dir.path], recursiveFileLookup=True
    )
    joined_df = listing_df.join(
        content_df.select(F.col("path").alias("source"), "content"), "source", "left"
    )
    content = F.when(F.col("size") == 0, F.lit(b"")).otherwise(F.col("content"))
    return joined_df.select(*_FILE_ENTRY_SCHEMA.names, content.alias("content"))
