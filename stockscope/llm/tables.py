"""Helpers for reading and staging text tables and assigning row ids."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.sources import scratch

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STAGED_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 2**20),
    "parquet.enable.dictionary": "false",
}
_SIEVE_WORDS = 2**19

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, since it may be one unsplittable row group."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def to_utf8(text: Column | str = "text") -> Column:
    """Convert text to UTF-8 bytes. Null becomes empty, and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def digest(content: Column | str) -> Column:
    """Return a 16-byte content hash for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def nest_columns(documents: DataFrame, *excluded: str) -> DataFrame:
    """Nest all columns except ``excluded`` in a ``document`` struct to avoid name collisions."""
    return documents.drop(*excluded).select(F.struct("*").alias("document"))


def filter_with_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns added by ``operator`` and return only the original columns."""
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(documents.columns)
    ]
    return (
        operator(documents.toDF(*aliases))
        .filter(condition)
        .select(*aliases)
        .toDF(*documents.columns)
    )


def write_table(rows: DataFrame, path: str, *divided_by: str) -> DataFrame:
    """Write the rows to a new directory, clean up their shuffle files, and read them back.

    The shuffle files are never read again, and for text data they are as large as the corpus.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**_STAGED_FORMAT).partitionBy(*divided_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup session-wide. The last concurrent write to end restores the setting."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(spark.conf.get(_FREE_SHUFFLES))
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_FREE_SHUFFLES, _saved_settings[spark].pop())


def stage(rows: DataFrame, *divided_by: str) -> DataFrame:
    """Materialize the rows as a table in the shared scratch directory."""
    path = scratch.new_scratch_dir(rows.sparkSession, "staged")
    table = write_table(rows, path, *divided_by)
    _folders[table] = path
    _working_tables.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete staged tables that won't be read again. Tables not from ``stage`` are ignored."""
    for table in tables:
        if path := _folders.pop(table, None):
            scratch.remove_scratch_dir(table.sparkSession, path)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release tables staged in the block, except those passed to the yielded function."""
    staged, outer_staged = [], _working_tables.get([])

    def keep(table: DataFrame) -> DataFrame:
        staged[:] = [other for other in staged if other is not table]
        outer_staged.append(table)
        return table

    token = _working_tables.set(staged)
    try:
        yield keep
    finally:
        _working_tables.reset(token)
        release(*staged)


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage the rows and count those matching ``condition``, or all of them if it is omitted."""
    return scratch.save_and_count(rows, condition, save=stage)


def stage_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row id and stage the rows, so the ids stay stable across recomputation."""
    return stage(rows.withColumn(name, F.monotonically_increasing_id()))


def sifted(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """Prefilter rows from ``stage_with_row_ids`` by the ids in ``wanted``, without shuffling them.

    The ids are broadcast as a bitmap of bounded size, with 64 consecutive ids per word.
    Hash collisions between words cause false positives, so an exact join must follow.
    """
    word_index = F.pmod(F.xxhash64(F.shiftright(name, 6)), F.lit(_SIEVE_WORDS)).alias(
        "sieve_word"
    )
    bit_mask = F.expr(f"shiftleft(1L, CAST(`{name}` & 63 AS INT))")
    bitmap = wanted.groupBy(word_index).agg(F.bit_or(bit_mask).alias("sieve_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "sieve_word")
    return joined.filter(F.col("sieve_bits").bitwiseAND(bit_mask) != 0).select(
        *rows.columns
    )
