"""Tune Spark settings to keep task size bounded as feed row counts grow.

Spark sizes splits, shuffle partitions and broadcasts by compressed bytes. A feed row takes a few
bytes on disk but a hundred or more in a hash table, so by default a single task aggregates tens of
millions of rows.
"""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators.relational import append

ROWS_PER_TASK = 500_000

_MOST_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.autoBroadcastJoinThreshold": 2**19,
    # This also acts as Spark's minimum split size.
    "spark.sql.files.openCostInBytes": 2**20,
}
_SPLITS = "spark.sql.files.minPartitionNum"
_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_saved_settings: WeakKeyDictionary[SparkSession, list[dict]] = WeakKeyDictionary()
_settings_lock = threading.Lock()


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily size scans and shuffles to one task per ``ROWS_PER_TASK`` rows in ``tables``.

    This only affects actions run inside the context, so results must be staged before it exits.
    Session settings that are already stricter are preserved. When contexts overlap, the last one
    to exit restores the original settings.
    """
    spark = tables[0].sparkSession
    row_count = append(*(df.select() for df in tables)).count()
    with _settings_lock:
        overrides = _settings(spark, math.ceil(row_count / ROWS_PER_TASK))
        settings_stack = _saved_settings.setdefault(spark, [])
        settings_stack.append({name: spark.conf.get(name, None) for name in overrides})
        _apply_settings(spark, overrides)
    try:
        yield
    finally:
        with _settings_lock:
            previous_settings = settings_stack.pop()
            if not settings_stack:
                _apply_settings(spark, previous_settings)


def _settings(spark: SparkSession, tasks: int) -> dict[str, int]:
    get_conf = spark.conf.get
    partitions_key = (
        _ADAPTIVE_PARTITIONS if get_conf(_ADAPTIVE_PARTITIONS, None) else _PARTITIONS
    )
    return {
        _SPLITS: max(
            tasks, int(get_conf(_SPLITS, None) or spark.sparkContext.defaultParallelism)
        ),
        partitions_key: max(tasks, int(get_conf(partitions_key))),
        **{
            name: min(max_bytes, _parse_bytes(get_conf(name)))
            for name, max_bytes in _MOST_BYTES.items()
        },
    }


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``512k``, ``10MB`` or ``-1``, into bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _apply_settings(spark: SparkSession, settings: Mapping[str, object]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, str(value))
