"""Helpers for processing texts on Python workers in size-limited batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockscope.llm.tables import to_utf8

BATCH_BYTES = 2**20
_ROWS_PER_SLICE = 512
# Per-row memory overhead, which applies even when the text is empty.
_ROW_BYTES = 64


def batch_by_size(
    items: Iterable, max_bytes: int = BATCH_BYTES, size: Callable = len
) -> Iterator[list]:
    """Yield consecutive batches of about ``max_bytes``. An oversized item gets its own batch."""
    batch, batch_bytes = [], 0
    for item in items:
        item_bytes = size(item) + _ROW_BYTES
        if batch and batch_bytes + item_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item_bytes
    if batch:
        yield batch


def batch_groups(
    rows: Iterable[tuple], key_columns: int
) -> Iterator[list[list[tuple]]]:
    """Group rows by their first ``key_columns`` columns and batch the groups by size.

    Rows must be sorted by those columns and have the text as their last column.
    """
    groups = (list(group) for _, group in groupby(rows, itemgetter(slice(key_columns))))
    return batch_by_size(groups, size=lambda group: sum(len(row[-1]) for row in group))


def map_rows(
    df: DataFrame,
    schema: pa.Schema,
    func: Callable[[Iterator[tuple]], Iterator[Iterable]],
) -> DataFrame:
    """Apply ``func`` to each partition's rows. It must yield each batch as a list of columns."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*map(_iter_values, batch.columns))
        )
        for columns in func(rows):
            yield _record_batch(columns, schema)

    positional_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return positional_df.mapInArrow(process_partition, from_arrow_schema(schema))


def with_text_columns(
    documents: DataFrame,
    schema: pa.Schema,
    func: Callable[[list[bytes]], Iterable],
    text: Column | str = "text",
    portion_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from a list of UTF-8 texts.

    Only the text is sent to Python workers; the other columns remain in the JVM.
    """

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = batch_by_size(_iter_values(texts), portion_bytes)
        table = pa.Table.from_batches(
            (_record_batch(func(batch), schema) for batch in batches), schema
        )
        return table.to_struct_array().combine_chunks()

    results = F.arrow_udf(process_texts, from_arrow_schema(schema))(to_utf8(text))
    # The generator blocks predicate pushdown, so filtering on a result can't run the UDF twice.
    return documents.drop(*schema.names).select("*", F.inline(F.array(results)))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickledWithCode(cloudpickle.dumps(value)))


class _PickledWithCode(NamedTuple):
    """Wrapper that unpickles to the original value.

    A plain broadcast would require executors to import the value's classes.
    """

    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _iter_values(column: pa.Array) -> Iterator:
    for start in range(0, len(column), _ROWS_PER_SLICE):
        yield from column.slice(start, _ROWS_PER_SLICE).to_pylist()


def _record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(columns) or [[] for _ in schema]
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
