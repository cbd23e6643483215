"""Parallel decoding of ``.xlsx`` files.

A zipped workbook is not splittable, so the file is the unit of parallelism. Each sheet is decoded
into blocks of rows. Every block can include the top rows of its sheet, which lets downstream steps
find the header without shuffling any cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stockscope.sources import xlsx

BLOCK_ROWS = 2_000

_CELLS_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "top_rows": pa.list_(_CELLS_TYPE),
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _CELLS_TYPE})),
        "error": pa.string(),
    }
)

# Serialize the decoder with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def decode(
    workbooks_df: DataFrame, top_rows: int = 0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Decode each file's ``content`` into blocks of rows, passing the other columns through.

    A block has ``sheet_no``, ``sheet_name``, the sheet's first ``top_rows`` rows by position, and
    up to ``block_rows`` ``rows``. An empty sheet produces one empty block. A file that can't be
    fully read produces a single row with an ``error`` and no blocks.
    """
    passthrough_fields = [
        field for field in workbooks_df.schema if field.name != "content"
    ]

    def iter_blocks(content: bytes | None) -> Iterator[dict]:
        if content is None:
            raise ValueError("the file has gone, or may not be read")
        if not content:
            raise ValueError("the file is empty")
        for sheet_no, (name, rows) in enumerate(xlsx.read_sheets(content), start=1):
            head = list(islice(rows, top_rows))
            top_cells = list(map(dict(head).get, range(1, top_rows + 1)))
            remaining = chain(head, rows)
            for block_no in count():
                block = list(islice(remaining, block_rows))
                if block_no and not block:
                    break
                yield {
                    "sheet_no": sheet_no,
                    "sheet_name": name,
                    "top_rows": top_cells,
                    "rows": block,
                }

    def decode_file(content: bytes) -> list[pa.RecordBatch]:
        try:
            return [
                pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
                for block in iter_blocks(content)
            ]
        except MemoryError:
            raise
        except Exception as exc:
            # Zip and XML readers can raise almost any exception type on corrupt input.
            reason = f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()
            return [pa.RecordBatch.from_pylist([{"error": reason}], _BLOCK_SCHEMA)]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns(["content"])
            names = metadata.schema.names + _BLOCK_SCHEMA.names
            for index, content in enumerate(batch["content"]):
                for block in decode_file(content.as_py()):
                    yield pa.record_batch(
                        metadata.slice(index, 1).columns + block.columns, names
                    )

    schema = StructType(passthrough_fields + from_arrow_schema(_BLOCK_SCHEMA).fields)
    return workbooks_df.mapInArrow(decode_partition, schema)


def spread(workbooks_df: DataFrame) -> DataFrame:
    """Repartition files evenly, using the larger of the input partition count and the core count.

    Decoding costs a hundred times more than shuffling the compressed bytes, and input splits can
    be skewed: all files may be in a single row group.
    """
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    return workbooks_df.repartition(
        max(parallelism, workbooks_df.rdd.getNumPartitions())
    )


def explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into rows of ``row_no`` and ``cells``. An empty block yields one null row.

    Use this form for storage. Readers load thousands of rows per batch, which would take
    gigabytes if each row were a whole block.
    """
    return blocks_df.select("*", F.inline_outer("rows")).drop("rows", "top_rows")


def cells(rows_df: DataFrame, file_key: str) -> DataFrame:
    """Return one row per non-empty cell of the exploded rows."""
    key_columns = (file_key, "sheet_no", "sheet_name", "row_no")
    return (
        rows_df.select(*key_columns, F.posexplode("cells").alias("index", "value"))
        .where(F.col("value").isNotNull())
        .select(*key_columns, (F.col("index") + 1).alias("col_no"), "value")
    )
