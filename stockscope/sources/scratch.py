"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockscope.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dirs: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if path is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            path = _create_temp_dir()
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    path = tempfile.mkdtemp(prefix="stockscope-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Register and return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scratch_dirs.add(path)
    return path


def remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory returned by ``new_scratch_dir`` in this run. Other paths are ignored."""
    if path in _scratch_dirs:
        _scratch_dirs.remove(path)
        parent, _, name = path.rpartition("/")
        Folder(spark, parent).remove(name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *divided_by: str) -> DataFrame:
    """Materialize the DataFrame as Parquet, allowing column and partition pruning on read.

    Use this instead of a checkpoint in long loops with an inner or outer join. Spark knows a
    table's actual size, whereas a checkpoint keeps its plan's size estimate, which each iteration
    squares. After about twenty iterations, multiplying the estimates takes longer than the query.
    """
    return _write_and_read(
        rows, new_scratch_dir(rows.sparkSession, "staged"), *divided_by
    )


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize like ``stage``, but delete the data on exit. Intended for long-running jobs."""
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary("staged") as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/rows")


def _write_and_read(rows: DataFrame, path: str, *divided_by: str) -> DataFrame:
    rows.write.partitionBy(*divided_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def save_and_count(
    rows: DataFrame,
    condition: Column | None = None,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, int]:
    """Save the rows and, in the same pass, count those matching ``condition`` (default: all)."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    saved_df = save(rows.observe(observation, count_expr.alias("rows")))
    return saved_df, observation.get["rows"]
