"""Run pipeline stages sequentially, with checkpoints so that an interrupted run can resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stockscope.llm.tables import read_table, working_tables, write_table
from stockscope.sources.store import TableStore

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_PROGRESS = "progress"


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir``, feeding each output to the next.

    Each stage's output is checkpointed as Parquet under ``work_dir`` (by default, a new
    subdirectory of the shared directory), and the stage is then marked as completed. Rerunning
    with the same directory resumes after the last completed stage. Raises ``ValueError`` if the
    directory was used with different stages or input.

    When a stage completes, its working tables are deleted, along with the previous checkpoint if
    this call wrote it. Output from earlier calls is never deleted.
    """
    store = TableStore(spark, work_dir)
    stage_names = [name for name, _ in stages]
    progress = store.note(_PROGRESS, {"input": data_dir, "finished": []})
    completed = progress["finished"]
    if progress["input"] != data_dir or completed != stage_names[: len(completed)]:
        raise ValueError(f"{work_dir} belongs to another run; use a new folder")
    if completed:
        docs = spark.read.parquet(store.folder / progress["result"])
    else:
        docs = read_table(spark, data_dir, "documents")

    previous_checkpoint = None
    for name, transform in stages[len(completed) :]:
        checkpoint = f"{name}-{uuid.uuid4().hex}"
        completed = [*completed, name]
        with working_tables():
            docs = write_table(
                transform(spark, docs, data_dir), store.folder / checkpoint
            )
        with store.commit() as txn:
            txn.note(
                _PROGRESS,
                {"input": data_dir, "finished": completed, "result": checkpoint},
            )
        if previous_checkpoint:
            store.folder.remove(previous_checkpoint)
        previous_checkpoint = checkpoint
    return docs
