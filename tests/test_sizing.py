"""Tests that task count scales with input size so that task size stays bounded."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from stockscope.operators import sizing
from stockscope.operators.sizing import bounded_tasks
from stockscope.plans.catalog import jobs
from tests.tables import forecast, make_lot_row, write_tables

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

SIZED_JOBS = [
    "shortage_impact_on_orders",
    "method_reconciliation",
    "forecast_revisions",
    "stock_movement_ledger",
    "restate_late_weeks",
]


@pytest.fixture(autouse=True)
def ten_rows_per_task(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)


def test_scales_partitions_with_row_count_and_preserves_stricter_settings(
    spark, settings
):
    settings(SHUFFLE_PARTITIONS_KEY, "20")
    settings(ADVISORY_PARTITION_SIZE_KEY, "1g")
    settings(BROADCAST_THRESHOLD_KEY, "-1")
    for num_rows, input_splits, shuffle_partitions in [
        (50, "10", "20"),
        (151, "31", "31"),
    ]:
        with bounded_tasks(spark.range(num_rows), spark.range(num_rows)):
            actual = list(
                map(
                    spark.conf.get,
                    (
                        MIN_PARTITIONS_KEY,
                        SHUFFLE_PARTITIONS_KEY,
                        ADVISORY_PARTITION_SIZE_KEY,
                        BROADCAST_THRESHOLD_KEY,
                    ),
                )
            )
        assert actual == [input_splits, shuffle_partitions, str(8 * 2**20), "-1"]


def test_last_overlapping_context_restores_settings_on_error(spark):
    original_conf = spark.conf.getAll
    first_context = ExitStack()
    first_context.enter_context(bounded_tasks(spark.range(100)))
    with pytest.raises(LookupError), bounded_tasks(spark.range(300)):
        first_context.close()
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "30"
        raise LookupError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", SIZED_JOBS)
def test_job_distributes_rows_across_enough_tasks(spark, settings, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        stock_lots=[make_lot_row("10", str(n), "5", "RM") for n in range(170)],
        forecast=[forecast("202501", "10", f"{n}-A", "5") for n in range(170)],
    )
    settings(SHUFFLE_PARTITIONS_KEY, "1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", name)
    try:
        jobs()[name](spark, data_dir).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)

    executed_jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for job in executed_jobs
        for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 17
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"
