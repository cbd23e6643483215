"""Tests for streaming jobs: restarts, failure recovery and retraction of earlier results."""

from __future__ import annotations

import os
import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockscope.plans import ingestion, streams
from stockscope.plans.streams_sql import STREAM_HOURLY_LOAD_MONITOR
from stockscope.sources import scratch
from stockscope.sources.feeds import InputError
from stockscope.sources.files import Folder
from stockscope.sources.store import TableStore
from stockscope.streaming.intake import WorkbookIntake
from stockscope.streaming.live_lists import FinishedGoodsListJob, RawMaterialsListJob
from stockscope.streaming.monitors import HourlyLoadMonitor, UnlistedOrdersMonitor
from stockscope.streaming.registers import OrderBookJob
from stockscope.streaming.replay import TRACKED_FILES_TABLE
from stockscope.streaming.upserts import UpsertTable
from tests.tables import (
    arrival_time,
    make_arrow_table,
    to_multiset,
    make_feeds,
    make_listing_row,
    make_lot_row,
    order,
    get_physical_plan,
    collect_sorted_refs,
    query_duckdb_rows,
    week,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


def write_to_inbox(inbox: Path, table: str, rows, days_old: int = 0) -> None:
    table_dir = inbox / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = inbox / f"{uuid.uuid4()}.parquet"
    pq.write_table(make_arrow_table(table, rows), staging_path)
    os.utime(staging_path, (time.time() - days_old * 86_400,) * 2)
    staging_path.rename(table_dir / staging_path.name)


@pytest.fixture
def deliver(spark, inbox, output_dir):
    """Provide a helper that writes rows to the inbox and returns a new job that has processed them."""

    def write_and_run(job_cls, **rows_by_table):
        for table in job_cls.tables:
            write_to_inbox(inbox, table, rows_by_table.get(table, ()))
        job = job_cls(spark, str(inbox), output_dir, fixed=make_feeds(spark))
        job.catch_up()
        return job

    return write_and_run


def test_later_rows_retract_finished_goods(deliver):
    lots = [make_lot_row("10", item, "5") for item in ("1A", "2A", "3A")]
    job = deliver(
        FinishedGoodsListJob, stock_lots=lots, open_orders=[order("10", "4-A", "-1")]
    )
    assert collect_sorted_refs(job.result()) == ["10_1A", "10_2A", "10_3A"]

    job = deliver(
        FinishedGoodsListJob,
        stock_lots=[
            make_lot_row("10", "1A", "-5"),
            make_lot_row("10", "2A", None),
            make_lot_row("10", "3A", None),
        ],
        open_orders=[order("10", "4-A", None, "1.5")],
        item_listing=[make_listing_row("10", "3A")],
    )
    assert collect_sorted_refs(job.result()) == ["10_3A", "10_4A"]


def test_raw_material_stays_live_until_all_key_variants_are_retracted(deliver):
    def make_rm_lots(*entries):
        return [
            make_lot_row("1", item, balance, sheet="RM") for item, balance in entries
        ]

    deliver(
        RawMaterialsListJob,
        stock_lots=make_rm_lots(("007", "5"), ("7", "5"), ("08", "5"), ("8", "5")),
    )
    job = deliver(
        RawMaterialsListJob,
        stock_lots=make_rm_lots(("7", "-99"), ("08", "-5"), ("8", "n/a")),
    )
    assert collect_sorted_refs(job.result()) == ["1_7"]


def test_late_row_from_older_snapshot_does_not_overwrite_order_book(deliver):
    newer_order = order("10", "1-A", "5", order_line_id=1, snapshot_date=week(1))
    deliver(OrderBookJob, open_orders=[newer_order])
    job = deliver(
        OrderBookJob,
        open_orders=[
            order("20", "2-A", "9", order_line_id=1, loaded_at=arrival_time(9_000)),
            order("30", "3-A", "1", snapshot_date=week(2)),
        ],
    )
    assert to_multiset(job.result()) == to_multiset(
        [(1, "10", "1A", 5, week(0), week(1), False)]
    )
    assert to_multiset(job.set_aside(), "location") == to_multiset([("30",)])


def test_listing_within_24_hours_retracts_alert(deliver):
    order_lines = [
        order("10", sku, "1", loaded_at=arrival_time(0))
        for sku in ("1-A", "2-A", "3-A")
    ]
    job = deliver(UnlistedOrdersMonitor, open_orders=order_lines)
    assert to_multiset(job.result(), "problem") == to_multiset([("never_listed",)] * 3)

    listings = [
        make_listing_row("10", item, loaded_at=arrival_time(hours))
        for item, hours in (("1A", 24), ("2A", 24.001))
    ]
    job = deliver(UnlistedOrdersMonitor, item_listing=listings)
    assert to_multiset(job.result(), "item", "problem") == to_multiset(
        [("2A", "listed_late"), ("3A", "never_listed")]
    )


def test_running_job_ingests_new_files_regardless_of_modification_time(
    spark, inbox, output_dir
):
    write_to_inbox(inbox, "stock_lots", [make_lot_row("10", "1A", "5")])
    job = HourlyLoadMonitor(spark, str(inbox), output_dir)
    (query,) = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_to_inbox(
            inbox, "stock_lots", [make_lot_row("10", None, "n/a")], days_old=90
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.result().drop("hour_start")) == to_multiset(
        [("FG", 2, 0, 1, 1)]
    )


def test_job_rejects_inbox_files_with_missing_column(spark, inbox, output_dir):
    lots_df = make_feeds(spark, stock_lots=[make_lot_row("10", "1A", "5")])[
        "stock_lots"
    ]
    lots_df.drop("item").write.partitionBy("snapshot_date").parquet(
        str(inbox / "stock_lots.parquet")
    )
    with pytest.raises(InputError, match=r"lacks the column\(s\) item$"):
        HourlyLoadMonitor(spark, str(inbox), output_dir).catch_up()


@pytest.mark.parametrize("stored_before_failing", [False, True])
def test_replay_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, small_dir, output_dir, monkeypatch, stored_before_failing
):
    original_upsert = UpsertTable.upsert

    def fail_in_second_batch(table, changes, batch_id):
        if batch_id == 0 or stored_before_failing:
            original_upsert(table, changes, batch_id)
        if batch_id == 1:
            raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", fail_in_second_batch)
        streams.stream_hourly_load_monitor(spark, small_dir, output_dir)

    resumed_df = streams.stream_hourly_load_monitor(spark, small_dir, output_dir)

    assert to_multiset(resumed_df) == to_multiset(
        query_duckdb_rows(small_dir, STREAM_HOURLY_LOAD_MONITOR)
    )


def test_single_file_rerun_ingests_added_rows_and_fails_on_removed_rows(
    spark, tmp_path, output_dir
):
    def run_and_verify(*lots):
        data_dir = write_tables(tmp_path / "in", stock_lots=lots)
        result_df = streams.stream_hourly_load_monitor(spark, data_dir, output_dir)
        assert to_multiset(result_df) == to_multiset(
            query_duckdb_rows(data_dir, STREAM_HOURLY_LOAD_MONITOR)
        )

    first_lot = make_lot_row("10", "1A", "5")
    run_and_verify(first_lot)
    run_and_verify(
        first_lot, first_lot, make_lot_row("10", "2A", "5", snapshot_date=week(1))
    )
    with pytest.raises(InputError, match="stock_lots no longer holds"):
        run_and_verify(first_lot)


def test_directory_source_is_streamed_in_place_in_multiple_batches(
    spark, inbox, output_dir
):
    for item in ("1A", "2A", "3A"):
        write_to_inbox(inbox, "item_listing", [make_listing_row("10", item)])
    assert streams.stream_new_listings(spark, str(inbox), output_dir).count() == 3
    assert len(list(Path(output_dir).glob("_progress/*/commits/[0-9]"))) == 3

    write_to_inbox(
        inbox,
        "item_listing",
        [make_listing_row("10", i, snapshot_date=week(1)) for i in ("3A", "4A")],
    )
    result_df = streams.stream_new_listings(spark, str(inbox), output_dir)

    assert to_multiset(result_df, "first_listed") == to_multiset(
        [(week(0),)] * 3 + [(week(1),)]
    )
    assert not [
        *Path(output_dir).glob("inbox"),
        *Path(output_dir).glob("replay/**/*.parquet"),
    ]
    overwritten_path = next((inbox / "item_listing.parquet").iterdir())
    pq.write_table(make_arrow_table("item_listing", []), overwritten_path)
    with pytest.raises(InputError, match="item_listing no longer holds"):
        streams.stream_new_listings(spark, str(inbox), output_dir)


def test_tracked_files_are_listed_on_executors_and_recorded_once(
    spark, inbox, output_dir, monkeypatch
):
    def run_and_list_tracked_files() -> list[str]:
        streams.stream_new_listings(spark, str(inbox), output_dir)
        tracked_files = (
            TableStore(spark, output_dir).read(TRACKED_FILES_TABLE).collect()
        )
        return sorted(Path(file.path).name for file in tracked_files)

    monkeypatch.delattr(Folder, "walk")
    table_dir = inbox / "item_listing.parquet"
    for item in ("1A", "22A"):
        write_to_inbox(inbox, "item_listing", [make_listing_row("10", item)])
        (table_dir / "_SUCCESS").write_text(item)
        assert run_and_list_tracked_files() == sorted(
            file.name for file in table_dir.glob("*.parquet")
        )

    next(table_dir.glob("*.parquet")).unlink()
    with pytest.raises(InputError, match="item_listing no longer holds"):
        run_and_list_tracked_files()


def test_rerun_rejects_changed_campus_map(spark, tmp_path, output_dir):
    def run_with_campus(campus: str):
        data_dir = write_tables(
            tmp_path / "in", campus_map=[{"location": "10", "campus": campus}]
        )
        return streams.stream_rm_universe(spark, data_dir, output_dir)

    run_with_campus("1")
    with pytest.raises(InputError, match="campus_map no longer holds"):
        run_with_campus("2")


def test_compaction_leaves_one_stored_row_per_key(spark, output_dir):
    store = TableStore(spark, output_dir)
    table = UpsertTable(store, "latest", ["key"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", None)], [("b", 3)]]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "key string, value int"), batch_id)

    assert to_multiset(table.read()) == to_multiset([("a", None), ("b", 3)])
    assert store.read("latest").count() == 3


def test_upsert_writes_one_file_per_task_and_compaction_partitions_by_snapshot_date(
    spark, output_dir
):
    store = TableStore(spark, output_dir)
    table = UpsertTable(store, "latest", ["snapshot_date", "item"])

    def upsert(batch_id: int, rows: list[tuple]) -> None:
        batch_df = spark.createDataFrame(
            rows, "snapshot_date date, item string, value int"
        )
        table.upsert(batch_df.coalesce(1), batch_id)

    upsert(
        0, [(week(0), "1A", 1), (week(1), "1A", 1), (week(1), None, 1), (None, "1A", 1)]
    )
    assert len(store.read("latest").inputFiles()) == 1

    table.compact()
    assert all("/snapshot_date=" in file for file in store.read("latest").inputFiles())

    changed_rows = [(week(1), None, 2), (None, "1A", None), (week(2), "1A", 2)]
    upsert(1, changed_rows)
    upsert(2, [])
    expected = to_multiset([(week(0), "1A", 1), (week(1), "1A", 1), *changed_rows])
    assert to_multiset(table.read()) == expected
    table.compact()
    assert to_multiset(table.read()) == expected


def test_read_deduplicates_with_one_shuffle_and_one_sort(spark, output_dir):
    table = UpsertTable(TableStore(spark, output_dir), "latest", ["key"])
    for batch_id in range(2):
        table.upsert(
            spark.createDataFrame([("a", batch_id)], "key string, value int"), batch_id
        )

    plan = get_physical_plan(table.read())
    assert (plan.count("- Exchange ("), plan.count("- Sort (")) == (1, 1)


def test_intake_deduplicates_by_content_and_reports_every_file(
    spark, dirty_dir, output_dir
):
    files = query_duckdb_rows(
        dirty_dir,
        "SELECT file_id, octet_length(content), min(file_id) OVER (PARTITION BY content)"
        " FROM workbooks",
    )
    batch_dir = f"{output_dir}-batch"
    cell_counts = to_multiset(
        ingestion.read_workbooks(spark, dirty_dir, batch_dir), "file_id"
    )
    expected_errors = to_multiset(
        TableStore(spark, batch_dir).read("unreadable_files"), "file_id", "reason"
    )
    unreadable_ids = {file_id for file_id, _ in expected_errors}

    checkpoint_dir = Folder(spark, scratch.get_checkpoint_dir(spark))
    checkpoints_before = set(checkpoint_dir.names(""))

    result_df = streams.stream_workbook_intake(spark, dirty_dir, output_dir)

    assert set(checkpoint_dir.names("")) <= checkpoints_before
    assert to_multiset(result_df.drop("sheets")) == to_multiset(
        (
            file_id,
            size,
            original_id,
            file_id not in unreadable_ids,
            cell_counts[(file_id,)],
        )
        for file_id, size, original_id in files
    )
    assert set(to_multiset(result_df, "readable", "sheets")) == {
        (False, 0),
        (True, 1),
        (True, 2),
        (True, 3),
    }
    job = WorkbookIntake(spark, f"{output_dir}/inbox", output_dir)
    assert to_multiset(job.unreadable_files(), "file_id", "reason") == expected_errors
    original_ids = {original_id for _, _, original_id in files}
    assert len(original_ids) < len(files)
    assert job.store.read("cells").count() == sum(
        cell_counts[(original_id,)] for original_id in original_ids
    )
