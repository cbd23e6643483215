"""Tests that jobs which persist tables can be safely interrupted, rerun and resumed."""

from __future__ import annotations

import csv
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from stockscope.operators import publishing
from stockscope.plans import history, ingestion
from stockscope.sources import site_files
from stockscope.sources.feeds import InputError, read_feeds
from stockscope.sources.store import TableStore
from tests.tables import (
    to_multiset,
    make_feeds,
    make_lot_row,
    collect_sorted_refs,
    status,
    week,
    write_tables,
)
from tests.workbook_files import build_export_grid


@pytest.fixture
def store(spark, output_dir) -> TableStore:
    return TableStore(spark, output_dir)


def make_lists_df(spark, *keys: tuple[int, str]):
    rows = [(week(week_index), "FG", "10", item) for week_index, item in keys]
    schema = "snapshot_date date, kind string, location string, item string"
    return spark.createDataFrame(rows, schema)


def write_stock_inputs(data_dir: Path, *keys: tuple[int, str]) -> str:
    lots = [
        make_lot_row("10", item, "1", snapshot_date=week(week_index))
        for week_index, item in keys
    ]
    return write_tables(data_dir, stock_lots=lots)


def test_failed_commit_leaves_no_visible_writes(spark, store):
    with store.commit() as txn:
        txn.append("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.commit() as txn:
        txn.replace("numbers", spark.range(9))
        txn.append("more", spark.range(9))
        txn.note("progress", 1 / 0)

    assert store.read("numbers").count() == 2
    assert not store.has("more")


def test_rejects_second_of_two_concurrent_commits(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_txn:
        slow_txn.append("numbers", spark.range(9))
        with store.commit() as fast_txn:
            fast_txn.append("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_backfill_resumes_with_pending_weeks(spark, tmp_path, store, output_dir):
    data_dir = write_stock_inputs(tmp_path / "a", (0, "1A"), (1, "2A"), (2, "3A"))
    weeks = [week(0), week(1), week(2)]
    weekly_counts = dict.fromkeys(weeks, 1)
    assert (
        publishing.publish_next_weeks(
            store, read_feeds(spark, data_dir), weekly_counts, 2
        )
        == 1
    )
    files_before = set(store.read("live_lists").inputFiles())

    weekly_counts = history.universe_backfill(spark, data_dir, output_dir)

    assert to_multiset(weekly_counts) == to_multiset(
        (day, "FG", 1, 1, 1) for day in weeks
    )
    assert store.weeks("live_lists") == weeks
    assert files_before < set(store.read("live_lists").inputFiles())

    corrected_dir = write_stock_inputs(tmp_path / "b", (0, "7A"), (1, "8A"), (1, "9A"))
    history.universe_backfill(spark, corrected_dir, output_dir, run_date=week(1))

    assert collect_sorted_refs(store.read("live_lists")) == [
        "10_1A",
        "10_3A",
        "10_8A",
        "10_9A",
    ]


def test_reprocesses_weeks_with_late_rows(spark, tmp_path, store, output_dir):
    def run_jobs(*late_keys: tuple[int, str]):
        keys = [(0, "1A"), (1, "1A"), *late_keys]
        data_dir = write_tables(
            tmp_path / "in",
            stock_lots=[
                make_lot_row("10", item, "1", snapshot_date=week(n)) for n, item in keys
            ],
            item_status=[
                status(f"10-{item}", "NEW", snapshot_date=week(n)) for n, item in keys
            ],
        )
        history.universe_backfill(spark, data_dir, output_dir)
        master = history.live_item_master_upsert(spark, data_dir, output_dir)
        return master, history.item_status_history(spark, data_dir, output_dir)

    run_jobs()
    files_before = store.read("live_lists").inputFiles()
    master, statuses = run_jobs((0, "2A"))

    assert collect_sorted_refs(store.read("live_lists")) == ["10_1A", "10_1A", "10_2A"]
    assert len(files_before) == 2
    assert len(set(files_before) & set(store.read("live_lists").inputFiles())) == 1
    assert to_multiset(master, "item", "weeks_live", "is_live") == to_multiset(
        [("1A", 2, True), ("2A", 1, False)]
    )
    assert to_multiset(statuses, "ref", "valid_from") == to_multiset(
        [("10_1A", week(0)), ("10_2A", week(0))]
    )


def test_compacts_loads_as_table_grows(spark, store, monkeypatch):
    monkeypatch.setattr("stockscope.sources.store.LOADS_PER_MERGE", 2)
    load_counts = []
    for load_index in range(5):
        with store.commit() as txn:
            txn.append_all(
                {"lists": make_lists_df(spark, (load_index % 2, f"{load_index}A"))}
            )
        load_counts.append(
            len(
                {
                    Path(file_path).parents[1]
                    for file_path in store.read("lists").inputFiles()
                }
            )
        )
    assert load_counts == [1, 1, 2, 1, 2]
    assert to_multiset(store.read("lists")) == to_multiset(
        make_lists_df(spark, *((n % 2, f"{n}A") for n in range(5)))
    )


def test_does_not_publish_week_without_input(spark, tmp_path, store, output_dir):
    data_dir = write_stock_inputs(tmp_path / "in", (0, "1A"))
    with pytest.raises(InputError, match="has rows for 2025-01-14"):
        history.universe_backfill(spark, data_dir, output_dir, run_date=week(1))
    assert store.weeks("live_lists") == []


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2]], [[0], [1], [1, 2], [2]], [[2], [0, 1]]]
)
def test_master_upsert_is_independent_of_batching_and_order(spark, store, batches):
    lists_df = make_lists_df(
        spark, (0, "gone"), (1, "gone"), (0, "back"), (2, "back"), (2, "new")
    )
    for batch in batches:
        publishing.merge_master(
            store, lists_df, {week(week_index): 1 for week_index in batch}
        )

    assert to_multiset(
        store.read(publishing.MASTER_TABLE).drop("kind", "location")
    ) == to_multiset(
        [
            ("gone", week(0), week(1), 2, False),
            ("back", week(0), week(2), 2, True),
            ("new", week(2), week(2), 1, True),
        ]
    )


def test_failed_upsert_leaves_master_unchanged(spark, store):
    lists_df = make_lists_df(spark, (0, "1A"), (1, "2A"))
    publishing.merge_master(store, lists_df, {week(0): 1})
    master_before = to_multiset(store.read(publishing.MASTER_TABLE))

    failing_df = lists_df.withColumn("item", F.raise_error("disk lost").cast("string"))
    with pytest.raises(SparkRuntimeException, match="disk lost"):
        publishing.merge_master(store, failing_df, {week(1): 1})

    assert to_multiset(store.read(publishing.MASTER_TABLE)) == master_before
    publishing.merge_master(store, lists_df, {week(1): 1})
    assert store.read(publishing.MASTER_TABLE).count() == 2


def test_master_upsert_rerun_is_noop(spark, tmp_path, output_dir):
    data_dir = write_stock_inputs(tmp_path / "in", (0, "1A"), (1, "1A"))
    first_result = history.live_item_master_upsert(spark, data_dir, output_dir)
    rerun_result = history.live_item_master_upsert(spark, data_dir, output_dir)
    assert rerun_result.inputFiles() == first_result.inputFiles()
    assert to_multiset(rerun_result, "weeks_live") == to_multiset([(2,)])


@pytest.mark.parametrize("batches", [[[0, 1], [2, 3], [3]], [[0, 2, 3], [1]]])
def test_status_history_is_independent_of_arrival_order(spark, store, batches):
    weekly_statuses = [
        (0, "NEW"),
        (1, "ACTIVE"),
        (1, "ABANDONED"),
        (2, "NEW"),
        (3, "NEW"),
        (3, None),
    ]
    rows = [
        status("10-1A", value, snapshot_date=week(week_index))
        for week_index, value in weekly_statuses
    ]
    item_status = make_feeds(spark, item_status=rows)["item_status"]
    for batch in batches:
        publishing.merge_statuses(
            store, item_status, {week(week_index): 1 for week_index in batch}
        )

    assert to_multiset(
        store.read(publishing.STATUS_HISTORY_TABLE).drop("kind", "ref")
    ) == to_multiset(
        [
            (week(0), week(1), "NEW", False),
            (week(1), week(2), "ACTIVE", False),
            (week(2), None, "NEW", True),
        ]
    )


def test_rejects_late_status_week_when_input_lacks_adjacent_weeks(spark, store):
    def merge_week(week_index: int) -> None:
        rows = [status("10-1A", "NEW", snapshot_date=week(week_index))]
        item_status = make_feeds(spark, item_status=rows)["item_status"]
        publishing.merge_statuses(store, item_status, {week(week_index): 1})

    merge_week(1)
    with pytest.raises(ValueError, match="lacks 2025-01-14"):
        merge_week(0)


def test_export_round_trips_values_and_overwrites_previous_export(spark, store):
    # Synthetic edge cases that CSV serialization and partition paths tend to corrupt.
    edge_cases = [
        "007",
        "NA",
        "na",
        "",
        " a ",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
    ]
    edge_cases += [
        "é😀",
        "#1",
        "../x",
        "null",
        "\\N",
        "﻿a",
        "a\x00b",
        "\x00",
        "x" * 5000,
    ]
    rows = [(week(0), "FG", text, text, text or None) for text in edge_cases]
    rows.append((week(1), "RM", "007", "5", None))
    site_files.export(store, spark.createDataFrame(rows, site_files.SCHEMA))

    assert to_multiset(site_files.read(store)) == to_multiset(rows)
    export_dir = Path(store.folder / "site_lists")
    assert len(list(export_dir.glob("list=*/site=*"))) == len(rows)
    (csv_path,) = export_dir.glob("list=RM/site=007/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["snapshot_date", "kind", "location", "item", "description"],
            ["2025-01-14", "RM", "007", "5", ""],
        ]

    site_files.export(store, spark.createDataFrame(rows[:1], site_files.SCHEMA))
    assert to_multiset(site_files.read(store)) == to_multiset(rows[:1])
    assert [
        str(site_dir.relative_to(export_dir)) for site_dir in export_dir.glob("*/*")
    ] == ["list=FG/site=007"]
    assert spark.read.csv(str(export_dir), header=True).count() == 1


def test_ingestion_casts_valid_rows_quarantines_invalid_rows_and_loads_sheets_once(
    spark, tmp_path, store, output_dir
):
    def make_sheet_rows(sheet_id: int, header: list[str], *rows: list) -> list[dict]:
        grid = build_export_grid("open_orders", header, rows)
        return [
            {
                "sheet_id": sheet_id,
                "feed": "open_orders",
                "row_no": row_no,
                "cells": cells,
            }
            for row_no, cells in enumerate(grid, start=1)
        ]

    header = ["OO Cases", "B/T Open Order Cases", "Location", "Product Label SKU"]
    invalid_row = ["1", "12F", "10", "2-A"]
    first_batch = make_sheet_rows(
        1, header, ["1.5", None, "010", "1-A"], invalid_row, []
    ) + make_sheet_rows(2, header[1:])
    second_batch = first_batch + make_sheet_rows(3, header, ["2", "3", "20", "1-A"])

    ingest = ingestion.land_feeds_with_quarantine
    ingest(spark, write_tables(tmp_path / "a", sheet_rows=first_batch), output_dir)
    summary = ingest(
        spark, write_tables(tmp_path / "b", sheet_rows=second_batch), output_dir
    )

    assert to_multiset(summary) == to_multiset(
        [(week(0), "open_orders", 2, 1, 2, 1, 6.5)]
    )
    assert to_multiset(store.read("open_orders").drop("snapshot_date")) == to_multiset(
        [(1, 5, "010", "1-A", Decimal("1.5"), None), (3, 5, "20", "1-A", 2, 3)]
    )
    (quarantined,) = store.read("quarantine").collect()
    assert (quarantined.row_no, quarantined.cells) == (6, invalid_row)
    assert quarantined.reason == "not a number: b_t_open_order_cases"
    assert to_multiset(
        store.read("sheets").filter("NOT accepted"), "sheet_id", "verdict", "missing"
    ) == to_multiset([(2, "missing_columns", "oo_cases")])
