from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockscope.__main__ import build_parser, main
from stockscope.plans import health, lists
from stockscope.sources.feeds import InputError
from tests.tables import (
    make_arrow_table,
    make_lot_row,
    get_physical_plan,
    collect_sorted_refs,
    week,
    write_tables,
)

LOTS = [
    make_lot_row("10", "1A", "5"),
    make_lot_row("10", "2A", "5", snapshot_date=week(1)),
]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (lists.fg_universe, "forecast", "location_no"),
        (lists.rm_universe, "campus_map", "campus"),
        (health.health_fg_universe, "item_status", "status"),
        (health.health_rm_universe, "health_rm", "soft_hold"),
    ],
)
def test_missing_column_error_names_feed_and_column(
    spark, tmp_path, job, table, column
):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table(table, []).drop_columns([column]),
        tmp_path / f"{table}.parquet",
    )
    with pytest.raises(InputError, match=f"feed {table} lacks .* {column}"):
        job(spark, data_dir)


def test_ignores_extra_columns_and_casts_mismatched_types(spark, tmp_path):
    stock_table = make_arrow_table("stock_lots", LOTS).drop_columns(["location"])
    stock_table = stock_table.append_column("note", pa.array("ab")).append_column(
        "location", pa.array([7, 8])
    )
    pq.write_table(stock_table, tmp_path / "stock_lots.parquet")
    assert collect_sorted_refs(lists.fg_on_hand(spark, str(tmp_path))) == [
        "7_1A",
        "8_2A",
    ]


def test_run_date_filter_is_pushed_down_to_every_scan(spark, tmp_path):
    universe_df = lists.fg_universe(
        spark, write_tables(tmp_path, stock_lots=LOTS), "2025-01-14"
    )
    assert (
        get_physical_plan(universe_df).count("EqualTo(snapshot_date,2025-01-14)") == 4
    )
    assert collect_sorted_refs(universe_df) == ["10_2A"]


def test_fg_universe_shuffles_each_feed_once_and_prunes_unused_columns(
    spark, small_dir
):
    plan = get_physical_plan(lists.fg_universe(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 4
    assert not any(
        column in plan for column in ("description", "loaded_at", "customer_id")
    )


def test_cli_runs_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", stock_lots=LOTS)
    output_path = str(tmp_path / "saved")
    main(["fg_on_hand", data_dir, "--run-date", "2025-01-07", "--save", output_path])
    assert collect_sorted_refs(spark.read.parquet(output_path)) == ["10_1A"]


def test_cli_reports_missing_feed(spark, tmp_path):
    with pytest.raises(SystemExit, match="feed stock_lots is not in"):
        main(["fg_on_hand", str(tmp_path)])


def test_cli_help_lists_jobs():
    assert "A repeatable 5% sample" in build_parser().format_help()
