"""Tests for workbook parsing and the jobs that read workbooks. The corrupt files are synthetic."""

from __future__ import annotations

import random
import shutil
import zipfile
from collections import defaultdict
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockscope.operators import health, live_lists
from stockscope.operators.workbook_feeds import FEED_COLUMNS
from stockscope.plans import ingestion, streams
from stockscope.plans.health_sql import BOTH_HEALTH_LISTS
from stockscope.plans.lists_sql import COMBINED_UNIVERSE
from stockscope.sources import workbooks, xlsx
from stockscope.sources.feeds import SHARED_TABLE_FILTERS, TABLE_SCHEMAS, read_feeds
from stockscope.sources.layouts import LAYOUTS, SheetLayout
from stockscope.sources.spreadsheet_files import FileNamingConvention
from stockscope.sources.store import TableStore
from tests.tables import (
    to_multiset,
    make_feeds,
    collect_sorted_refs,
    query_duckdb_rows,
    week,
    write_tables,
)
from tests.workbook_files import (
    build_export_grid,
    names_by_hand,
    build_xlsx_package,
    build_workbook,
)

STOCK_HEADER = ["Location", "Campus No.", "Item", "Current Inventory Balance"]


def files(*entries: tuple[str, bytes], **overrides) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "report": report,
            "file_path": f"{file_id}.xlsx",
            "content": content,
            **overrides,
        }
        for file_id, (report, content) in enumerate(entries)
    ]


def inventory(*items: str) -> bytes:
    grid = build_export_grid(
        "stock_fg", STOCK_HEADER, [["10", "1", item, "5"] for item in items]
    )
    return build_workbook(
        {"RM": build_export_grid("stock_rm", STOCK_HEADER, []), "FG": grid}
    )


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read(content: bytes) -> dict[str, list]:
    return {name: list(rows) for name, rows in xlsx.read_sheets(content)}


def test_reads_all_cell_types():
    cells = [
        '<c r="A4" t="s"><v>0</v></c>',
        '<c r="B4" t="inlineStr"><is><r><t> in</t></r><r><t>line\t</t></r></is></c>',
        '<c r="C4"><v>1.50E+2</v></c>',
        '<c t="b"><v>1</v></c>',
        '<c r="E4"><f>A1+1</f><v>3</v></c>',
        '<c r="F4" t="str"><f>A1</f><v> a_x000D_\n_x005F_x0041_ </v></c>',
        '<c r="G4" t="e"><v>#N/A</v></c>',
        '<c r="I4" t="s"><v>2</v></c>',
        '<c r="J4"><f>NOW()</f></c>',
    ]
    blank_row = '<row r="2"><c r="A2" t="s"><v>1</v></c></row>'
    rows_xml = f'{blank_row}<row r="4">{"".join(cells)}</row><row/><row><c r="B6"><v>0</v></c></row>'
    shared_strings = [
        "<r><t>R&amp;</t></r><r><t>D</t></r><rPh><t>x</t></rPh>",
        "<t> </t>",
        "<t>\xa0</t>",
    ]

    assert read(
        build_xlsx_package({"Data": rows_xml, "Empty": ""}, shared_strings)
    ) == {
        "Data": [
            (
                1,
                [
                    "R&D",
                    "inline",
                    "1.50E+2",
                    "TRUE",
                    "3",
                    "a\r\n_x0041_",
                    None,
                    None,
                    "\xa0",
                ],
            ),
            (3, [None, "0"]),
        ],
        "Empty": [],
    }


def test_large_sheet_is_fully_decoded_with_top_rows_in_every_block(spark):
    grid = [
        ["banner"],
        [],
        *([str(n), None, f"text {n % 7}"] for n in range(1, 20_001)),
    ]
    workbooks_df = make_feeds(
        spark, workbooks=files(("any", build_workbook({"Long": grid})))
    )["workbooks"]

    blocks_df = workbooks.decode(
        workbooks_df.select("file_id", "content"), top_rows=3
    ).cache()

    assert [row.top_rows for row in blocks_df.collect()] == [
        [grid[0], None, grid[2]]
    ] * 11
    cells_df = workbooks.cells(workbooks.explode_blocks(blocks_df), "file_id")
    assert to_multiset(cells_df, "row_no", "col_no", "value") == to_multiset(
        (row_no, col_no, value)
        for row_no, cells in enumerate(grid, start=1)
        for col_no, value in enumerate(cells, start=1)
        if value
    )


def test_files_in_single_row_group_are_distributed_across_partitions(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", 500)
    data_dir = write_tables(tmp_path, workbooks=files(*[("any", inventory("1A"))] * 40))
    repartitioned_df = workbooks.spread(read_feeds(spark, data_dir)["workbooks"])
    assert (
        max(to_multiset(repartitioned_df.select(F.spark_partition_id())).values()) <= 10
    )


def test_corrupt_files_yield_no_cells_and_are_recorded(spark, tmp_path, output_dir):
    valid_file = build_workbook({"One": [["a"]], "Two": [[], [None, "b"]]})
    valid_row = '<row r="1"><c r="A1"><v>1</v></c></row>'
    compression_method_offset = valid_file.index(b"PK\x01\x02") + 10
    corrupt_files = [
        b"",
        b"location,item\n",
        valid_file[:-30],
        valid_file[:400] + bytes(40) + valid_file[440:],
        build_xlsx_package({"Good": valid_row, "Cut": valid_row[:-3]}),
        build_xlsx_package(
            {"Good": valid_row, "Dangling": '<row><c t="s"><v>5</v></c></row>'}
        ),
        build_xlsx_package(
            {"Negative": '<row><c t="s"><v>-1</v></c></row>'}, ["<t>last</t>"]
        ),
        build_xlsx_package(
            {"Far": valid_row + valid_row.replace('r="1"', f'r="{10**30}"')}
        ),
        build_xlsx_package({"Bare": "<row><c><v>1</v></c></row>" * 10}, namespace=""),
        build_xlsx_package(
            {"Bare": "<row><c><v>1</v></c></row>" * 50_000}, namespace=""
        ),
        build_xlsx_package({"Bare": ""}, namespace=""),
        valid_file[:compression_method_offset]
        + bytes([zipfile.ZIP_LZMA])
        + valid_file[compression_method_offset + 1 :],
    ]
    data_dir = write_tables(
        tmp_path,
        workbooks=files(
            *(("any", content) for content in (valid_file, *corrupt_files))
        ),
    )

    cells_df = ingestion.read_workbooks(spark, data_dir, output_dir)

    assert to_multiset(cells_df) == to_multiset(
        [(0, 1, "One", 1, 1, "a"), (0, 2, "Two", 1, 2, "b")]
    )
    unreadable_files = TableStore(spark, output_dir).read("unreadable_files").collect()
    assert sorted(row.file_id for row in unreadable_files if row.reason) == list(
        range(1, len(corrupt_files) + 1)
    )
    intake_df = streams.stream_workbook_intake(spark, data_dir)
    assert to_multiset(intake_df, "readable", "cells") == to_multiset(
        [(True, 2), *[(False, 0)] * len(corrupt_files)]
    )


def test_single_byte_corruption_does_not_fail_job_or_alter_values(spark):
    valid_file = build_workbook({"One": [["a", "7"]]})
    rng = random.Random(1)
    mutated_files = [
        valid_file[:offset]
        + bytes([valid_file[offset] ^ rng.randrange(1, 256)])
        + valid_file[offset + 1 :]
        for offset in [*range(len(valid_file))] * 2
    ]
    workbooks_df = make_feeds(
        spark, workbooks=files(*(("any", content) for content in mutated_files))
    )["workbooks"]

    blocks = workbooks.decode(workbooks_df.select("file_id", "content")).collect()

    assert sorted(block.file_id for block in blocks) == list(range(len(mutated_files)))
    assert all(block.error or block.rows == [(1, ["a", "7"])] for block in blocks)


def make_workbook_exports(spark, data_dir: str) -> list[dict]:
    """Convert the tables to workbooks: two files per week and report, with opposite column orders."""
    feeds = read_feeds(spark, data_dir)
    sheets_by_file = {}
    for feed, layout in LAYOUTS.items():
        rows = feeds[feed].select("snapshot_date", *FEED_COLUMNS[feed]).collect()
        header = [name.replace("_", " ").title() for name in layout.required]
        for snapshot_date in {row[0] for row in rows}:
            cells = [
                [v if v is None else str(v) for v in row[1:]]
                for row in rows
                if row[0] == snapshot_date
            ]
            for file_index, step in enumerate((1, -1)):
                grid = build_export_grid(
                    feed, header[::step], [row[::step] for row in cells[file_index::2]]
                )
                sheets_by_file.setdefault(
                    (snapshot_date, layout.report, file_index), {}
                )[layout.sheet_name or "Data"] = grid
    file_ids = count()
    return [
        {
            **files((report, build_workbook(sheets)), snapshot_date=snapshot_date)[0],
            "file_id": next(file_ids),
        }
        for (snapshot_date, report, _), sheets in sheets_by_file.items()
    ]


@pytest.mark.parametrize(
    ("job", "from_tables"),
    [
        (ingestion.weekly_run_from_workbooks, live_lists.both_lists),
        (ingestion.health_run_from_workbooks, health.both_lists),
    ],
)
def test_workbook_and_table_inputs_produce_same_result(
    spark, small_dir, tmp_path, job, from_tables
):
    feeds = read_feeds(spark, small_dir)
    campus_map = [row.asDict() for row in feeds["campus_map"].collect()]
    data_dir = write_tables(
        tmp_path,
        workbooks=make_workbook_exports(spark, small_dir),
        campus_map=campus_map,
    )
    assert to_multiset(job(spark, data_dir)) == to_multiset(from_tables(feeds))


def expected_feed_rows(content: bytes, layout: SheetLayout) -> list[dict] | None:
    """Return a workbook's rows for one feed, or None if it is corrupt or lacks required columns."""
    try:
        sheets = read(content)
    except zipfile.BadZipFile:
        return None
    rows = dict(sheets.get(layout.sheet_name or next(iter(sheets)), []))
    rows.pop(layout.totals_row, None)
    if layout.discarded_column:
        for cells in rows.values():
            del cells[layout.discarded_column - 1 : layout.discarded_column]
    column_names = names_by_hand(rows.get(layout.header_row, []))
    if not set(layout.required) <= set(column_names):
        return None
    records = [
        dict(zip(column_names, cells))
        for row_no, cells in rows.items()
        if row_no > layout.header_row
    ]
    return [
        dict(zip(FEED_COLUMNS[layout.feed], map(row.get, layout.required)))
        for row in records
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "dirty_dir"])
def test_weekly_and_health_runs_match_sql_over_sheets_parsed_in_python(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    rows_by_table = defaultdict(list)
    expected_rejections = []
    for file_id, snapshot_date, report, content in query_duckdb_rows(
        data_dir, "SELECT file_id, snapshot_date, report, content FROM workbooks"
    ):
        for layout in (
            layout for layout in LAYOUTS.values() if layout.report == report
        ):
            rows = expected_feed_rows(content, layout)
            table, column, value = SHARED_TABLE_FILTERS.get(
                layout.feed, (layout.feed, "", "")
            )
            rows_by_table[table] += [
                {**row, "snapshot_date": snapshot_date, column: value}
                for row in rows or ()
            ]
            if rows is None:
                expected_rejections.append((file_id, layout.feed))
    reference_dir = write_tables(tmp_path)
    shutil.copyfile(f"{data_dir}/campus_map.parquet", tmp_path / "campus_map.parquet")
    for table, rows in rows_by_table.items():
        column_types = dict.fromkeys(TABLE_SCHEMAS[table].names, pa.string()) | {
            "snapshot_date": pa.date32()
        }
        arrow_table = pa.Table.from_pylist(rows, pa.schema(column_types))
        pq.write_table(arrow_table, tmp_path / f"{table}.parquet")

    expected_live_lists = query_duckdb_rows(
        reference_dir, f"SELECT * EXCLUDE (tier) FROM ({COMBINED_UNIVERSE})"
    )
    expected_health_lists = query_duckdb_rows(reference_dir, BOTH_HEALTH_LISTS)
    assert expected_live_lists and expected_health_lists and expected_rejections
    assert to_multiset(
        ingestion.weekly_run_from_workbooks(spark, data_dir)
    ) == to_multiset(expected_live_lists)
    assert to_multiset(
        ingestion.health_run_from_workbooks(spark, data_dir)
    ) == to_multiset(expected_health_lists)
    assert to_multiset(
        ingestion.rejected_workbooks(spark, data_dir), "file_id", "feed"
    ) == to_multiset(expected_rejections)


def test_run_records_rejections_and_rerun_overwrites_only_its_snapshot(
    spark, tmp_path, output_dir
):
    stale_header = ["B/P", "MPF or Line", *["Note"] * 29, "Item Number", "Item Number"]
    stale_row = ["10", "LN1", *["-"] * 29, "8A", "9A"]
    first_week_files = files(
        ("inventory", inventory("1A")),
        ("inventory", b""),
        (
            "inventory",
            build_workbook({"FG": build_export_grid("stock_fg", ["Item"], [["2A"]])}),
        ),
        ("forecast", build_workbook({"Cover": [["only a title"]]})),
        (
            "item_listing",
            build_workbook(
                {"S": build_export_grid("item_listing", stale_header, [stale_row])}
            ),
        ),
        ("lot_codes", b""),
    )
    second_week_file = {
        **files(("inventory", inventory("3A")), snapshot_date=week(1))[0],
        "file_id": 9,
    }
    store = TableStore(spark, output_dir)

    run_weekly = ingestion.weekly_run_from_workbooks
    data_dir = write_tables(
        tmp_path / "a", workbooks=[*first_week_files, second_week_file]
    )
    lists_df = run_weekly(spark, data_dir, output_dir)

    assert collect_sorted_refs(lists_df) == ["10_1A", "10_3A", "10_9A"]
    rejected_df = store.read("live_lists_rejected")
    assert to_multiset(rejected_df, "file_id", "feed", "reason") == to_multiset(
        [
            (1, "stock_fg", "unreadable_file"),
            (1, "stock_rm", "unreadable_file"),
            (2, "stock_fg", "missing_columns"),
            (2, "stock_rm", "absent_sheet"),
            (3, "forecast", "no_header"),
        ]
    )
    assert ("current_inventory_balance,location",) in to_multiset(rejected_df, "detail")
    assert to_multiset(ingestion.rejected_workbooks(spark, data_dir)) == to_multiset(
        rejected_df
    )

    rerun_dir = write_tables(
        tmp_path / "b", workbooks=files(("inventory", inventory("4A")))
    )
    run_weekly(spark, rerun_dir, output_dir)

    assert collect_sorted_refs(store.read("live_lists")) == ["10_3A", "10_4A"]
    assert store.read("live_lists_rejected").isEmpty()


def test_supports_custom_sheet_layout(spark, tmp_path):
    content = build_workbook(
        {"Goods": [["Key", "Status", "From ERP"], ["10-1A", "old", "ACTIVE"]]}
    )
    custom_layout = replace(
        LAYOUTS["status_fg"],
        sheet_name="Goods",
        header_row=1,
        codes=("key", "from_erp"),
    )
    data_dir = write_tables(tmp_path, workbooks=files(("status_fg", content)))
    lists_df = ingestion.health_run_from_workbooks(
        spark, data_dir, layouts={**LAYOUTS, "status_fg": custom_layout}
    )
    assert collect_sorted_refs(lists_df) == ["10_1A"]


def test_run_reads_spreadsheets_from_directory(spark, tmp_path):
    header = ["BP", "Item #", "MPF", "On Hand"]
    label_grid = build_export_grid("label_stock", header, [["10", "7", "LBL", "2"]])
    contents = {
        "campus_map.xlsx": build_workbook(
            {"Map": [["Name", "Location", "Campus"], ["Mill", "10", "1"]]}
        ),
        "workbooks/2025-01-07/plant 3/Inventory (2).xlsx": inventory("1A"),
        "workbooks/2025-01-07/plant 3/~$Inventory (2).xlsx": b"",
        "workbooks/2025-01-14/label_stock_v2.XLSX": build_workbook(
            {"Bins": label_grid}
        ),
    }

    lists_df = ingestion.weekly_run_from_workbooks(
        spark, write_files(tmp_path, contents)
    )

    assert to_multiset(lists_df, "snapshot_date", "kind", "ref") == to_multiset(
        [(week(0), "FG", "10_1A"), (week(1), "RM", "1_7")]
    )


def test_every_file_in_directory_is_ingested_or_recorded_as_rejected(
    spark, tmp_path, output_dir
):
    invalid_files = {
        "2025-01-07/inventory b.xlsx": (b"", "unreadable_file"),
        "2025-01-07/inventory.csv": (b"10,3A,5", "unreadable_file"),
        "2025-01-07/stock.xlsx": (inventory("4A"), "unrecognised"),
        "2025-01-07/inventory and forecast.xlsx": (inventory("5A"), "unrecognised"),
        "2025-02-30/inventory.xlsx": (inventory("6A"), "no_date"),
    }
    contents = {
        f"workbooks/{name}": content for name, (content, _) in invalid_files.items()
    }
    contents["workbooks/2025-01-07/plant3 inventory.xlsx"] = inventory("1A")
    contents["workbooks/2025-01-07/_inventory.xlsx"] = inventory("2A")
    contents["workbooks/_resent/2025-01-07/inventory.xlsx"] = inventory("3A")
    contents["campus_map.xlsx"] = build_workbook({"Map": [["Location", "Campus"]]})
    data_dir = write_files(tmp_path / "in", contents)

    for run_date in (None, week(0)):
        lists_df = ingestion.weekly_run_from_workbooks(
            spark, data_dir, output_dir, run_date
        )
        rejected_rows = (
            TableStore(spark, output_dir).read("live_lists_rejected").collect()
        )

        assert collect_sorted_refs(lists_df) == ["10_1A", "10_2A", "10_3A"]
        assert to_multiset(
            (row.file_path.partition("workbooks/")[2], row.reason)
            for row in rejected_rows
            if row.feed != "stock_rm"
        ) == to_multiset((name, reason) for name, (_, reason) in invalid_files.items())


def test_supports_custom_file_and_run_directory_naming(spark, tmp_path):
    contents = {
        "workbooks/Run (07.01.2025)/Lots on Hand.xlsx": inventory("1A"),
        "campus_map.xlsx": build_workbook({"Map": [["Location", "Campus"]]}),
    }
    naming = FileNamingConvention({"inventory": "^lots on hand"}, ["Run (dd.MM.yyyy)"])
    lists_df = ingestion.weekly_run_from_workbooks(
        spark, write_files(tmp_path, contents), naming=naming
    )
    assert to_multiset(lists_df, "snapshot_date", "ref") == to_multiset(
        [(week(0), "10_1A")]
    )
    with pytest.raises(ValueError, match="date pattern"):
        FileNamingConvention(dates=["yyyy-MM"])


def test_files_are_identified_by_name_and_sheets_and_run_uses_catalogue(
    spark, tmp_path, output_dir
):
    notes_file = build_workbook({"Notes": [["hello"]]})
    snapshot_date = week(0)
    nested_dir = "2024-01-01/01.07.2025/13.01.2025"
    cases = {
        "2025-01-07/INVENTORY.xlsx": (
            inventory("1A"),
            snapshot_date,
            "inventory",
            "inventory",
            "identified",
        ),
        f"{nested_dir}/Book1.xlsx": (
            inventory("2A"),
            snapshot_date,
            None,
            "inventory",
            "identified",
        ),
        "2025-01-07/health_fg.xlsx": (
            notes_file,
            snapshot_date,
            "health_fg",
            None,
            "identified",
        ),
        "2025-01-07/forecast.xlsx": (
            inventory("3A"),
            snapshot_date,
            "forecast",
            "inventory",
            "conflict",
        ),
        "2025-01-07/inventory/notes.xlsx": (
            notes_file,
            snapshot_date,
            None,
            None,
            "unrecognised",
        ),
        "2025-01-07 copy/2025-01-07": (
            inventory("4A"),
            None,
            None,
            "inventory",
            "no_date",
        ),
        "2025-01-07/bom_demand.xlsx": (
            b"",
            snapshot_date,
            "bom_demand",
            None,
            "unreadable",
        ),
    }
    contents = {f"workbooks/{name}": content for name, (content, *_) in cases.items()}
    contents["campus_map.xlsx"] = build_workbook({"Map": [["Location", "Campus"]]})
    data_dir = write_files(tmp_path / "in", contents)

    catalogue_df = ingestion.identify_export_files(spark, data_dir, output_dir)

    assert to_multiset(catalogue_df.drop("file_id")) == to_multiset(
        (
            run_date,
            name_match,
            layout_match,
            status,
            name_match or layout_match if status == "identified" else None,
        )
        for _, run_date, name_match, layout_match, status in cases.values()
    )
    unidentified_rows = (
        TableStore(spark, output_dir).read("unidentified_exports").collect()
    )
    assert {
        row.file_path.partition("workbooks/")[2]: row.reason
        for row in unidentified_rows
    } == {
        name: status for name, (*_, status) in cases.items() if status != "identified"
    }
    lists_df = ingestion.weekly_run_from_workbooks(
        spark, data_dir, catalogue_dir=output_dir
    )
    assert collect_sorted_refs(lists_df) == ["10_1A", "10_2A"]
