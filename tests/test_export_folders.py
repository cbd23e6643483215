"""Tests for reading exports from directories. All files, including corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from stockscope.plans import ingestion
from stockscope.sources import listing
from stockscope.sources.feeds import InputError
from stockscope.sources.spreadsheet_files import FileNamingConvention, read_exports
from stockscope.sources.store import TableStore
from tests.tables import to_multiset, get_physical_plan, week, write_tables
from tests.test_workbooks import STOCK_HEADER, write_files, inventory
from tests.workbook_files import build_export_grid, build_workbook

FORECAST_HEADER = [
    *("Forecast Month Year ID", "Location No", "Product Label SKU Code"),
    "Adjusted Forecast Cases",
]
EDGE_CASE_FILES = {
    "plain.xlsx": b"1",
    "_first.xlsx": b"22",
    ".hidden/_deep/a/b/c/.last": b"333",
    "a=1/50% [x] {y} #? é.gz": b"4444",
    "sent._COPYING_": b"5",
    "empty": b"",
}


def make_forecast_workbook(*skus: str) -> bytes:
    rows = [["202501", "10", sku, "4"] for sku in skus]
    return build_workbook(
        {"Plan": build_export_grid("forecast", FORECAST_HEADER, rows)}
    )


def collect_with_relative_paths(files_df, *columns: str):
    return to_multiset(
        files_df.select(F.substring_index("path", "/tree/", -1), *columns)
    )


@pytest.mark.parametrize("folders_per_task", [256, 1])
def test_read_files_includes_hidden_files_and_deduplicates_overlapping_dirs(
    spark, tmp_path, folders_per_task
):
    root = write_files(tmp_path / "tree", EDGE_CASE_FILES)
    input_dirs = [
        root,
        f"file://{root}/",
        f"{root}/.hidden",
        f"{root}/a=1/../.hidden/_deep",
    ]
    files_df = listing.read_files(spark, input_dirs, folders_per_task=folders_per_task)
    assert collect_with_relative_paths(files_df, "size", "content") == to_multiset(
        (name, len(content), content) for name, content in EDGE_CASE_FILES.items()
    )


def test_read_files_supports_hadoop_only_file_systems(spark, tmp_path):
    root = write_files(tmp_path / "tree", EDGE_CASE_FILES)
    mount_key = "fs.viewfs.mounttable.exports.link./tree"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{root}")
    files_df = listing.read_files(spark, "viewfs://exports/tree")
    assert collect_with_relative_paths(files_df, "content") == to_multiset(
        EDGE_CASE_FILES.items()
    )


def test_list_visible_files_matches_spark_on_any_file_system(spark, tmp_path):
    visible = ["a", "b_/c.d", "_week=1/e"]
    hidden = ["_SUCCESS", ".a.tmp", "_temporary/f", "b_/.staging/g", "h._COPYING_"]
    root = write_files(
        tmp_path / "_above" / "tree", dict.fromkeys(visible + hidden, b"1")
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.feeds.link./tree", f"file://{root}"
    )
    listings = [
        spark.read.format("binaryFile").load(str(root), recursiveFileLookup=True),
        listing.list_visible_files(spark, str(root)),
        listing.list_visible_files(spark, "viewfs://feeds/tree"),
    ]
    for files_df in listings:
        assert {file.path.partition("/tree/")[2] for file in files_df.collect()} == set(
            visible
        )


def test_reads_content_lazily_and_handles_missing_paths(spark, tmp_path):
    files_df = read_exports(
        spark, write_files(tmp_path, {"2025-01-07/inventory.xlsx": b"1"})
    )
    assert "Python" not in get_physical_plan(files_df.select("snapshot_date", "report"))
    (tmp_path / "2025-01-07/inventory.xlsx").unlink()
    assert to_multiset(files_df, "snapshot_date", "report", "content") == to_multiset(
        [(week(0), "inventory", None)]
    )
    with pytest.raises(InputError, match="no folder"):
        ingestion.gather_run_inputs(
            spark, str(tmp_path), export_dirs=[f"{tmp_path}/absent"]
        )


def test_file_identification_matches_for_directory_and_table_sources(spark, tmp_path):
    names = [
        "2025-01-07/_inventory.xlsx",
        "_resent/2025-01-07/.x.xlsx",
        ".inventory.xlsx",
    ]
    contents = dict.fromkeys(names, inventory("1A")) | {
        "2025-01-07/_forecast.xlsx": b""
    }
    rows = [
        {"file_id": file_id, "file_path": name, "content": content}
        for file_id, (name, content) in enumerate(contents.items())
    ]
    data_dir = write_tables(tmp_path / "a", workbooks=rows)
    export_options = {"export_dirs": [write_files(tmp_path / "b", contents)]}

    from_table_df = ingestion.identify_export_files(spark, data_dir).drop("file_id")
    from_dir_df = ingestion.identify_export_files(
        spark, data_dir, **export_options
    ).drop("file_id")

    assert to_multiset(from_dir_df) == to_multiset(from_table_df)
    assert to_multiset(from_dir_df, "state") == {
        ("identified",): 2,
        ("no_date",): 1,
        ("unreadable",): 1,
    }


def test_export_date_falls_back_to_file_name_only_when_configured(spark):
    expected = {
        "2025/plan 2024.12.01 to 2025.01.03 of 2025.02.30.xlsx": date(2025, 1, 3),
        "2025-01-07/plan 2025.01.03.xlsx": week(0),
        "plan 2025.01.03 v05012025.xlsx": date(2025, 1, 5),
        "2025.01.03/plan.xlsx": None,
        "": None,
    }
    naming = FileNamingConvention(name_dates=["yyyy.MM.dd", "vddMMyyyy"])
    paths_df = spark.createDataFrame([(path,) for path in expected], "path string")
    assert (
        dict(paths_df.select("path", naming.export_date("path")).collect()) == expected
    )
    assert to_multiset(paths_df.select(FileNamingConvention().export_date("path"))) == {
        (None,): 4,
        (week(0),): 1,
    }


def test_weekly_run_uses_exports_selected_from_multiple_dirs(
    spark, tmp_path, output_dir
):
    def make_stock_workbook(sheets: dict[str, str]) -> bytes:
        grids = {sheet: [["10", "1", item, "5"]] for sheet, item in sheets.items()}
        return build_workbook(
            {
                sheet: build_export_grid("stock_fg", STOCK_HEADER, grid)
                for sheet, grid in grids.items()
            }
        )

    selected_files = {
        "_weekly/2025-01-07/inventory.xlsx": make_stock_workbook({"FG": "1A"}),
        "_weekly/inventory 2025.01.01.xlsx": make_stock_workbook(
            {"FG": "2A", "RM": "7"}
        ),
        "planning/2025/forecast 2025.01.03.xlsx": make_forecast_workbook("3-A", "4-A"),
        "planning/2025/forecast 2025.01.03 (resent).xlsx": make_forecast_workbook(),
    }
    skipped_files = {
        "planning/2025/forecast 2025.01.02.xlsx": (
            make_forecast_workbook("5-A"),
            "superseded",
        ),
        "planning/2024/forecast 2024.12.31.xlsx": (
            make_forecast_workbook("6-A"),
            "no_run",
        ),
        "planning/forecast 2025.01.06.xlsx": (
            build_workbook({"Notes": [["x"]]}),
            "unusable_sheet",
        ),
        "planning/forecast.xlsx": (make_forecast_workbook("8-A"), "no_date"),
        "_weekly/2025-01-07/health_fg.xlsx": (
            build_workbook({"Notes": [["x"]]}),
            "other_report",
        ),
        "_weekly/2025-01-14/inventory.xlsx": (b"cut short", "unreadable"),
    }
    contents = selected_files | {
        name: content for name, (content, _) in skipped_files.items()
    }
    root = write_files(tmp_path / "tree", contents)
    export_options = {
        "export_dirs": [f"{root}/_weekly", f"{root}/planning", f"{root}/planning/2025"]
    }
    data_dir = write_tables(tmp_path / "in")

    summary_df = ingestion.gather_run_inputs(
        spark, data_dir, output_dir, **export_options
    )

    expected_inputs = {
        (week(0), "stock_fg"): (week(0), 1, 1),
        (week(0), "stock_rm"): (date(2025, 1, 1), 1, 1),
        (week(0), "forecast"): (date(2025, 1, 3), 2, 2),
    }
    required_inputs = [
        (week(run_index), feed)
        for run_index in (0, 1)
        for feed in ingestion.WEEKLY_FEEDS
    ]
    assert to_multiset(summary_df) == to_multiset(
        (*key, *expected_inputs.get(key, (None, 0, 0))) for key in required_inputs
    )
    skipped_df = (
        TableStore(spark, output_dir)
        .read("untaken_exports")
        .withColumnRenamed("file_path", "path")
    )
    assert collect_with_relative_paths(skipped_df, "reason") == to_multiset(
        (name, reason) for name, (_, reason) in skipped_files.items()
    )
    lists_df = ingestion.weekly_run_from_workbooks(
        spark, data_dir, run_date=week(0), catalogue_dir=output_dir, **export_options
    )
    assert to_multiset(lists_df, "snapshot_date", "ref") == to_multiset(
        (week(0), ref) for ref in ("10_1A", "10_3A", "10_4A", "1_7")
    )
