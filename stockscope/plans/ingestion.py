"""Ingestion jobs for raw spreadsheet exports.

Jobs that write results accept an ``output_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. When ``export_dirs`` is specified, files in those directories
are read instead of the workbooks in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.functions.dates import is_in_dates
from stockscope.operators import (
    gathering,
    health,
    identification,
    landing,
    live_lists,
    sheets,
)
from stockscope.operators.publishing import LIST_HISTORY_TABLE
from stockscope.operators.relational import run_dates
from stockscope.operators.workbook_feeds import (
    FILE,
    ExtractResult,
    check_workbooks,
    extract_feeds,
)
from stockscope.sources import scratch, workbooks
from stockscope.sources.feeds import RunDate, read_feeds
from stockscope.sources.layouts import LAYOUTS, SheetLayout
from stockscope.sources.spreadsheet_files import FileNamingConvention
from stockscope.sources.store import TableStore

WEEKLY_FEEDS = (
    "stock_fg",
    "stock_rm",
    "open_orders",
    "forecast",
    "item_listing",
    "label_stock",
    "bom_demand",
)
HEALTH_FEEDS = ("health_fg", "status_fg", "health_rm", "status_rm")
HEALTH_LISTS = "health_lists"
UNREADABLE_FILES = "unreadable_files"


def weekly_run_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
    layouts: Mapping[str, SheetLayout] = LAYOUTS,
    naming: FileNamingConvention | None = None,
    catalogue_dir: str | None = None,
    export_dirs: Sequence[str] = (),
) -> DataFrame:
    """Run the weekly pipeline end to end, from workbooks to published live lists.

    Writes ``live_lists`` and records each rejected file or sheet in ``live_lists_rejected``.
    Rerunning a week overwrites only that week in both tables. If ``catalogue_dir`` points to the
    output of ``identify_export_files`` or ``gather_run_inputs``, files are identified by that
    catalogue instead of by name.
    """
    campus_map = read_feeds(spark, data_dir)["campus_map"]
    files = _files(spark, data_dir, run_date, naming, catalogue_dir, export_dirs)
    extract = extract_feeds(files, [layouts[feed] for feed in WEEKLY_FEEDS])
    lists = live_lists.both_lists({**extract.feeds, "campus_map": campus_map})
    return _publish(TableStore(spark, output_dir), LIST_HISTORY_TABLE, lists, extract)


def health_run_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
    layouts: Mapping[str, SheetLayout] = LAYOUTS,
    naming: FileNamingConvention | None = None,
    catalogue_dir: str | None = None,
    export_dirs: Sequence[str] = (),
) -> DataFrame:
    """Run the first-generation pipeline, from health and status workbooks to published lists.

    Writes ``health_lists`` and records each rejected file or sheet in ``health_lists_rejected``.
    Rerunning a week overwrites only that week in both tables. If ``catalogue_dir`` points to the
    output of ``identify_export_files``, files are identified by that catalogue instead of by name.
    """
    files = _files(spark, data_dir, run_date, naming, catalogue_dir, export_dirs)
    extract = extract_feeds(files, [layouts[feed] for feed in HEALTH_FEEDS])
    lists = health.both_lists(extract.feeds)
    return _publish(TableStore(spark, output_dir), HEALTH_LISTS, lists, extract)


def identify_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Mapping[str, SheetLayout] = LAYOUTS,
    naming: FileNamingConvention | None = None,
    export_dirs: Sequence[str] = (),
) -> DataFrame:
    """Identify each input file's report type and weekly run from its path and sheets.

    Writes ``export_catalogue``, which both workbook pipelines accept. Unidentified files are
    recorded in ``unidentified_exports`` with their path and the reason.
    """
    files = read_feeds(spark, data_dir, export_dirs=export_dirs)["workbooks"]
    catalogue = identification.identify_workbooks(
        files, naming or FileNamingConvention(), list(layouts.values())
    )
    catalogue = scratch.checkpoint(catalogue.drop("usable"))
    identification.write_catalogue(TableStore(spark, output_dir), catalogue)
    return catalogue.drop("file_path", "error")


def gather_run_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Mapping[str, SheetLayout] = LAYOUTS,
    naming: FileNamingConvention | None = None,
    export_dirs: Sequence[str] = (),
    max_age_days: int = gathering.MAX_AGE_DAYS,
    files: DataFrame | None = None,
) -> DataFrame:
    """Select the latest valid export per feed and weekly run, and report missing feeds.

    For files outside a run directory, the date is parsed from the file name as ``yyyy.MM.dd``
    unless ``naming`` overrides the format. Pass ``files``, a DataFrame with ``file_path`` and
    ``content`` columns, to use it instead of reading directories. The selection is written to
    ``export_catalogue``, which the weekly pipeline accepts. All other files are recorded in
    ``untaken_exports`` with their path and the reason.
    """
    if files is None:
        files = read_feeds(spark, data_dir, export_dirs=export_dirs)["workbooks"]
    naming = naming or FileNamingConvention()
    naming = replace(naming, name_dates=naming.name_dates or ["yyyy.MM.dd"])
    inputs = gathering.select_run_inputs(
        files, naming, layouts, WEEKLY_FEEDS, max_age_days
    )
    with TableStore(spark, output_dir).commit() as txn:
        txn.replace(identification.CATALOGUE_TABLE, inputs.catalogue)
        txn.replace(gathering.UNUSED_EXPORTS_TABLE, inputs.untaken)
    return inputs.summary


def _files(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate,
    naming: FileNamingConvention | None,
    catalogue_dir: str | None,
    export_dirs: Sequence[str],
) -> DataFrame:
    feeds = read_feeds(spark, data_dir, naming=naming, export_dirs=export_dirs)
    if catalogue_dir is None:
        return feeds.of_run(run_date)["workbooks"]
    catalogue = TableStore(spark, catalogue_dir).read(identification.CATALOGUE_TABLE)
    files = identification.apply_catalogue(feeds["workbooks"], catalogue)
    week = F.col("snapshot_date")
    return (
        files
        if run_date is None
        else files.filter(week.isNull() | (week == str(run_date)))
    )


def _publish(
    store: TableStore, table: str, lists: DataFrame, extract: ExtractResult
) -> DataFrame:
    with store.commit() as txn:
        txn.replace_weeks(table, lists, extract.weeks)
        txn.replace_weeks(f"{table}_rejected", extract.rejected, extract.weeks)
    return store.read(table).filter(is_in_dates(extract.weeks))


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
    naming: FileNamingConvention | None = None,
) -> DataFrame:
    """Return the non-empty cells of every workbook.

    Corrupt files produce no cells and are recorded in ``unreadable_files`` with the reason.
    """
    files = read_feeds(spark, data_dir, run_date, naming)["workbooks"]
    blocks = workbooks.decode(workbooks.spread(files.select(*FILE, "content")))
    rows = scratch.stage(workbooks.explode_blocks(blocks))
    read_errors = rows.select(*FILE, F.col("error").alias("reason")).filter(
        "reason IS NOT NULL"
    )
    with TableStore(spark, output_dir).commit() as txn:
        txn.replace_weeks(UNREADABLE_FILES, read_errors, run_dates(files))
    return workbooks.cells(rows, "file_id")


def rejected_workbooks(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    naming: FileNamingConvention | None = None,
) -> DataFrame:
    """Return invalid files and sheets with the reason, so they can be resent before the run."""
    files = read_feeds(spark, data_dir, run_date, naming)["workbooks"]
    return check_workbooks(files, list(LAYOUTS.values()))


def clean_header_names(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Normalize each raw sheet's header cells to unique snake_case column names."""
    return sheets.header_cells(read_feeds(spark, data_dir, run_date)["sheet_rows"])


def repair_sheets(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return each raw sheet value with its column name, excluding banner and totals rows."""
    return sheets.named_cells(read_feeds(spark, data_dir, run_date)["sheet_rows"])


def check_sheet_columns(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Validate that each raw sheet has a header, its feed's required columns, and data rows."""
    validation_results = sheets.validate_sheets(
        read_feeds(spark, data_dir, run_date)["sheet_rows"]
    )
    return validation_results.drop("last_row", "positions")


def sheet_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the column layouts seen in each feed's exports to detect schema drift."""
    return sheets.summarize_layouts(read_feeds(spark, data_dir)["sheet_rows"])


def order_sheet_totals_check(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Reconcile each order export against its totals row to detect stale or truncated sheets."""
    return sheets.reconcile_totals(read_feeds(spark, data_dir, run_date)["sheet_rows"])


def land_feeds_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Load raw sheets into typed feed tables, quarantining invalid sheets and rows.

    Returns summary counts read from the store, so they include data loaded by earlier runs.
    """
    store = TableStore(spark, output_dir)
    landing.ingest_sheets(store, read_feeds(spark, data_dir, run_date)["sheet_rows"])
    return landing.summarize_landed_data(store)
