"""Identify the report type and weekly run of a delivered file from its path and sheet layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.operators.workbook_feeds import match_reports
from stockscope.sources.layouts import SheetLayout
from stockscope.sources.spreadsheet_files import FileNamingConvention
from stockscope.sources.store import TableStore

CATALOGUE_TABLE = "export_catalogue"
UNIDENTIFIED_TABLE = "unidentified_exports"


def identify_workbooks(
    workbooks: DataFrame, naming: FileNamingConvention, layouts: Sequence[SheetLayout]
) -> DataFrame:
    """Add each file's ``run_date``, the reports matched by name and by layout, and a ``state``.

    The state is ``unreadable``, ``no_date``, ``unrecognised`` if neither name nor layout matches
    exactly one report, ``conflict`` if they disagree, and otherwise ``identified``.
    """
    name_match = F.col("named_report")
    layout_match = F.col("fitting_report")
    state = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("run_date").isNull(), "no_date")
        .when(F.coalesce(name_match, layout_match).isNull(), "unrecognised")
        .when(name_match != layout_match, "conflict")
        .otherwise("identified")
    )
    inferred_columns = {
        "run_date": naming.export_date("file_path"),
        "named_report": naming.report("file_path"),
        "fitting_report": F.when(F.size("reports") == 1, F.get("reports", 0)),
    }
    identified_report = F.when(
        F.col("state") == "identified", F.coalesce(name_match, layout_match)
    )
    return (
        match_reports(workbooks, layouts)
        .withColumns(inferred_columns)
        .withColumn("state", state)
        .withColumn("identified_report", identified_report)
        .drop("reports")
    )


def write_catalogue(store: TableStore, workbooks: DataFrame) -> None:
    """Overwrite the catalogue of identified files and the unidentified files with their reasons."""
    is_identified = F.col("state") == "identified"
    catalogue = workbooks.filter(is_identified).select(
        "file_id", "file_path", F.col("identified_report").alias("report"), "run_date"
    )
    unidentified = workbooks.filter(~is_identified).select(
        "file_id",
        "file_path",
        F.col("state").alias("reason"),
        F.col("error").alias("detail"),
    )
    with store.commit() as txn:
        txn.replace(CATALOGUE_TABLE, catalogue)
        txn.replace(UNIDENTIFIED_TABLE, unidentified)


def apply_catalogue(workbooks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Set each file's report and week from the catalogue; unmatched files get a null report."""
    joined = workbooks.drop("report").join(
        catalogue.drop("file_path"), "file_id", "left"
    )
    dated = joined.withColumn("snapshot_date", F.coalesce("run_date", "snapshot_date"))
    return dated.drop("run_date")
