"""Select the input exports for each weekly run, regardless of where or when they landed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.operators.identification import identify_workbooks
from stockscope.operators.skew import null_safe_join
from stockscope.sources import scratch
from stockscope.sources.layouts import SheetLayout
from stockscope.sources.spreadsheet_files import FileNamingConvention

MAX_AGE_DAYS = 6
UNUSED_EXPORTS_TABLE = "untaken_exports"

_FILE_KEY = ["file_id", "file_path"]
_EXPORT_KEY = ["feed", "export_date"]


@dataclass(frozen=True)
class RunInputs:
    """The result of selecting input files for the weekly runs."""

    summary: DataFrame
    """The selected ``export_date``, ``files`` and ``data_rows`` per ``run_date`` and ``feed``."""
    catalogue: DataFrame
    """One row per selected file and ``run_date``, with its ``report`` and selected ``feeds``."""
    untaken: DataFrame
    """Files not selected by any run, with a ``reason`` and optional ``detail``."""


def select_run_inputs(
    files: DataFrame,
    naming: FileNamingConvention,
    layouts: Mapping[str, SheetLayout],
    feeds: Sequence[str],
    max_age_days: int = MAX_AGE_DAYS,
) -> RunInputs:
    """For each run and feed, select the latest usable export's files within the lookback window.

    ``files`` must have ``file_path`` and ``content``, and is deduplicated by path if it has no
    ``file_id``. Each folder date defines a run, whose lookback window covers that day and the
    preceding ``max_age_days``. A file is usable for a feed if it is identified as the feed's report
    and has the required sheet and columns, even with no data rows.

    The reason for an unselected file is its state from ``identify_workbooks`` if unidentified.
    Otherwise it is ``other_report``, ``unusable_sheet``, ``superseded`` (by a later export), or
    ``no_run`` (outside every run's lookback window).
    """
    if max_age_days < 0:
        raise ValueError("the greatest age of an export can't be negative")
    if "file_id" not in files.columns:
        files = files.groupBy("file_path").agg(F.max("content").alias("content"))
        files = files.withColumn("file_id", F.xxhash64("file_path"))
    report = F.col("identified_report")
    workbooks = identify_workbooks(files, naming, list(layouts.values()))
    matching_sheets = F.filter(
        "usable", lambda sheet: (sheet["report"] == report) & sheet["feed"].isin(*feeds)
    )
    workbooks = workbooks.withColumn("usable", matching_sheets).withColumnRenamed(
        "run_date", "export_date"
    )
    workbooks = scratch.stage(workbooks)

    runs = (
        workbooks.select(naming.run_date("file_path").alias("run_date"))
        .dropna()
        .distinct()
    )
    sheets = workbooks.select(*_FILE_KEY, "export_date", F.inline("usable"))
    eligible_run_date = F.explode(
        F.sequence("export_date", F.date_add("export_date", max_age_days))
    )
    candidates = scratch.stage(
        sheets.groupBy(*_EXPORT_KEY)
        .agg(F.count("*").alias("files"), F.sum("data_rows").alias("data_rows"))
        .withColumn("run_date", eligible_run_date)
        .join(runs, "run_date")
    )
    latest = F.max(F.struct("export_date", "files", "data_rows")).alias("latest")
    selected = (
        candidates.groupBy("run_date", "feed")
        .agg(latest)
        .select("run_date", "feed", "latest.*")
    )
    required_feeds = runs.withColumn("feed", F.explode(F.lit(list(feeds))))
    catalogue = (
        null_safe_join(sheets, selected.select("run_date", *_EXPORT_KEY), _EXPORT_KEY)
        .groupBy(*_FILE_KEY, "report", "run_date")
        .agg(F.sort_array(F.collect_list("feed")).alias("feeds"))
    )

    reason = (
        F.when(report.isNull(), F.col("state"))
        .when(~report.isin([layouts[feed].report for feed in feeds]), "other_report")
        .when(F.size("usable") == 0, "unusable_sheet")
        .when(F.col("in_reach"), "superseded")
        .otherwise("no_run")
    )
    candidate_dates = candidates.select(
        "export_date", F.lit(True).alias("in_reach")
    ).distinct()
    unselected = workbooks.join(catalogue, _FILE_KEY, "left_anti").join(
        candidate_dates, "export_date", "left"
    )
    return RunInputs(
        required_feeds.join(selected, ["run_date", "feed"], "left").fillna(
            0, ["files", "data_rows"]
        ),
        catalogue,
        unselected.select(
            *_FILE_KEY, reason.alias("reason"), F.col("error").alias("detail")
        ),
    )
