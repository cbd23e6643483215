"""Extract and validate the rules' input feeds from workbook files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.operators import sheets
from stockscope.operators.relational import append, run_dates
from stockscope.sources import scratch
from stockscope.sources.layouts import LAYOUTS, SheetLayout, build_layout_map
from stockscope.sources.workbooks import decode, spread, explode_blocks

FILE = ("file_id", "snapshot_date", "report", "file_path")

# Canonical names the rules use for each feed's required columns, regardless of sheet headers.
FEED_COLUMNS = {
    **{feed: layout.required for feed, layout in LAYOUTS.items()},
    "status_fg": ("status_ref", "status"),
    "status_rm": ("status_ref", "status"),
}


@dataclass(frozen=True)
class ExtractResult:
    """The result of extracting feeds from a set of workbooks."""

    weeks: list[date]
    """Weekly run dates with at least one file for these feeds."""
    feeds: dict[str, DataFrame]
    """Rows from all valid sheets, by feed: ``snapshot_date`` plus required columns as strings."""
    rejected: DataFrame
    """One row per rejected file and feed, with a ``reason`` and its ``detail``.

    A file with an unknown week or report has a single row with a null feed.
    """


def extract_feeds(
    workbooks: DataFrame, layouts: Sequence[SheetLayout]
) -> ExtractResult:
    """Decode each file for the given layouts once and combine the data rows by feed.

    Headers are resolved in the task that decodes the file, so cell data is never shuffled. If the
    optional ``feeds`` column is set for a file, only the listed feeds are extracted from it.
    """
    files = _filter_workbooks(workbooks, layouts)
    validated_rows = scratch.stage(_validate_rows(files, layouts), "feed")
    return ExtractResult(
        weeks=run_dates(files),
        feeds={
            layout.feed: _feed_rows(validated_rows, layout.feed) for layout in layouts
        },
        rejected=append(_rejections(validated_rows), _unidentified_files(workbooks)),
    )


def check_workbooks(workbooks: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Return the rejections ``extract_feeds`` would produce, without staging any rows."""
    rejected = _rejections(
        _validate_rows(_filter_workbooks(workbooks, layouts), layouts)
    )
    return append(rejected, _unidentified_files(workbooks))


def match_reports(workbooks: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Return each file's ``error``, or the ``reports`` for which it passes all validation.

    ``usable`` lists each ``feed`` with a valid sheet, along with its ``report`` and ``data_rows``.
    """
    file_key = ("file_id", "file_path")
    is_valid = F.max(F.struct("is_wanted", F.col("reason").isNull().alias("fits")))[
        "fits"
    ]
    error = F.max("error").alias("error")
    blocks = _validate_blocks(
        workbooks.select(*file_key, "content"), layouts, F.lit(True)
    )
    is_data = sheets.is_below_header() & sheets.has_content()
    usable_feeds = F.collect_list(
        F.when(F.col("fits"), F.struct("feed", "report", "data_rows"))
    )
    return (
        explode_blocks(
            blocks.withColumn("rows", F.when(F.col("reason").isNull(), F.col("rows")))
        )
        .groupBy(*file_key, "layout.report", "feed")
        .agg(is_valid.alias("fits"), F.count_if(is_data).alias("data_rows"), error)
        .groupBy(*file_key)
        .agg(
            F.array_except(
                F.collect_set("report"),
                F.collect_set(F.when(~F.col("fits"), F.col("report"))),
            ).alias("reports"),
            usable_feeds.alias("usable"),
            error,
        )
    )


def _filter_workbooks(
    workbooks: DataFrame, layouts: Sequence[SheetLayout]
) -> DataFrame:
    is_target_report = F.col("report").isin([layout.report for layout in layouts])
    return workbooks.filter(is_target_report & F.col("snapshot_date").isNotNull())


def _unidentified_files(workbooks: DataFrame) -> DataFrame:
    """Return the files rejected because their week or report is unknown."""
    reason = F.when(F.col("snapshot_date").isNull(), "no_date")
    reason = reason.when(F.col("report").isNull(), "unrecognised")
    return workbooks.select(*FILE, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _validate_blocks(
    files: DataFrame, layouts: Sequence[SheetLayout], layout_filter: Column
) -> DataFrame:
    """Return sheet blocks for layouts matching ``layout_filter``, with any rejection ``reason``.

    The first sheet of every file is also included, so the file still appears in the output when
    its target sheet is missing.
    """
    last_header_row = max(layout.header_row for layout in layouts)
    blocks = decode(spread(files), top_rows=last_header_row)

    is_first = F.coalesce(F.col("sheet_no") == 1, F.lit(True))
    is_target = F.coalesce(F.col("sheet_name") == F.col("layout.sheet_name"), is_first)
    exploded_layouts = F.explode(build_layout_map(layouts)).alias("feed", "layout")
    candidates = blocks.select("*", exploded_layouts).filter(
        layout_filter & (is_target | is_first)
    )

    header = F.when(is_target, F.get("top_rows", F.col("layout.header_row") - 1))
    reason = (
        F.when(F.col("error").isNotNull(), "unreadable_file")
        .when(~is_target, "absent_sheet")
        .otherwise(sheets.header_error())
    )
    return sheets.with_column_names(candidates, header).withColumns(
        {
            "is_wanted": is_target,
            "reason": reason,
            "positions": sheets.required_positions(),
        }
    )


def _validate_rows(files: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    """Return each feed's rows projected to the required ``values``, or a rejection ``reason``."""
    layout_filter = F.col("report") == F.col("layout.report")
    metadata_cols = FILE
    if "feeds" in files.columns:
        layout_filter &= F.coalesce(
            F.array_contains("feeds", F.col("feed")), F.lit(True)
        )
        metadata_cols = (*FILE, "feeds")
    blocks = _validate_blocks(
        files.select(*metadata_cols, "content"), layouts, layout_filter
    ).withColumns(
        {
            "detail": F.coalesce("error", sheets.missing_columns()),
            "rows": F.when(F.col("reason").isNull(), F.col("rows")),
        }
    )
    max_columns = max(len(layout.required) for layout in layouts)
    values = F.array(*map(sheets.required_cell, range(max_columns)))
    return explode_blocks(blocks).select(
        *FILE,
        "feed",
        "is_wanted",
        "reason",
        "detail",
        "row_no",
        F.when(sheets.is_below_header(), F.slice(values, 1, F.size("positions"))).alias(
            "values"
        ),
    )


def _feed_rows(validated_rows: DataFrame, feed: str) -> DataFrame:
    columns = [
        F.get("values", index).alias(name)
        for index, name in enumerate(FEED_COLUMNS[feed])
    ]
    data_rows = validated_rows.filter(
        (F.col("feed") == feed) & F.col("values").isNotNull()
    )
    return data_rows.select("snapshot_date", *columns)


def _rejections(validated_rows: DataFrame) -> DataFrame:
    outcome = F.max_by(F.struct("reason", "detail"), "is_wanted")
    return (
        validated_rows.filter(F.col("row_no").isNull() | (F.col("row_no") == 1))
        .groupBy(*FILE, "feed")
        .agg(outcome.alias("outcome"))
        .select(*FILE, "feed", "outcome.*")
        .filter(F.col("reason").isNotNull())
    )
