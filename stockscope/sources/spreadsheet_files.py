"""Readers for raw spreadsheet files that have not been ingested into a table."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.functions.headers import unique_column_names
from stockscope.sources.layouts import LAYOUTS
from stockscope.sources.listing import read_files
from stockscope.sources.workbooks import decode

_DATE_FIELDS = ("yyyy", "MM", "dd")


@dataclass(frozen=True)
class FileNamingConvention:
    """Rules for inferring a file's report and weekly run date from its path."""

    reports: Mapping[str, str] = field(
        default_factory=lambda: {
            layout.report: layout.report for layout in LAYOUTS.values()
        }
    )
    """For each report, a regex to search for in the file name, ignoring ASCII case."""
    dates: Sequence[str] = ("yyyy-MM-dd", "MM.dd.yyyy")
    """Date patterns for run directory names: ``yyyy``, ``MM`` and ``dd`` plus any literal text."""
    name_dates: Sequence[str] = ()
    """Date patterns to search for in the file name when the file is not in a run directory."""

    def __post_init__(self) -> None:
        for pattern in (*self.dates, *self.name_dates):
            if any(pattern.count(part) != 1 for part in _DATE_FIELDS):
                raise ValueError(
                    f"the date pattern {pattern} must have yyyy, MM and dd once each"
                )

    def report(self, path: Column | str) -> Column:
        """Return the report matching the file name, or null unless exactly one matches."""
        name = F.substring_index(path, "/", -1)
        candidates = (
            F.when(name.rlike(f"(?i){regex}"), report)
            for report, regex in self.reports.items()
        )
        matches = F.array_compact(F.array(*candidates)).cast("array<string>")
        return F.when(F.size(matches) == 1, F.get(matches, 0))

    def run_date(self, path: Column | str) -> Column:
        """Return the date of the deepest directory whose name is a valid date, or null."""
        dir_names = F.regexp_extract_all(path, F.lit("(?<![^/])([^/]*+)/"))

        def parse_dir_date(dir_name: Column) -> Column:
            candidates = (_parse_date(dir_name, pattern) for pattern in self.dates)
            return F.coalesce(*candidates, F.lit(None).cast("date"))

        return F.try_element_at(
            F.array_compact(F.transform(dir_names, parse_dir_date)), F.lit(-1)
        )

    def export_date(self, path: Column | str) -> Column:
        """Return the run date, falling back to the last valid date in the file name, or null."""
        name = F.substring_index(path, "/", -1)

        def parse_date_at(pos: Column) -> Column:
            candidates = (
                _parse_date(F.substring(name, pos, len(p)), p) for p in self.name_dates
            )
            return F.coalesce(*candidates)

        if not self.name_dates:
            return self.run_date(path)
        parsed_dates = F.array_compact(
            F.transform(F.sequence(F.lit(1), F.length(name) + 1), parse_date_at)
        )
        return F.coalesce(
            self.run_date(path), F.try_element_at(parsed_dates, F.lit(-1))
        )


def _parse_date(text: Column, pattern: str) -> Column:
    regex = re.sub(
        "yyyy|MM|dd", lambda match: "[0-9]" * len(match[0]), re.escape(pattern)
    )
    year, month, day = (
        F.substring(text, pattern.index(p) + 1, len(p)) for p in _DATE_FIELDS
    )
    is_match = text.rlike(rf"^{regex}\z") & (year != "0000")
    return F.when(is_match, F.concat_ws("-", year, month, day).try_cast("date"))


def read_exports(
    spark: SparkSession,
    folders: str | Sequence[str],
    naming: FileNamingConvention | None = None,
) -> DataFrame:
    """Recursively read all files under ``folders`` into the ``workbooks`` table schema.

    Hidden files are included, and files under overlapping directories are read once. ``report``
    and ``snapshot_date`` are null where ``naming`` cannot infer them.
    """
    naming = naming or FileNamingConvention()
    return read_files(spark, folders).select(
        F.xxhash64("path").alias("file_id"),
        naming.run_date("path").alias("snapshot_date"),
        F.timestamp_millis("modified").cast("timestamp_ntz").alias("loaded_at"),
        naming.report("path").alias("report"),
        F.col("path").alias("file_path"),
        "content",
    )


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the first sheet of a manually maintained workbook as string columns.

    Column names are the normalized values of the first row.
    """
    blocks_df = decode(
        spark.read.format("binaryFile").load(path).select("content"), top_rows=1
    )
    header = unique_column_names(F.get("top_rows", 0), F.lit(None))
    error, column_names = blocks_df.select("error", header).first()
    if error is not None:
        raise ValueError(f"{path} can't be read: {error}")
    return (
        blocks_df.filter(F.col("sheet_no") == 1)
        .select(F.inline("rows"))
        .filter(F.col("row_no") > 1)
        .select(
            *(
                F.get("cells", index).alias(name)
                for index, name in enumerate(column_names or ())
            )
        )
    )
