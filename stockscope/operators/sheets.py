"""Parse raw sheets: locate the header below banner rows, clean column names and validate.

A *grid* has one row per sheet row: ``sheet_id``, ``snapshot_date``, ``feed``, ``row_no`` and
``cells``. Column order varies by sheet, so headers are kept as data and joined to the rows. The
query plan is therefore independent of the number of distinct column orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.headers import unique_column_names
from stockscope.functions.numbers import as_doubles, exact_sum, to_number
from stockscope.operators.skew import null_safe_join, salted_join
from stockscope.sources.layouts import LAYOUTS, build_layout_map

SHEET_KEY = ("sheet_id", "snapshot_date", "feed")
LAST_HEADER_ROW = max(layout.header_row for layout in LAYOUTS.values())
# Rows per salt bucket when joining a sheet to its header, so long sheets span multiple tasks.
SLICE_ROWS = 10_000


def with_layout(df: DataFrame) -> DataFrame:
    """Add the nullable ``layout`` for each row's ``feed``, as needed by the expressions below."""
    return df.withColumn(
        "layout", F.try_element_at(build_layout_map(LAYOUTS.values()), "feed")
    )


def is_below_header() -> Column:
    """Return whether a row is below the header and is not the totals row."""
    return F.expr(
        "row_no > layout.header_row AND row_no IS DISTINCT FROM layout.totals_row"
    )


def has_content() -> Column:
    """Return whether a row has at least one non-null cell."""
    return F.array_max("cells").isNotNull()


def with_column_names(df: DataFrame, header: Column) -> DataFrame:
    """Add ``names``: the cleaned ``header`` cells, with null for the layout's discarded column."""
    names = unique_column_names(header, F.col("layout.discarded_column"))
    # Explode a single-element array so the optimizer doesn't inline the cleaning at every use.
    return df.select("*", F.explode(F.array(names)).alias("names"))


def required_positions() -> Column:
    """Return the zero-based position in ``names`` of each of the layout's required columns."""
    return F.transform(
        "layout.required", lambda name: F.array_position("names", name) - 1
    ).cast("array<int>")


def required_cell(index: int | Column) -> Column:
    """Return the cell for the required column at ``index``, looked up through ``positions``."""
    return F.get("cells", F.get("positions", index))


def missing_columns() -> Column:
    """Return the comma-separated required columns missing from ``names``, or null if none."""
    missing = F.sort_array(F.array_except("layout.required", "names"))
    return F.nullif(F.array_join(missing, ","), F.lit(""))


def header_error() -> Column:
    """Return the validation error code for a sheet's ``layout`` and ``names``, or null if valid."""
    return (
        F.when(F.col("layout").isNull(), "unknown_feed")
        .when(F.col("names").isNull(), "no_header")
        .when(missing_columns().isNotNull(), "missing_columns")
    )


def headers(grid: DataFrame) -> DataFrame:
    """Return the raw header ``cells`` and cleaned ``names`` of each sheet that has a header."""
    top_rows = with_layout(grid.filter(F.col("row_no") <= LAST_HEADER_ROW))
    header_rows = top_rows.filter(F.col("row_no") == F.col("layout.header_row"))
    return with_column_names(header_rows, F.col("cells")).select(
        *SHEET_KEY, "cells", "names"
    )


def join_sheet_metadata(grid: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join grid rows to their sheet's metadata, salting long sheets across tasks.

    If ``metadata`` includes ``last_row``, salts are derived from it, avoiding an extra grid scan.
    """
    slice_id = F.floor(F.col("row_no") / SLICE_ROWS)
    if "last_row" not in metadata.columns:
        return salted_join(grid, metadata, SHEET_KEY, slice_id)
    slices = F.explode(F.sequence(F.lit(0), F.floor(F.col("last_row") / SLICE_ROWS)))
    replicated = metadata.withColumn("slice", slices).drop("last_row").hint("merge")
    return (
        grid.withColumn("slice", slice_id)
        .join(replicated, [*SHEET_KEY, "slice"])
        .drop("slice")
    )


def data_rows(grid: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the non-empty data rows, inner joined to their sheet's ``metadata``."""
    below_header = with_layout(grid).filter(is_below_header()).drop("layout")
    return join_sheet_metadata(below_header, metadata).filter(has_content())


def header_cells(grid: DataFrame) -> DataFrame:
    """Return one row per header cell, with its position, raw text and cleaned name."""
    return (
        headers(grid)
        .select(*SHEET_KEY, "cells", F.posexplode("names").alias("index", "clean_name"))
        .filter(F.col("clean_name").isNotNull())
        .select(
            "sheet_id",
            "feed",
            (F.col("index") + 1).alias("col_no"),
            F.get("cells", "index").alias("raw_name"),
            "clean_name",
        )
    )


def named_cells(grid: DataFrame) -> DataFrame:
    """Unpivot the data rows to one row per non-null value, with its cleaned column name."""
    return (
        data_rows(grid, headers(grid).drop("cells"))
        .select(
            *SHEET_KEY, "row_no", "names", F.posexplode("cells").alias("index", "value")
        )
        .select(
            *SHEET_KEY, "row_no", F.get("names", "index").alias("column_name"), "value"
        )
        .dropna(subset=["column_name", "value"])
    )


def validate_sheets(grid: DataFrame) -> DataFrame:
    """Return ``verdict``, ``missing``, ``data_rows``, ``last_row`` and ``positions`` per sheet."""
    row_count = F.count_if(is_below_header() & has_content()).alias("size")
    sheets = (
        with_layout(grid)
        .groupBy(*SHEET_KEY)
        .agg(row_count, F.max("row_no").alias("last_row"))
    )
    sheets = sheets.join(headers(grid), list(SHEET_KEY), "left")
    content_status = F.when(F.col("size") == 0, "empty").otherwise("ok")
    return with_layout(sheets).select(
        *SHEET_KEY,
        F.coalesce(header_error(), content_status).alias("verdict"),
        missing_columns().alias("missing"),
        F.when(F.col("names").isNotNull(), F.col("size"))
        .otherwise(0)
        .alias("data_rows"),
        "last_row",
        required_positions().alias("positions"),
    )


def summarize_layouts(grid: DataFrame) -> DataFrame:
    """Return sheet counts and date ranges per feed and column order, flagging the most common."""
    layouts = (
        headers(grid)
        .filter(F.size("names") > 0)
        .groupBy("feed", F.array_join("names", ",").alias("layout"))
        .agg(
            F.count("*").alias("sheets"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    most_common = F.min(F.struct(-F.col("sheets"), "layout"))["layout"]
    usual_layouts = layouts.groupBy("feed").agg(most_common.alias("usual"))
    return null_safe_join(layouts, usual_layouts, ["feed"]).select(
        *layouts.columns, (F.col("layout") == F.col("usual")).alias("is_usual")
    )


def reconcile_totals(grid: DataFrame, feed: str = "open_orders") -> DataFrame:
    """Compare the stated and computed totals for each quantity column in a feed's sheets."""
    layout = LAYOUTS[feed]
    feed_grid = grid.filter(
        (F.col("feed") == feed) & (F.col("row_no") >= layout.header_row)
    )
    quantity_columns = (
        headers(feed_grid)
        .select(*SHEET_KEY, F.posexplode("names").alias("index", "column_name"))
        .filter(F.col("column_name").isin(*layout.quantities))
    )
    cell = F.get("cells", "index")
    row_no = F.col("row_no")
    totals = (
        join_sheet_metadata(feed_grid, quantity_columns)
        .withColumn("total", F.when(row_no == layout.totals_row, cell))
        .withColumn("quantity", F.when(row_no > layout.totals_row, cell))
        .groupBy("sheet_id", "snapshot_date", "column_name")
        .agg(
            F.max(to_number("total")).alias("stated"),
            exact_sum("quantity").alias("computed"),
        )
    )
    return totals.select(
        "sheet_id",
        "snapshot_date",
        "column_name",
        *as_doubles("stated", "computed"),
        F.col("stated").eqNullSafe(F.col("computed")).alias("agrees"),
    )
