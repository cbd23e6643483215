"""Ingest raw sheets into typed feed tables, rejecting invalid sheets and quarantining bad rows.

Writes one table per feed, a ``quarantine`` table of rows with non-numeric quantities, and a
``sheets`` ledger with each sheet's validation result. All tables are updated in one commit, and
a sheet already in the ledger is never ingested again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.numbers import is_numeric, or_zero, to_number
from stockscope.operators import sheets
from stockscope.operators.relational import append, union_with_label
from stockscope.sources import scratch
from stockscope.sources.layouts import LAYOUTS, SheetLayout
from stockscope.sources.store import TableStore

LEDGER_TABLE = "sheets"
QUARANTINE_TABLE = "quarantine"
ACCEPTED_VERDICTS = ("ok", "empty")
MAX_QUANTITY_COLUMNS = max(len(layout.quantities) for layout in LAYOUTS.values())


def ingest_sheets(store: TableStore, grid: DataFrame) -> None:
    """Append the grid's sheets to the store, skipping those already in the ledger."""
    validated = sheets.validate_sheets(grid).withColumn(
        "accepted", F.col("verdict").isin(*ACCEPTED_VERDICTS)
    )
    if store.has(LEDGER_TABLE):
        validated = validated.join(
            store.read(LEDGER_TABLE), list(sheets.SHEET_KEY), "left_anti"
        )
    validated = scratch.checkpoint(validated)

    routed_rows = scratch.stage(
        _route_rows(grid, validated.filter("accepted")), "target"
    )
    quarantined = routed_rows.filter(F.col("target") == QUARANTINE_TABLE)
    with store.commit() as txn:
        txn.append_all(
            {
                **{
                    feed: _typed_rows(routed_rows, layout)
                    for feed, layout in LAYOUTS.items()
                },
                QUARANTINE_TABLE: quarantined.select(
                    *sheets.SHEET_KEY, "row_no", "cells", "reason"
                ),
                LEDGER_TABLE: validated.drop("last_row", "positions"),
            }
        )


def _route_rows(grid: DataFrame, accepted_sheets: DataFrame) -> DataFrame:
    """Return the data rows of accepted sheets, with their destination table in ``target``."""
    rows = sheets.data_rows(
        grid, accepted_sheets.select(*sheets.SHEET_KEY, "last_row", "positions")
    )

    # Each feed uses one of these columns per quantity. Its quantity cells follow its code cells.
    quantity_names = [f"quantity_{index}" for index in range(MAX_QUANTITY_COLUMNS)]
    quantity_offset = F.size("layout.codes")
    cells = {
        name: sheets.required_cell(quantity_offset + index)
        for index, name in enumerate(quantity_names)
    }
    invalid_columns = [
        F.when(
            F.col(name).isNotNull() & ~is_numeric(name),
            F.get("layout.quantities", index),
        )
        for index, name in enumerate(quantity_names)
    ]
    is_invalid = F.col("culprits") != ""
    return (
        sheets.with_layout(rows)
        .withColumns(cells)
        .withColumn("culprits", F.concat_ws(", ", *invalid_columns))
        .select(
            *rows.columns,
            F.when(is_invalid, F.concat(F.lit("not a number: "), "culprits")).alias(
                "reason"
            ),
            F.when(is_invalid, QUARANTINE_TABLE)
            .otherwise(F.col("feed"))
            .alias("target"),
        )
    )


def _typed_rows(routed_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    feed_rows = routed_rows.filter(F.col("target") == layout.feed)
    cells = [
        sheets.required_cell(index).alias(name)
        for index, name in enumerate(layout.required)
    ]
    projected = feed_rows.select("sheet_id", "snapshot_date", "row_no", *cells)
    return projected.withColumns({name: to_number(name) for name in layout.quantities})


def summarize_landed_data(store: TableStore) -> DataFrame:
    """Return sheet counts, row counts and the total landed quantity per week and feed."""

    def read_quantities(layout: SheetLayout) -> DataFrame:
        quantity = sum(map(or_zero, layout.quantities), F.lit(0))
        return store.read(layout.feed).select(
            "snapshot_date", quantity.alias("quantity")
        )

    entries = append(
        union_with_label(
            "feed", {feed: read_quantities(layout) for feed, layout in LAYOUTS.items()}
        ),
        store.read(QUARANTINE_TABLE).select("snapshot_date", "feed", "reason"),
        store.read(LEDGER_TABLE).select("snapshot_date", "feed", "accepted"),
    )
    return entries.groupBy("snapshot_date", "feed").agg(
        F.count_if("accepted").alias("sheets_accepted"),
        F.count_if(~F.col("accepted")).alias("sheets_rejected"),
        F.count("quantity").alias("rows_landed"),
        F.count("reason").alias("rows_quarantined"),
        or_zero(F.sum("quantity")).cast("double").alias("quantity_total"),
    )
