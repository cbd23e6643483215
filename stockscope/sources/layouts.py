"""Sheet layouts that locate each feed in its spreadsheet export."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockscope.sources.quantities import (
    BALANCE_COLUMN,
    MONTHLY_DEMAND_COLUMNS,
    FORECAST_CASES_COLUMN,
    HEALTH_DEMAND_COLUMN,
    HEALTH_FORECAST_COLUMNS,
    HEALTH_ORDER_COLUMNS,
    HEALTH_STOCK_COLUMNS,
    ORDER_CASES_COLUMNS,
)


@dataclass(frozen=True)
class SheetLayout:
    """Sheet layout of one feed. Positions are 1-based, and row 1 is the first non-empty row."""

    feed: str
    report: str
    header_row: int
    codes: tuple[str, ...]
    quantities: tuple[str, ...] = ()
    sheet_name: str | None = None
    """The sheet to read. Defaults to the first sheet."""
    totals_row: int | None = None
    """A row below the header that holds column totals, not data."""
    discarded_column: int | None = None
    """A stale column, dropped by position because its header may be a duplicate."""

    @property
    def required(self) -> tuple[str, ...]:
        """The normalized column names that the sheet must contain."""
        return self.codes + self.quantities


# Sheet names, header rows and column names of the exports.
LAYOUTS = {
    layout.feed: layout
    for layout in (
        SheetLayout(
            "stock_fg",
            "inventory",
            3,
            ("location", "item"),
            (BALANCE_COLUMN,),
            sheet_name="FG",
        ),
        SheetLayout(
            "stock_rm",
            "inventory",
            3,
            ("campus_no", "item"),
            (BALANCE_COLUMN,),
            sheet_name="RM",
        ),
        SheetLayout(
            "open_orders",
            "open_orders",
            3,
            ("location", "product_label_sku"),
            ORDER_CASES_COLUMNS,
            totals_row=4,
        ),
        SheetLayout(
            "forecast",
            "forecast",
            3,
            ("forecast_month_year_id", "location_no", "product_label_sku_code"),
            (FORECAST_CASES_COLUMN,),
        ),
        SheetLayout(
            "item_listing",
            "item_listing",
            4,
            ("b_p", "item_number", "mpf_or_line"),
            discarded_column=32,
        ),
        SheetLayout(
            "label_stock", "label_stock", 7, ("bp", "item_number", "mpf"), ("on_hand",)
        ),
        SheetLayout(
            "bom_demand", "bom_demand", 1, ("comp_ref",), MONTHLY_DEMAND_COLUMNS
        ),
        SheetLayout(
            "health_fg",
            "health_fg",
            4,
            ("ref", "loc", "campus", "item_2", "base"),
            HEALTH_STOCK_COLUMNS + HEALTH_ORDER_COLUMNS + HEALTH_FORECAST_COLUMNS,
            sheet_name="Location FG",
        ),
        SheetLayout(
            "status_fg", "status_fg", 8, ("ship_ref", "status"), sheet_name="Fin Goods"
        ),
        SheetLayout(
            "health_rm",
            "health_rm",
            4,
            ("loc_sku",),
            (*HEALTH_STOCK_COLUMNS, HEALTH_DEMAND_COLUMN),
            sheet_name="RM data",
        ),
        SheetLayout(
            "status_rm",
            "status_rm",
            7,
            ("loc_sku", "product_status"),
            sheet_name="Sheet1",
        ),
    )
}

_LAYOUT_SCHEMA = """
    report string, sheet_name string, header_row int, totals_row int, discarded_column int,
    codes array<string>, quantities array<string>, required array<string>
"""


def build_layout_map(layouts: Iterable[SheetLayout]) -> Column:
    """Build a constant map column from feed name to a struct of layout attributes."""
    entries = {
        layout.feed: {**asdict(layout), "required": layout.required}
        for layout in layouts
    }
    return F.from_json(
        F.lit(json.dumps(entries)), f"map<string, struct<{_LAYOUT_SCHEMA}>>"
    )
