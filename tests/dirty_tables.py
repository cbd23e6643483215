"""Generate small, mostly dirty versions of all input tables. All values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from itertools import product

from stockscope.sources.feeds import TABLE_SCHEMAS
from stockscope.sources.layouts import LAYOUTS
from tests.tables import make_listing_row, make_lot_row, order
from tests.workbook_files import build_export_grid, build_workbook

NAN, INFINITY = float("nan"), float("inf")

# Covers uneven gaps, month ends with no matching day eleven months later, and the start of DST.
SNAPSHOT_DATES = [
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
SITES = [
    "10",
    "10",
    "10",
    "20",
    "20",
    "30",
    "010",
    "10.0",
    " 10",
    "1_0",
    "",
    "NA",
    "é/..",
    None,
]
FG_ITEMS = [
    "1A",
    "1A",
    "2A",
    "12A",
    "1AB",
    "1a",
    "21A",
    "1-A",
    "0_1A",
    "1A\n",
    "1😀",
    "",
    "NA",
    None,
]
RM_ITEMS = [
    "5",
    "5",
    "6",
    "7",
    "007",
    "7.0",
    "1e5",
    "100000",
    "5\n",
    "５",
    "X9",
    "",
    "NA",
    None,
]
SKUS = ["1-A", "1-A", "2-A", "1-2-A", "3-C", "1–A", "1A ", "-", "N-A", None]
QUANTITIES = (
    ["1", "2", "5", "40", "-5", "-1", "0", "0.1", "0.2", "-0.3", "2.5"] * 4
    + ["0.0", " 12 ", "+.5", "5.", "1.2E3", "0.0000005", "-0.0000004", "0e99", "1e-400"]
    + [
        "1234567890.1234567",
        "1,200",
        "12F",
        "NaN",
        "Inf",
        "\t3",
        "3\n",
        "１２",
        ".",
        "",
        None,
    ]
)
MONTHS = [f"{year}{month:02d}" for year in (2024, 2025) for month in range(1, 13)] + [
    "202312",
    "202413",
    "202406.5",
    "2.02502e5",
    " 202403 ",
    "TBD",
    None,
]
REFS = [
    "10-1A",
    "10_1A",
    "10-2A",
    "20-1A",
    "10-1-A",
    "1-5",
    "1-6",
    "2-5",
    "1-",
    "x",
    "",
    None,
]
BOM_NODES = [
    *"1-1A 2-2A 1-3C 1-1-A 1-9Z 1A 1-5 1-6 2-5 1-7 1-007 01-7 2-6-X NA-5 -".split(),
    "",
]
DESCRIPTIONS = [
    "red label",
    "Tray",
    'say "when", ok',
    " two\r\nlines\n",
    "\\",
    "NA",
    "",
    None,
]
HEADERS = ["Item", "Item", "item_2", "Item #", "12 Mo", "Fill %", "***", "", None]
HEADERS += ["Région", "étatCivil", "Planner's Note", "Größe"]

VALUES_BY_COLUMN = {
    "sheet": ["FG", "FG", "FG", "RM", "RM", "RM", "fg"],
    "kind": ["FG", "FG", "RM", "RM", "rm"],
    "lot_status": ["Usable", " usable ", "SOFT HOLD", "Hard Hold", "Hard Hold", None],
    "status": ["ACTIVE", "Active", "NEW", "ON HOLD", "Épuisé", "", None],
    "mpf": ["LBL", "LBL", "PKG", "lbl", None],
    "mpf_or_line": ["LBL", "PKG", "ING", "MRO", "LN03", "ING ", None],
    "planner": ["P1", "P2", None],
    "description": DESCRIPTIONS,
    "forecast_month_year_id": MONTHS,
    "quantity_per": [1.0, 2.0, 0.5, 0.05, 12.0] * 3 + [0.0, -1.0, NAN, INFINITY, None],
    **dict.fromkeys(("location", "location_no", "b_p", "bp", "loc"), SITES),
    **dict.fromkeys(("campus", "campus_no"), ["1", "1", "2", "01", "NA", "x", None]),
    **dict.fromkeys(("item", "item_number"), FG_ITEMS + RM_ITEMS),
    **dict.fromkeys(("item_2", "base"), FG_ITEMS),
    **dict.fromkeys(("product_label_sku", "product_label_sku_code"), SKUS),
    **dict.fromkeys(("ref", "loc_sku", "status_ref", "ship_ref"), REFS),
    **dict.fromkeys(("parent_ref", "comp_ref"), [*BOM_NODES, None]),
    **dict.fromkeys(
        ("lot_id", "order_line_id", "customer_id"), [*range(-2, 40), None, None]
    ),
    **dict.fromkeys(("usable", "quality_hold", "soft_hold"), ["0"] * 150 + QUANTITIES),
    **dict.fromkeys(
        ("cust_ord_in_next_28_days", "mfg_cust_ord_in_next_28_days"),
        ["0"] * 60 + QUANTITIES,
    ),
}
VALUES_BY_COLUMN["product_status"] = VALUES_BY_COLUMN["status"]
DEMANDS = [0.0, 0.0, 1.0, 7.5, 0.1, 0.2, -0.3, -4.0, 5e-7] * 5 + [NAN, -INFINITY, None]

CAMPUS_MAP = [
    ("10", "1"),
    ("10", "1"),
    ("20", "1"),
    ("20", "2"),
    ("20", "01"),
    ("010", None),
    ("010", "NA"),
    ("10.0", None),
    ("NA", "2"),
    ("", "1"),
    (None, "2"),
]


def generate_dirty_tables(seed: int, size: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        table: [
            _generate_feed_row(rng, table)
            for _ in range(size * (3 if table == "forecast" else 1))
        ]
        for table in TABLE_SCHEMAS
        if table not in ("campus_map", "sheet_rows", "workbooks")
    }
    tables["bom_demand"] = [
        _bias_edge_direction(rng, row) for row in tables["bom_demand"][: size // 6]
    ]
    for table in ("health_fg", "health_rm", "item_status"):
        del tables[table][size // 3 :]
    _add_stable_keys(rng, tables)
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 20)
    return {
        **tables,
        "campus_map": [
            {"location": site, "campus": campus} for site, campus in CAMPUS_MAP
        ],
        "sheet_rows": _generate_sheet_rows(rng),
        "workbooks": _generate_workbooks(rng),
    }


def _generate_ingestion_fields(rng: random.Random) -> dict:
    day = rng.choice(SNAPSHOT_DATES)
    delay = timedelta(
        hours=rng.choice([-3, 2.5, 2.5, 6, 23.999, 24, 26.5, 26.51, 24 * 400])
    )
    return {"snapshot_date": day, "loaded_at": datetime.combine(day, time()) + delay}


def _generate_feed_row(rng: random.Random, table: str) -> dict:
    row = _generate_ingestion_fields(rng)
    for name in TABLE_SCHEMAS[table].names:
        if name == "due_date":
            offset_days = rng.choice([-9, 0, 3, 7, 30, 31, 400, None])
            row[name] = (
                None
                if offset_days is None
                else row["snapshot_date"] + timedelta(offset_days)
            )
        elif name not in (*row, "row_id"):
            row[name] = rng.choice(
                DEMANDS if name.startswith("mon_") else _get_candidate_values(name)
            )
    return row


def _add_stable_keys(rng: random.Random, tables: dict[str, list[dict]]) -> None:
    """Add keys whose listings, lots and orders persist across weekly snapshots."""
    for number, day in product(range(80, 88), SNAPSHOT_DATES):
        item = f"{number}Q" if number < 85 else f"{number}"
        if rng.random() < 0.9:
            tables["item_listing"].append(
                make_listing_row("10", item, "ING", snapshot_date=day)
            )
        if rng.random() < 0.15:
            tables["stock_lots"].append(
                make_lot_row("10", item, "1", snapshot_date=day)
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            lot_status = rng.choice(
                ["Soft Hold", "hard hold"] * 4 + VALUES_BY_COLUMN["lot_status"]
            )
            lot_row = make_lot_row(
                "40", item, rng.choice(QUANTITIES), lot_id=number, lot_status=lot_status
            )
            due_date = day - timedelta(rng.choice([30, 31, 200]))
            order_row = order("40", item, rng.choice(QUANTITIES), due_date=due_date)
            tables["stock_lots"].append({**lot_row, "snapshot_date": day})
            tables["open_orders"].append({**order_row, "snapshot_date": day})


def _get_candidate_values(column: str | None) -> list:
    return VALUES_BY_COLUMN.get(column, QUANTITIES)


def _bias_edge_direction(rng: random.Random, row: dict) -> dict:
    """Orient most BOM edges in the same direction so that some refs are free of cycles."""
    endpoints = [row["parent_ref"], row["comp_ref"]]
    if None not in endpoints and rng.random() < 0.9:
        endpoints.sort(key=BOM_NODES.index)
    return {**row, "parent_ref": endpoints[0], "comp_ref": endpoints[1]}


def _generate_grid(rng: random.Random, feed: str) -> list:
    columns = [name for name in LAYOUTS[feed].required if rng.random() < 0.97]
    columns += rng.choices(HEADERS, k=rng.choice([0, 0, 2, 5, 31]))
    rng.shuffle(columns)
    format_header = rng.choice(
        [str, str.upper, lambda name: name.replace("_", " ").title()]
    )
    header = [
        format_header(name) if name in LAYOUTS[feed].required else name
        for name in columns
    ]
    rows = [
        [rng.choice(_get_candidate_values(name)) for name in (*columns, None)][
            : rng.choice([0, 1, 99, 99, 99, 99])
        ]
        for _ in range(rng.choice([0, 1, 12, 25]))
    ]
    return build_export_grid(feed, header, rows)[: rng.choice([2, 3, *[99] * 10])]


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    rows = []
    for sheet_id, feed in enumerate([*LAYOUTS] * 6):
        sheet = {
            "sheet_id": sheet_id,
            "snapshot_date": rng.choice(SNAPSHOT_DATES[:2]),
            "feed": feed,
        }
        for row_no, cells in enumerate(_generate_grid(rng, feed), start=1):
            overrides = rng.choice(
                [{}] * 60
                + [{"feed": feed.upper()}, {"snapshot_date": SNAPSHOT_DATES[2]}]
            )
            rows.append({**sheet, "row_no": row_no, "cells": cells, **overrides})
    rng.shuffle(rows)
    return rows


def _generate_workbooks(rng: random.Random) -> list[dict]:
    files = []
    for report in sorted({layout.report for layout in LAYOUTS.values()}) * 5:
        sheets = {
            layout.sheet_name
            or "Export": [[]] * rng.choice([0, 2]) + _generate_grid(rng, feed)
            for feed, layout in LAYOUTS.items()
            if layout.report == report and rng.random() < 0.9
        }
        content = build_workbook({**sheets, "Notes": rng.choice([[], [["see above"]]])})
        content = content[: rng.choice([0, 300, *[len(content)] * 15])]
        for _ in range(rng.choice([1, 1, 1, 3])):
            path = f"{len(files)}/{report}.xlsx"
            files.append(
                {
                    **_generate_ingestion_fields(rng),
                    "report": report,
                    "file_path": path,
                    "content": content,
                }
            )
    rng.shuffle(files)
    return [{**file, "file_id": file_id} for file_id, file in enumerate(files)]
