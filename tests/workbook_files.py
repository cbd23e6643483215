"""Helpers for building small ``.xlsx`` files and sheets in tests."""

from __future__ import annotations

import io
import re
import unicodedata
import zipfile
from collections import Counter
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

from stockscope.sources.layouts import LAYOUTS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

Grid = Sequence[Sequence[str | None]]


def build_xlsx_package(
    sheet_xml: Mapping[str, str],
    shared_string_xml: Sequence[str] = (),
    namespace: str = SPREADSHEET_NS,
) -> bytes:
    """Build a workbook from each sheet's ``<row>`` elements and each shared string's inner XML.

    Worksheet parts are numbered in reverse sheet order to simulate a user reordering the sheets.
    """
    sheet_ids = {name: len(sheet_xml) - index for index, name in enumerate(sheet_xml)}
    relationships = {
        f"r{n}": ("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids.values()
    }
    relationships["strings"] = ("sharedStrings", "/xl/sharedStrings.xml")
    sheet_elements = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="r{n}"/>'
        for name, n in sheet_ids.items()
    )
    string_elements = "".join(f"<si>{entry}</si>" for entry in shared_string_xml)
    parts = {
        "_rels/.rels": _build_relationships_xml(
            {"r1": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>{sheet_elements}</sheets></workbook>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{string_elements}</sst>',
    }
    for name, rows_xml in sheet_xml.items():
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = (
            f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _build_relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'


def build_workbook(sheets: Mapping[str, Grid]) -> bytes:
    """Build a workbook, storing plain nonzero integers as numeric cells and the rest as shared strings."""
    shared_strings: dict[str, int] = {}

    def build_cell_xml(row: int, column: int, value: str) -> str:
        high, low = divmod(column, 26)
        cell_ref = f"{chr(64 + high) if high else ''}{chr(65 + low)}{row}"
        if re.fullmatch(r"-?[1-9][0-9]*", value):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        return f'<c r="{cell_ref}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def build_rows_xml(grid: Grid) -> str:
        return "".join(
            f'<row r="{row}">'
            + "".join(
                build_cell_xml(row, column, value)
                for column, value in enumerate(cells)
                if value
            )
            + "</row>"
            for row, cells in enumerate(grid, start=1)
        )

    sheet_xml = {name: build_rows_xml(grid) for name, grid in sheets.items()}
    return build_xlsx_package(
        sheet_xml,
        [f"<t>{escape(text, {chr(13): '&#13;'})}</t>" for text in shared_strings],
    )


def build_export_grid(
    feed: str, header: Sequence[str | None], rows: Grid
) -> list[Sequence[str | None]]:
    """Build a sheet in the feed's export layout: banner rows, header, optional totals row and data."""
    layout = LAYOUTS[feed]
    banner_rows = [["Weekly export"], *[[]] * layout.header_row][
        : layout.header_row - 1
    ]
    totals_rows = [["9"] * len(header)] if layout.totals_row else []
    return [*banner_rows, header, *totals_rows, *rows]


def names_by_hand(cells: list[str | None]) -> list[str]:
    """Return normalized, unique column names for a header row (pure-Python reference implementation)."""

    def normalize_name(cell: str | None) -> str:
        if cell is None:
            return "na"
        expanded = (
            re.sub("['\"]", "", cell).replace("%", " percent ").replace("#", " number ")
        )
        decomposed = unicodedata.normalize("NFD", expanded)
        unaccented = "".join(
            char for char in decomposed if not unicodedata.combining(char)
        )
        words = re.findall(
            "[A-Za-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", unaccented)
        )
        name = "_".join(words).lower()
        return name if name[:1].isalpha() else f"x{name}"

    names = list(map(normalize_name, cells))
    while len(set(names)) < len(names):
        name_counts = Counter()
        for index, name in enumerate(list(names)):
            name_counts[name] += 1
            if name_counts[name] > 1:
                names[index] = f"{name}_{name_counts[name]}"
    return names
