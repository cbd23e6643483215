"""Parser for ``.xlsx`` cell values. Runs inside Spark tasks and uses only the standard library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

Row = tuple[int, list[str | None]]

_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384
_BOOLEANS = {"0": "FALSE", "1": "TRUE", "false": "FALSE", "true": "TRUE"}
# The format escapes characters that XML can't represent, e.g. ``_x000D_``.
_ESCAPE = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield each sheet's name and non-empty rows, in workbook order.

    Rows are numbered from the first non-empty row. Cells start at column A; empty cells,
    blank text and errors are None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        shared_strings = [
            _parse_rich_text(entry, namespace)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
            for entry, namespace in _iter_elements(archive, part, "si")
        ]
        sheets = [
            dict(sheet.attrib)
            for sheet, _ in _iter_elements(archive, workbook_part, "sheet")
        ]
        if not sheets:
            raise ValueError("the workbook has no sheets")
        for sheet in sheets:
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            yield sheet["name"], _rows(
                archive, relationships[rel_id][1], shared_strings
            )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream the elements of a part that match ``tag``, each with its namespace prefix."""
    if archive.getinfo(part).compress_type not in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
    ):
        raise ValueError(f"{part} is compressed in a way that no workbook is")
    with archive.open(part) as stream:
        parser = ElementTree.iterparse(stream)
        suffix = "}" + tag
        for _, element in parser:
            if element.tag.endswith(suffix):
                yield element, element.tag.removesuffix(tag)
                element.clear()
            elif element.tag == tag:
                raise ValueError(f"a {tag} in {part} has no namespace")
        if "}" not in parser.root.tag:
            raise ValueError(f"{part} has no namespace")


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by ID."""
    directory, name = posixpath.split(part)
    relationships = _iter_elements(
        archive, posixpath.join(directory, "_rels", f"{name}.rels"), "Relationship"
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel, _ in relationships
    }


def _rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str | None]
) -> Iterator[Row]:
    row_no, first_row_no = 0, None
    column_cache: dict[str, int] = {}
    for row, namespace in _iter_elements(archive, part, "row"):
        prev_row_no = row_no
        row_no = int(row.get("r", row_no + 1))
        if row_no <= prev_row_no:
            raise ValueError(f"row {row_no} follows row {prev_row_no}")
        if row_no > _LAST_ROW:
            raise ValueError(f"a sheet has no row {row_no}")
        values, col_no = {}, 0
        for cell in row.findall(namespace + "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_cache:
                column_cache[letters] = _parse_column_number(letters)
            col_no = column_cache[letters] or col_no + 1
            value = _parse_cell_value(cell, namespace, shared_strings)
            if value:
                values[col_no] = value
        if values:
            first_row_no = first_row_no or row_no
            yield row_no - first_row_no + 1, list(
                map(values.get, range(1, max(values) + 1))
            )


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + "ABCDEFGHIJKLMNOPQRSTUVWXYZ".index(letter) + 1
    if number > _LAST_COLUMN:
        raise ValueError(f"a sheet has no column {letters}")
    return number


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str | None]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        inline = cell.find(namespace + "is")
        return None if inline is None else _parse_rich_text(inline, namespace)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        if not 0 <= int(raw_value) < len(shared_strings):
            raise ValueError(f"there is no shared string {raw_value}")
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return _BOOLEANS[raw_value]
    return _normalize_text(raw_value) if cell_type == "str" else raw_value


def _parse_rich_text(element: ElementTree.Element, namespace: str) -> str | None:
    """Concatenate a string element's text and rich text runs, excluding phonetic hints."""
    nodes = (element, *element.findall(namespace + "r"))
    return _normalize_text(
        "".join(node.findtext(namespace + "t", "") for node in nodes)
    )


def _normalize_text(text: str) -> str | None:
    if "_x" in text:
        text = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return text.strip(" \t") or None
