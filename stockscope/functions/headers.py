"""Normalise free-text header cells into column names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols that are replaced with a separate word in column names.
SYMBOL_NAMES = {"%": "percent", "#": "number"}

# Covers every character that decomposes into an ASCII letter plus combining marks.
_ACCENTED_RANGE = range(0x00C0, 0x2130)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented letters and their ASCII equivalents as parallel strings."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, _ACCENTED_RANGE)
    }
    accent_map = {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(accent_map), "".join(accent_map.values())


def snake_case(cell: Column) -> Column:
    """Convert a header cell to snake case: ``B/P`` to ``b_p``, ``Item #`` to ``item_number``.

    Null becomes ``na``. Names that would be empty or start with a digit are prefixed with ``x``.
    """
    name = F.regexp_replace(F.coalesce(cell, F.lit("na")), r"""['"\p{M}]""", "")
    for symbol, word in SYMBOL_NAMES.items():
        name = F.replace(name, F.lit(symbol), F.lit(f" {word} "))
    name = F.translate(name, *_build_accent_table())
    name = F.regexp_replace(name, "[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])", "_")
    return F.regexp_replace(F.lower(F.btrim(name, F.lit("_"))), "^(?![a-z])", "x")


def unique_column_names(cells: Column, excluded_position: Column) -> Column:
    """Return a unique column name for each cell of a header row, in order.

    The cell at the 1-based ``excluded_position`` (null for none) gets a null name and never counts
    as a duplicate. Suffixing duplicates can cause new collisions (``item, item, item_2``), so it
    repeats until all names are unique, which takes at most one pass per cell.
    """
    names = F.transform(
        cells,
        lambda cell, index: F.when(
            ~excluded_position.eqNullSafe(index + 1), snake_case(cell)
        ),
    )

    def resolve_collisions(state: Column, _: Column) -> Column:
        current = state["names"]
        return (
            F.when(state["unique"], state)
            .when(
                F.size(F.array_distinct(current)) == F.size(current),
                _state(current, True),
            )
            .otherwise(_state(_suffix_duplicates(current), False))
        )

    return F.aggregate(
        cells, _state(names, False), resolve_collisions, lambda state: state["names"]
    )


def _state(names: Column, is_unique: bool) -> Column:
    return F.struct(names.alias("names"), F.lit(is_unique).alias("unique"))


def _suffix_duplicates(names: Column) -> Column:
    """Append ``_n`` to the nth occurrence of each name, starting with the second."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = (
            index + 1 - F.array_size(F.array_remove(F.slice(names, 1, index), name))
        )
        return F.when(occurrence > 1, F.concat_ws("_", name, occurrence)).otherwise(
            name
        )

    return F.transform(names, add_suffix)
