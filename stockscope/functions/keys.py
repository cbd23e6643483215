"""Expressions for site codes, item codes and the composite ``<site>_<item>`` key, ``ref``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing site or item in a composite key.
MISSING_KEY_PART = "NA"

# Item code formats: digits then letters for finished goods, digits only for raw materials.
FINISHED_GOOD_PATTERN = r"^[0-9]+[a-zA-Z]+\z"
RAW_MATERIAL_PATTERN = r"^[0-9]+\z"

PUNCTUATION_PATTERN = r"[^\p{L}\p{N}]+"


def fill_missing_key_part(part: Column | str) -> Column:
    """Replace a null key part with the string ``NA``."""
    return F.coalesce(part, F.lit(MISSING_KEY_PART))


def make_ref(site: Column | str, item: Column | str) -> Column:
    """Build the ``<site>_<item>`` key, using ``NA`` for null parts."""
    return F.concat_ws("_", fill_missing_key_part(site), fill_missing_key_part(item))


def normalize_ref(key: Column | str) -> Column:
    """Convert a key from spreadsheet format (``61-100AB``) to canonical format (``61_100AB``)."""
    return F.replace(key, F.lit("-"), F.lit("_"))


def sku_to_item(sku: Column | str) -> Column:
    """Convert a SKU to an item code by removing hyphens."""
    return F.replace(sku, F.lit("-"))


def split_key(key: Column | str, separator: str = "-") -> tuple[Column, Column]:
    """Split a key on a regex and return the first two parts; a missing part is null."""
    parts = F.split(key, separator, 3)
    return F.get(parts, 0), F.get(parts, 1)


def is_finished_good(item: Column | str) -> Column:
    """Check whether the code matches the finished good format, e.g. ``200416BAD``."""
    return F.rlike(item, F.lit(FINISHED_GOOD_PATTERN))


def is_raw_material(item: Column | str) -> Column:
    """Check whether the code matches the raw material format, e.g. ``110157``."""
    return F.rlike(item, F.lit(RAW_MATERIAL_PATTERN))


def item_class(item: Column | str) -> Column:
    """Classify an item code as ``FG``, ``RM`` or ``OTHER`` based on its format."""
    return (
        F.when(is_finished_good(item), "FG")
        .when(is_raw_material(item), "RM")
        .otherwise("OTHER")
    )


def normalize_code(code: Column | str) -> Column:
    """Keep only ASCII letters and digits, convert to uppercase and strip leading zeros."""
    return F.ltrim(F.upper(F.regexp_replace(code, "[^A-Za-z0-9]+", "")), F.lit("0"))
