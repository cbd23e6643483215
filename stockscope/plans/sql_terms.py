"""DuckDB SQL expressions shared by the ``*_sql`` modules."""

from __future__ import annotations

NUMERIC_LITERAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a decimal, yielding null if it can't be parsed."""
    text = f"CAST({expr} AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{NUMERIC_LITERAL_PATTERN}')"
        f" THEN CASE WHEN abs(TRY_CAST({text} AS DOUBLE)) < 1e-7 THEN 0"
        f" ELSE TRY_CAST({text} AS DECIMAL(24, 6)) END END)"
    )


def quantity(*exprs: str) -> str:
    """Build SQL that sums ``exprs``, treating null or unparseable values as 0."""
    return "(" + " + ".join(f"coalesce({number(expr)}, 0)" for expr in exprs) + ")"


def canonical_id_sql(expr: str) -> str:
    """Build SQL that normalizes ``expr`` to a canonical ID, yielding null if it can't be parsed."""
    return rf"regexp_replace(CAST({number(expr)} AS VARCHAR), '\.?0*$', '')"


def na(expr: str) -> str:
    """Build SQL that replaces nulls in ``expr`` with the string ``NA``."""
    return f"coalesce({expr}, 'NA')"


BALANCE = number("current_inventory_balance")
ORDER_CASES = quantity("oo_cases", "b_t_open_order_cases")
ORDER_ITEM = "replace(product_label_sku, '-', '')"
FORECAST_ITEM = "replace(product_label_sku_code, '-', '')"
LOT_SITE = na("CASE sheet WHEN 'FG' THEN location ELSE campus_no END")
