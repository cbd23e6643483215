"""Date expressions for forecast months and the weekly run calendar."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockscope.functions.numbers import WHOLE_NUMBER_PATTERN, to_number


def month_id(date_col: Column | str) -> Column:
    """Return the date's month as a ``yyyyMM`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def within_months(column: str, start: Column | str, months: int) -> Column:
    """Check whether a ``yyyyMM`` string is in the ``months`` months beginning with ``start``'s."""
    month_str = F.col(column)
    first_month = month_id(start)
    last_month = month_id(F.add_months(start, months - 1))
    return F.when(
        month_str.rlike(WHOLE_NUMBER_PATTERN),
        month_str.try_cast("long").between(first_month, last_month),
    ).otherwise(to_number(column).between(first_month, last_month))


def delay_days() -> Column:
    """Return calendar days from a feed row's snapshot date to its load date; positive is late."""
    return F.datediff(F.col("loaded_at").cast("date"), "snapshot_date")


def is_in_dates(
    dates: Iterable[date], date_col: Column | str = "snapshot_date"
) -> Column:
    """Check whether the date is in ``dates``. Supports predicate pushdown."""
    return F.to_date(date_col).isin(
        [F.lit(day.isoformat()).cast("date") for day in dates]
    )


def run_index(
    run_dates: Sequence[date], date_col: Column | str = "snapshot_date"
) -> Column:
    """Return the zero-based index of a date in the ordered ``run_dates``."""
    return (F.array_position(_date_array(run_dates), F.to_date(date_col)) - 1).cast(
        "int"
    )


def run_date(run_dates: Sequence[date], index: Column) -> Column:
    """Return the run date at ``index``, or null if the index is out of range."""
    return F.get(_date_array(run_dates), index)


def _date_array(dates: Sequence[date]) -> Column:
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")
