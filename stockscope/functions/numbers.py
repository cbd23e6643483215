"""Parse and aggregate numbers and numeric IDs stored as spreadsheet text.

A value is *valid* if it is a finite double or, ignoring surrounding spaces, a decimal literal in
ASCII digits with optional sign and exponent. ``1,200``, ``12F``, ``NaN``, empty strings and null
are invalid, as is any magnitude of 10^18 or more. Numbers have six decimal places and sum exactly,
so 0.1 + 0.2 - 0.3 is 0 and row order never affects whether a key is active.

The parsing functions take the name of a string column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TYPE = "DECIMAL(24, 6)"
TOTAL_TYPE = "DECIMAL(34, 6)"

WHOLE_NUMBER_PATTERN = r"^[0-9]{1,18}\z"
_MANTISSA = r"^ *+[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+"
_LITERAL = _MANTISSA + r"(?:[eE][+-]?0*[12]?[0-9])? *\z"
_LITERAL_WITH_LARGE_EXPONENT = _MANTISSA + r"[eE][+-]?[0-9]+ *\z"
# At most 15 digits, so the value fits in a double without precision loss.
_SHORT_LITERAL = r"^-?[0-9]{1,9}+(?:\.[0-9]{1,6}+)?\z"
_HALF_BITS = 25
_BILLION = 10**9


def to_number(column: str) -> Column:
    """Parse the value as a decimal, returning null if it is invalid."""
    return F.expr(_number_sql(column))


def to_numbers(df: DataFrame, *columns: str) -> list[Column]:
    """Convert columns to decimals like ``to_number``, accepting both string and double inputs."""
    dtypes = dict(df.dtypes)
    return [
        to_number(name) if dtypes[name] == "string" else _from_double(name)
        for name in columns
    ]


def to_double(column: str) -> Column:
    """Return the double nearest to ``to_number``. Use for ranking and comparison, not for sums."""
    direct_cast = f"CAST(`{column}` AS DOUBLE) + 0D"
    return F.expr(
        f"IF({_matches(column, _SHORT_LITERAL)}, {direct_cast}, {_number_sql(column)})"
    )


def is_numeric(column: str) -> Column:
    """Check whether the value is a valid number. Never returns null."""
    return F.expr(_is_numeric_sql(column))


def row_total(*columns: str) -> Column:
    """Sum the columns row-wise, returning null if any value is invalid."""
    return F.expr(" + ".join(map(_number_sql, columns)))


def exact_sum(*columns: str) -> Column:
    """Return the exact sum of a group's valid values across the columns, or 0 if there are none."""
    return F.expr(_sum_sql(*columns))


def strict_sum(column: str) -> Column:
    """Return the exact sum of a group, or null if any of its values is invalid."""
    return F.expr(f"IF(bool_and({_is_numeric_sql(column)}), {_sum_sql(column)}, NULL)")


def canonical_id(column: str) -> Column:
    """Normalise a numeric ID: ``007``, ``+7`` and ``7.0`` become ``7``; invalid IDs become null."""
    integer_sql = f"CAST(TRY_CAST(`{column}` AS BIGINT) AS STRING)"
    trimmed_sql = f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM CAST({_number_sql(column)} AS STRING)))"
    return F.expr(
        f"IF({_matches(column, WHOLE_NUMBER_PATTERN)}, {integer_sql}, {trimmed_sql})"
    )


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def as_doubles(*columns: str) -> list[Column]:
    """Cast decimal columns to doubles for reporting, preserving their names."""
    return [F.expr(f"CAST(`{column}` AS DOUBLE) AS `{column}`") for column in columns]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, because high-precision decimal division keeps only six decimal places."""
    return numerator.cast("double") / denominator.cast("double")


def _from_double(column: str) -> Column:
    """Cast a double to decimal, via long for integer values to avoid Spark's string conversion."""
    is_integer = f"`{column}` = rint(`{column}`) AND abs(`{column}`) < 1e15"
    integer_sql = f"CAST(TRY_CAST(`{column}` AS BIGINT) AS {NUMBER_TYPE})"
    return F.expr(
        f"IF({is_integer}, {integer_sql}, TRY_CAST(`{column}` AS {NUMBER_TYPE}))"
    )


def _matches(column: str, pattern: str) -> str:
    return f"`{column}` RLIKE r'{pattern}'"


def _number_sql(column: str) -> str:
    """Far exponents go through a double: a decimal cast would write out ``1e-999999999``."""
    return f"""CASE
        WHEN {_matches(column, WHOLE_NUMBER_PATTERN)} THEN CAST(TRY_CAST(`{column}` AS BIGINT) AS {NUMBER_TYPE})
        WHEN {_matches(column, _LITERAL)} THEN TRY_CAST(`{column}` AS {NUMBER_TYPE})
        WHEN {_matches(column, _LITERAL_WITH_LARGE_EXPONENT)}
            THEN TRY_CAST(CAST(`{column}` AS DOUBLE) AS {NUMBER_TYPE})
    END"""


def _is_numeric_sql(column: str) -> str:
    return f"IF({_matches(column, _SHORT_LITERAL)}, TRUE, {_number_sql(column)} IS NOT NULL)"


def _sum_sql(*columns: str) -> str:
    """Build SQL that sums billions and remaining millionths as longs, combined once per group.

    Spark would otherwise decode and encode a high-precision decimal accumulator for every row, even
    one that adds nothing. Nearly all values are short literals, which are below one billion and
    skip decimal parsing. The high and low bits of the millionths are summed separately, allowing
    hundreds of billions of rows per group without overflow.
    """
    terms = []
    for column in columns:
        is_short = _matches(column, _SHORT_LITERAL)
        number = _number_sql(column)
        short_millionths = f"CAST(rint(CAST(`{column}` AS DOUBLE) * 1e6) AS BIGINT)"
        millionths = f"IF({is_short}, {short_millionths}, CAST({number} % {_BILLION} * 1000000 AS BIGINT))"
        high_sum = (
            f"CAST(sum(shiftright({millionths}, {_HALF_BITS})) AS DECIMAL(19, 0))"
        )
        low_sum = f"sum({millionths} & {2**_HALF_BITS - 1})"
        billions = f"CAST(sum(IF({is_short}, NULL, {number} DIV {_BILLION})) AS DECIMAL(19, 0))"
        terms.append(
            f"coalesce(({high_sum} * {2**_HALF_BITS} + {low_sum}) * 0.000001, 0)"
        )
        terms.append(f"coalesce({billions} * {_BILLION}, 0)")
    return f"CAST({' + '.join(terms)} AS {TOTAL_TYPE})"
