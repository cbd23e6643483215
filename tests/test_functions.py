from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockscope.functions import keys, numbers
from stockscope.functions.headers import unique_column_names
from tests.tables import to_multiset, get_physical_plan
from tests.workbook_files import names_by_hand

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

NUMERIC_LITERALS = st.from_regex(
    r" ?[+-]?([0-9]{1,12}(\.[0-9]{0,8})?|\.[0-9]{1,8})([eE][+-]?[0-5])? ?",
    fullmatch=True,
)
NUMBER_LIKE_STRINGS = st.text("0123456789+-.,xF \t\n", max_size=5)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [result for _, result in sorted(df.select("position", expression).collect())]


def number_by_hand(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    return Decimal(text.strip()).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def test_to_number_parses_only_decimal_literals(spark):
    valid = {
        " 12 ": "12",
        "+.5": "0.5",
        "5.": "5",
        "1.2E3": "1200",
        "-0.0000005": "-0.000001",
    }
    invalid = [
        None,
        "",
        ".",
        "1,200",
        "12F",
        "7D",
        "NaN",
        "Inf",
        "0x1F",
        "１２",
        "3\n",
        "\t3",
    ]

    actual = evaluate(spark, numbers.to_number("value"), [*valid, *invalid])

    assert actual == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_extreme_exponents_do_not_hang_or_fail(spark):
    texts = ["1e-999999999", "0e400", "1e400", "1e18", "0." + "0" * 40 + "25e42"]
    assert evaluate(spark, numbers.to_number("value"), texts) == [0, 0, None, None, 25]


def test_doubles_are_converted_using_their_decimal_representation(spark):
    values = [0.1, 5e-7, 3e15, -2.0, float("nan"), float("inf"), 1e300]
    expected = [Decimal("0.1"), Decimal("0.000001"), 3 * 10**15, -2, None, None, None]
    (number_col,) = numbers.to_numbers(
        spark.createDataFrame([], "value double"), "value"
    )
    assert evaluate(spark, number_col, values, "double") == expected


@property_test_settings
@given(
    st.lists(
        NUMERIC_LITERALS | NUMBER_LIKE_STRINGS | st.none(), min_size=40, max_size=80
    )
)
def test_numbers_and_sums_match_decimal_arithmetic(spark, texts):
    expected = list(map(number_by_hand, texts))
    parsed_col = F.struct(numbers.to_number("value"), numbers.to_double("value"))
    assert [tuple(pair) for pair in evaluate(spark, parsed_col, texts)] == [
        (number, None if number is None else float(number)) for number in expected
    ]

    df = spark.createDataFrame([(text,) for text in texts], "value string")
    lenient_total, strict_total = df.agg(
        numbers.exact_sum("value"), numbers.strict_sum("value")
    ).first()
    assert lenient_total == sum(number or 0 for number in expected)
    assert strict_total == (None if None in expected else lenient_total)


def test_exact_sum_keeps_precision_beyond_long_range(spark):
    df = spark.range(100_000).select(F.lit("999999999.999999").alias("value"))
    assert df.agg(numbers.exact_sum("value")).first()[0] == Decimal("99999999999999.9")


def test_exact_sum_handles_edge_cases_without_decimal_aggregation_buffer(spark):
    groups = {
        "largest": ["999999999999999999.999999"] * 30,
        "smallest": ["-999999999999999999.999999", "-1e9", "0.5"],
        "cancelling": ["1000000000.000001", "-999999999.999999", " -2e-6 "],
        "rounded": ["999999999.9999995", "-0.0000005", "+.5"],
        "unreadable": [None, "", "n/a", "1e18"],
        None: ["7", "7", None],
    }
    rows = [(key, text, "1") for key, texts in groups.items() for text in texts]
    df = spark.createDataFrame(rows, "key string, value string, one string")
    totals_df = df.groupBy("key").agg(numbers.exact_sum("value", "one"))

    # Spark adds an isEmpty flag to the aggregation buffer of every decimal sum.
    assert "isEmpty" not in get_physical_plan(totals_df)
    assert dict(totals_df.collect()) == {
        "largest": Decimal("30000000000000000029.999970"),
        "smallest": Decimal("-1000000000999999996.499999"),
        "cancelling": 3,
        "rounded": Decimal("1000000003.499999"),
        "unreadable": 4,
        None: 17,
    }
    assert to_multiset(df.limit(0).agg(numbers.exact_sum("value"))) == to_multiset(
        [(0,)]
    )


def test_canonical_id_normalizes_numeric_strings(spark):
    cases = {
        "007": "7",
        "+7": "7",
        "7.0": "7",
        "1e5": "100000",
        "100": "100",
        "100.0": "100",
    }
    cases |= {
        ".50": "0.5",
        "-0": "0",
        "000": "0",
        "0.000001": "0.000001",
        "X9": None,
        None: None,
    }
    assert evaluate(spark, numbers.canonical_id("value"), cases) == list(cases.values())


def test_item_class_requires_full_match(spark):
    cases = {"123AB": "FG", "123ab": "FG", "123": "RM"}
    cases |= dict.fromkeys(
        ["AB123", "12A3", "123-AB", "123AB\n", "１２", "", None], "OTHER"
    )
    assert evaluate(spark, keys.item_class("value"), cases) == list(cases.values())


def test_split_key_returns_first_two_parts(spark):
    cases = {
        "10-6-X": ("10", "6"),
        "10": ("10", None),
        "-6": ("", "6"),
        None: (None, None),
    }
    actual = evaluate(spark, F.struct(*keys.split_key("value")), cases)
    assert [tuple(parts) for parts in actual] == list(cases.values())


def test_headers_are_normalized_to_unique_column_names(spark):
    headers = [
        ["B/P", "Item", "Item", "Item #", "12 Mo"],
        ["Item", "Item", "item_2", "item_2_2"],
        [None, None, "***", "Fill %", "Planner's Note", "RégionCode"],
        [],
    ]
    assert evaluate(
        spark,
        unique_column_names(F.col("value"), F.lit(None)),
        headers,
        "array<string>",
    ) == [
        ["b_p", "item", "item_2", "item_number", "x12_mo"],
        ["item", "item_2", "item_2_2", "item_2_2_2"],
        ["na", "na_2", "x", "fill_percent", "planners_note", "region_code"],
        [],
    ]


def test_dropped_column_does_not_count_as_duplicate(spark):
    names_col = unique_column_names(F.col("value"), F.lit(1))
    assert evaluate(spark, names_col, [["Item", "Item"]], "array<string>") == [
        [None, "item"]
    ]


@property_test_settings
@given(
    st.lists(
        st.lists(st.none() | st.text("aA2_ #%'éÅệøß́\n", max_size=3), max_size=12),
        min_size=10,
        max_size=20,
    )
)
def test_column_names_match_reference_implementation(spark, headers):
    actual = evaluate(
        spark,
        unique_column_names(F.col("value"), F.lit(None)),
        headers,
        "array<string>",
    )
    assert actual == list(map(names_by_hand, headers))
