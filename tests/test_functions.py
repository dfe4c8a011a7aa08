"""Tests for column expressions, using synthetic malformed IDs and numbers."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from merchflow.functions.money import line_value, sum_amounts, sum_line_values
from merchflow.functions.numbers import parse_number, round_to_integer
from merchflow.functions.text import (
    normalise_spreadsheet_id,
    normalise_key,
    normalise_title,
    words,
)
from merchflow.session import create_small_df


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(zip(values, (row[0] for row in df.select(expression).collect())))


def round_to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_normalise_key_trims_only_surrounding_spaces(spark):
    expected = {
        " 12 ": "12",
        "": None,
        "   ": None,
        None: None,
        "\t7": "\t7",
        "007": "007",
        "Gift Box": "Gift Box",
    }
    assert evaluate_expression(spark, normalise_key("value"), expected) == expected


def test_normalise_spreadsheet_id_removes_formatting_artifacts(spark):
    expected = {
        "004711": "4711",
        "4711.0": "4711",
        "4711.0.0": "4711.0",
        "4711.0\n": "4711.0\n",
        "VB-\t47 11\N{ZERO WIDTH SPACE}\N{NO-BREAK SPACE}": "vb-4711",
        "É1": "É1",
        "00.0": None,
    }
    assert (
        evaluate_expression(spark, normalise_spreadsheet_id("value"), expected)
        == expected
    )


def test_normalise_title_standardises_case_whitespace_and_accent_encoding(spark):
    expected = {
        " ROSE\N{COMBINING ACUTE ACCENT} \t\n Sec": "rosé sec",
        "Rose sec.": "rose sec.",
        " ": "",
        None: "",
    }
    assert evaluate_expression(spark, normalise_title("value"), expected) == expected


def test_words_tokenises_full_text_and_strips_markup(spark):
    expected = {
        "<p class='x'>Rosé&nbsp;2019, rosé</p>": ["rosé", "2019"],
        "a " * 20_000 + "end": ["a", "end"],
        None: [],
    }
    assert evaluate_expression(spark, words("value"), expected) == expected


@pytest.mark.parametrize(
    ("data_type", "wanted"),
    [
        (
            "int",
            {
                "2.5": 2,
                "3.5": 4,
                "-2.7": -3,
                "12.0": 12,
                f"2.5{'0' * 50}1": 3,
                f"{'0' * 50}7": 7,
            },
        ),
        (
            "int",
            {
                "2147483647.4": 2**31 - 1,
                "2147483647.5": None,
                "-2147483648.5": -(2**31),
            },
        ),
        (
            "bigint",
            {
                "9007199254740993": 2**53 + 1,
                "9223372036854775806.5": 2**63 - 2,
                "9223372036854775808": None,
            },
        ),
        ("double", {"12.345": 12.345, "-3": -3.0}),
        (
            "double",
            dict.fromkeys(["1e3", "12,5", "+3", ".5", "5.", "NaN", "4\n", "٣", None]),
        ),
    ],
)
def test_parse_number_accepts_only_plain_in_range_numbers(spark, data_type, wanted):
    assert (
        evaluate_expression(spark, parse_number(F.col("value"), data_type), wanted)
        == wanted
    )


def test_round_to_integer_rounds_half_to_even(spark):
    expected = {2.5: 2, 3.5: 4, 2.7: 3, -2.7: -3, None: None, math.nan: None, 3e9: None}
    assert (
        evaluate_expression(
            spark, round_to_integer(F.col("value"), "int"), expected, "double"
        )
        == expected
    )


def test_line_value_rounds_half_cents_away_from_zero(spark):
    expected = {1.005: 1.01, -1.005: -1.01, 0.285: 0.29, 19.9: 19.9, None: None}
    assert (
        evaluate_expression(
            spark, line_value(F.col("value"), F.lit(1)), expected, "double"
        )
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sums_match_decimal_arithmetic_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(3)
    line_items = [
        (round(rng.uniform(-5, 900), rng.choice([2, 2, 3])), rng.randrange(-5, 90_000))
        for _ in range(3_000)
    ]
    exact_amounts = [Decimal(repr(price)) * units for price, units in line_items]

    price, units = F.col("price"), F.col("units")
    df = create_small_df(
        spark, [*line_items, (None, 3), (2.0, None)], "price double, units int"
    ).repartition(partitions)
    sum_of_rounded, rounded_sum = df.agg(
        sum_amounts(line_value(price, units)), sum_line_values(price, units)
    ).first()

    assert sum_of_rounded == float(
        sum(Decimal(repr(round_to_cents(value))) for value in exact_amounts)
    )
    assert rounded_sum == round_to_cents(sum(exact_amounts))


def test_money_sums_stay_exact_when_partial_sums_exceed_double_precision(spark):
    amounts = [*[8e13] * 50, *[0.01] * 7, *[-8e13] * 50]
    df = create_small_df(
        spark, [(amount,) for amount in amounts], "amount double"
    ).coalesce(1)
    assert tuple(
        df.agg(
            sum_amounts(F.col("amount")), sum_line_values(F.col("amount"), F.lit(1))
        ).first()
    ) == (0.07, 0.07)
