"""Tests for money, date and text column expressions."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.functions import dates, money, text
from tallystar.operators.frames import create_local_dataframe


def evaluate(spark, column_fn, data_types, rows):
    """Evaluate a column function on each row of arguments and return the results."""
    schema = StructType.fromDDL(
        ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(data_types))
    )
    df = create_local_dataframe(spark, rows, schema)
    return [row[0] for row in df.select(column_fn(*map(F.col, schema.names))).collect()]


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


def test_net_amount_is_exact_for_any_discount(spark):
    quantities = [0, 1, -3, 32767, -32768]
    prices = [
        Decimal(price)
        for price in ("0.0001", "0.0125", "-19.99", "999999999999999.9999")
    ]
    typical_discounts = [
        0.0,
        0.1,
        0.15000000596046448,
        1 / 3,
        1.0,
        1.999999,
        -1.9999996,
    ]
    rounding_ties = [0.1234565, -0.1234565, 5e-7, 1.0000005, 0.4999995]
    cases = list(
        product(
            quantities,
            prices,
            [*typical_discounts, *rounding_ties, 2.0, -123456.7891, 1e20, 1e300],
        )
    )

    def compute_expected(quantity, price, discount):
        rate = round_half_away_from_zero(Fraction(repr(discount)), 6)
        amount = round_half_away_from_zero(quantity * Fraction(price) * (1 - rate), 4)
        return amount if abs(amount) < 10**25 else None

    actual = evaluate(
        spark, money.net_amount, ["smallint", "decimal(19,4)", "double"], cases
    )
    assert actual == [compute_expected(*case) for case in cases]


def test_net_amount_is_null_for_null_or_non_finite_inputs(spark):
    price = Decimal(1)
    invalid_discount_cases = [
        (0, price, None),
        (0, price, math.nan),
        (1, price, math.inf),
    ]
    cases = [(None, price, 0.0), (1, None, 5.0), *invalid_discount_cases]
    actual = evaluate(
        spark, money.net_amount, ["smallint", "decimal(19,4)", "double"], cases
    )
    assert actual == [None] * len(cases)


def test_freight_tax_applies_to_full_amount_at_or_above_threshold(spark):
    freights = [
        (Decimal("499.9999"),),
        (Decimal(500),),
        (Decimal("500.0005"),),
        (None,),
    ]
    actual = evaluate(spark, money.freight_tax, ["decimal(19,4)"], freights)
    assert actual == [0, 50, Decimal("50.0001"), 0]


def test_divide_money_avoids_double_rounding(spark):
    def divide_and_round(amount, count):
        return money.divide_money(amount, count).cast(money.MONEY_TOTAL_TYPE)

    cases = [(Decimal("49.9999"), 10**6), (Decimal(-50), 10**6), (Decimal(1), 0)]
    actual = evaluate(spark, divide_and_round, ["decimal(29,4)", "bigint"], cases)
    assert actual == [0, Decimal("-0.0001"), None]


def test_whole_days_round_down_and_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    microsecond = timedelta(microseconds=1)
    offsets = [timedelta(hours=hours) for hours in (-24, -12, 0, 24)]
    offsets += [offset - microsecond for offset in offsets]
    cases = [(dst_gap_time, dst_gap_time + offset) for offset in offsets]
    actual = evaluate(spark, dates.whole_days_between, ["timestamp_ntz"] * 2, cases)
    assert actual == [offset.days for offset in offsets]


def test_date_key_and_month_names(spark):
    timestamps = [(datetime(2024, 2, 29, 23, 59),), (datetime(2021, 1, 1),), (None,)]
    assert evaluate(spark, dates.date_key, ["timestamp_ntz"], timestamps) == [
        20240229,
        20210101,
        None,
    ]
    names = evaluate(spark, dates.month_name, ["int"], [(1,), (8,), (12,)])
    assert names == ["janvier", "août", "décembre"]


def test_string_length_counts_utf16_code_units(spark):
    strings = [("",), ("abc",), ("éé€",), ("a😀",), ("😀😀",), ("abcd",), (None,)]
    assert evaluate(spark, text.utf16_length, ["string"], strings) == [
        0,
        3,
        3,
        3,
        4,
        4,
        None,
    ]
    exceeds_limit = evaluate(
        spark, lambda value: text.wider_than(value, 3), ["string"], strings
    )
    assert exceeds_limit == [False, False, False, False, True, True, False]


@pytest.mark.parametrize(
    ("label", "kind", "value", "expected"),
    [
        (text.money_label, "decimal(29,4)", Decimal("1234.5"), "1,234.50 €"),
        (text.money_label, "decimal(29,4)", Decimal("-0.125"), "-0.13 €"),
        (text.money_label, "decimal(29,4)", Decimal("-0.001"), "0.00 €"),
        (text.count_label, "bigint", 1234567, "1,234,567"),
        (text.name_label, "string", "Short", "Short..."),
        (text.name_label, "string", "😀" * 16, "😀" * 15 + "..."),
        (text.name_label, "string", None, None),
    ],
)
def test_label_formatting(spark, label, kind, value, expected):
    assert evaluate(spark, label, [kind], [(value,)]) == [expected]
