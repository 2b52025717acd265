"""Tests comparing column expressions with hand-calculated values."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from ledgerloom.functions import contracts, dates, journal, money, revenue, text
from ledgerloom.operators.rules import priority_weight
from tests.support import frame


def assert_expression_cases(spark, schema, expression, cases):
    """Check the expression against cases of the form `(*input_values, expected_value)`."""
    inputs = [case[:-1] for case in cases]
    results = frame(spark, schema, inputs).select(expression).collect()
    assert [(*input_row, row[0]) for input_row, row in zip(inputs, results)] == list(
        cases
    )


def test_unknown_indicators_default_to_credit_unless_strict(spark):
    schema = "side string, amount decimal(18,2)"
    five = Decimal(5)
    lenient = money.signed_amount("side", "D", "amount")
    strict = money.strict_signed_amount("side", "D", "C", "amount")
    assert_expression_cases(
        spark, schema, lenient, [("D", five, 5), ("d", five, -5), (None, five, -5)]
    )
    assert_expression_cases(
        spark, schema, strict, [("D", five, 5), ("C", five, -5), ("d", five, None)]
    )


def test_percentages_round_half_away_from_zero(spark):
    cases = [("4.69", "50", "2.35"), ("-4.69", "50", "-2.35"), ("0.01", "49.9999", "0")]
    assert_expression_cases(
        spark,
        "amount decimal(18,2), percent decimal(9,4)",
        money.percentage_of("amount", "percent"),
        [tuple(map(Decimal, case)) for case in cases],
    )


def test_prorate_matches_exact_fraction_arithmetic(spark):
    rng = random.Random(3)
    inputs_in_cents = [
        (1, 1, 2),
        (-1, 1, 2),
        (1, 10**15, 2 * 10**15 + 1),
        (10**18 - 1, 7, 7),
    ]
    for _ in range(200):
        whole = rng.randint(1, 10 ** rng.randint(1, 14))
        inputs_in_cents.append(
            (rng.randint(-(10**14), 10**14), rng.randint(0, whole), whole)
        )
    cases = []
    for amount, part, whole in inputs_in_cents:
        magnitude = math.floor(abs(Fraction(amount * part, whole)) + Fraction(1, 2))
        share = magnitude if amount > 0 else -magnitude
        cases.append(
            tuple(Decimal(value).scaleb(-2) for value in (amount, part, whole, share))
        )
    schema = "amount decimal(28,2), part decimal(28,2), whole decimal(28,2)"
    assert_expression_cases(
        spark, schema, money.prorate("amount", "part", "whole"), cases
    )


def test_month_end_returns_last_day_of_offset_month():
    assert dates.month_end(date(2022, 4, 30), 1) == date(2022, 5, 31)
    assert dates.month_end(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert dates.month_end(date(2024, 12, 1), 1) == date(2025, 1, 31)
    assert dates.month_end(date(2025, 1, 4), -1) == date(2024, 12, 31)


def test_date_range_includes_entire_last_day(spark):
    cases = [
        (datetime(2024, 9, 30, 23, 59, 59), False),
        (datetime(2024, 10, 1), True),
        (datetime(2024, 10, 31, 23, 59, 59, 999999), True),
        (datetime(2024, 11, 1), False),
    ]
    assert_expression_cases(
        spark,
        "at timestamp_ntz",
        dates.is_in_date_range("at", *dates.month_bounds("2024-10")),
        cases,
    )


def test_null_dates_are_formatted_as_zeros(spark):
    july, march = date(2024, 7, 5), date(2023, 3, 9)
    assert_expression_cases(
        spark, "day date", dates.date_key("day"), [(july, "20240705"), (None, "00")]
    )
    assert_expression_cases(
        spark, "day date", dates.period_key("day"), [(july, "202407"), (None, "0")]
    )
    cases = [(july, march, "20240709"), (july, None, "2024070"), (None, march, "009")]
    assert_expression_cases(
        spark, "a date, b date", dates.mixed_date_key("a", "b"), cases
    )


def test_parses_only_valid_eight_digit_dates(spark):
    valid_cases = [
        ("20240229", date(2024, 2, 29)),
        ("00010101", date.min),
        ("99991231", date.max),
    ]
    # Deliberately malformed date keys.
    invalid_keys = [
        "20230229",
        "00000101",
        "2024-02-01",
        " 20240201",
        "20240201\n",
        "2024021",
        "",
        None,
    ]
    assert_expression_cases(
        spark,
        "key string",
        dates.parse_date_key("key"),
        valid_cases + [(key, None) for key in invalid_keys],
    )


def test_term_in_31sts_equals_31_times_months_between(spark):
    days = [date(2023, 12, 25) + timedelta(days=n) for n in range(130)]
    terms_df = frame(
        spark, "first date, last date", [(a, b) for a in days for b in days]
    )
    months = F.months_between(F.date_add("last", 1), "first", roundOff=False)
    assert (
        terms_df.filter(
            dates.term_in_31sts("first", "last") != F.round(months * 31)
        ).count()
        == 0
    )


def test_fiscal_window_advances_on_august_2_and_temporarily_on_january_1(spark):
    start_years = {
        date(2024, 8, 1): 2022,
        date(2024, 8, 2): 2023,
        date(2024, 12, 4): 2023,
        date(2025, 1, 1): 2024,
        date(2025, 1, 2): 2023,
    }
    cases = [(day, date(year, 7, 1)) for day, year in start_years.items()]
    assert_expression_cases(spark, "day date", dates.fiscal_window_start("day"), cases)


def test_decimals_are_formatted_in_shortest_form(spark):
    expected_strings = ["1200", ".5", "10.25", "-.05", "0", "100.1", "-20"]
    cases = [(Decimal(formatted), formatted) for formatted in expected_strings] + [
        (None, None)
    ]
    assert_expression_cases(spark, "n decimal(18,2)", text.format_decimal("n"), cases)


def test_rate_ranges(spark):
    low, high = Decimal(12), Decimal("24.50")
    cases = [(low, low, "12"), (low, high, "12 to 24.5"), (None, None, " to ")]
    assert_expression_cases(
        spark,
        "a decimal(18,2), b decimal(18,2)",
        text.format_rate_range("a", "b"),
        cases,
    )


def test_line_descriptions(spark):
    schema = """activity_type string, activity_sub_type string, acnt_type string,
        charging_type string, product_type string"""
    cases = [
        ("CHG", " ", "REV", None, "Y", "CHG:REV:Print"),
        ("CHG", "S1 ", "REV", " LFC", "V", "CHG-S1 :REV:LFC"),
        ("CHG", None, "REV", "X", "V ", "CHG:REV:Digital"),
        ("CHG", None, "REV", None, " Q", "CHG:REV: Q"),
        (None, None, None, None, "  ", ":"),
    ]
    assert_expression_cases(spark, schema, journal.line_description(), cases)


def test_priority_weights(spark):
    cases = [(1, 512), (10, 1), (11, 0.5), (0, 0), (None, 0)]
    assert_expression_cases(spark, "priority int", priority_weight("priority"), cases)


def test_directory_product_is_active_only_in_its_first_year(spark):
    cases = [
        ("Y", "20210601", None, True),
        ("Y", "20200601", "20220531", False),
        ("V", "20200601", "2022-05", True),
        ("V", "20200601", "TBD", False),
        (None, "20210601", "20211231", False),
    ]
    schema = "product_type string, revenue_start string, revenue_end string"
    assert_expression_cases(spark, schema, contracts.is_active_in_year(2021), cases)


def test_link_types(spark):
    cases = [(None, "AM", "OrderItem"), (7, None, "Serial"), (7, "", "SerialNew")]
    assert_expression_cases(
        spark, "serial_id bigint, txn_status_code string", contracts.link_type(), cases
    )


def test_order_group_strips_padding_and_suffix(spark):
    cases = [
        ("AB12~20240101~N-O  ", "AB12~20240101"),
        ("wxyz", ""),
        ("ab", ""),
        (None, None),
    ]
    assert_expression_cases(spark, "code string", revenue.order_group("code"), cases)


def test_recognition_labels(spark):
    april = date(2024, 4, 30)
    may = date(2024, 5, 31)
    june = date(2024, 6, 15)
    cases = [
        (None, may, june, "202405-F"),
        (june, date(2024, 5, 2), may, "202405-R"),
        (june, june, april, "202404-R"),
        (june, april, june, "202406-C"),
        (june, None, june, "202406-C"),
        (june, may, None, "0-R"),
        (None, None, None, "0-F"),
    ]
    schema = "actual_date date, recognition_date date, je_date date"
    assert_expression_cases(spark, schema, revenue.recognition_label(), cases)
