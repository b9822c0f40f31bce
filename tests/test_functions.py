"""Column functions on small rows built here, including odd values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from spokes.functions.numeric import pct_half_up, sum_money
from spokes.functions.parse import to_double, to_rounded_long, to_strict_date, to_utc_timestamp
from spokes.functions.text import clean_email, clean_phone


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_strict_dates(spark):
    got = one_col(spark, ["2025-02-28", "2025-02-30", "2025-2-3", "31/12/2023", "", None, "2024-02-29 ", "2024-02-29"], to_strict_date)
    assert got == [date(2025, 2, 28), None, None, None, None, None, None, date(2024, 2, 29)]


def test_trip_times_to_utc(spark):
    values = [
        "2025-03-01 10:00:00",
        "2025-03-01T10:00:00Z",
        "2025-03-01T10:00:00+05:30",
        "2025-03-01T02:00:00-01:15",
        "2025-03-01T10:00:00",
        "01/03/2025 10:00",
        "",
        None,
        "2025-02-30 10:00:00",
    ]
    got = one_col(spark, values, to_utc_timestamp)
    assert got == [
        datetime(2025, 3, 1, 10), datetime(2025, 3, 1, 10), datetime(2025, 3, 1, 4, 30), datetime(2025, 3, 1, 3, 15),
        None, None, None, None, None,
    ]


def test_rounding_half_away_from_zero(spark):
    assert one_col(spark, ["12.5", "-12.5", "0.4", "-0.4", "twenty", "", "1e3", " 7 "], to_rounded_long) == [
        13, -13, 0, 0, None, None, 1000, 7,
    ]


def test_email_rule_checks_raw_text(spark):
    # Made-up addresses for the test.
    values = ["A.B@Example.org", " a@example.org", "a@example", "a@b.c", "a@b.co", None, "a@@b.co"]
    assert one_col(spark, values, clean_email) == ["a.b@example.org", None, None, None, "a@b.co", None, None]


def test_phone_keeps_last_ten_characters(spark):
    # Made-up numbers for the test.
    values = ["+915555594803", "0012345", "+91 555 559 4803", "000", "5555-123", None, "+", "12345678901234567890123456789012345678901234"]
    assert one_col(spark, values, clean_phone) == [
        "5555594803", "12345", None, "0", None, None, None, "5678901234",
    ]


def test_percentages_and_money_round_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (2, 3)], "n long, d long")
    assert [r[0] for r in df.select(pct_half_up("n", "d")).collect()] == [12.5, 33.33, None, 66.67]
    money = spark.createDataFrame([(1.005,), (2.0,), (None,)], "p double")
    assert money.agg(sum_money("p")).first()[0] == 3.01


def test_only_real_numbers(spark):
    values = ["1e3", " 2.5 ", "-.5", "7.", "NaN", "Infinity", "12d", "1f", "1e999", "0x10", "", "twenty", None]
    assert one_col(spark, values, to_double) == [1000.0, 2.5, -0.5, 7.0] + [None] * 9


def test_only_real_times(spark):
    values = ["2025-03-01 10:00:60", "2025-03-01T10:00:60Z", "2025-03-01T10:00:00+19:00", "2025-03-01T10:00:00+05:75", "2025-03-01 10:00:59"]
    assert one_col(spark, values, to_utc_timestamp) == [None] * 4 + [datetime(2025, 3, 1, 10, 0, 59)]
