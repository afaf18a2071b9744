from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyworks.functions.dates import month_label, parse_order_date, parse_signup_date, year_month
from tallyworks.functions.money import coerce_amount, money_text
from tallyworks.functions.text import (
    email_is_valid,
    normalize_status,
    null_token,
    region_or_unknown,
    strip_ws,
)


def _map(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_are_exact_and_untrimmed(spark):
    values = ["", "NA", "N/A", "null", "None", "#N/A", "-1.#QNAN", " NA", "none", "x", None]
    assert _map(spark, values, null_token) == [None] * 7 + [" NA", "none", "x", None]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    values = [" \t a  b \n", " x　", "   ", "​z", None, "\x1cq\x1f"]
    assert _map(spark, values, strip_ws) == ["a  b", "x", "", "​z", None, "q"]


def test_email_flag_needs_at_and_dot(spark):
    values = ["x.y@localhost", "x@localhost", "x[at]y.com", "a@b.c", None, ""]
    assert _map(spark, values, email_is_valid) == [True, False, False, True, False, False]


def test_region_default(spark):
    values = [" North ", "", " ", None, "\tSouth\n", "north"]
    assert _map(spark, values, region_or_unknown) == ["North", "Unknown", "Unknown", "Unknown", "South", "north"]


def test_status_synonyms(spark):
    values = ["Done", " COMPLETE ", "In Progress", "CANCELED ", "refund", "On Hold", "shipped", None]
    expected = ["completed", "completed", "pending", "cancelled", "refunded", "on hold", "shipped", None]
    assert _map(spark, values, normalize_status) == expected


def test_order_date_forms(spark):
    values = [
        "2024-01-16", "2024-1-5", "16/01/2024", "1/4/2024", "01-17-2024", "05/04/2023", "04-05-2023",
        "2024/02/01", "01/17/2024", "30/02/2024", "2024-01-16 10:00", " 2024-01-16", "unknown", None, "20240-01-01",
    ]
    expected = [
        dt.date(2024, 1, 16), dt.date(2024, 1, 5), dt.date(2024, 1, 16), dt.date(2024, 4, 1),
        dt.date(2024, 1, 17), dt.date(2023, 4, 5), dt.date(2023, 4, 5),
        None, None, None, None, None, None, None, None,
    ]
    assert _map(spark, values, parse_order_date) == expected


def test_signup_date_forms(spark):
    values = [
        "2024-01-15", " 2024-01-15 ", "2024-03-14T02:56:16+02:00", "2018-04-17 15:24:05", "2020/03/17",
        "01/02/2024", "13/02/2024", "9-1-2018", "13-9-2021", "20210326", "Feb 8, 2023", "13 September 2021",
        "March 1, 2021", "8 Feb 2023", "12/5/21", "today", "not a date", "2024-02-30", None,
    ]
    expected = [
        dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15), dt.datetime(2024, 3, 14, 2, 56, 16),
        dt.datetime(2018, 4, 17, 15, 24, 5), dt.datetime(2020, 3, 17), dt.datetime(2024, 1, 2),
        dt.datetime(2024, 2, 13), dt.datetime(2018, 9, 1), dt.datetime(2021, 9, 13), dt.datetime(2021, 3, 26),
        dt.datetime(2023, 2, 8), dt.datetime(2021, 9, 13), dt.datetime(2021, 3, 1), dt.datetime(2023, 2, 8),
        None, None, None, None, None,
    ]
    assert _map(spark, values, parse_signup_date) == expected


def test_coerce_amount(spark):
    values = ["93.40", "120", "-12.50", " 45.10 ", "12.34567", "1e3", "abc", "1,250.00", "$45.00", "--",
              "1e14", "99999999999999.9999", None]
    expected = [
        Decimal("93.4000"), Decimal("120.0000"), Decimal("-12.5000"), Decimal("45.1000"), Decimal("12.3457"),
        Decimal("1000.0000"), None, None, None, None, None, Decimal("99999999999999.9999"), None,
    ]
    assert _map(spark, values, coerce_amount) == expected


def test_money_text_rounds_half_up_without_grouping(spark):
    values = [175.25, 0.0, 1234567.8, 1.005, -12.5, None]
    assert _map(spark, values, money_text, "double") == ["175.25", "0.00", "1234567.80", "1.01", "-12.50", None]


def test_year_month_and_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 16),), (None,)], "d date")
    assert [r[0] for r in df.select(year_month("d")).collect()] == ["2024-01", None]
    months = spark.createDataFrame([("2024", "01"), ("2024", "12"), ("2024", "13"), ("2024", "1")], "y string, m string")
    assert [r[0] for r in months.select(month_label("y", "m")).collect()] == ["Jan 2024", "Dec 2024", "13 2024", "Jan 2024"]
