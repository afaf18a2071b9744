"""Corrections, lateness, cohorts, history, quarantine and date guesses against plain Python."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyworks.functions.dates import guess_signup_date
from tallyworks.plans import jobs
from tallyworks.plans import queries as Q
from tallyworks.sources import tables


def low(*values):
    """Sort key with null below any value."""
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def orders(spark, folder):
    return Q.clean_orders(spark, folder).collect()


@pytest.fixture(scope="module")
def fan_out(spark, folder):
    names = Counter(r.product_name for r in tables.read_products(spark, folder).collect())
    return lambda order: max(1, names[order["product"] or None])


def latest(orders):
    best = {}
    for r in orders:
        if r.order_id is not None:
            key = low(r.ingested_at, r.customer_id, r["product"], r.amount, r.order_date, r.status, r.order_year_month, r.source_file)
            if r.order_id not in best or key > best[r.order_id][0]:
                best[r.order_id] = (key, r)
    return [r for _, r in best.values()]


def test_quarantine_splits_every_row_once_and_reruns(spark, folder, tmp_path):
    raw, out = tables.read_orders(spark, folder), str(tmp_path / "out")
    for _ in range(2):
        bad = jobs.quarantine_job(spark, raw, tables.read_customers(spark, folder), tables.read_products(spark, folder), out)
    flags = bad.columns[-5:]
    assert flags == ["keyless", "bad_date", "bad_amount", "unknown_customer", "unknown_product"]
    assert all(any(r[f] for f in flags) for r in bad.collect())
    good = spark.read.parquet(f"{out}/verdict=accepted").select(raw.columns)
    assert Counter(good.collect()) + Counter(bad.select(raw.columns).collect()) == Counter(raw.collect())


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-01-05", datetime(2024, 1, 5)), ("13/02/2024", datetime(2024, 2, 13)), ("1/2/24", datetime(2024, 1, 2)),
        ("Friday, 5th January 2024", datetime(2024, 1, 5)), ("Jan 5 2024 3:07 pm", datetime(2024, 1, 5, 15, 7)), ("2024-1-5 09:30", datetime(2024, 1, 5, 9, 30)),
        ("2024-01-05T10:00:00+02:00", datetime(2024, 1, 5, 10)), ("5-Jan-24", datetime(2024, 1, 5)), ("March 2023", datetime(2023, 3, 1)),
        ("30/02/2024", None), ("today", None), ("not a date", None), ("2024-01-05 25:00", None), ("", None), (None, None),
    ],
)
def test_date_guesses(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(guess_signup_date("t")).first()[0] == expected
