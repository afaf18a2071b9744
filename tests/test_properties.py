"""Properties of the cleaning and reports, and checks of their plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from tallyworks.functions.money import coerce_amount
from tallyworks.functions.text import null_token
from tallyworks.operators.cleaning import clean_customers, clean_orders, drop_keyless_orders, impute_amount
from tallyworks.operators.enrich import enrich_orders
from tallyworks.operators.marts import (
    category_performance,
    customer_activity,
    customer_activity_from_parts,
    monthly_revenue,
    regional_analysis,
    top_customers,
)
from tallyworks.sources import tables


@pytest.fixture(scope="module")
def raw(spark, data_root):
    folder = os.path.join(data_root, "odd")
    return (
        tables.read_customers(spark, folder),
        tables.read_orders(spark, folder),
        tables.read_products(spark, folder),
    )


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def _reports(customers, orders, products):
    c = clean_customers(customers)
    enriched = enrich_orders(clean_orders(orders), c, products)
    return [monthly_revenue(enriched), top_customers(enriched), category_performance(enriched),
            regional_analysis(c, enriched)]


def test_reports_do_not_depend_on_partitioning(raw):
    customers, orders, products = raw
    before = [_rows(r) for r in _reports(customers, orders, products)]
    after = [
        _rows(r)
        for r in _reports(customers.repartition(7, "name"), orders.repartition(13, "status"), products.repartition(3))
    ]
    assert before == after


def test_cleaned_customer_ids_are_unique(raw):
    cleaned = clean_customers(raw[0])
    assert cleaned.count() == cleaned.select("customer_id").distinct().count()
    # Null ids form one key.
    assert cleaned.where(F.col("customer_id").isNull()).count() <= 1


def test_imputation_never_alters_a_present_amount(raw):
    orders = drop_keyless_orders(raw[1]).withColumn("amount", null_token("amount"))
    before = orders.withColumn("_given", coerce_amount("amount"))
    filled = impute_amount(before)
    changed = filled.where(F.col("_given").isNotNull() & (F.col("_given") != F.col("amount")))
    assert changed.count() == 0
    assert filled.count() == orders.count()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(raw):
    for report in _reports(*raw):
        plan = _physical(report)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    orders = tables.read_orders(spark, os.path.join(data_root, "sf0.001"))
    done = orders.where(F.col("status") == "completed").select("order_id", "status")
    plan = _physical(done)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan


def test_activity_before_joins_equals_activity_of_enriched_rows_on_odd_tables(raw):
    customers, orders, products = raw
    c, o = clean_customers(customers), clean_orders(orders)
    expected = _rows(customer_activity(enrich_orders(o, c, products)))
    assert _rows(customer_activity_from_parts(o, c, products)) == expected
