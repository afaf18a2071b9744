"""Every query with reference SQL returns what the SQL returns.

The queries run on Spark over the raw tables of the small scale and of the
dirty copy (nulls, repeated rows, repeated keys); the SQL runs on DuckDB over
the same files.  Results are compared as multisets of rows, with money
compared to six decimals.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from tallyworks.plans import queries as Q
from tallyworks.plans.reference_sql import reference_sql

SQL = reference_sql()
NAMES = sorted(SQL)

# The dirty copy is larger; check the core queries there.
DIRTY_NAMES = (
    "clean_customers",
    "clean_orders",
    "impute_amount",
    "dedup_latest_customer",
    "enriched_orders",
    "monthly_revenue",
    "top_customers",
    "category_performance",
    "regional_analysis",
    "dashboard_trend_batch",
    "dashboard_top_customers_batch",
)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def dirty_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck_connection(small_dir)


@pytest.fixture(scope="module")
def dirty_duck(dirty_dir):
    return duck_connection(dirty_dir)


def test_every_sql_names_a_query():
    missing = [n for n in NAMES if not hasattr(Q, n)]
    assert not missing


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_small(spark, small_dir, small_duck, name):
    result = getattr(Q, name)(spark, small_dir)
    assert diff(spark_rows(result), duck_rows(small_duck, SQL[name])) == ""


@pytest.mark.parametrize("name", DIRTY_NAMES)
def test_query_matches_sql_dirty(spark, dirty_dir, dirty_duck, name):
    result = getattr(Q, name)(spark, dirty_dir)
    assert diff(spark_rows(result), duck_rows(dirty_duck, SQL[name])) == ""
