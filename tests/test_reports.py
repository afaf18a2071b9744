from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_ORDERS, edge_customers, edge_orders, edge_products, frame
from tallyworks.operators import cleaning, enrich, marts, views
from tallyworks.schemas import RAW_ORDERS


@pytest.fixture(scope="module")
def edge(spark):
    customers = cleaning.clean_customers(edge_customers(spark))
    orders = cleaning.clean_orders(edge_orders(spark))
    enriched = enrich.enrich_orders(orders, customers, edge_products(spark))
    return customers, orders, enriched


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_revenue(edge):
    got = rows(marts.monthly_revenue(edge[2]), "order_year_month", "total_revenue")
    assert got == [("2024-03", 15.0), ("2024-04", 20.0), ("2024-05", 220.0), ("2024-06", 75.0)]


def test_top_customers_with_churn(edge):
    top = marts.top_customers(edge[2])
    got = [tuple(r) for r in top.orderBy("position").collect()]
    assert got == [
        (1, 1, "Ann Old", "North", 45.0, False),
        (2, 2, "Ben", "South", 20.0, False),
        (3, 4, "Dee", "East", 15.0, True),
    ]


def test_category_performance(edge):
    got = rows(marts.category_performance(edge[2]), "category", "total_revenue", "average_order_value", "number_of_orders")
    assert got == [("Games", 100.0, 100.0, 1), ("Tools", 80.0, 16.0, 4), ("Toys", 100.0, 100.0, 1)]


def test_regional_analysis(edge):
    got = rows(
        marts.regional_analysis(edge[0], edge[2]),
        "region", "number_of_customers", "number_of_orders", "total_revenue", "avg_revenue_per_customer",
    )
    assert got == [
        ("East", 1, 1, 15.0, 15.0),
        ("North", 1, 2, 45.0, 45.0),
        ("South", 2, 3, 220.0, 110.0),
        ("Unknown", 1, 0, 0.0, 0.0),
        ("West", 0, 1, 50.0, None),
    ]


def test_strict_keys_match_nothing_on_null(spark, edge):
    customers, orders, _ = edge
    strict = enrich.enrich_orders(orders, customers, edge_products(spark), strict_keys=True)
    order8 = strict.where(F.col("order_id") == 8).collect()[0]
    assert order8["name"] is None and order8["region"] is None
    assert strict.count() == edge[2].count()


def test_trend_and_period_views(edge):
    monthly = marts.monthly_revenue(edge[2])
    trend = views.revenue_trend(monthly).orderBy("position").collect()
    assert [r["label"] for r in trend] == ["Mar 2024", "Apr 2024", "May 2024", "Jun 2024"]
    assert [r["position"] for r in trend] == [1, 2, 3, 4]
    assert views.revenue_range_filter(monthly, None, "04", "05").count() == 2
    assert views.revenue_range_filter(monthly, None, "05", "04").count() == 0
    bounds = views.revenue_range_bounds(monthly, None, "01", "05").collect()
    assert [tuple(b) for b in bounds] == [("2024", "03", "05")]
    assert [tuple(r) for r in views.revenue_years(monthly).collect()] == [(1, "2024")]
    assert views.revenue_months_for_year(monthly, "2023").count() == 0
    assert [r["month"] for r in views.revenue_months_for_year(monthly, None).orderBy("position").collect()] == [
        "03", "04", "05", "06"
    ]
    # A year without revenue keeps its bounds and yields nothing.
    assert views.revenue_trend(monthly, "2023", "01", "02").count() == 0


def test_customer_views(edge):
    top = marts.top_customers(edge[2])
    assert rows(views.customer_search(top, "OUT"), "name") == [("Ben",)]
    assert views.customer_search(top, "%").count() == 0
    assert views.customer_search(top, "").count() == 3
    assert views.customer_search(top, None).count() == 3
    by_churn = views.customer_dynamic_sort(top, "churned", None).orderBy("position").collect()
    assert [r["name"] for r in by_churn] == ["Dee", "Ann Old", "Ben"]
    by_name = views.customer_dynamic_sort(top, "name", None).orderBy("position").collect()
    assert [r["name"] for r in by_name] == ["Ann Old", "Ben", "Dee"]
    by_spend_up = views.customer_dynamic_sort(top, "total_spend", True).orderBy("position").collect()
    assert [r["name"] for r in by_spend_up] == ["Dee", "Ben", "Ann Old"]
    view = views.top_customers_view(top, "nor", None, None).collect()
    assert [(r["position"], r["name"], r["total_spend_text"], r["churn_label"]) for r in view] == [
        (1, "Ann Old", "45.00", "Active")
    ]


def test_region_summary_view(edge):
    regional = marts.regional_analysis(edge[0], edge[2])
    west = views.region_summary_view(regional).where(F.col("region") == "West").collect()[0]
    assert (west["total_revenue_text"], west["avg_revenue_text"]) == ("50.00", "0.00")


def test_batches_answer_each_request(spark, edge):
    monthly = marts.monthly_revenue(edge[2])
    top = marts.top_customers(edge[2])
    # Made-up dashboard requests.
    requests = spark.createDataFrame(
        [(1, None, None, None, "OUT", None, None), (2, "2024", "05", "13", None, "name", False),
         (3, "2024 ", None, None, "zzz", None, None), (4, None, None, None, None, None, None)],
        "request_id long, year string, from_month string, to_month string, search string, sort_key string, sort_asc boolean",
    )
    trend = views.dashboard_trend_batch(monthly, requests)
    per_request = {k: v for k, v in trend.groupBy("request_id").count().collect()}
    assert per_request == {1: 4, 2: 2, 4: 4}
    single = views.revenue_trend(monthly, "2024", "05", "13").collect()
    assert len(single) == 2
    tops = views.dashboard_top_customers_batch(top, requests)
    got = {}
    for r in tops.orderBy("request_id", "position").collect():
        got.setdefault(r["request_id"], []).append(r["customer_id"])
    assert got == {1: [2], 2: [4, 2, 1], 4: [1, 2, 4]}


def test_no_dates_means_everyone_churned(spark):
    text = EDGE_ORDERS.replace("2024-", "x2024-").replace("/2024", "/x").replace("-2024", "-x")
    orders = cleaning.clean_orders(frame(spark, text, RAW_ORDERS))
    enriched = enrich.enrich_orders(orders, cleaning.clean_customers(edge_customers(spark)), edge_products(spark))
    assert marts.monthly_revenue(enriched).count() == 0
    assert {r["churned"] for r in marts.top_customers(enriched).collect()} == {True}
    assert marts.recent_completed_orders(enriched).count() == 0
    assert marts.churn_cutoff(enriched).collect()[0]["cutoff_date"] is None


def test_activity_groups_customers_once(spark):
    """The latest order counts for the churn date, also without a customer id."""
    enriched = spark.createDataFrame(
        [(1, "Ann", "North", "5.00", "2024-01-01"), (1, "Ann", "North", "5.00", "2024-01-01"), (2, "Ben", "South", None, "2024-05-01"),
         (3, None, "South", "1.00", None), (None, None, None, "1.00", "2024-06-01")],
        "customer_id long, name string, region string, amount string, order_date string",
    ).select("customer_id", "name", "region", F.col("amount").cast("decimal(18,4)"), F.col("order_date").cast("date"), F.lit("completed").alias("status"))
    activity = marts.customer_activity(enriched)
    assert activity._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(customer_id") == 1
    assert {tuple(r) for r in activity.collect()} == {(1, "Ann", "North", 10.0, True), (2, "Ben", "South", 0.0, False)}


def test_no_completed_orders(spark):
    orders = cleaning.clean_orders(edge_orders(spark).withColumn("status", F.lit("pending")))
    customers = cleaning.clean_customers(edge_customers(spark))
    enriched = enrich.enrich_orders(orders, customers, edge_products(spark))
    assert marts.monthly_revenue(enriched).count() == 0
    assert marts.top_customers(enriched).count() == 0
    assert marts.category_performance(enriched).count() == 0
    regional = marts.regional_analysis(customers, enriched).collect()
    assert len(regional) == 5 and {r["number_of_orders"] for r in regional} == {0}


def test_all_amounts_null_sum_to_zero(spark):
    text = "order_id,customer_id,product,amount,order_date,status\n1,1,A,,2024-01-01,done\n2,2,B,,2024-01-02,done\n"
    orders = cleaning.clean_orders(frame(spark, text, RAW_ORDERS))
    enriched = enrich.enrich_orders(orders, cleaning.clean_customers(edge_customers(spark)), edge_products(spark))
    cats = {r["category"]: r for r in marts.category_performance(enriched).collect()}
    assert cats["Tools"]["total_revenue"] == 0.0 and cats["Tools"]["average_order_value"] is None
    assert {r["total_revenue"] for r in marts.monthly_revenue(enriched).collect()} == {0.0}


def test_top_k_ties_go_to_smaller_ids(spark):
    customers = spark.createDataFrame(
        [(i, f"C{i}", None, "North", None) for i in range(1, 13)],
        "customer_id long, name string, email string, region string, signup_date string",
    )
    orders = spark.createDataFrame(
        [(100 + i, i, "A", "5.00", "2024-01-01", "done") for i in range(12, 0, -1)],
        "order_id long, customer_id long, product string, amount string, order_date string, status string",
    )
    enriched = enrich.enrich_orders(cleaning.clean_orders(orders), cleaning.clean_customers(customers), edge_products(spark))
    top = marts.top_customers(enriched).orderBy("position").collect()
    assert [r["customer_id"] for r in top] == list(range(1, 11))


@pytest.mark.parametrize("strict_keys", [False, True])
def test_activity_before_joins_equals_activity_of_enriched_rows(spark, edge, strict_keys):
    customers, orders, _ = edge
    products = edge_products(spark)
    enriched = enrich.enrich_orders(orders, customers, products, strict_keys=strict_keys)
    cols = ("customer_id", "name", "region", "total_spend", "churned")
    expected = rows(marts.customer_activity(enriched), *cols)
    got = rows(marts.customer_activity_from_parts(orders, customers, products, strict_keys=strict_keys), *cols)
    assert got == expected
    assert rows(marts.top_of(marts.customer_activity_from_parts(orders, customers, products)), "position",
                "customer_id") == rows(marts.top_customers(enrich.enrich_orders(orders, customers, products)),
                                       "position", "customer_id")
