"""Ready-made queries over a folder of raw input tables.

Every function takes ``(spark, tables_dir)``, reads ``order_records``,
``customer_records``, ``product_catalog``, ``view_requests`` or
``export_lines`` from that folder, and returns a lazy DataFrame; the jobs
among them write under the session's shared checkpoint folder first and
return a manifest of what they wrote.  Dashboard parameters take the values
of a typical request; the operators accept any.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import guess_signup_date
from tallyworks.functions.dates import parse_order_date as order_date_expr
from tallyworks.functions.dates import parse_signup_date as signup_date_expr
from tallyworks.functions.dates import year_month
from tallyworks.functions.money import coerce_amount as coerce_amount_expr
from tallyworks.functions.text import email_is_valid, null_token, region_or_unknown, strip_ws
from tallyworks.functions.text import normalize_status as status_expr
from tallyworks.operators import activity, cleaning, enrich, marts, suspects, views
from tallyworks.plans import jobs
from tallyworks.plans.workspace import run_dir
from tallyworks.sources import tables
from tallyworks.sources.csv_export import validate_export_headers


# --- shared building blocks -------------------------------------------------

def _customers(spark, d) -> DataFrame:
    return tables.read_customers(spark, d)


def _orders(spark, d) -> DataFrame:
    return tables.read_orders(spark, d)


def _products(spark, d) -> DataFrame:
    return tables.read_products(spark, d)


def _kept_orders(spark, d) -> DataFrame:
    """Raw orders with null tokens as null and keyless rows dropped."""
    return cleaning.drop_keyless_orders(cleaning.normalize_null_tokens(_orders(spark, d)))


def _enriched(spark, d, strict_keys: bool = False) -> DataFrame:
    return enrich.enrich_orders(
        cleaning.clean_orders(_orders(spark, d)),
        cleaning.clean_customers(_customers(spark, d)),
        _products(spark, d),
        strict_keys=strict_keys,
    )


def _dated(spark, d) -> DataFrame:
    """Kept orders with parsed dates and statuses, amounts not filled: no join and no median."""
    return cleaning.prepare_orders(_orders(spark, d))


def _with_catalog(orders: DataFrame, spark, d) -> DataFrame:
    """Orders with their catalog rows only.  Customers match at most once by id, so
    reports that show no customer column come out the same without them."""
    return enrich.add_catalog(enrich.blank_as_null(orders), _products(spark, d))


def _cataloged(spark, d) -> DataFrame:
    return _with_catalog(cleaning.clean_orders(_orders(spark, d)), spark, d)


def _monthly(spark, d) -> DataFrame:
    return marts.monthly_revenue(_cataloged(spark, d))


def _activity(spark, d) -> DataFrame:
    """Per-customer spend and churn, aggregated before the joins."""
    return marts.customer_activity_from_parts(
        cleaning.clean_orders(_orders(spark, d)),
        cleaning.clean_customers(_customers(spark, d)),
        _products(spark, d),
    )


def _top(spark, d) -> DataFrame:
    return marts.top_of(_activity(spark, d))


def _regional(spark, d) -> DataFrame:
    return marts.regional_analysis(cleaning.clean_customers(_customers(spark, d)), _enriched(spark, d), unique_ids=True)


def _distinct_map(df: DataFrame, column: str, out: str, expr) -> DataFrame:
    """One row per distinct raw value of ``column`` with ``expr`` of it."""
    return df.select(column).distinct().select(column, expr(F.col(column)).alias(out))


# --- cleaning steps -----------------------------------------------------------

def null_token_normalize(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.normalize_null_tokens(_orders(spark, d))


def drop_keyless_orders(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.drop_keyless_orders(_orders(spark, d))


def strip_text(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_customers(spark, d), "name", "name_stripped", strip_ws)


def email_validity_flag(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_customers(spark, d), "email", "is_valid_email", lambda c: email_is_valid(null_token(c)))


def default_region(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_customers(spark, d), "region", "region_clean", lambda c: region_or_unknown(null_token(c)))


def normalize_status(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_orders(spark, d), "status", "status_clean", lambda c: status_expr(null_token(c)))


def parse_signup_date(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_customers(spark, d), "signup_date", "signup_ts", lambda c: signup_date_expr(null_token(c)))


def parse_order_date(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_orders(spark, d), "order_date", "order_day", lambda c: order_date_expr(null_token(c)))


def signup_date_free_parse(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_customers(spark, d), "signup_date", "signup_ts", lambda c: guess_signup_date(null_token(c)))


def coerce_amount(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(_orders(spark, d), "amount", "amount_value", lambda c: coerce_amount_expr(null_token(c)))


def order_year_month(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_map(
        _orders(spark, d), "order_date", "order_year_month", lambda c: year_month(order_date_expr(null_token(c)))
    )


def dedup_latest_customer(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.dedup_latest_customer(_customers(spark, d))


def product_amount_medians(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.product_amount_medians(_kept_orders(spark, d))


def approx_product_medians(spark: SparkSession, d: str) -> DataFrame:
    kept = _kept_orders(spark, d).select("product", coerce_amount_expr("amount").alias("_amt"))
    kept = kept.where(F.col("product").isNotNull())
    present = kept.groupBy("product").agg(F.count("_amt").alias("present_count"))
    med = cleaning.approx_median(kept, "_amt", ["product"], out="median_amount").drop("present_count")
    return present.join(med, "product", "left").select(
        "product", F.col("median_amount").cast("double").alias("median_amount"), "present_count"
    )


def global_amount_median(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.global_amount_median(_kept_orders(spark, d))


def approx_global_median(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.global_amount_median(_kept_orders(spark, d), approx=True)


def _impute(spark, d, approx: bool) -> DataFrame:
    raw = cleaning.drop_keyless_orders(_orders(spark, d))
    df = raw.withColumn("amount_raw", F.col("amount")).withColumn("_product_key", null_token("product"))
    df = df.withColumn("amount", null_token("amount"))
    # Medians group by the product with null tokens as null; the raw product
    # text is what the row shows.
    df = df.withColumnRenamed("product", "_product_raw").withColumnRenamed("_product_key", "product")
    filled = cleaning.impute_amount(df, approx=approx, fill_column="fill")
    return filled.select(
        "order_id", "customer_id", F.col("_product_raw").alias("product"), "amount_raw", "amount", "fill"
    )


def impute_amount(spark: SparkSession, d: str) -> DataFrame:
    return _impute(spark, d, approx=False)


def impute_amount_approx(spark: SparkSession, d: str) -> DataFrame:
    return _impute(spark, d, approx=True)


def clean_customers(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_customers(_customers(spark, d))


def clean_orders(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_orders(_orders(spark, d))


def sort_customers_by_signup(spark: SparkSession, d: str) -> DataFrame:
    return views.sort_customers_by_signup(cleaning.clean_customers(_customers(spark, d)))


# --- data quality ---------------------------------------------------------------


def join_orders_customers(spark: SparkSession, d: str) -> DataFrame:
    return enrich.join_orders_customers(
        cleaning.clean_orders(_orders(spark, d)), cleaning.clean_customers(_customers(spark, d))
    )


def input_validation(spark: SparkSession, d: str) -> DataFrame:
    return validate_export_headers(tables.read_export_lines(spark, d))


# --- enrichment and reports -------------------------------------------------------

def enriched_orders(spark: SparkSession, d: str) -> DataFrame:
    return _enriched(spark, d)


def enriched_orders_strict_keys(spark: SparkSession, d: str) -> DataFrame:
    return _enriched(spark, d, strict_keys=True)


def completed_orders(spark: SparkSession, d: str) -> DataFrame:
    return enrich.completed_orders(_enriched(spark, d)).select(
        "order_id", "customer_id", "product", "amount", "order_date", "status", "order_year_month",
        "name", "region", "product_id", "category",
    )


def monthly_revenue(spark: SparkSession, d: str) -> DataFrame:
    return _monthly(spark, d)


def customer_spend(spark: SparkSession, d: str) -> DataFrame:
    return marts.customer_spend(_enriched(spark, d))


def latest_order_date(spark: SparkSession, d: str) -> DataFrame:
    return marts.latest_order_date(_dated(spark, d))


def churn_cutoff(spark: SparkSession, d: str) -> DataFrame:
    return marts.churn_cutoff(_dated(spark, d))


def recent_completed_orders(spark: SparkSession, d: str) -> DataFrame:
    return marts.recent_completed_orders(_cataloged(spark, d), dates=_dated(spark, d))


def active_customers(spark: SparkSession, d: str) -> DataFrame:
    return marts.active_customers(_dated(spark, d))


def churn_flags(spark: SparkSession, d: str) -> DataFrame:
    return _activity(spark, d)


def top_customers(spark: SparkSession, d: str) -> DataFrame:
    return _top(spark, d)


def category_performance(spark: SparkSession, d: str) -> DataFrame:
    return marts.category_performance(_cataloged(spark, d))


def customers_by_region(spark: SparkSession, d: str) -> DataFrame:
    return marts.customers_by_region(cleaning.clean_customers(_customers(spark, d)), unique_ids=True)


def approx_customers_by_region(spark: SparkSession, d: str) -> DataFrame:
    return marts.approx_customers_by_region(cleaning.clean_customers(_customers(spark, d)))


def orders_by_region(spark: SparkSession, d: str) -> DataFrame:
    return marts.orders_by_region(_enriched(spark, d))


def regional_analysis(spark: SparkSession, d: str) -> DataFrame:
    return _regional(spark, d)


def revenue_per_customer(spark: SparkSession, d: str) -> DataFrame:
    return marts.revenue_per_customer(_regional(spark, d))


# --- corrections, history and cohorts ---------------------------------------------------


def order_quarantine_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.quarantine_job(
        spark, _orders(spark, d), _customers(spark, d), _products(spark, d), run_dir(spark, "quarantine")
    )


# --- dashboard views ------------------------------------------------------------------

def category_revenue_series(spark: SparkSession, d: str) -> DataFrame:
    return views.category_revenue_series(marts.category_performance(_cataloged(spark, d)))


def revenue_years(spark: SparkSession, d: str) -> DataFrame:
    return views.revenue_years(_monthly(spark, d))


def revenue_months_for_year(spark: SparkSession, d: str) -> DataFrame:
    return views.revenue_months_for_year(_monthly(spark, d), "2023")


def revenue_range_bounds(spark: SparkSession, d: str) -> DataFrame:
    return views.revenue_range_bounds(_monthly(spark, d), None, "01", "05")


def revenue_range_filter(spark: SparkSession, d: str) -> DataFrame:
    return views.revenue_range_filter(_monthly(spark, d), "2023", "04", "09")


def split_year_month(spark: SparkSession, d: str) -> DataFrame:
    return views.split_year_month(_monthly(spark, d))


def month_label(spark: SparkSession, d: str) -> DataFrame:
    return views.month_label(_monthly(spark, d))


def revenue_trend(spark: SparkSession, d: str) -> DataFrame:
    return views.revenue_trend(_monthly(spark, d))


def customer_search(spark: SparkSession, d: str) -> DataFrame:
    return views.customer_search(_top(spark, d), "an")


def customer_dynamic_sort(spark: SparkSession, d: str) -> DataFrame:
    return views.customer_dynamic_sort(_top(spark, d), "churned", None)


def churn_label(spark: SparkSession, d: str) -> DataFrame:
    return views.churn_label(_top(spark, d))


def top_customers_view(spark: SparkSession, d: str) -> DataFrame:
    return views.top_customers_view(_top(spark, d), "nor", None, None)


def format_money(spark: SparkSession, d: str) -> DataFrame:
    return views.format_money(_regional(spark, d))


def region_summary_view(spark: SparkSession, d: str) -> DataFrame:
    return views.region_summary_view(_regional(spark, d))


def dashboard_trend_batch(spark: SparkSession, d: str) -> DataFrame:
    return views.dashboard_trend_batch(_monthly(spark, d), tables.read_view_requests(spark, d))


def dashboard_top_customers_batch(spark: SparkSession, d: str) -> DataFrame:
    return views.dashboard_top_customers_batch(_top(spark, d), tables.read_view_requests(spark, d))


def revenue_cube(spark: SparkSession, d: str) -> DataFrame:
    return marts.revenue_cube(_enriched(spark, d))


# --- accounts, names and behaviour ------------------------------------------------------

def customer_contact_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Accounts linked by shared addresses, from the customer export and the contacts given outside it."""
    addresses = suspects.contact_addresses(_customers(spark, d), tables.read_table(spark, d, tables.CUSTOMER_CONTACTS))
    return suspects.contact_conflicts(addresses, enrich.completed_orders(cleaning.clean_orders(_orders(spark, d))))


def rolling_active_customers(spark: SparkSession, d: str) -> DataFrame:
    return activity.rolling_active_customers(enrich.completed_orders(_dated(spark, d)))


def user_sessions(spark: SparkSession, d: str) -> DataFrame:
    return activity.user_sessions(tables.read_table(spark, d, tables.EVENTS))


def purchase_funnel(spark: SparkSession, d: str) -> DataFrame:
    return activity.purchase_funnel(tables.read_table(spark, d, tables.EVENTS))


# --- jobs --------------------------------------------------------------------------------

def clean_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.clean_job(spark, _customers(spark, d), _orders(spark, d), run_dir(spark, "clean_job"))


def analyze_job(spark: SparkSession, d: str) -> DataFrame:
    out = run_dir(spark, "analyze_job")
    jobs.clean_tables(spark, _customers(spark, d), _orders(spark, d), out)
    return jobs.analyze_job(spark, out, _products(spark, d), out)


def mart_csv_export(spark: SparkSession, d: str) -> DataFrame:
    return jobs.export_all(
        spark, _customers(spark, d), _orders(spark, d), _products(spark, d), run_dir(spark, "csv_export"), "csv"
    )


def mart_json_export(spark: SparkSession, d: str) -> DataFrame:
    return jobs.export_all(
        spark,
        _customers(spark, d),
        _orders(spark, d),
        _products(spark, d),
        run_dir(spark, "json_export"),
        "json",
        include_cleaned=False,
    )


# --- incremental merges --------------------------------------------------------------------

def _day_cuts(arrivals: DataFrame, column: str) -> list:
    """Days up to which to merge: the quarters of the rows, the middle one twice, then everything."""
    days = arrivals.agg(F.percentile_approx(F.unix_date(F.to_date(column)), [0.25, 0.5, 0.75])).first()[0] or []
    cuts = [date(1970, 1, 1) + timedelta(days=d) for d in days]
    return [*cuts[:2], *cuts[1:], None]
