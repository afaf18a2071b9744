"""Dashboard views over the reports: revenue periods and trends, the
searched and sorted top-customer table, money text and labels.

The inputs are small by construction: the monthly report has at most one row
per calendar month (years have four digits, so under 120,000 rows) and the
top-customer report at most k rows.  They are therefore safe to broadcast
and to number with an unpartitioned window.  The trend views read the
monthly report several times (bounds, months per year, the series), so they
checkpoint it once and every read takes the small stored copy instead of
recomputing the report from the orders.  The batch forms answer a whole
table of logged requests with joins, one Spark job for all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_label as label_expr
from tallyworks.functions.dates import month_part, year_part
from tallyworks.functions.money import money_text
from tallyworks.operators.ordering import global_position
from tallyworks.plans.workspace import cut_lineage

SORT_KEYS = ("name", "region", "total_spend", "churned")
ASCENDING_BY_DEFAULT = ("name", "region")


def split_year_month(monthly: DataFrame) -> DataFrame:
    ym = F.col("order_year_month")
    return monthly.select("order_year_month", year_part(ym).alias("year"), month_part(ym).alias("month"))


def month_label(monthly: DataFrame) -> DataFrame:
    ym = F.col("order_year_month")
    return monthly.select("order_year_month", label_expr(year_part(ym), month_part(ym)).alias("label"))


def _periods(monthly: DataFrame) -> DataFrame:
    ym = F.col("order_year_month")
    return monthly.select(
        "order_year_month", year_part(ym).alias("_y"), month_part(ym).alias("_m"), "total_revenue"
    )


def revenue_years(monthly: DataFrame) -> DataFrame:
    years = _periods(monthly).select(F.col("_y").alias("year")).distinct()
    return years.select(F.row_number().over(Window.orderBy("year")).cast("int").alias("position"), "year")


def revenue_months_for_year(monthly: DataFrame, year: str | None) -> DataFrame:
    p = _periods(monthly)
    if year is not None:
        p = p.where(F.col("_y") == F.lit(year))
    months = p.select(F.col("_m").alias("month")).distinct()
    return months.select(F.row_number().over(Window.orderBy("month")).cast("int").alias("position"), "month")


def resolve_periods(monthly: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve (year, from_month, to_month) of every request row.

    The year defaults to the earliest year with revenue.  A bound that is not
    a month with revenue in that year falls back to the year's first or last
    such month; when the year has none, the bounds stay as given.  Requests
    get no row when there is no revenue at all.  Adds ``_year``, ``_from``
    and ``_to`` to the request columns.
    """
    p = _periods(monthly)
    overall = p.agg(F.struct(F.min("_y").alias("_earliest"), F.count(F.lit(1)).alias("_n_all"))).scalar()
    per_year = p.groupBy("_y").agg(
        F.min("_m").alias("_smin"), F.max("_m").alias("_smax"), F.collect_set("_m").alias("_months")
    )
    r = requests.withColumn("_overall", overall).where(F.col("_overall._n_all") > 0)
    r = r.withColumn("_year", F.coalesce(F.col("year"), F.col("_overall._earliest"))).drop("_overall")
    r = r.join(F.broadcast(per_year), r["_year"] == per_year["_y"], "left")

    def resolved(bound: str, fallback: str):
        b = F.col(bound)
        return (
            F.when(F.col("_months").isNull(), b)
            .when(F.coalesce(F.array_contains("_months", b), F.lit(False)), b)
            .otherwise(F.col(fallback))
        )

    r = r.withColumn("_from", resolved("from_month", "_smin")).withColumn("_to", resolved("to_month", "_smax"))
    return r.drop("_y", "_smin", "_smax", "_months")


def _one_request(monthly: DataFrame, year, from_month, to_month) -> DataFrame:
    spark = monthly.sparkSession
    return spark.range(1).select(
        F.lit(year).cast("string").alias("year"),
        F.lit(from_month).cast("string").alias("from_month"),
        F.lit(to_month).cast("string").alias("to_month"),
    )


def revenue_range_bounds(monthly: DataFrame, year=None, from_month=None, to_month=None) -> DataFrame:
    monthly = cut_lineage(monthly)
    r = resolve_periods(monthly, _one_request(monthly, year, from_month, to_month))
    return r.select(
        F.col("_year").alias("year"), F.col("_from").alias("from_month_resolved"), F.col("_to").alias("to_month_resolved")
    )


def revenue_range_filter(monthly: DataFrame, year=None, from_month=None, to_month=None) -> DataFrame:
    """Monthly rows of a year (when given) between literal month bounds."""
    p = _periods(monthly)
    if year is not None:
        p = p.where(F.col("_y") == F.lit(year))
    if from_month is not None:
        p = p.where(F.col("_m") >= F.lit(from_month))
    if to_month is not None:
        p = p.where(F.col("_m") <= F.lit(to_month))
    return p.select("order_year_month", "total_revenue")


def trend_rows(monthly: DataFrame, requests: DataFrame, request_key: str | None) -> DataFrame:
    """Labelled monthly series of every request, positioned per request."""
    r = resolve_periods(monthly, requests)
    p = _periods(monthly)
    hit = (p["_y"] == r["_year"]) & (p["_m"] >= r["_from"]) & (p["_m"] <= r["_to"])
    rows = r.join(F.broadcast(p), hit)
    w = Window.partitionBy(request_key) if request_key else Window.partitionBy()
    pos = F.row_number().over(w.orderBy("order_year_month")).cast("int")
    keep = [request_key] if request_key else []
    return rows.select(
        *keep,
        pos.alias("position"),
        "order_year_month",
        F.col("_y").alias("year"),
        F.col("_m").alias("month"),
        label_expr(F.col("_y"), F.col("_m")).alias("label"),
        F.col("total_revenue").alias("value"),
    )


def revenue_trend(monthly: DataFrame, year=None, from_month=None, to_month=None) -> DataFrame:
    monthly = cut_lineage(monthly)
    rows = trend_rows(monthly, _one_request(monthly, year, from_month, to_month), None)
    return rows.select("position", "year", "month", "label", "value")


def dashboard_trend_batch(monthly: DataFrame, requests: DataFrame) -> DataFrame:
    """Every logged trend request answered at once, parameters taken literally."""
    req = requests.select("request_id", "year", "from_month", "to_month")
    rows = trend_rows(cut_lineage(monthly), req, "request_id")
    return rows.select("request_id", "position", "order_year_month", "label", "value")


def _search_hit(search):
    s = F.lower(search)
    hit = (F.instr(F.lower(F.col("name")), s) > 0) | (F.instr(F.lower(F.col("region")), s) > 0)
    return search.isNull() | (search == "") | F.coalesce(hit, F.lit(False))


def customer_search(top: DataFrame, search: str | None) -> DataFrame:
    """Top-customer rows whose name or region holds the text, any case."""
    return top.where(_search_hit(F.lit(search).cast("string"))).select(
        "customer_id", "name", "region", "total_spend", "churned"
    )


def _sort_ranks(top: DataFrame) -> DataFrame:
    """Every top customer ranked under each (key, direction): at most 8 * k
    rows from one window pass.  Ties keep the report order: spend
    descending, then id.  Text compares by code point, false before true."""
    combos = F.array(
        *[F.struct(F.lit(k).alias("_key"), F.lit(a).alias("_asc")) for k in SORT_KEYS for a in (True, False)]
    )
    t = top.withColumn("_combo", F.explode(combos)).select("*", "_combo._key", "_combo._asc").drop("_combo")
    text = F.when(F.col("_key") == "name", F.col("name")).when(F.col("_key") == "region", F.col("region"))
    number = F.when(F.col("_key") == "total_spend", F.col("total_spend"))
    flag = F.when(F.col("_key") == "churned", F.col("churned"))
    up, down = F.col("_asc"), ~F.col("_asc")
    order = []
    for v in (text, number, flag):
        order += [F.when(up, v).asc_nulls_first(), F.when(down, v).desc_nulls_last()]
    order += [F.col("total_spend").desc(), F.col("customer_id").asc()]
    rank = F.row_number().over(Window.partitionBy("_key", "_asc").orderBy(*order))
    return t.withColumn("_rank", rank)


def _resolved_sort(sort_key, sort_asc):
    key = F.when(sort_key.isin(list(SORT_KEYS)), sort_key).otherwise(F.lit("total_spend"))
    asc = F.coalesce(sort_asc, key.isin(list(ASCENDING_BY_DEFAULT)))
    return key, asc


def customer_view_rows(top: DataFrame, requests: DataFrame, request_key: str | None) -> DataFrame:
    """Searched and sorted top-customer rows of every request, positioned."""
    key, asc = _resolved_sort(F.col("sort_key"), F.col("sort_asc"))
    r = requests.withColumn("_rkey", key).withColumn("_rasc", asc)
    ranks = _sort_ranks(top)
    hit = (r["_rkey"] == ranks["_key"]) & (r["_rasc"] == ranks["_asc"]) & _search_hit(r["search"])
    cand = r.join(F.broadcast(ranks), hit)
    w = Window.partitionBy(request_key) if request_key else Window.partitionBy()
    pos = F.row_number().over(w.orderBy("_rank")).cast("int")
    keep = [request_key] if request_key else []
    return cand.select(
        *keep,
        pos.alias("position"),
        "customer_id",
        "name",
        "region",
        "total_spend",
        "churned",
        money_text(F.col("total_spend")).alias("total_spend_text"),
        churn_label_expr().alias("churn_label"),
    )


def _one_view_request(top: DataFrame, search, sort_key, sort_asc) -> DataFrame:
    return top.sparkSession.range(1).select(
        F.lit(search).cast("string").alias("search"),
        F.lit(sort_key).cast("string").alias("sort_key"),
        F.lit(sort_asc).cast("boolean").alias("sort_asc"),
    )


def customer_dynamic_sort(top: DataFrame, sort_key: str | None, ascending: bool | None) -> DataFrame:
    rows = customer_view_rows(top, _one_view_request(top, None, sort_key, ascending), None)
    return rows.select("position", "customer_id", "name", "region", "total_spend", "churned")


def top_customers_view(top: DataFrame, search=None, sort_key=None, ascending=None) -> DataFrame:
    rows = customer_view_rows(top, _one_view_request(top, search, sort_key, ascending), None)
    return rows.select("position", "customer_id", "name", "region", "total_spend_text", "churn_label")


def dashboard_top_customers_batch(top: DataFrame, requests: DataFrame) -> DataFrame:
    """Every logged top-customer request answered at once."""
    req = requests.select("request_id", "search", "sort_key", "sort_asc")
    rows = customer_view_rows(top, req, "request_id")
    return rows.select("request_id", "position", "customer_id", "total_spend_text", "churn_label")


def churn_label_expr():
    return F.when(F.col("churned"), F.lit("Churned")).otherwise(F.lit("Active"))


def churn_label(top: DataFrame) -> DataFrame:
    return top.select("customer_id", churn_label_expr().alias("churn_label"))


def format_money(regional: DataFrame) -> DataFrame:
    """Regional money as two-decimal text; a missing average shows 0.00."""
    return regional.select(
        "region",
        money_text(F.col("total_revenue")).alias("total_revenue_text"),
        money_text(F.coalesce(F.col("avg_revenue_per_customer"), F.lit(0.0))).alias("avg_revenue_text"),
    )


def region_summary_view(regional: DataFrame) -> DataFrame:
    return regional.select(
        "region",
        "number_of_customers",
        "number_of_orders",
        money_text(F.col("total_revenue")).alias("total_revenue_text"),
        money_text(F.coalesce(F.col("avg_revenue_per_customer"), F.lit(0.0))).alias("avg_revenue_text"),
    )


def category_revenue_series(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("category").alias("label"), F.col("total_revenue").cast("double").alias("value"))


def sort_customers_by_signup(customers: DataFrame) -> DataFrame:
    """Cleaned customers numbered by signup date (nulls last), then id (null
    last).  Distributed: see ``global_position``."""
    order = [F.col("signup_date").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    ranked = global_position(customers.select("customer_id", "name", "signup_date"), order)
    return ranked.select("position", "customer_id", "name", "signup_date")
