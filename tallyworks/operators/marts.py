"""The four reports and the figures behind them.

All revenue comes from completed enriched order rows; repeated rows and
catalog fan-out count every time.  Grouping drops rows whose group key is
null.  Money is summed exactly as decimals and turned into doubles at the
end.  Sizes of broadcast sides are bounded by construction: the top-k table
holds at most k rows and one-row aggregates hold one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.money import money_mean, money_sum, ratio_or_null
from tallyworks.operators.enrich import blank_as_null, completed_orders

TOP_K = 10
CHURN_DAYS = 90


def _sum_or_zero(c: str):
    return F.coalesce(money_sum(c), F.lit(0.0))


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Completed revenue per order month; months without revenue are absent."""
    done = completed_orders(enriched).where(F.col("order_year_month").isNotNull())
    return done.groupBy("order_year_month").agg(_sum_or_zero("amount").alias("total_revenue"))


def customer_spend(enriched: DataFrame) -> DataFrame:
    """Completed spend per (customer_id, name, region), all three non-null."""
    keys = ["customer_id", "name", "region"]
    done = completed_orders(enriched)
    for k in keys:
        done = done.where(F.col(k).isNotNull())
    return done.groupBy(*keys).agg(_sum_or_zero("amount").alias("total_spend"))


def latest_order_date(enriched: DataFrame) -> DataFrame:
    """One row: the latest completed order date (null when none has a date)."""
    return completed_orders(enriched).agg(F.max("order_date").alias("latest_order_date"))


def churn_cutoff(enriched: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """One row: the latest completed order date and that date minus churn_days."""
    return latest_order_date(enriched).select(
        "latest_order_date", F.date_sub("latest_order_date", churn_days).alias("cutoff_date")
    )


def recent_completed_orders(enriched: DataFrame, churn_days: int = CHURN_DAYS, dates: DataFrame | None = None) -> DataFrame:
    """Completed rows dated on or after the churn cutoff (none when no date).

    The cutoff is a scalar subquery over ``dates``: the same orders with their
    status and date, for callers who have them without the joins behind ``enriched``."""
    cutoff = churn_cutoff(enriched if dates is None else dates, churn_days).select("cutoff_date").scalar()
    return completed_orders(enriched).where(F.col("order_date") >= cutoff).select("order_id", "customer_id", "order_date", "amount")


def active_customers(enriched: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Distinct non-null customer ids with a recent completed order."""
    recent = recent_completed_orders(enriched, churn_days)
    return recent.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def customer_activity(enriched: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Every row of customer_spend with its churn flag, from one aggregate.

    Completed rows are grouped once by (customer_id, name, region), giving each
    group's spend and latest completed date.  The churn anchor is the latest
    completed date of all rows, those with a null key included; its scalar
    subquery reads statuses and dates only and groups nothing.  A customer's
    rows all carry its one name and region, so its group's latest date decides
    whether it is active.  Partial aggregation collapses a hot customer on the
    map side before the shuffle.
    """
    keys = ["customer_id", "name", "region"]
    per = completed_orders(enriched).groupBy(*keys).agg(
        _sum_or_zero("amount").alias("total_spend"), F.max("order_date").alias("_last")
    )
    anchor = latest_order_date(enriched).scalar()
    active = F.coalesce(F.col("_last") >= F.date_sub(anchor, churn_days), F.lit(False))
    keyed = per
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.select(*keys, "total_spend", (~active).alias("churned"))


def customer_activity_from_parts(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    churn_days: int = CHURN_DAYS,
    strict_keys: bool = False,
) -> DataFrame:
    """``customer_activity`` of the enriched rows, aggregated before joining.

    Takes the cleaned orders and customers and the catalog instead of the
    enriched rows, and gives the same rows.  Completed orders collapse first
    to one row per (customer_id, product) with a partial aggregate; the
    catalog join then only multiplies each sum by how many catalog rows carry
    that name (one when none does), exactly as the row fan-out would; and the
    customer join meets one row per customer instead of every order row.
    Cleaned customer ids are unique, so attaching name and region after the
    sum equals grouping by (customer_id, name, region).  The churn anchor is
    the latest completed order date of all rows, as before.
    """
    done = completed_orders(blank_as_null(orders))
    per_product = done.groupBy("customer_id", "product").agg(
        F.sum("amount").alias("_s"), F.max("order_date").alias("_last")
    )
    listed = products.groupBy("product_name").agg(F.count(F.lit(1)).alias("_m"))
    match = per_product["product"] == listed["product_name"]
    if not strict_keys:
        match = per_product["product"].eqNullSafe(listed["product_name"])
    fanned = per_product.join(listed, match, "left").select(
        "customer_id", (F.col("_s") * F.coalesce(F.col("_m"), F.lit(1))).alias("_s"), "_last"
    )
    per = fanned.groupBy("customer_id").agg(
        F.sum("_s").cast("double").alias("_spend"), F.max("_last").alias("_last")
    )
    anchor = per.agg(F.max("_last")).scalar()
    active = F.coalesce(F.col("_last") >= F.date_sub(anchor, churn_days), F.lit(False))
    c = blank_as_null(customers).select("customer_id", "name", "region")
    keyed = per.where(F.col("customer_id").isNotNull()).join(c, "customer_id")
    keyed = keyed.where(F.col("name").isNotNull() & F.col("region").isNotNull())
    return keyed.select(
        "customer_id",
        "name",
        "region",
        F.coalesce(F.col("_spend"), F.lit(0.0)).alias("total_spend"),
        (~active).alias("churned"),
    )


def churn_flags(enriched: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Every row of customer_spend with churned = not among active customers."""
    return customer_activity(enriched, churn_days)


def top_customers(enriched: DataFrame, k: int = TOP_K, churn_days: int = CHURN_DAYS) -> DataFrame:
    """The k largest spenders (ties to the smaller id) with position and churn.

    The top-k cut runs as a per-partition top-k merged on one task, so it
    holds k rows; the position window runs over those k rows only.
    """
    return top_of(customer_activity(enriched, churn_days), k)


def top_of(activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k first rows of ``customer_activity`` output by spend (ties to the
    smaller id), positioned."""
    ordering = [F.col("total_spend").desc(), F.col("customer_id").asc()]
    top = activity.orderBy(*ordering).limit(k)
    pos = F.row_number().over(Window.orderBy(*ordering))
    return top.select(pos.cast("int").alias("position"), "customer_id", "name", "region", "total_spend", "churned")


def category_performance(enriched: DataFrame) -> DataFrame:
    """Completed revenue, mean amount and order count per category."""
    done = completed_orders(enriched).where(F.col("category").isNotNull())
    return done.groupBy("category").agg(
        _sum_or_zero("amount").alias("total_revenue"),
        money_mean("amount").alias("average_order_value"),
        F.count("order_id").alias("number_of_orders"),
    )


def customers_by_region(customers: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Exact distinct non-null customer ids per cleaned region (0 allowed).

    ``unique_ids``: the table holds each id once, as deduplicated customers do, so
    a plain count is enough; without signup dates there is no deduplication."""
    c = blank_as_null(customers).where(F.col("region").isNotNull())
    ids = F.count("customer_id") if unique_ids else F.count_distinct("customer_id")
    return c.groupBy("region").agg(ids.alias("number_of_customers"))


def approx_customers_by_region(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per region from a HyperLogLog++ sketch per region:
    bounded memory whatever the table size, relative error about ``rsd``."""
    c = blank_as_null(customers).where(F.col("region").isNotNull())
    return c.groupBy("region").agg(F.approx_count_distinct("customer_id", rsd).alias("number_of_customers"))


def orders_by_region(enriched: DataFrame) -> DataFrame:
    """Completed order count and revenue per (matched) customer region."""
    done = completed_orders(enriched).where(F.col("region").isNotNull())
    return done.groupBy("region").agg(
        F.count("order_id").alias("number_of_orders"), _sum_or_zero("amount").alias("total_revenue")
    )


def regional_analysis(
    customers: DataFrame, enriched: DataFrame, approx: bool = False, unique_ids: bool = False
) -> DataFrame:
    """Customers, completed orders, revenue and revenue per customer by region.

    Both sides are aggregated before they meet, so the join is between two
    tables with one row per region.  Regions present only on the order side
    drop out; a region without orders shows 0 orders and 0.0 revenue.
    """
    cust = approx_customers_by_region(customers) if approx else customers_by_region(customers, unique_ids)
    orders = orders_by_region(enriched)
    joined = cust.join(orders, "region", "left")
    n_orders = F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    return joined.select(
        "region",
        F.col("number_of_customers").cast("long").alias("number_of_customers"),
        n_orders.alias("number_of_orders"),
        revenue.alias("total_revenue"),
        ratio_or_null(revenue, F.col("number_of_customers")).alias("avg_revenue_per_customer"),
    )


def revenue_per_customer(regional: DataFrame) -> DataFrame:
    """Region and its revenue per customer (null for a region without customers)."""
    return regional.select(
        "region", ratio_or_null(F.col("total_revenue"), F.col("number_of_customers")).alias("avg_revenue_per_customer")
    )


def revenue_cube(enriched: DataFrame) -> DataFrame:
    """Completed revenue by month, region and category, with every subtotal.

    ``grouped_by`` names the columns a row is broken down by, so that a subtotal over all regions is not
    taken for the rows without a region.  Orders are summed by all three first; subtotals add up those sums.
    """
    keys = ["order_year_month", "region", "category"]
    finest = completed_orders(enriched).groupBy(*keys).agg(F.sum("amount").alias("_revenue"), F.count(F.lit(1)).alias("_rows"))
    named = F.array_join(F.array_compact(F.array(*[F.when(F.grouping(key) == 0, F.lit(key)) for key in keys])), ",")
    cube = finest.cube(*keys).agg(named.alias("grouped_by"), F.sum("_revenue").alias("_revenue"), F.sum("_rows").alias("order_rows"))
    return cube.select("grouped_by", *keys, F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"), "order_rows")
