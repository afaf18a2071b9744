"""Enrichment joins: orders to customers by id, then to the catalog by name.

Both are left equi-joins.  By default a null key matches the null key on the
other side (``eqNullSafe``, still planned as a hash or sort-merge join);
``strict_keys=True`` uses plain equality, so null keys match nothing.  The
join strategy is left to Catalyst and AQE: the catalog is broadcast when its
size is under the broadcast threshold, and skewed order keys (a hot customer
or product, the null key) are split by AQE's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import text_columns

ORDER_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "status", "order_year_month")
CUSTOMER_COLUMNS = ("name", "email", "region", "signup_date", "is_valid_email")
ENRICHED_CUSTOMER_COLUMNS = ("name", "email", "region", "is_valid_email")
CATALOG_COLUMNS = ("product_id", "category", "unit_price")


def blank_as_null(df: DataFrame) -> DataFrame:
    """Empty text becomes null, as it would after a CSV round trip."""
    cols = text_columns(df)
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols}) if cols else df


def _key_match(left, right, strict: bool):
    return left == right if strict else left.eqNullSafe(right)


def join_orders_customers(orders: DataFrame, customers: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Cleaned orders left-joined to cleaned customers on customer_id.

    One row per order row, since cleaned customer ids are unique.
    """
    o = blank_as_null(orders)
    c = blank_as_null(customers)
    cust_cols = [x for x in CUSTOMER_COLUMNS if x in c.columns]
    c = c.select(F.col("customer_id").alias("_cust_id"), *cust_cols)
    joined = o.join(c, _key_match(o["customer_id"], c["_cust_id"], strict_keys), "left")
    order_cols = [x for x in ORDER_COLUMNS if x in o.columns]
    return joined.select(*order_cols, *cust_cols)


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, strict_keys: bool = False
) -> DataFrame:
    """Orders with their customer's details and the matching catalog rows.

    Product names match exactly (case and spaces count).  A name listed n
    times in the catalog gives n rows; an unmatched order keeps one row.
    """
    return add_catalog(join_orders_customers(orders, customers, strict_keys), products, strict_keys)


def add_catalog(oc: DataFrame, products: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Orders-with-customers left-joined to the catalog by exact product name."""
    p = products.select(F.col("product_name").alias("_pname"), *CATALOG_COLUMNS)
    joined = oc.join(p, _key_match(oc["product"], p["_pname"], strict_keys), "left")
    order_cols = [x for x in ORDER_COLUMNS if x in oc.columns]
    cust_cols = [x for x in ENRICHED_CUSTOMER_COLUMNS if x in oc.columns]
    return joined.select(*order_cols, *cust_cols, *CATALOG_COLUMNS)


def completed_orders(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose cleaned status is exactly 'completed'."""
    return enriched.where(F.col("status") == "completed")
