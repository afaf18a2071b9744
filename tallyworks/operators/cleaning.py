"""Cleaning of raw customer and order records.

Each step is a lazy DataFrame -> DataFrame function.  A step whose column is
absent is skipped, and unknown columns pass through, so partial deliveries
(no signup dates, no product column) still clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.dates import parse_order_date, parse_signup_date, year_month
from tallyworks.functions.money import coerce_amount
from tallyworks.functions.text import (
    NULL_TOKENS,
    email_is_valid,
    normalize_status,
    null_token,
    region_or_unknown,
    strip_ws,
)
from tallyworks.operators.medians import approx_median, exact_median
from tallyworks.plans.workspace import cut_lineage, with_known_size
from tallyworks.schemas import CLEAN_CUSTOMERS, CLEAN_ORDERS, MONEY, ORDER_KEY_COLUMNS, require_columns

CUSTOMER_TEXT = ("name", "email", "region")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_null_tokens(df: DataFrame, columns=None, tokens=NULL_TOKENS) -> DataFrame:
    """Null every value of the text columns that equals a null token."""
    columns = text_columns(df) if columns is None else [c for c in columns if c in df.columns]
    return df.withColumns({c: null_token(c, tokens) for c in columns}) if columns else df


def drop_keyless_orders(df: DataFrame, keys=ORDER_KEY_COLUMNS) -> DataFrame:
    """Drop rows where every key column is null; rows with one key stay."""
    require_columns(df, keys, "orders")
    keep = F.lit(False)
    for k in keys:
        keep = keep | F.col(k).isNotNull()
    return df.where(keep)


def keep_latest(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One whole row per ``key`` (nulls form one key): the greatest by ``order``.

    ``order`` is compared lexicographically, each part descending with nulls
    lowest; remaining ties go to the greatest row in schema order.  Built as a
    ``max`` over a struct, so partial aggregation collapses each hot key on
    the map side before the shuffle and no key is sorted as a whole.
    """
    cols = df.columns
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(cols)],
    )
    best = df.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best._r{i}").alias(c) for i, c in enumerate(cols)])


def signup_order(df: DataFrame, parsed: Column) -> list[Column]:
    """Dedup order of customer records: a missing signup date first, then the
    latest date, the latest load, then the other columns in schema order."""
    order = [parsed.isNull(), parsed]
    if "loaded_at" in df.columns:
        order.append(F.col("loaded_at"))
    return order


def dedup_latest_customer(raw: DataFrame) -> DataFrame:
    """Keep one raw record per customer id, unchanged.

    The record with a missing or unparseable signup date wins, then the latest
    signup date, then the latest ``loaded_at``; identical rows collapse.
    """
    parsed = parse_signup_date(null_token("signup_date"))
    return keep_latest(raw, "customer_id", signup_order(raw, parsed))


def prepare_customers(df: DataFrame) -> DataFrame:
    """Null tokens, outer white space and signup parsing: the state in which
    customer records are compared for deduplication."""
    df = normalize_null_tokens(df, list(CUSTOMER_TEXT) + ["signup_date"])
    df = df.withColumns({c: strip_ws(c) for c in CUSTOMER_TEXT if c in df.columns})
    if "signup_date" in df.columns:
        df = df.withColumn("signup_date", parse_signup_date("signup_date"))
    return df


def dedup_prepared_customers(df: DataFrame) -> DataFrame:
    """Deduplicate prepared customer records; a no-op without signup dates."""
    if "customer_id" not in df.columns or "signup_date" not in df.columns:
        return df
    return keep_latest(df, "customer_id", signup_order(df, F.col("signup_date")))


def finish_customers(df: DataFrame) -> DataFrame:
    """Steps after deduplication: lower-case email, its validity flag, and the
    'Unknown' region default; columns come out in the cleaned table's order."""
    if "email" in df.columns:
        df = df.withColumn("email", F.lower("email")).withColumn("is_valid_email", email_is_valid("email"))
    if "region" in df.columns:
        df = df.withColumn("region", region_or_unknown("region"))
    known = [f.name for f in CLEAN_CUSTOMERS.fields if f.name in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def clean_customers(raw: DataFrame) -> DataFrame:
    """Raw customer records to one cleaned row per customer id."""
    return finish_customers(dedup_prepared_customers(prepare_customers(raw)))


def amount_tallies(orders: DataFrame, amount: str = "amount", money_type=MONEY) -> DataFrame:
    """(product, _amt, _w): rows per product and coerced amount, nulls
    included.  One partial aggregate; everything the medians need.  Amounts
    that are coerced already, as in prepared orders, are taken as they are."""
    keys = ["product"] if "product" in orders.columns else []
    done = orders.schema[amount].dataType == money_type
    coerced = orders.select(*keys, (F.col(amount) if done else coerce_amount(amount, money_type)).alias("_amt"))
    return coerced.groupBy(*keys, "_amt").agg(F.count(F.lit(1)).alias("_w"))


def _round_money(c, money_type=MONEY):
    return F.round(c, money_type.scale).cast(money_type)


def median_fills(orders: DataFrame, amount: str = "amount", money_type=MONEY, approx: bool = False):
    """(product medians, one-row global median) used to fill missing amounts.

    The product median is over a product's present amounts; the global median
    is over every amount after the product fill, repeated rows counted.  The
    exact medians both come from one tally of (product, amount) counts, so
    the orders are scanned once for them.  ``approx`` uses sketches over the
    rows instead.  Both fills are rounded half-up to the money scale.
    """
    has_product = "product" in orders.columns
    if approx:
        df = orders.withColumn("_amt", coerce_amount(amount, money_type))
        if has_product:
            pm = approx_median(df.where(F.col("product").isNotNull()), "_amt", ["product"], out="_pmed")
            pm = pm.select("product", _round_money(F.col("_pmed"), money_type).alias("_pmed"))
            df = df.join(pm, "product", "left").withColumn("_amt", F.coalesce("_amt", "_pmed"))
        else:
            pm = None
        gm = approx_median(df, "_amt", [], out="_gmed")
        return pm, gm.select(_round_money(F.col("_gmed"), money_type).alias("_gmed"))

    # The tallies are read by both medians several times over; they are cut
    # from the raw scan so the orders are read once for them.
    tallies = cut_lineage(amount_tallies(orders, amount, money_type))
    return fills_from_tallies(tallies, has_product, money_type)


def fills_from_tallies(tallies: DataFrame, has_product: bool = True, money_type=MONEY):
    """(product medians, one-row global median) from (product, _amt, _w)
    tallies of the kept order rows, as ``median_fills`` defines them.

    Tallies add up: the tallies of two sets of rows, unioned and summed by
    (product, _amt), are the tallies of all the rows, so incremental jobs keep
    them as state and recompute the fills without re-reading old rows."""
    if has_product:
        known = tallies.where(F.col("product").isNotNull())
        pm = exact_median(known, "_amt", ["product"], out="_pmed", weight="_w", distinct_values=True)
        # Read by the fill and by the global median: one row per product, computed once.
        pm = cut_lineage(pm.select("product", _round_money(F.col("_pmed"), money_type).alias("_pmed")))
        present = tallies.where(F.col("_amt").isNotNull()).select(F.col("_amt").alias("_v"), "_w")
        filled = (
            known.where(F.col("_amt").isNull())
            .join(pm, "product")
            .select(F.col("_pmed").alias("_v"), "_w")
        )
        values = present.unionByName(filled)
    else:
        pm = None
        values = tallies.where(F.col("_amt").isNotNull()).select(F.col("_amt").alias("_v"), "_w")
    gm = exact_median(values, "_v", [], out="_gmed", weight="_w")
    return pm, gm.select(_round_money(F.col("_gmed"), money_type).alias("_gmed"))


def product_amount_medians(orders: DataFrame, amount: str = "amount") -> DataFrame:
    """Exact median of the coerced amount per non-null product.

    ``orders`` are kept raw order rows (null tokens already null).  Returns
    product, median_amount (double), present_count; a product without any
    amount has a null median and a zero count.
    """
    tallies = amount_tallies(orders, amount).where(F.col("product").isNotNull())
    present = tallies.groupBy("product").agg(
        F.sum(F.when(F.col("_amt").isNotNull(), F.col("_w")).otherwise(0)).cast("long").alias("present_count")
    )
    med = exact_median(tallies, "_amt", ["product"], out="_median", weight="_w", distinct_values=True)
    med = med.drop("present_count")
    return present.join(med, "product", "left").select(
        "product", F.col("_median").cast("double").alias("median_amount"), "present_count"
    )


def impute_amount(
    orders: DataFrame,
    amount: str = "amount",
    money_type=MONEY,
    approx: bool = False,
    fill_column: str | None = None,
) -> DataFrame:
    """Coerce ``amount`` to an exact decimal and fill the gaps.

    A present amount is kept; a missing one takes its product's median, and
    what is still missing takes the median of the whole filled column.  Both
    medians see every kept row of every status, and are rounded half-up to the
    money scale.  ``approx`` swaps in sketch medians for very large or skewed
    data.  ``fill_column`` names an optional column recording which fill
    applied: present, product, global or none.

    The medians are small (one row per product, one row overall); the orders
    meet them in a join that Catalyst broadcasts when the product table is
    under the broadcast threshold; the one-row global median is read as a
    scalar subquery.
    """
    pm, gm = median_fills(orders, amount, money_type, approx)
    df = orders.withColumn("_amt", coerce_amount(amount, money_type))
    if pm is not None:
        df = df.join(pm if approx else with_known_size(pm), "product", "left")
    else:
        df = df.withColumn("_pmed", F.lit(None).cast(money_type))
    df = df.withColumn("_gmed", gm.select("_gmed").scalar())
    df = df.withColumn(amount, F.coalesce("_amt", "_pmed", "_gmed"))
    if fill_column:
        df = df.withColumn(
            fill_column,
            F.when(F.col("_amt").isNotNull(), "present")
            .when(F.col("_pmed").isNotNull(), "product")
            .when(F.col("_gmed").isNotNull(), "global")
            .otherwise("none"),
        )
    return df.drop("_amt", "_pmed", "_gmed")


def global_amount_median(orders: DataFrame, approx: bool = False, amount: str = "amount") -> DataFrame:
    """One row: the median of all amounts after the per-product fill."""
    _, gm = median_fills(orders, amount, MONEY, approx)
    # A grouping-free aggregate always yields exactly one row.
    return gm.select(F.col("_gmed").cast("double").alias("global_median"))


def clean_orders(raw: DataFrame, money_type=MONEY, approx: bool = False) -> DataFrame:
    """Raw order rows to cleaned rows: one per row that has an id.

    Null tokens become null; rows without both ids drop; dates parse by the
    fixed order forms; amounts are coerced and imputed; statuses map to their
    canonical spelling; ``order_year_month`` derives from the date.
    """
    require_columns(raw, ORDER_KEY_COLUMNS, "orders")
    df = drop_keyless_orders(normalize_null_tokens(raw))
    if "order_date" in df.columns:
        df = df.withColumn("order_date", parse_order_date("order_date"))
    if "amount" in df.columns:
        df = impute_amount(df, money_type=money_type, approx=approx)
    if "status" in df.columns:
        df = df.withColumn("status", normalize_status("status"))
    if "order_date" in df.columns:
        df = df.withColumn("order_year_month", year_month("order_date"))
    known = [f.name for f in CLEAN_ORDERS.fields if f.name in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def prepare_orders(raw: DataFrame, money_type=MONEY) -> DataFrame:
    """``clean_orders`` without the imputation: every step that looks at one
    row only.  ``amount`` is the coerced amount, null where it is missing or
    not a number; incremental jobs fill it later from medians kept as state.
    """
    require_columns(raw, ORDER_KEY_COLUMNS, "orders")
    df = drop_keyless_orders(normalize_null_tokens(raw))
    if "order_date" in df.columns:
        df = df.withColumn("order_date", parse_order_date("order_date"))
    if "amount" in df.columns:
        df = df.withColumn("amount", coerce_amount("amount", money_type))
    if "status" in df.columns:
        df = df.withColumn("status", normalize_status("status"))
    if "order_date" in df.columns:
        df = df.withColumn("order_year_month", year_month("order_date"))
    known = [f.name for f in CLEAN_ORDERS.fields if f.name in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])
