"""Accounts, orders and product names that probably mean the same thing twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import coerce_amount
from tallyworks.functions.text import email_is_valid, null_token, strip_ws
from tallyworks.operators.activity import numbered_bursts
from tallyworks.operators.graph import connected
from tallyworks.plans.workspace import cut_lineage


def contact_addresses(*sources: DataFrame) -> DataFrame:
    """Distinct ``customer_id, email`` of all ``sources``, addresses cleaned; rows without an id or a valid address are left out."""
    given = None
    for source in sources:
        rows = source.select("customer_id", F.lower(strip_ws(null_token("email"))).alias("email"))
        given = rows if given is None else given.unionByName(rows)
    return given.where(F.col("customer_id").isNotNull() & email_is_valid("email")).distinct()


def contact_conflicts(addresses: DataFrame, completed: DataFrame) -> DataFrame:
    """Accounts that share an address with others, directly or through further accounts, with their spend.

    ``addresses`` come from ``contact_addresses``; ``completed`` are completed orders (customer_id, amount).  One row per
    account: ``group_id`` is the smallest account of its group, ``group_accounts`` the group's size, ``shared_addresses`` how many of its
    addresses other accounts gave too, ``largest_address`` the most accounts behind one of them (a high figure points to a front desk
    rather than to one person), and ``completed_spend`` and ``group_spend`` what the account and the group spent.

    Accounts link to the smallest account of each address, so an address of many accounts makes as many links, not pairs.
    """
    given = cut_lineage(addresses)
    shared = given.groupBy("email").agg(F.min("customer_id").alias("_low"), F.count(F.lit(1)).alias("_accounts")).where(F.col("_accounts") > 1)
    links = cut_lineage(given.join(shared, "email"))
    groups = connected(links.select(F.col("_low").alias("a"), F.col("customer_id").alias("b")))
    own = links.groupBy("customer_id").agg(F.count(F.lit(1)).alias("shared_addresses"), F.max("_accounts").alias("largest_address"))
    spend = completed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("amount").alias("_spend"))
    accounts = cut_lineage(
        own.join(groups.select(F.col("node").alias("customer_id"), F.col("root").alias("group_id")), "customer_id")
        .join(spend, "customer_id", "left").withColumn("_spend", F.coalesce("_spend", F.lit(0).cast("decimal(28,4)")))
    )
    totals = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_accounts"), F.sum("_spend").cast("double").alias("group_spend"))
    return accounts.join(totals, "group_id").select(
        "customer_id", "group_id", "group_accounts", "shared_addresses", "largest_address", F.col("_spend").cast("double").alias("completed_spend"), "group_spend"
    )


def duplicate_orders(raw: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Orders that a customer probably placed twice: same product and amount, different order ids, one soon after the other.

    An order arrives with the first of its rows; files loaded again and corrections do not count.  Orders that
    follow each other by at most ``within`` form one burst.  One row per burst of two orders or more: ``customer_id,
    product, amount, first_at, last_at, first_order_id`` (the smallest id), ``orders`` and ``amount_at_risk``, the
    amount of all but one of them.  Rows without an order id, customer, product or readable amount are left out.
    """
    what = ["customer_id", "product", "amount"]
    rows = raw.select("order_id", "customer_id", null_token("product").alias("product"), coerce_amount(null_token("amount")).alias("amount"), "ingested_at")
    orders = rows.dropna(subset=["order_id", *what]).groupBy("order_id", *what).agg(F.min("ingested_at").alias("_at"))
    minutes = orders.groupBy(*what, F.date_trunc("minute", "_at").alias("_minute")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.min("order_id").alias("_id"), F.count(F.lit(1)).alias("_orders")
    )
    bursts = numbered_bursts(minutes, what, within)
    return (
        bursts.groupBy(*what, "_burst")
        .agg(F.min("_first").alias("first_at"), F.max("_last").alias("last_at"), F.min("_id").alias("first_order_id"), F.sum("_orders").alias("orders"))
        .where("orders > 1").drop("_burst")
        .withColumn("amount_at_risk", (F.col("amount") * (F.col("orders") - 1)).cast("double"))
    )


def _edits_allowed(length: Column) -> Column:
    return F.when(length >= 8, 2).when(length >= 4, 1).otherwise(0)


def _pieces(length: Column) -> Column:
    """How a name of ``length`` characters is cut: one piece more than edits are allowed, so one piece survives them."""
    count = _edits_allowed(length) + 1
    return F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.struct(i.alias("number"), F.floor(i * length / count).alias("start"), (F.floor((i + 1) * length / count) - F.floor(i * length / count)).alias("size")),
    )


def _fixed_words(name: Column) -> Column:
    """Words that tell products apart however small the difference: sizes of one letter, and whatever holds a digit."""
    return F.regexp_extract_all(name, F.lit(r"(?<!\w)(?:\w*\d\w*|\w)(?!\w)"), F.lit(0))


def product_name_matches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog products that a misspelt product name probably means.

    Names in ``orders`` (cleaned) that the catalog lacks are compared without case and outer white space.  A catalog name matches within
    two edits, one for names under eight characters and none under four, if sizes and numbers in it are the same; only the
    closest names count.  One row per name and catalog row: ``product, product_id, product_name, category, edits, order_rows`` and
    ``missing_revenue`` (of completed orders).  Names without a match have no row.

    A catalog name is cut into one piece more than it allows edits.  A name within reach holds one of the pieces
    unchanged, at most that many places off, so names are joined on pieces and only what meets is measured.
    """
    plain = F.lower(strip_ws("product_name"))
    catalog = products.where(F.col("product_name").isNotNull()).select("product_id", "product_name", "category", plain.alias("_plain"))
    sold = orders.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("order_rows"), F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("amount"))).cast("double"), F.lit(0.0)).alias("missing_revenue")
    )
    missing = cut_lineage(sold.join(catalog.select(F.col("product_name").alias("product")).distinct(), "product", "left_anti").withColumn("_name", F.lower(strip_ws("product"))))

    index = catalog.select("_plain", F.length("_plain").alias("_length")).distinct().select("*", F.inline(_pieces(F.col("_length"))))
    index = index.select("_plain", "_length", "number", F.substring("_plain", F.col("start") + 1, F.col("size")).alias("_piece"))
    length = F.length("_name")
    tries = (
        missing.select("_name", F.explode(F.sequence(F.greatest(length - 2, F.lit(0)), length + 2)).alias("_length")).distinct()
        .where(F.abs(F.col("_length") - length) <= _edits_allowed(F.col("_length")))
        .select("*", F.inline(_pieces(F.col("_length"))), _edits_allowed(F.col("_length")).alias("_edits"))
        .select("*", F.explode(F.sequence(F.greatest(F.col("start") - F.col("_edits"), F.lit(0)), F.col("start") + F.col("_edits"))).alias("_at"))
        .select("_name", "_length", "number", "_edits", F.substring("_name", F.col("_at") + 1, F.col("size")).alias("_piece")).distinct()
    )
    met = tries.join(index, ["_length", "number", "_piece"]).select("_name", "_plain", "_edits").distinct()
    near = met.where(_fixed_words(F.col("_name")) == _fixed_words(F.col("_plain"))).withColumn("edits", F.levenshtein("_name", "_plain"))
    near = near.where(F.col("edits") <= F.col("_edits"))
    closest = near.groupBy("_name").agg(F.min("edits").alias("edits"))
    return (
        missing.join(near.join(closest, ["_name", "edits"]), "_name").join(catalog, "_plain")
        .select("product", "product_id", "product_name", "category", "edits", "order_rows", "missing_revenue")
    )
