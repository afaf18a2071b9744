"""Linked accounts, repeated orders, misspelt products and active buyers against plain Python. All names and addresses are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from compare import diff, duck_connection, duck_rows, spark_rows
from tallyworks.operators import activity, suspects
from tallyworks.operators.graph import connected
from tallyworks.plans import queries as Q
from tallyworks.plans.reference_sql import reference_sql
from tallyworks.sources import tables


def groups_of(pairs):
    """Smallest member of the group of every node, by following links."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


def test_long_chains_and_hubs_end_in_one_group(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000 + pick.randrange(300), 5000 + pick.randrange(300)) for _ in range(150)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_of([(a, b) for a, b in links if a != b])
    assert connected(spark.createDataFrame([], "a string, b string")).collect() == []


def test_accounts_that_share_addresses(spark):
    one = [(i, f"Box{i}@shop.example ") for i in range(30)] + [(i + 1, f"box{i}@SHOP.example") for i in range(0, 30, 2)] + [(None, "box1@shop.example"), (7, None)]
    two = [(i + 2, f"box{i}@shop.example") for i in range(1, 20, 2)] + [(90, "no-email"), (91, "no-email"), (92, "solo@x.example"), (92, "solo@x.example"), (50, "box50@x.example")]
    schema = "customer_id long, email string"
    addresses = suspects.contact_addresses(*(spark.createDataFrame(rows, schema) for rows in (one, two)))
    spend = [(1, Decimal("2.50")), (1, Decimal("1.00")), (3, None), (92, Decimal("9.00")), (None, Decimal("5.00"))]
    found = suspects.contact_conflicts(addresses, spark.createDataFrame(spend, "customer_id long, amount decimal(18,4)")).collect()
    holders = defaultdict(set)
    for account, email in one + two:
        if account is not None and email and "@" in email:
            holders[email.strip().lower()].add(account)
    root = groups_of([(min(held), account) for held in holders.values() for account in held if account != min(held)])
    assert {r.customer_id: r.group_id for r in found} == root and 92 not in root
    for r in found:
        members = [a for a in root if root[a] == r.group_id]
        mine = [held for held in holders.values() if r.customer_id in held and len(held) > 1]
        assert (r.group_accounts, r.shared_addresses, r.largest_address) == (len(members), len(mine), max(map(len, mine)))
        assert (r.completed_spend, r.group_spend) == (3.5 if r.customer_id == 1 else 0.0, 3.5 if 1 in members else 0.0)


def test_orders_placed_twice(spark):
    noon = datetime(2024, 5, 1, 12)

    def row(order_id, minutes, customer=1, product="Mug", amount="5.00"):
        return (order_id, customer, product, amount, noon + timedelta(minutes=minutes))

    rows = [
        row(1, 0), row(1, 3), row(2, 9.5), row(3, 19.5), row(4, 29.6),  # a chain of three, then one too late; order 1 was delivered twice
        row(5, 0, customer=2), row(6, 0, customer=2, amount=" 5"), row(7, 0, customer=2, amount="5.01"), row(8, 11, customer=2),
        row(9, 0, customer=None), row(10, 0, customer=None), row(None, 0, customer=3), row(None, 1, customer=3),
        row(11, 0, customer=4, amount="N/A"), row(12, 0, customer=4, amount="N/A"), row(13, 0, 5, "NA"), row(14, 0, 5, "NA"),
    ]
    table = spark.createDataFrame(rows, "order_id long, customer_id long, product string, amount string, ingested_at timestamp_ntz")
    found = sorted(suspects.duplicate_orders(table).collect())
    assert [(r.customer_id, r.first_order_id, r.orders, r.amount_at_risk, r.last_at) for r in found] == [
        (1, 1, 3, 10.0, noon + timedelta(minutes=19.5)), (2, 5, 2, 5.0, noon)
    ]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_products_find_their_catalog_rows(spark):
    pick = random.Random(4)
    catalog = ["Lunar Fork", "Lunar Cork", "Mug", "Jars", "Kettle 12", "Kettle 13", "Tray S", "Tray M", None, " Harbor Mirror", "a" * 300]
    catalog += ["".join(pick.choice("ab ") for _ in range(pick.randrange(3, 12))).strip() or "b" for _ in range(60)]
    names = ["lunar  fork", "Lunar Bork", "Mugs", "Jrs", "Ketle 12", "Kettle 14", "Trey S", "harbormirrow", "a" * 298, "Lunar Fork", "zz", None]
    names += ["".join(pick.choice("ab ") for _ in range(pick.randrange(2, 13))) for _ in range(80)]
    products = spark.createDataFrame([(i, name, "x", 1.0) for i, name in enumerate(catalog)], "product_id long, product_name string, category string, unit_price double")
    orders = spark.createDataFrame([(name, status, Decimal(3)) for name in names for status in ("completed", "pending")], "product string, status string, amount decimal(18,4)")
    found = defaultdict(set)
    for r in suspects.product_name_matches(orders, products).collect():
        found[r["product"]].add((r.product_id, r.edits))
        assert (r.order_rows, r.missing_revenue) == (2 * names.count(r["product"]), 3.0 * names.count(r["product"]))

    def fixed(name):
        return [word for word in name.replace("(", " ").split() if len(word) == 1 or any(map(str.isdigit, word))]

    expected = {}
    for name in set(names) - {None} - set(catalog):
        plain = name.strip().lower()
        near = [(edits(plain, other.strip().lower()), i, len(other.strip())) for i, other in enumerate(catalog) if other and fixed(plain) == fixed(other.strip().lower())]
        near = [(n, i) for n, i, length in near if n <= (2 if length >= 8 else 1 if length >= 4 else 0)]
        if near:
            expected[name] = {(i, n) for n, i in near if n == min(near)[0]}
    assert found == expected and found["Ketle 12"] == {(4, 1)} and "Kettle 14" not in found


def test_buyers_stay_active_for_the_given_days(spark):
    first = date(2024, 1, 1)
    bought = [(1, 0), (1, 2), (1, 2), (2, 2), (2, 9), (3, 12), (None, 1), (1, None)]
    rows = [(who, None if day is None else first + timedelta(days=day)) for who, day in bought]
    found = activity.rolling_active_customers(spark.createDataFrame(rows, "customer_id long, order_date date"), days=3).collect()
    expected = [len({who for who, day in bought if None not in (who, day) and at - 3 < day <= at}) for at in range(13)]
    assert [r.active_customers for r in sorted(found)] == expected
    assert activity.rolling_active_customers(spark.createDataFrame([], "customer_id long, order_date date")).collect() == []


def test_activity_queries_match_sql_on_odd_tables(spark, data_root):
    folder, sql = os.path.join(data_root, "odd"), reference_sql()
    duck = duck_connection(folder)
    for name in ("revenue_cube", "rolling_active_customers", "user_sessions", "purchase_funnel"):
        assert diff(spark_rows(getattr(Q, name)(spark, folder)), duck_rows(duck, sql[name])) == "", name


def test_contact_conflicts_of_the_given_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = Q.customer_contact_conflicts(spark, folder).collect()
    given = suspects.contact_addresses(tables.read_customers(spark, folder), tables.read_table(spark, folder, "customer_contacts")).collect()
    least = {}
    for r in given:
        least[r.email] = min(least.get(r.email, r.customer_id), r.customer_id)
    links = [(least[r.email], r.customer_id) for r in given if r.customer_id != least[r.email]]
    assert {r.customer_id: r.group_id for r in found} == groups_of(links) and links
