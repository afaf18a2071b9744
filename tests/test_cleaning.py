from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import edge_customers, edge_orders, frame
from tallyworks.operators import cleaning
from tallyworks.operators.medians import approx_median, exact_median
from tallyworks.schemas import RAW_CUSTOMERS, RAW_ORDERS, MissingColumnError


def by_id(rows, key="customer_id"):
    return {r[key]: r for r in rows}


def test_clean_customers_edge_rules(spark):
    out = cleaning.clean_customers(edge_customers(spark)).collect()
    assert len(out) == 6
    rows = by_id(out)
    # A missing or unparseable signup date beats any date; null ids are one key.
    assert rows[1]["name"] == "Ann Old" and rows[1]["signup_date"] is None
    assert rows[None]["name"] == "Anon B"
    assert rows[2]["signup_date"] == dt.datetime(2024, 1, 2)
    assert rows[4]["signup_date"] == dt.datetime(2024, 2, 13)
    valid = {k for k, r in rows.items() if r["is_valid_email"]}
    assert valid == {1, 2, 3}
    assert rows[5]["email"] is None and rows[5]["region"] == "Unknown"
    assert rows[1]["email"] == "old@example.com"


def test_later_record_replaces_the_whole_earlier_one(spark):
    rows = [
        (31, "Ines Roca", "ines@shop.example", "East", "03/09/2022", dt.datetime(2023, 5, 1)),
        (31, "\tInes R. ", "NO-MAIL", " \n", "2022-11-30", dt.datetime(2023, 4, 1)),
        (44, "Otto", " Otto@Mail.Example ", "West ", None, dt.datetime(2023, 4, 1)),
    ]
    out = {r["customer_id"]: r for r in cleaning.clean_customers(spark.createDataFrame(rows, RAW_CUSTOMERS)).collect()}
    # Nothing is filled in from the record that lost.
    assert (out[31]["name"], out[31]["email"], out[31]["region"], out[31]["is_valid_email"]) == ("Ines R.", "no-mail", "Unknown", False)
    assert (out[44]["email"], out[44]["region"], out[44]["is_valid_email"]) == ("otto@mail.example", "West", True)


def test_dedup_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        cid = rnd.choice([None, 1, 2, 3, 7, 7, 7, 8])
        date = rnd.choice([None, "2024-01-01", "2024-01-02", "garbage", "01/02/2024", "2023-12-31"])
        loaded = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 5))
        rows.append((cid, rnd.choice(["a", "b", None]), rnd.choice(["x@y.z", None]), rnd.choice(["N", "S"]), date, loaded))
    df = spark.createDataFrame(rows, RAW_CUSTOMERS)
    got = {r["customer_id"]: tuple(r) for r in cleaning.dedup_latest_customer(df).collect()}

    def parsed(s):
        for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
            try:
                return dt.datetime.strptime(s, fmt)
            except (TypeError, ValueError):
                pass
        return None

    def rank(r):
        p = parsed(r[4])
        key = [p is None, p or dt.datetime.min, r[5]]
        for v in (r[0], r[1], r[2], r[3], r[4], r[5]):
            key.append((v is not None, v if v is not None else ""))
        return key

    expected = {}
    for r in rows:
        if r[0] not in expected or rank(r) > rank(expected[r[0]]):
            expected[r[0]] = r
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_clean_orders_edge_rules(spark):
    out = cleaning.clean_orders(edge_orders(spark)).collect()
    assert len(out) == 9
    rows = {r["order_id"]: r for r in out if r["order_id"] is not None}
    assert rows[2]["order_date"] == dt.date(2024, 4, 1)
    assert rows[6]["order_date"] is None and rows[6]["order_year_month"] is None
    assert rows[7]["status"] == "on hold"
    assert rows[3]["amount"] == Decimal("15.0000")
    assert rows[5]["amount"] == Decimal("20.0000") and rows[6]["amount"] == Decimal("20.0000")
    assert rows[1]["order_year_month"] == "2024-06"
    assert {r["status"] for r in out} == {"completed", "on hold"}


def test_refunds_keep_their_sign_and_gaps_take_the_product_median(spark):
    text = (
        "order_id,customer_id,product,amount,order_date,status\n"
        "7,3,Lamp,-12.5,2023-7-4,REFUND\n8,3,Lamp,40,04/07/2023,In Progress\n9,,Lamp,n/a,07-04-2023,on hold\n"
    )
    out = sorted(cleaning.clean_orders(frame(spark, text, RAW_ORDERS)).collect(), key=lambda r: r["order_id"])
    assert [r["amount"] for r in out] == [Decimal("-12.5000"), Decimal("40.0000"), Decimal("13.7500")]
    assert {r["order_date"] for r in out} == {dt.date(2023, 7, 4)}
    assert [r["status"] for r in out][:2] == ["refunded", "pending"]


def test_impute_fill_labels(spark):
    df = cleaning.drop_keyless_orders(cleaning.normalize_null_tokens(edge_orders(spark)))
    out = cleaning.impute_amount(df, fill_column="fill").collect()
    fills = {r["order_id"]: r["fill"] for r in out if r["order_id"] is not None}
    assert fills[1] == "present" and fills[3] == "product" and fills[5] == "global" and fills[6] == "global"


def test_orders_meet_the_medians_without_a_shuffle_while_those_are_small(spark):
    """And get the same amounts when nothing may be broadcast, null products and repeated orders included."""
    def cleaned():
        return cleaning.clean_orders(edge_orders(spark).unionByName(edge_orders(spark)))

    plan = cleaned()._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)

    small = sorted(map(str, cleaned().collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, cleaned().collect())) == small
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_all_amounts_missing_stay_missing(spark):
    text = "order_id,customer_id,product,amount,order_date,status\n1,1,A,,2024-01-01,done\n2,1,B,x,2024-01-02,done\n"
    out = cleaning.clean_orders(frame(spark, text, RAW_ORDERS)).collect()
    assert [r["amount"] for r in out] == [None, None]


def test_missing_optional_columns(spark):
    customers = edge_customers(spark).drop("signup_date")
    assert cleaning.clean_customers(customers).count() == 8
    orders = edge_orders(spark).drop("product")
    out = {r["order_id"]: r["amount"] for r in cleaning.clean_orders(orders).collect() if r["order_id"]}
    # Present amounts: 10, 20, 100, 1000, 15, 50 -> median 35.
    assert out[3] == Decimal("35.0000") and out[5] == Decimal("35.0000")


def test_orders_need_both_id_columns(spark):
    with pytest.raises(MissingColumnError, match="order_id"):
        cleaning.clean_orders(edge_orders(spark).drop("order_id"))


def _exact(values):
    m = statistics.median(values)
    return Decimal(str(m)) if not isinstance(m, Decimal) else m


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force_with_a_hot_group(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(3000):
        group = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", "d"])
        v = Decimal(rnd.randint(-50000, 500000)) / 100 if rnd.random() > 0.05 else None
        rows.append((group, v))
    rows += [("tiny", Decimal("1.0000")), ("pair", Decimal("0.0001")), ("pair", Decimal("0.0002")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    got = {r["g"]: (r["median"], r["present_count"]) for r in exact_median(df, "v", ["g"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g][0] == _exact(vals), g
        assert got[g][1] == len(vals)
    overall = exact_median(df, "v").collect()[0]
    assert overall["median"] == _exact([v for _, v in rows if v is not None])


def test_exact_median_weighted_equals_unweighted(spark):
    rows = [("p", Decimal(v)) for v in ["1", "2", "2", "3", "9", "9", "9", "10"]]
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    tallied = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    a = exact_median(df, "v", ["g"]).collect()[0]["median"]
    b = exact_median(tallied, "v", ["g"], weight="w").collect()[0]["median"]
    assert a == b == Decimal("6.0")


def test_approx_median_rank_bound(spark):
    rnd = random.Random(5)
    vals = [Decimal(rnd.randint(0, 100000)) / 100 for _ in range(5000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v decimal(18,4)")
    m = approx_median(df, "v", ["g"]).collect()[0]["median"]
    ordered = sorted(vals)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == m]
    n = len(vals)
    assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_half_up_rounding_of_fills(spark):
    text = "order_id,customer_id,product,amount,order_date,status\n1,1,A,0.0001,2024-01-01,done\n2,1,A,0.0002,2024-01-01,done\n3,1,A,,2024-01-01,done\n"
    out = {r["order_id"]: r["amount"] for r in cleaning.clean_orders(frame(spark, text, RAW_ORDERS)).collect()}
    assert out[3] == Decimal("0.0002").quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
