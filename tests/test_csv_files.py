"""CSV input and output files: headers, faults, line breaks and exact read-back."""

from __future__ import annotations

import json
import os

import pytest

from tallyworks.plans import jobs
from tallyworks.plans import queries as Q
from tallyworks.sources import tables
from tallyworks.sources.csv_export import EmptyInputError, read_customer_exports


def put(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        file.write(text)


def test_needed_columns_may_stand_far_right(spark, tmp_path):
    more = [f"extra{i}" for i in range(99)]
    put(tmp_path, "customers_1.csv", ",".join([*more, "name", "customer_id"]) + "\n" + "," * 99 + "Ada,5\n")
    put(tmp_path, "customers_2.csv", "customer_id,name\n6,Bo\n")
    rows = read_customer_exports(spark, str(tmp_path)).collect()
    assert sorted((r.customer_id, r.name) for r in rows) == [(5, "Ada"), (6, "Bo")]


def test_line_breaks_inside_quotes_belong_to_the_value(spark, tmp_path):
    put(tmp_path, "customers_1.csv", 'name,customer_id\n"A\nB ""x"", C",1\n"\r\nD\r",2\n\nplain,3\n')
    rows = read_customer_exports(spark, str(tmp_path), multi_line=True).collect()
    assert sorted((r.customer_id, r.name) for r in rows) == [(1, 'A\nB "x", C'), (2, "\r\nD\r"), (3, "plain")]


def test_faulty_input_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_customer_exports(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        read_customer_exports(spark, str(tmp_path))
    put(tmp_path, "customers_1.csv", "customer_id,name\nseven,Ada\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_customer_exports(spark, str(tmp_path)).collect()
    put(tmp_path, "customers_2.csv", "")
    with pytest.raises(EmptyInputError):
        read_customer_exports(spark, str(tmp_path))


def test_jobs_replace_earlier_output(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    customers, orders, products = (read(spark, folder) for read in (tables.read_customers, tables.read_orders, tables.read_products))
    jobs.clean_job(spark, customers.limit(5), orders.limit(5), out)
    counts = [sorted(map(tuple, jobs.clean_job(spark, customers, orders, out).collect())) for _ in range(2)]
    assert counts[0] == counts[1] and dict(counts[0])["orders_clean"] == Q.clean_orders(spark, folder).count()
    reports_written = [sorted(map(tuple, jobs.analyze_job(spark, out, products, out).collect())) for _ in range(2)]
    assert reports_written[0] == reports_written[1]


def test_approximate_queries_stay_near_the_exact_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r[0]: r[1] for r in Q.customers_by_region(spark, folder).collect()}
    near = {r[0]: r[1] for r in Q.approx_customers_by_region(spark, folder).collect()}
    assert exact.keys() == near.keys() and all(abs(near[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
    median, guess = (q(spark, folder).first()[0] for q in (Q.global_amount_median, Q.approx_global_median))
    assert abs(guess - median) <= 0.02 * median
    filled, guessed = ({(r.order_id, r.fill) for r in q(spark, folder).collect()} for q in (Q.impute_amount, Q.impute_amount_approx))
    assert filled == guessed


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_both_readers_agree_on_files_without_quoted_line_breaks(spark, tmp_path, end):
    lines = [
        "", "customer_id,name,email,region", '1,5" pipe,a@b.c,North', '2,a "b" c,"x, ""y""",', '3,"","" z,East', "", "4,short", '5,"open quote, to the end of the field",b,c,surplus',
        '6, "not quoted",d,e', '7,"q" after,f,g', '8,",",",,",""""', ",,,", '9,it""s,h,"i"',
    ]
    put(tmp_path, "customers_1.csv", end.join(lines) + end)
    put(tmp_path, "customers_2.csv", end.join(['name,customer_id', 'last 3",10']))
    by_line, whole = (sorted(map(tuple, read_customer_exports(spark, str(tmp_path), multi_line=how).collect()), key=repr) for how in (False, True))
    assert by_line == whole and len(whole) == 11
    assert ("customers_1.csv", 1, '5" pipe', "a@b.c", "North", None) in whole and ("customers_2.csv", 10, 'last 3"', None, None, None) in whole


def test_long_records_with_many_quotes_are_read_whole(spark, tmp_path):
    value = 'a "quoted" word,\n' * 20_000
    put(tmp_path, "customers_1.csv", 'customer_id,name\r\n1,"' + value.replace('"', '""') + '"\r\n2,next\r\n')
    rows = read_customer_exports(spark, str(tmp_path), multi_line=True).collect()
    assert sorted((r.customer_id, r.name) for r in rows) == [(1, value), (2, "next")]
