"""Batch jobs: clean, analyze, export, and the end-to-end refresh.

Jobs are the only code that writes.  Each writes its outputs with
``overwrite``, so a rerun (also after a stop part-way) replaces whatever an
earlier run left and gives the same output.  Large intermediate results are
written to a staging folder inside the output folder and read back: that
cuts the lineage (a lost executor recomputes from the staged table, not
from the raw scan) and stops the reports from re-running the cleaning.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import clean_customers, clean_orders
from tallyworks.operators.enrich import add_catalog, completed_orders, join_orders_customers
from tallyworks.operators.marts import category_performance, monthly_revenue, regional_analysis, top_customers
from tallyworks.operators.quality import cleaning_report, flag_orders
from tallyworks.schemas import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CLEANING_REPORT,
    ORDER_KEY_COLUMNS,
    REPORT_ORDER,
    REPORTS,
    conform,
    require_columns,
)
from tallyworks.sources.reports import (
    output_path,
    read_csv,
    write_csv,
    write_json_lines,
    write_parquet,
)

CLEANED = ("customers_clean", "orders_clean")
REPORT_NAMES = tuple(REPORTS)

# Columns the analysis needs from each cleaned table.
ANALYSIS_ORDER_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "status", "order_year_month")
ANALYSIS_CUSTOMER_COLUMNS = ("customer_id", "name", "region")
ANALYSIS_PRODUCT_COLUMNS = ("product_id", "product_name", "category")


def _manifest(spark: SparkSession, counts: list[tuple[str, DataFrame]], value: str) -> DataFrame:
    """(output_name, value) rows, one count per written output."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias(value)).select(F.lit(n).alias("output_name"), value) for n, df in counts]
    return reduce(DataFrame.unionByName, parts)


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "json":
        write_json_lines(df, path)
    else:
        write_parquet(df, path)


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return conform(spark.read.parquet(path), schema)


def clean_tables(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, out_dir: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Clean both tables, write them and read them back with declared types."""
    require_columns(raw_orders, ORDER_KEY_COLUMNS, "orders")
    require_columns(raw_customers, ("customer_id",), "customers")
    cleaned = {"customers_clean": clean_customers(raw_customers), "orders_clean": clean_orders(raw_orders)}
    schemas = {"customers_clean": CLEAN_CUSTOMERS, "orders_clean": CLEAN_ORDERS}
    out = {}
    for name, df in cleaned.items():
        path = output_path(out_dir, name)
        _write(df, path, fmt)
        out[name] = _read(spark, path, schemas[name], fmt)
    return out


def clean_job(spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, out_dir: str) -> DataFrame:
    """Clean customers and orders; write both and the cleaning report.

    Returns (output_name, row_count) per written output.  Fails before
    writing anything when orders lack an id column.
    """
    written = clean_tables(spark, raw_customers, raw_orders, out_dir)
    report = cleaning_report(raw_customers, written["customers_clean"], "customers", True).unionByName(
        cleaning_report(raw_orders, written["orders_clean"], "orders", False)
    )
    path = output_path(out_dir, "cleaning_report")
    write_parquet(report, path)
    stored = conform(spark.read.parquet(path), CLEANING_REPORT)
    return _manifest(spark, [*written.items(), ("cleaning_report", stored)], "row_count")


def read_cleaned(spark: SparkSession, clean_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """The cleaned tables with their declared types; fails naming a column
    the analysis needs when it is absent."""
    customers = _read(spark, output_path(clean_dir, "customers_clean"), CLEAN_CUSTOMERS, fmt)
    orders = _read(spark, output_path(clean_dir, "orders_clean"), CLEAN_ORDERS, fmt)
    require_columns(customers, ANALYSIS_CUSTOMER_COLUMNS, "customers_clean")
    require_columns(orders, ANALYSIS_ORDER_COLUMNS, "orders_clean")
    return customers, orders


def build_reports(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, products: DataFrame, out_dir: str, fmt: str
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Stage the enriched orders, write the four reports, and return them read
    back together with the orders-with-customers join and the staged table.

    Only the enriched table is staged: the four reports read it.  The
    orders-with-customers join is returned lazily; the audit that reads it
    needs two columns, so column pruning keeps that re-run narrow instead of
    writing a second full copy of the order table."""
    require_columns(products, ANALYSIS_PRODUCT_COLUMNS, "products")
    staging = output_path(out_dir, "_staging")
    oc = join_orders_customers(orders, customers)
    enriched_path = output_path(staging, "enriched_orders")
    write_parquet(add_catalog(oc, products), enriched_path)
    enriched = spark.read.parquet(enriched_path)
    reports = {
        "monthly_revenue": monthly_revenue(enriched),
        "top_customers": top_customers(enriched),
        "category_performance": category_performance(enriched),
        "regional_analysis": regional_analysis(customers, enriched),
    }
    stored = {}
    for name, df in reports.items():
        path = output_path(out_dir, name)
        # Reports are small (one row per month, category, region or top
        # customer), so the ordering sort is cheap; the files read in order.
        ordered = df.orderBy(*REPORT_ORDER[name]).select(*REPORTS[name].fieldNames())
        _write(ordered, path, fmt)
        stored[name] = _read(spark, path, REPORTS[name], fmt)
    return stored, oc, enriched


def analyze_job(spark: SparkSession, clean_dir: str, products: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Join the cleaned tables to the catalog, audit unmatched rows and write
    the four reports.  Returns (output_name, value): each report's row count,
    orders_without_customer and orders_without_product."""
    customers, orders = read_cleaned(spark, clean_dir)
    stored, oc, enriched = build_reports(spark, customers, orders, products, out_dir, fmt)
    counts = _manifest(spark, list(stored.items()), "value")
    audits = oc.agg(F.count_if(F.col("name").isNull()).cast("long").alias("value")).select(
        F.lit("orders_without_customer").alias("output_name"), "value"
    ).unionByName(
        enriched.agg(F.count_if(F.col("product_id").isNull()).cast("long").alias("value")).select(
            F.lit("orders_without_product").alias("output_name"), "value"
        )
    )
    return counts.unionByName(audits)


def export_all(
    spark: SparkSession,
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    products: DataFrame,
    out_dir: str,
    fmt: str = "csv",
    include_cleaned: bool = True,
) -> DataFrame:
    """Clean, analyze and write the cleaned tables and four reports in
    ``fmt``.  Returns (output_name, row_count) counted from what was written.

    The reports count completed orders and show no contact details, and no audit
    reads the joined rows here, so other orders and columns drop out before the joins."""
    written = clean_tables(spark, raw_customers, raw_orders, out_dir, fmt="csv" if fmt == "csv" else "parquet")
    customers = written["customers_clean"].select(*ANALYSIS_CUSTOMER_COLUMNS)
    completed = completed_orders(written["orders_clean"])
    stored, _, _ = build_reports(spark, customers, completed, products, out_dir, fmt)
    outputs = [*written.items()] if include_cleaned else []
    return _manifest(spark, [*outputs, *stored.items()], "row_count")


def full_refresh(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Ingested CSV rows to the two cleaned tables and four reports, as CSV.

    The ingested rows are first staged as Parquet: parsing CSV text is the
    costliest step and the cleaning reads its input several times (medians,
    dedup), so staging parses each line once and cuts the lineage there."""
    staging = output_path(out_dir, "_staging")
    staged = {}
    for name, df in (("raw_customers", raw_customers), ("raw_orders", raw_orders)):
        path = output_path(staging, name)
        write_parquet(df, path)
        staged[name] = spark.read.parquet(path)
    return export_all(spark, staged["raw_customers"], staged["raw_orders"], products, out_dir, fmt="csv")


def quarantine_job(spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Write raw order rows to ``accepted`` and ``quarantined`` tables and return the quarantined ones.

    The rows are checked and written in one pass, laid out by verdict: ``out_dir/verdict=accepted`` and
    ``out_dir/verdict=quarantined``.  A later run replaces both.
    """
    flagged = flag_orders(orders, customers, products)
    flags = [F.col(c) for c in flagged.columns if c not in orders.columns]
    verdict = F.when(reduce(or_, flags), "quarantined").otherwise("accepted")
    flagged.withColumn("verdict", verdict).write.mode("overwrite").partitionBy("verdict").parquet(out_dir)
    stored = spark.read.schema(flagged.schema.add("verdict", "string")).parquet(out_dir)
    return stored.where(F.col("verdict") == "quarantined").drop("verdict")
