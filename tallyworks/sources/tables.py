"""Readers of the raw input tables (Parquet) under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.schemas import PRODUCTS, RAW_CUSTOMERS, RAW_ORDERS, conform

ORDER_RECORDS = "order_records"
CUSTOMER_RECORDS = "customer_records"
PRODUCT_CATALOG = "product_catalog"
VIEW_REQUESTS = "view_requests"
EXPORT_LINES = "export_lines"
CUSTOMER_CONTACTS = "customer_contacts"
EVENTS = "events"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order records, columns cast by name to their declared types."""
    return conform(read_table(spark, folder, ORDER_RECORDS), RAW_ORDERS)


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, CUSTOMER_RECORDS), RAW_CUSTOMERS)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, PRODUCT_CATALOG), PRODUCTS)


def read_view_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VIEW_REQUESTS)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_LINES)
