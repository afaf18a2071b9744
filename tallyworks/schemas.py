"""Declared schemas of the raw inputs, the cleaned tables and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

CLEAN_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("signup_date", T.TimestampNTZType()),
        T.StructField("is_valid_email", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CLEAN_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_year_month", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

MONTHLY_REVENUE = T.StructType(
    [
        T.StructField("order_year_month", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

TOP_CUSTOMERS = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("churned", T.BooleanType()),
    ]
)

CATEGORY_PERFORMANCE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("average_order_value", T.DoubleType()),
        T.StructField("number_of_orders", T.LongType()),
    ]
)

REGIONAL_ANALYSIS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("number_of_customers", T.LongType()),
        T.StructField("number_of_orders", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_revenue_per_customer", T.DoubleType()),
    ]
)

CLEANING_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

# The four reports the analysis writes, by name.
REPORTS = {
    "monthly_revenue": MONTHLY_REVENUE,
    "top_customers": TOP_CUSTOMERS,
    "category_performance": CATEGORY_PERFORMANCE,
    "regional_analysis": REGIONAL_ANALYSIS,
}

# Row order of each written report: months, categories and regions by key;
# the top list by spend, largest first, ties to the smaller id.
REPORT_ORDER = {
    "monthly_revenue": ("order_year_month",),
    "top_customers": ("position",),
    "category_performance": ("category",),
    "regional_analysis": ("region",),
}

# Columns without which orders cannot be cleaned at all.
ORDER_KEY_COLUMNS = ("order_id", "customer_id")


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, columns, table: str) -> None:
    """Raise ``MissingColumnError`` naming the first absent column."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise MissingColumnError(f"{table} lacks required column '{name}'")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, cast to their declared types.

    Columns absent from ``df`` are left out, so optional columns stay
    optional; extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
    )
