"""Small input tables built in the tests.

The edge tables hold the awkward cases the cleaning rules exist for: null
and repeated ids, unparseable dates, bad amounts, a product listed twice in
the catalog, an unknown product, a customer without a name.  The names,
emails and addresses are made up for the tests.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyworks.schemas import PRODUCTS, RAW_CUSTOMERS, RAW_ORDERS

EDGE_CUSTOMERS = """customer_id,name,email,region,signup_date
1,Ann,ann@example.com,North,2024-03-01
1,Ann Old,OLD@EXAMPLE.COM,North,garbage
2,Ben,b.en@localhost,South,01/02/2024
3,,c@example.com,South,2024-01-05
4,Dee,dee@localhost,East,13/02/2024
5,Eve,None,NA,2024-01-01
,Anon A,,West,2024-01-01
,Anon B,,West,2024-01-02
"""

EDGE_ORDERS = """order_id,customer_id,product,amount,order_date,status
1,1,A,10,2024-06-30,Done
2,2,A,20,1/4/2024,complete
3,4,A,,03-31-2024, COMPLETED
4,3,B,100,2024-05-01,completed
5,99,C,abc,2024-05-02,completed
6,1,,,2024/05/03,completed
7,2,,1000,2024-12-31,On Hold
,1,A,15,2024-06-01,completed
8,,Z,50,2024-06-02,completed
,,A,9999,2024-06-03,completed
"""

EDGE_PRODUCTS = """product_id,product_name,category,unit_price
1,A,Tools,1.0
2,B,Toys,1.0
3,B,Games,1.0
4,C,Tools,1.0
"""


def rows_from_csv(text: str, schema: T.StructType) -> list[tuple]:
    """Rows of a CSV text; an empty field is null, like a missing value in a
    delivered table.  Fields absent from the text are null."""
    reader = csv.DictReader(io.StringIO(text))
    out = []
    for rec in reader:
        row = []
        for f in schema.fields:
            v = rec.get(f.name)
            if v is None or v == "":
                row.append(None)
            elif isinstance(f.dataType, T.LongType):
                row.append(int(v))
            elif isinstance(f.dataType, T.DoubleType):
                row.append(float(v))
            else:
                row.append(v)
        out.append(tuple(row))
    return out


def _without(schema: T.StructType, names) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])


def edge_customers(spark: SparkSession) -> DataFrame:
    schema = _without(RAW_CUSTOMERS, {"loaded_at"})
    return spark.createDataFrame(rows_from_csv(EDGE_CUSTOMERS, schema), schema)


def edge_orders(spark: SparkSession) -> DataFrame:
    schema = _without(RAW_ORDERS, {"ingested_at", "source_file"})
    return spark.createDataFrame(rows_from_csv(EDGE_ORDERS, schema), schema)


def edge_products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows_from_csv(EDGE_PRODUCTS, PRODUCTS), PRODUCTS)


def frame(spark: SparkSession, text: str, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame(rows_from_csv(text, schema), schema)
