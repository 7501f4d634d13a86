"""Reading the warehouse tables.

Tables are Parquet folders or files named after the table inside one data
directory.  Schemas are declared, never inferred, so a drifting upstream
type fails loudly instead of silently changing the model inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

RETAIL_CSV_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "retail_csv_rows": RETAIL_CSV_ROWS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``name.parquet`` or a folder ``name``)."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in data_dir:
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table, with its declared schema where one exists."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")
