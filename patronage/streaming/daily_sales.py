"""Daily sales kept current from the line stream, late lines included.

Distinct counts cannot be merged from daily totals, so the stream keeps the few
columns of each usable line that sales need.  Daily figures are an aggregate over
them: a line that arrives weeks late just adds to its day, and no watermark drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import flags
from patronage.sources.tables import INVOICE_LINES_SCHEMA
from patronage.streaming.sinks import append_stream

SALES_SCHEMA = "day date, invoice_no string, customer_id long, revenue decimal(33,4)"


def run_daily_sales_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, max_files_per_trigger: int = 32, max_batches: int | None = None
) -> None:
    """Add the sales of all available line files, oldest first, to the table in ``table_dir``."""
    stream = spark.readStream.schema(INVOICE_LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    sales = stream.where(flags.is_usable()).select(F.to_date("invoice_date").alias("day"), "invoice_no", "customer_id", flags.revenue().alias("revenue"))
    append_stream(sales, table_dir, checkpoint, max_batches=max_batches)


def read_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per invoice day: revenue, distinct invoices and customers, and lines."""
    sales = spark.read.schema(SALES_SCHEMA).parquet(table_dir)
    return sales.groupBy("day").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count("*").alias("lines"),
    )
