"""A per-customer purchase summary kept current by merging each day's lines.

The summary is keyed by customer.  Minimum and maximum dates, line counts
and revenue merge by ``min``/``max``/``+``; distinct invoice and product
counts cannot, so the merge keeps the (customer, invoice) and (customer,
product) keys already seen and counts only new ones.  The ingestion days that
were merged are kept with the summary, so a repeated day changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions import flags
from patronage.session import stable
from patronage.sources import loads
from patronage.sources.tables import INVOICE_LINES_SCHEMA

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_purchase", T.TimestampNTZType()),
        T.StructField("last_purchase", T.TimestampNTZType()),
        T.StructField("n_orders", T.LongType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 4)),
        T.StructField("n_products", T.LongType()),
    ]
)


def merge_lines(summary: DataFrame, invoices_seen: DataFrame, products_seen: DataFrame, lines: DataFrame):
    """Merge a batch of lines into the summary; returns ``(summary, new_invoice_keys, new_product_keys)``."""
    counted = lines.where(flags.is_usable()).withColumn("revenue", flags.revenue())
    # only keys of customers in this batch can collide: narrow the history first,
    # so the shuffle of the anti-join follows the batch, not all keys seen so far
    batch_customers = counted.select("customer_id").distinct()
    inv_seen = invoices_seen.join(batch_customers, "customer_id", "left_semi")
    prod_seen = products_seen.join(batch_customers, "customer_id", "left_semi")
    inv = counted.select("customer_id", "invoice_no").distinct().join(inv_seen, ["customer_id", "invoice_no"], "left_anti")
    prod = counted.select("customer_id", "stock_code").distinct().join(prod_seen, ["customer_id", "stock_code"], "left_anti")
    inc = (
        counted.groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("f"),
            F.max("invoice_date").alias("l"),
            F.count(F.lit(1)).alias("nl"),
            F.sum("revenue").alias("rv"),
        )
        .join(inv.groupBy("customer_id").agg(F.count(F.lit(1)).alias("no")), "customer_id", "left")
        .join(prod.groupBy("customer_id").agg(F.count(F.lit(1)).alias("np")), "customer_id", "left")
    )
    merged = summary.join(inc, "customer_id", "full").select(
        "customer_id",
        F.least("first_purchase", "f").alias("first_purchase"),
        F.greatest("last_purchase", "l").alias("last_purchase"),
        (F.coalesce("n_orders", F.lit(0)) + F.coalesce("no", F.lit(0))).cast("bigint").alias("n_orders"),
        (F.coalesce("n_lines", F.lit(0)) + F.coalesce("nl", F.lit(0))).cast("bigint").alias("n_lines"),
        (F.coalesce("revenue", F.lit(0)) + F.coalesce("rv", F.lit(0))).cast("decimal(38,4)").alias("revenue"),
        (F.coalesce("n_products", F.lit(0)) + F.coalesce("np", F.lit(0))).cast("bigint").alias("n_products"),
    )
    return merged, inv, prod


# one table holds the summary of each merge and the keys that it has counted, told apart by ``kind``
STORE_SCHEMA = T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("key", T.StringType()), T.StructField("kind", T.StringType())])


class SummaryStore:
    """The summary and the ingestion days merged into it, below ``root``.

    A merge is one load (see ``sources.loads``): the new summary, the days, and
    the invoices and products seen for the first time.  It counts in full or not at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _rows(self, kind: str) -> DataFrame:
        return loads.read_loads(self.spark, self.root, STORE_SCHEMA).where(F.col("kind") == kind)

    def _seen(self, kind: str, column: str) -> DataFrame:
        return self._rows(kind).select("customer_id", F.col("key").alias(column))

    def days(self) -> DataFrame:
        """The ingestion days merged so far."""
        return self._rows("day").select(F.col("key").cast("date").alias("day"))

    def current(self) -> DataFrame:
        summary = self._rows("summary")
        newest = self._rows("day").agg(F.max("load")).first()[0]
        return summary.where(F.col("load") == F.lit(newest)).select(*SUMMARY_SCHEMA.names)

    def merge(self, lines: DataFrame) -> bool:
        """Merge the lines of all ingestion days that are not merged yet; the others change nothing.

        Sums and distinct counts don't depend on the order of days, so new days
        are merged in one go.  Each must be there in full.
        """
        day = F.to_date("ingested_at").alias("day")
        new = stable(lines.select(day).distinct().join(F.broadcast(self.days()), "day", "left_anti"))
        if new.isEmpty():
            return False
        fresh = lines.withColumn("day", day).join(F.broadcast(new), "day", "left_semi")
        summary, invoices, products = merge_lines(self.current(), self._seen("invoice", "invoice_no"), self._seen("product", "stock_code"), fresh)
        parts = {
            "summary": summary,
            "invoice": invoices.withColumnRenamed("invoice_no", "key"),
            "product": products.withColumnRenamed("stock_code", "key"),
            "day": new.select(F.col("day").cast("string").alias("key")),
        }
        rows = [part.withColumn("kind", F.lit(kind)) for kind, part in parts.items()]
        loads.write_load(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows), self.root, ("kind",))
        return True


def run_summary_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str, max_files_per_trigger: int = 64) -> SummaryStore:
    """Merge line files as they arrive, one file for each ingestion day.

    A day that is delivered again, also in another file, is skipped.
    """
    store = SummaryStore(spark, store_root)
    stream = spark.readStream.schema(INVOICE_LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()
    return store
