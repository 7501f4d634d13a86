"""What orders were worth once returned units are taken off the purchases that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import as_timestamp
from patronage.operators.cleaning import usable_lines
from patronage.operators.orders import orders_from_lines

PRODUCT = ["customer_id", "stock_code"]


def returned_units(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Units taken off each sale: ``taken`` per customer, product, time, invoice and price.

    A return takes units off the latest sale of the product to the customer that has
    any left; on equal times the larger invoice number, then the higher price, goes
    first.  Sales thus form a stack.  With the stack's height (units bought and not yet
    returned, never below zero) known after each event, a sale keeps what the
    lowest later height leaves above the units beneath it.  Running sums and minima
    find that without walking through the events one by one.
    """
    returned = returns.groupBy(*PRODUCT, "invoice_date").agg(F.sum(-F.col("quantity")).alias("units"))
    last = returned.groupBy(*PRODUCT).agg(F.max("invoice_date").alias("last_return"))
    reached = sales.join(last, PRODUCT).where(F.col("invoice_date") <= F.col("last_return"))
    bought = reached.groupBy(*PRODUCT, "invoice_date", "invoice_no", "unit_price").agg(F.sum("quantity").alias("units"))
    events = bought.withColumn("is_return", F.lit(False)).unionByName(returned.withColumn("is_return", F.lit(True)), allowMissingColumns=True)
    order = ["invoice_date", "is_return", "invoice_no", "unit_price"]
    forward = Window.partitionBy(*PRODUCT).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy(*PRODUCT).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = events.withColumn("balance", F.sum(F.when(F.col("is_return"), -F.col("units")).otherwise(F.col("units"))).over(forward))
    heights = heights.withColumn("height", F.col("balance") - F.least(F.lit(0), F.min("balance").over(forward)))
    lowest = heights.withColumn("lowest", F.min("height").over(backward)).where(~F.col("is_return"))
    beneath = F.col("height") - F.col("units")
    taken = F.col("units") - F.greatest(F.lit(0), F.col("lowest") - beneath)
    return lowest.select(*PRODUCT, "invoice_date", "invoice_no", "unit_price", taken.alias("taken")).where("taken > 0")


def net_order_values(lines: DataFrame, cutoff) -> DataFrame:
    """Gross value, returned units and value, and net value of each order up to the cutoff.

    Any line with a negative quantity is a return, whatever its invoice number or
    price.  Returned units that no earlier sale covers change nothing.
    """
    sales = usable_lines(lines, cutoff)
    known = F.col("customer_id").isNotNull() & (F.col("invoice_date") <= as_timestamp(cutoff))
    taken = returned_units(sales, lines.where((F.col("quantity") < 0) & known)).groupBy("customer_id", "invoice_no").agg(
        F.sum("taken").alias("returned_units"), F.sum(F.col("taken").cast("decimal(20,0)") * F.col("unit_price")).alias("returned_value")
    )
    returned_value = F.coalesce("returned_value", F.lit(0)).cast("decimal(38,4)")
    return orders_from_lines(sales).join(taken, ["customer_id", "invoice_no"], "left").select(
        "customer_id",
        "invoice_no",
        F.col("order_value").alias("gross_value"),
        F.coalesce("returned_units", F.lit(0)).cast("bigint").alias("returned_units"),
        returned_value.alias("returned_value"),
        (F.col("order_value") - returned_value).cast("decimal(38,4)").alias("net_value"),
    )
