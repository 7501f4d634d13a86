"""Sales reports over the clean lines: products, countries, customers, trend, counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import as_timestamp
from patronage.operators.cleaning import clean_transactions, usable_lines


def _top(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    order = [F.desc(value), F.asc(key)]
    top = df.orderBy(*order).limit(n)
    # the window sees at most n rows, after the top-k
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(lines: DataFrame, start, end, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue in ``(start, end]``; ties to the smaller code."""
    per = usable_lines(lines, end, start).groupBy("stock_code").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count_distinct("invoice_no").alias("orders"),
    )
    return _top(per, "revenue", "stock_code", n).select("rank", "stock_code", "revenue", "units", "orders")


def revenue_by_country(lines: DataFrame) -> DataFrame:
    """Revenue, orders and customers per country value (null is its own row)."""
    return usable_lines(lines).groupBy("country").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def approx_customers_by_country(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ distinct customers per country.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the
    error well inside a few percent while each country's sketch stays a
    few kilobytes however many lines it has.
    """
    return usable_lines(lines).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx"),
    )


def top_customers_by_revenue(lines: DataFrame, cutoff, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue up to the cutoff; ties to the smaller id."""
    per = usable_lines(lines, cutoff).groupBy("customer_id").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.count_distinct("invoice_no").alias("orders")
    )
    return _top(per, "revenue", "customer_id", n).select("rank", "customer_id", "revenue", "orders")


def sales_trend(lines: DataFrame, unit: str = "month") -> DataFrame:
    """Revenue, orders and customers per day, week or month of the invoice date."""
    period = F.to_date(F.date_trunc(unit, F.col("invoice_date")))
    return (
        usable_lines(lines)
        .withColumn(unit, period)
        .groupBy(unit)
        .agg(
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def entity_counts(lines: DataFrame) -> DataFrame:
    """Lines, distinct invoices, customers and products of the clean table, as one row."""
    return clean_transactions(lines).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
    )


def cohort_retention(lines: DataFrame, cutoff) -> DataFrame:
    """Customers who buy again, and their revenue, in each month after the month of their first purchase.

    Every cohort has a row for each month up to the cutoff's, also for those without a purchase.
    """
    month = F.to_date(F.date_trunc("month", F.col("invoice_date")))
    active = usable_lines(lines, cutoff).groupBy("customer_id", month.alias("month")).agg(F.sum("revenue").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))

    def months_to(end: Column) -> Column:
        return F.months_between(end, "cohort_month").cast("int")

    per = active.withColumn("cohort_month", cohort).groupBy("cohort_month", months_to(F.col("month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    last = F.trunc(as_timestamp(cutoff).cast("date"), "month")
    sizes = per.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), months_to(last))).alias("months_since"))
    customers = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(per, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        customers.alias("active_customers"),
        (customers / F.col("cohort_size")).alias("retention_rate"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue"),
    )
