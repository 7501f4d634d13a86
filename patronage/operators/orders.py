"""Orders: invoice lines rolled up per customer and invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.cleaning import usable_lines
from patronage.operators.ranking import exact_quantiles


def orders_from_lines(usable: DataFrame, extra_aggs: list | None = None) -> DataFrame:
    """One row per ``(customer_id, invoice_no)``: earliest line time, exact value, line count.

    ``usable`` holds usable lines with a ``revenue`` column.  The aggregate
    runs partially on the map side, so a customer holding many invoices is
    spread over the shuffle by invoice rather than landing in one task.
    """
    aggs = [
        F.min("invoice_date").alias("order_date"),
        F.sum("revenue").cast("decimal(38,4)").alias("order_value"),
        F.count(F.lit(1)).alias("n_lines"),
    ]
    return usable.groupBy("customer_id", "invoice_no").agg(*(aggs + list(extra_aggs or [])))


def invoice_orders(lines: DataFrame, cutoff) -> DataFrame:
    """Orders per customer and invoice up to the cutoff (repeated lines all count)."""
    return orders_from_lines(usable_lines(lines, cutoff))


def _clip(orders: DataFrame, cap_row: DataFrame) -> DataFrame:
    value = F.col("order_value").cast("double")
    return orders.crossJoin(F.broadcast(cap_row)).select(
        "customer_id",
        "invoice_no",
        "order_date",
        F.when(F.col("_cap").isNull(), value).otherwise(F.least(value, F.col("_cap"))).alias("order_value"),
        F.coalesce(value > F.col("_cap"), F.lit(False)).alias("capped"),
    )


def cap_order_values(orders: DataFrame, cap_percentile: float = 99.0) -> DataFrame:
    """Clip order values at an exact, linearly interpolated global percentile.

    ``cap_percentile = 100`` leaves the values unchanged.  The percentile is
    found without gathering the order values in one task (see ``ranking``).
    """
    if cap_percentile >= 100:
        cap_row = orders.sparkSession.range(1).select(F.lit(None).cast("double").alias("_cap"))
    else:
        cap_row = exact_quantiles(orders, "order_value", [cap_percentile / 100.0]).select(F.col("q0").alias("_cap"))
    return _clip(orders, cap_row)


def approx_cap_order_values(orders: DataFrame, cap_percentile: float = 99.0, accuracy: int = 100_000) -> DataFrame:
    """Clip order values at an approximate percentile (one streaming sketch pass).

    ``percentile_approx`` returns an actual order value whose rank is within
    ``1/accuracy`` of the requested position.
    """
    cap_row = orders.agg(
        F.percentile_approx(F.col("order_value").cast("double"), cap_percentile / 100.0, accuracy).alias("_cap")
    )
    return _clip(orders, cap_row)
