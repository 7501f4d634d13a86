"""How the customer base moves from month to month, and training rows for churn models.

Both jobs look at customers at month starts.  Lines are first summed per customer
and month, so each line is read once however many month starts it counts for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import whole_days
from patronage.operators.cleaning import usable_lines

SHORTEST_MONTH = 28


def _month_until(time: Column) -> Column:
    """The month whose end, the next month's first midnight, is the first one at or after ``time``."""
    return F.trunc((time - F.expr("INTERVAL 0.000001 SECOND")).cast("date"), "month")


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def _days(n: int) -> Column:
    return F.make_dt_interval(days=F.lit(n))


def customer_movement(lines: DataFrame, first_month: dt.date, last_month: dt.date, inactivity_days: int = 90) -> DataFrame:
    """Per month: customers active at its start and end, those who joined, lapsed or returned, and revenue.

    A customer is active for ``inactivity_days`` after a purchase; the window must be
    longer than any month, so that whoever buys in a month is active at its end.
    A purchase at exactly midnight of the first belongs to the month before.
    """
    if inactivity_days <= 31:
        raise ValueError("inactivity_days must exceed the longest month")
    months = lines.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    month_after = (last_month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    monthly = usable_lines(lines, month_after).groupBy("customer_id", _month_until(F.col("invoice_date")).alias("month"))
    monthly = monthly.agg(F.max("invoice_date").alias("last"), F.sum("revenue").alias("revenue"))
    monthly = monthly.withColumn("joined", F.col("month") == F.min("month").over(Window.partitionBy("customer_id")))

    def mark(month: Column, at_start: bool, bought: bool = False) -> Column:
        return F.struct(
            month.alias("month"),
            F.lit(at_start).alias("at_start"),
            F.lit(not at_start).alias("at_end"),
            (F.col("joined") if bought else F.lit(False)).alias("joined"),
            (F.col("revenue") if bought else F.lit(None).cast("decimal(38,4)")).cast("decimal(38,4)").alias("revenue"),
        )

    marks = []
    for later in range(inactivity_days // SHORTEST_MONTH + 1):
        end = F.add_months("month", later + 1)
        active = F.col("last") + _days(inactivity_days) > _midnight(end)
        marks += [F.when(active, mark(F.add_months("month", later), False, later == 0)), F.when(active, mark(end, True))]
    customers = monthly.select("customer_id", F.explode(F.array_compact(F.array(*marks))).alias("m")).select("customer_id", "m.*")
    customers = customers.groupBy("customer_id", "month").agg(
        F.bool_or("at_start").alias("at_start"), F.bool_or("at_end").alias("at_end"), F.bool_or("joined").alias("joined"), F.sum("revenue").alias("revenue")
    )
    returned = F.col("at_end") & ~F.col("at_start") & ~F.col("joined")
    counts = {
        "active_at_start": F.col("at_start"),
        "new_customers": F.col("joined"),
        "returned_customers": returned,
        "lapsed_customers": F.col("at_start") & ~F.col("at_end"),
        "active_at_end": F.col("at_end"),
    }
    revenues = {"new_revenue": F.col("joined"), "returned_revenue": returned, "kept_revenue": ~F.col("joined") & ~returned}
    moved = customers.groupBy("month").agg(
        *[F.count_if(which).alias(name) for name, which in counts.items()],
        *[F.sum(F.when(which, F.col("revenue"))).cast("decimal(38,4)").alias(name) for name, which in revenues.items()],
    )
    return months.join(moved, "month", "left").na.fill(0, list(counts)).select(
        "month", *counts, *[F.coalesce(name, F.lit(0).cast("decimal(38,4)")).alias(name) for name in revenues]
    )


def churn_training_panel(lines: DataFrame, first_snapshot: dt.date, last_snapshot: dt.date, inactivity_days: int = 90) -> DataFrame:
    """Features of every active customer at each month start, and whether they then stopped buying.

    Features see lines up to the snapshot only; ``lapsed`` looks at the
    ``inactivity_days`` after it.  What a month adds to a customer (orders that
    began, products bought for the first time, revenue) is summed once, and running
    sums give each snapshot.  An order's date is that of its earliest line.
    """
    usable = usable_lines(lines, last_snapshot + dt.timedelta(days=inactivity_days))
    snapshot = F.greatest(F.add_months(_month_until(F.col("time")), 1), F.lit(first_snapshot)).alias("snapshot")
    added = usable.withColumn("time", F.col("invoice_date")).groupBy("customer_id", snapshot).agg(F.min("time").alias("first_line"), F.sum("revenue").alias("revenue"))
    orders = usable.groupBy("customer_id", "invoice_no").agg(F.min("invoice_date").alias("time")).groupBy("customer_id", snapshot)
    orders = orders.agg(F.count("*").alias("orders"), F.min("time").alias("first_order"), F.max("time").alias("last_order"))
    products = usable.where("stock_code is not null").groupBy("customer_id", "stock_code").agg(F.min("invoice_date").alias("time"))
    products = products.groupBy("customer_id", snapshot).agg(F.count("*").alias("products"))
    key = ["customer_id", "snapshot"]
    by_time = Window.partitionBy("customer_id").orderBy("snapshot")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = added.join(orders, key, "left").join(products, key, "left").select(
        *key,
        F.min("first_order").over(so_far).alias("first_order"),
        F.max("last_order").over(so_far).alias("last_order"),
        F.sum("orders").over(so_far).cast("double").alias("n_orders"),
        F.sum("revenue").over(so_far).cast("double").alias("total_value"),
        F.coalesce(F.sum("products").over(so_far), F.lit(0)).cast("double").alias("product_diversity"),
        F.lead("first_line").over(by_time).alias("next_line"),
        F.lead("snapshot").over(by_time).alias("next_snapshot"),
    )
    # a state holds until the month of the next purchase, and is of use while the customer is active
    last = F.least(F.add_months("next_snapshot", -1), F.lit(last_snapshot), F.date_add(F.col("last_order").cast("date"), inactivity_days + 1))
    held = F.sequence("snapshot", F.greatest(last, F.col("snapshot")), F.expr("INTERVAL 1 MONTH"))
    panel = state.where(F.col("snapshot") <= F.lit(last_snapshot)).withColumn("snapshot", F.explode(held))
    now = _midnight(F.col("snapshot"))
    bought = F.coalesce(F.col("next_line") <= now + _days(inactivity_days), F.lit(False))
    return panel.select(
        "snapshot",
        "customer_id",
        whole_days(F.col("first_order"), now).alias("tenure_days"),
        whole_days(F.col("last_order"), now).alias("recency_from_cutoff"),
        "n_orders",
        (F.col("total_value") / F.col("n_orders")).alias("monetary_value"),
        "product_diversity",
        (~bought).cast("int").alias("lapsed"),
    ).where((F.col("tenure_days") > 0) & (F.col("recency_from_cutoff") < inactivity_days))
