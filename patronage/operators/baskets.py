"""Products that are bought together, by mining frequent pairs."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import stable

# products of an order that are paired at once; a longer order is spread over tasks
ORDER_BLOCK = 64


def pairs_in_orders(orders: DataFrame, block: int = ORDER_BLOCK) -> DataFrame:
    """(product_a, product_b) once for each order that holds both, a before b.

    An order's sorted ``products`` are cut into blocks, and each two blocks of
    an order with several are dealt to any task, so the pairs of one very long
    order don't fall to the task that holds it.
    """
    starts = F.sequence(F.lit(0), F.floor((F.size("products") - 1) / block).cast("int"))
    cut = orders.where(F.size("products") > 1).select("customer_id", "invoice_no", F.transform(starts, lambda i: F.slice("products", i * block + 1, F.lit(block))).alias("blocks"))
    short = cut.where(F.size("blocks") == 1).select(F.col("blocks")[0].alias("a"), F.col("blocks")[0].alias("b"))
    long = cut.where(F.size("blocks") > 1).select("customer_id", "invoice_no", F.posexplode("blocks").alias("at", "a"), "blocks")
    long = long.select("customer_id", "invoice_no", "a", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("b"))
    dealt = short.unionByName(long.repartition("customer_id", "invoice_no", "a", "b").select("a", "b"))
    return dealt.select(F.explode("a").alias("product_a"), "b").select("product_a", F.explode("b").alias("product_b")).where("product_a < product_b")


def bundle_candidates(usable: DataFrame, least_share: float = 0.01, block: int = ORDER_BLOCK) -> DataFrame:
    """Pairs of products that stand together in at least ``least_share`` of all orders.

    ``usable`` holds usable lines; an order is a customer's invoice, and a
    product counts once in it.  Returns per pair ``orders_together``, its share
    of the orders with either product, and ``lift``: how much more often they
    meet than if orders chose them independently.

    A pair can't be more frequent than its rarer product, so products below the
    least share leave before any pair is formed.  At most (products per order) /
    ``least_share`` products remain, which bounds the pairs counted and the
    tables broadcast, whatever the number of orders.
    """
    held = stable(usable.where("stock_code is not null").select("customer_id", "invoice_no", "stock_code").distinct())
    total = usable.select("customer_id", "invoice_no").distinct().count()
    least = max(1, ceil(Fraction(str(least_share)) * total))
    frequent = stable(held.groupBy("stock_code").agg(F.count("*").alias("orders")).where(F.col("orders") >= least))
    kept = held.join(F.broadcast(frequent.select("stock_code")), "stock_code")
    orders = kept.groupBy("customer_id", "invoice_no").agg(F.sort_array(F.collect_list("stock_code")).alias("products"))
    pairs = pairs_in_orders(orders, block).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= least)
    for side in ("a", "b"):
        pairs = pairs.join(F.broadcast(frequent.select(F.col("stock_code").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))), f"product_{side}")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        (F.col("orders_together") / F.col("orders_a")).alias("share_of_a"),
        (F.col("orders_together") / F.col("orders_b")).alias("share_of_b"),
        lift.alias("lift"),
    )
