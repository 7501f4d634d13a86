"""What to offer a customer next: products that others bought along with theirs."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import bounded_broadcast, ship_package, stable

# a task scores this many customers against about this many pairs of products
CUSTOMERS_PER_TASK = 100_000
MATCHES_PER_TASK = 4_000_000
# common buyers are counted in square tables of this many products a side
TILE = 4096


def numbered_products(goods: DataFrame) -> DataFrame:
    """(stock_code, number, buyers) of all products, numbered from 0 in the order of their codes."""
    ordered = goods.groupBy("stock_code").agg(F.count("*").alias("buyers")).orderBy("stock_code")
    numbered = ordered.rdd.zipWithIndex().map(lambda r: (r[0].stock_code, r[1], r[0].buyers))
    return stable(goods.sparkSession.createDataFrame(numbered, "stock_code string, number int, buyers long"))


def _count_common_buyers(tile: int):
    def table(at: tuple[int, int], counts: np.ndarray) -> Iterator[pd.DataFrame]:
        for start in range(0, tile, 256):
            a, b = np.nonzero(counts[start : start + 256])
            yield pd.DataFrame({"bought": a + start + at[0] * tile, "offered": b + at[1] * tile, "both": counts[a + start, b]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = counts = None
        for batch in batches:
            for tile_a, tile_b, products in zip(batch["tile_a"], batch["tile_b"], batch["products"]):
                if at != (tile_a, tile_b):
                    if at is not None:
                        yield from table(at, counts)
                    at, counts = (tile_a, tile_b), np.zeros((tile, tile), dtype=np.int32)
                a, b = (products[slice(*np.searchsorted(products, [t * tile, (t + 1) * tile]))] - t * tile for t in at)
                counts[np.ix_(a, b)] += 1
        if at is not None:
            yield from table(at, counts)

    return count


def product_matches(baskets: DataFrame, products: DataFrame, tile: int = TILE) -> DataFrame:
    """(bought, offered, match) of all products with a common buyer, in both directions.

    ``match`` is the number of common buyers over the geometric mean of both
    products' buyers.  Customers are dealt to a fixed number of tasks.  Each counts its
    customers' pairs in one table of ``tile`` by ``tile`` products at a time, so its
    memory and what it hands on don't grow with the customers.
    """
    tiles = F.array_distinct(F.transform("products", lambda p: F.floor(p / tile).cast("int")))
    dealt = baskets.select("customer_id", "products", F.explode(tiles).alias("tile_a")).withColumn("tile_b", F.explode(tiles))
    tasks = baskets.sparkSession.sparkContext.defaultParallelism
    dealt = dealt.repartitionByRange(tasks, "tile_a", "tile_b", "customer_id").sortWithinPartitions("tile_a", "tile_b")
    counted = dealt.select("tile_a", "tile_b", "products").mapInPandas(_count_common_buyers(tile), "bought int, offered int, both long")
    pairs = counted.where("bought <> offered").groupBy("bought", "offered").agg(F.sum("both").alias("both"))
    small = bounded_broadcast(products.select("number", "buyers"))
    for side in ("bought", "offered"):
        pairs = pairs.join(small.withColumnsRenamed({"number": side, "buyers": f"buyers_{side}"}), side)
    match = F.col("both") / F.sqrt(F.col("buyers_bought").cast("double") * F.col("buyers_offered"))
    return pairs.select("bought", "offered", match.alias("match"))


def _best_offers(n: int, known: int, parts: int):
    def score(key: tuple, baskets: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(baskets) and len(matches):
            part = key[1]
            # the part's products are part, part + parts, part + 2 * parts, ...
            table = np.zeros((known, len(range(part, known, parts))))
            for bought, offered, match in zip(matches["bought"], matches["offered"], matches["match"]):
                table[bought, offered // parts] = match
            for customer, products in zip(baskets["customer_id"], baskets["products"]):
                total = table[products].sum(axis=0).round(9)
                total[products[products % parts == part] // parts] = 0.0
                least = np.partition(total, -n)[-n] if len(total) > n else 0.0
                found = np.flatnonzero((total >= least) & (total > 0))
                best = found[np.argsort(-total[found], kind="stable")[:n]]
                out += zip([customer] * len(best), (best * parts + part).tolist(), total[best].tolist())
        return pd.DataFrame(out, columns=["customer_id", "number", "score"])

    return score


def product_offers(
    usable: DataFrame, customers: DataFrame, n: int = 5, customers_per_task: int = CUSTOMERS_PER_TASK, matches_per_task: int = MATCHES_PER_TASK
) -> DataFrame:
    """The ``n`` best matching products that each of ``customers`` has not bought yet.

    ``usable`` holds the usable lines of all customers.  A product's score is the sum of
    its matches with everything the customer bought; equal scores go by stock code.
    Codes that don't start with a digit are charges, not goods.

    Scoring multiplies the table of baskets by that of matches.  Both are cut into
    blocks, and each task takes one block of either, so its memory stays the same
    however many customers and products there are.
    """
    ship_package(usable.sparkSession)
    goods = stable(usable.where(F.col("stock_code").rlike("^[0-9]")).select("customer_id", "stock_code").distinct())
    products = numbered_products(goods)
    known = products.count()
    numbers = bounded_broadcast(products.select("stock_code", "number"))
    baskets = stable(goods.join(numbers, "stock_code").groupBy("customer_id").agg(F.sort_array(F.collect_list("number")).alias("products")))
    matches = product_matches(baskets, products)
    parts = max(1, ceil(known * known / matches_per_task))
    wanted = baskets.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    blocks = max(1, ceil(wanted.count() / customers_per_task), ceil(usable.sparkSession.sparkContext.defaultParallelism / parts))
    part = F.pmod("offered", F.lit(parts)).alias("part")
    block = F.pmod(F.hash("customer_id"), F.lit(blocks)).alias("block")
    rows = stable(matches.groupBy(part, "bought").agg(F.collect_list(F.struct("offered", "match")).alias("m")))
    rows = rows.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "part", "bought", F.col("m.offered").alias("offered"), F.col("m.match").alias("match"))
    dealt = wanted.select(block, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "customer_id", "products")
    scored = dealt.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInPandas(_best_offers(n, known, parts), "customer_id long, number int, score double")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "number"))
    best = scored.select("customer_id", rank.alias("rank"), "number", "score").where(F.col("rank") <= n)
    return best.join(numbers, "number").select("customer_id", "rank", "stock_code", "score")
