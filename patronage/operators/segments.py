"""Behavioural segments of the RFM table: heavy/light, long/short tenure, market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import exact_median


def behaviour_segments(rfm_table: DataFrame, countries: DataFrame, top_markets: int = 5) -> DataFrame:
    """Label customers by purchase frequency, tenure and market.

    Heavy buyers have ``frequency >= median``; long-tenure customers
    ``T >= median T`` (exact medians, mean of the two middle values).  The
    market is the customer's primary country when it is among the
    ``top_markets`` countries with most customers here (count ties to the
    smaller name), else ``Other``.
    """
    medians = exact_median(rfm_table, "frequency").withColumnRenamed("median", "_mf").crossJoin(
        exact_median(rfm_table, "T").withColumnRenamed("median", "_mt")
    )
    base = rfm_table.select("customer_id", "frequency", "T").join(countries.select("customer_id", "country"), "customer_id", "left")
    base = base.withColumn("country", F.coalesce("country", F.lit("Unknown")))
    # one row per country: a short table
    top = (
        base.groupBy("country")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("country"))
        .limit(top_markets)
        .select("country", F.lit(True).alias("_top"))
    )
    out = base.crossJoin(F.broadcast(medians)).join(F.broadcast(top), "country", "left")
    return out.select(
        "customer_id",
        "frequency",
        "T",
        F.when(F.col("frequency") >= F.col("_mf"), F.lit("Heavy")).otherwise(F.lit("Light")).alias("buyer_segment"),
        F.when(F.col("T") >= F.col("_mt"), F.lit("Long")).otherwise(F.lit("Short")).alias("tenure_segment"),
        "country",
        F.when(F.col("_top"), F.col("country")).otherwise(F.lit("Other")).alias("market_segment"),
    )
