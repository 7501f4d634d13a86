"""Describing columns: counts, moments, quantiles and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import grouped_quantiles
from patronage.session import stable


def column_profile(df: DataFrame, columns: list[str], probs=(0.25, 0.5, 0.75), exact: bool = True) -> DataFrame:
    """One row per column over its non-null values: n, mean, sample std, min, quartiles, max.

    The columns are stacked, so that one aggregate and one ranking serve all of
    them.  Exact quartiles interpolate linearly at ``(n - 1) q`` and are found
    without sorting a column in one task; the approximate form uses one
    ``percentile_approx`` sketch per column.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    stacked = stable(df.select(entries.alias("e")).select("e.*"))
    v = F.col("value")
    aggs = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")]
    if not exact:
        aggs += [F.percentile_approx(v, list(probs), 100_000).alias("q")]
    moments = stacked.groupBy("column_name").agg(*aggs)
    if exact:
        moments = moments.join(grouped_quantiles(stacked, ["column_name"], "value", list(probs)), "column_name", "left")
        quartiles = [F.col(f"q{i}") for i in range(len(probs))]
    else:
        quartiles = [F.get("q", F.lit(i)) for i in range(len(probs))]
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")  # a table without rows has columns all the same
    return names.join(F.broadcast(moments), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min", *[q.alias(f"p{round(100 * p)}") for q, p in zip(quartiles, probs)], "max"
    )


def binned_counts(df: DataFrame, column: str, edges) -> DataFrame:
    """Histogram on fixed edges: right-closed bins, the lowest edge included, empty bins kept.

    Values outside ``[edges[0], edges[-1]]`` are dropped.  Columns
    ``bin`` (1-based), ``lower``, ``upper``, ``n``.
    """
    edges = [float(e) for e in edges]
    v = F.col(column).cast("double")
    bin_expr = F.lit(None).cast("int")
    for i in range(len(edges) - 1, 0, -1):
        lo, hi = edges[i - 1], edges[i]
        cond = (v > lo) & (v <= hi) if i > 1 else (v >= lo) & (v <= hi)
        bin_expr = F.when(cond, F.lit(i)).otherwise(bin_expr)
    counts = df.select(bin_expr.alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    bins = spark.createDataFrame([(i, edges[i - 1], edges[i]) for i in range(1, len(edges))], "bin int, lower double, upper double")
    return bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
