"""Do two groups of customers stay equally long: medians and a log-rank test."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDING = 1e-9
RESULT = "customers long, churned_customers long, expected_churned double, median_lifetime double, chi_square double, p_value double"


def compare_two_groups(covariates: DataFrame, in_first: Column, names: tuple[str, str], label: str = "group") -> DataFrame:
    """Median lifetime of both groups and the log-rank test of their difference.

    ``covariates`` holds ``duration`` and ``event``; rows where ``in_first`` holds form
    the first group, all others the second.  One row per group that has customers.
    The median is null while more than half remain, and the test is null if
    the groups never share a duration at which somebody churned.

    Customers are summed per duration, so the windows run over at most one row
    per day of history, and one row of sums reaches the driver.
    """
    first = F.coalesce(in_first, F.lit(False))
    churned = F.col("event") == 1
    per = covariates.groupBy("duration").agg(
        F.count_if(first).alias("n0"), F.count_if(~first).alias("n1"), F.count_if(first & churned).alias("d0"), F.count_if(~first & churned).alias("d1")
    )
    longest_first = Window.orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shortest_first = Window.orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = per.select("*", *[F.sum(f"n{g}").over(longest_first).cast("double").alias(f"r{g}") for g in (0, 1)])
    staying = [F.product(1 - F.coalesce(F.try_divide(F.col(f"d{g}"), F.col(f"r{g}")), F.lit(0.0))).over(shortest_first).alias(f"s{g}") for g in (0, 1)]
    d, n = F.col("d0") + F.col("d1"), F.col("r0") + F.col("r1")
    variance = F.when(n > 1, d * F.col("r0") * F.col("r1") * (n - d) / (n * n * (n - 1)))
    sums = [F.sum(variance).alias("variance")]
    for g in (0, 1):
        sums += [F.sum(f"n{g}").alias(f"n{g}"), F.sum(f"d{g}").alias(f"d{g}"), F.sum(d * F.col(f"r{g}") / n).alias(f"e{g}")]
        sums.append(F.min(F.when(F.col(f"s{g}") <= 0.5 + ROUNDING, F.col("duration"))).cast("double").alias(f"m{g}"))
    total = risk.select("*", *staying).agg(*sums).first()
    chi_square = (total["d0"] - total["e0"]) ** 2 / total["variance"] if total["variance"] else None
    p_value = None if chi_square is None else math.erfc(math.sqrt(chi_square / 2))
    if p_value is not None and p_value < 1e-12:
        p_value = 0.0
    rows = [(names[g], total[f"n{g}"], total[f"d{g}"], total[f"e{g}"], total[f"m{g}"], chi_square, p_value) for g in (0, 1) if total[f"n{g}"]]
    return covariates.sparkSession.createDataFrame(rows, f"{label} string, {RESULT}")
