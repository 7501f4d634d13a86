"""Exact global ranks and quantiles without a single-task sort.

A window without ``partitionBy`` sends every row to one task, and Spark's
exact ``percentile`` keeps every distinct value of a group in one buffer.
Both break on a large customer or order table.  Here the work is spread:

1. rows are pre-aggregated to distinct values with their counts, so a value
   held by a third of all rows becomes one row;
2. the distinct values are cut into value buckets at approximate quantile
   edges (ties always share a bucket because the bucket is a function of
   the value);
3. running counts are taken inside each bucket (one shuffle by bucket) and
   shifted by the total of the lower buckets (one number per bucket, so
   bounded by the bucket count, applied as a literal array).

The result gives, for every distinct value, how many rows lie strictly below
it, which is all that ranks, percentiles and order statistics need.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window

from patronage.session import stable
from pyspark.sql import functions as F


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def value_counts(
    df: DataFrame, value: str | Column, buckets: int | None = None, bucket_key: Column | None = None
) -> DataFrame:
    """Distinct non-null values with ``n`` (rows holding it) and ``n_below`` (rows strictly below).

    Columns: ``value``, ``n``, ``n_below``, ``n_total``.  ``bucket_key``
    maps ``value`` (referred to as column ``value``) to a double that never
    decreases as the value grows; by default the value cast to double.  A
    struct value can use its leading field.

    Two small results reach the driver: the bucket edges and the row total
    of each bucket, both bounded by the bucket count.
    """
    col = F.col(value) if isinstance(value, str) else value
    # computed once: the edge, total and final passes below all read it
    vc = stable(df.select(col.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    b = _bucket_count(df, buckets)
    key = F.col("value").cast("double") if bucket_key is None else bucket_key
    if b > 1:
        probs = [i / b for i in range(1, b)]
        accuracy = max(10_000, 20 * b)
        row = vc.agg(F.percentile_approx(key, probs, accuracy).alias("edges")).first()
        edges = sorted({float(e) for e in (row["edges"] or []) if e is not None})
    else:
        edges = []
    # a bucketizer needs one inner edge at least; any value keeps the order
    splits = [float("-inf")] + (edges or [0.0]) + [float("inf")]
    keyed = vc.withColumn("_key", key)
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket", handleInvalid="keep").transform(keyed)
    w = Window.partitionBy("_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the distinct-value table is checkpointed, so the window below is
    # recomputed from it (one shuffle of distinct values) rather than cached
    running = bucketed.withColumn("_bucket", F.col("_bucket").cast("int")).withColumn("_cum", F.sum("n").over(w)).drop("_key")
    totals = {r["_bucket"]: int(r["t"]) for r in running.groupBy("_bucket").agg(F.max("_cum").alias("t")).collect()}
    offsets, acc = [], 0
    for i in range(len(splits) - 1):
        offsets.append(acc)
        acc += totals.get(i, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_bucket") + 1)
    return running.select(
        "value", "n", (offset + F.col("_cum") - F.col("n")).alias("n_below"), F.lit(acc).cast("long").alias("n_total")
    )


def count_below_and_above(
    df: DataFrame, value: str, buckets: int | None = None, bucket_key: Column | None = None
) -> DataFrame:
    """Every row of ``df`` plus ``n_below``, ``n_above`` and ``n_total`` for its value.

    Rows with a null value get null counts.  ``n_total`` counts non-null rows.
    """
    vc = value_counts(df, value, buckets, bucket_key).select(
        F.col("value").alias(value),
        "n_below",
        (F.col("n_total") - F.col("n_below") - F.col("n")).alias("n_above"),
        "n_total",
    )
    return df.join(vc, value, "left")


def _holds(position: Column) -> Column:
    """True on the distinct value that occupies 0-based ``position`` in ascending order."""
    return (F.col("n_below") <= position) & (position < F.col("n_below") + F.col("n"))


def exact_quantiles(df: DataFrame, value: str | Column, probs: list[float], buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles over the non-null values, as one row.

    For ``q`` the position is ``h = (n-1) q`` counted from 0 in ascending
    order and the result ``v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h])``.
    Columns ``q0, q1, ...`` (doubles, null when there are no values) follow
    the order of ``probs``.
    """
    vc = value_counts(df, value, buckets)
    aggs = []
    for i, q in enumerate(probs):
        h = (F.col("n_total") - 1).cast("double") * F.lit(float(q))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n_total") - 1)
        v = F.col("value").cast("double")
        aggs.append(F.max(F.when(_holds(lo), v)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(_holds(hi), v)).alias(f"_hi{i}"))
        aggs.append(F.max(h - lo).alias(f"_frac{i}"))
    row = vc.agg(*aggs)
    return row.select(
        *[
            (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ]
    )


def exact_median(df: DataFrame, value: str | Column, buckets: int | None = None) -> DataFrame:
    """One-row DataFrame with column ``median`` (mean of the two middle values when even)."""
    return exact_quantiles(df, value, [0.5], buckets).withColumnRenamed("q0", "median")


def grouped_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float], buckets: int | None = None, least_values: int = 100_000) -> DataFrame:
    """Linearly interpolated quantiles of the non-null values of each group, in columns ``q0, q1, ...``.

    A group of more than ``least_values`` distinct values is cut into value
    buckets at its own approximate quantiles, so no task sorts a large group;
    ranks inside a bucket are moved by the rows of the buckets below.  All groups
    share the same few passes.  A null group is a group like any other, and one
    without values has no row.
    """
    b = max(2, _bucket_count(df, buckets))
    rows = df.select(F.struct(*groups).alias("group"), F.col(value).cast("double").alias("value")).where("value is not null")
    counts = stable(rows.groupBy("group", "value").agg(F.count("*").alias("n")))
    edges = F.percentile_approx("value", [i / b for i in range(1, b)], max(10_000, 20 * b))
    cuts = counts.groupBy("group").agg(F.count("*").alias("values"), edges.alias("edges"))
    cuts = cuts.select("group", F.when(F.col("values") > least_values, F.array_distinct("edges")).otherwise(F.array().cast("array<double>")).alias("edges"))
    bucket = F.size(F.filter("edges", lambda edge: edge < F.col("value"))).alias("bucket")
    placed = counts.join(cuts, "group").select("group", "value", "n", bucket)
    before = [Window.unboundedPreceding, -1]
    totals = placed.groupBy("group", "bucket").agg(F.sum("n").alias("rows"))
    lower = totals.select(
        "group",
        "bucket",
        F.coalesce(F.sum("rows").over(Window.partitionBy("group").orderBy("bucket").rowsBetween(*before)), F.lit(0)).alias("lower"),
        F.sum("rows").over(Window.partitionBy("group")).alias("n_total"),
    )
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("group", "bucket").orderBy("value").rowsBetween(*before)), F.lit(0))
    ranked = placed.withColumn("inside", inside).join(lower, ["group", "bucket"]).withColumn("n_below", F.col("lower") + F.col("inside"))
    aggs = []
    for i, q in enumerate(probs):
        h = (F.col("n_total") - 1).cast("double") * F.lit(float(q))
        low = F.floor(h)
        at_low, at_high = (F.max(F.when(_holds(p), F.col("value"))) for p in (low, F.least(low + 1, F.col("n_total") - 1)))
        aggs.append((at_low + F.max(h - low) * (at_high - at_low)).alias(f"q{i}"))
    return ranked.groupBy("group").agg(*aggs).select("group.*", *[f"q{i}" for i in range(len(probs))])
