"""Exact pair counting for rank statistics (concordance, Kendall's tau) without all pairs.

For points ``(x, y)`` with a weight, every point needs how many other
points lie to its left (``x' < x``) and below (``y' < y``) or level
(``y' = y``).  A self-join would be quadratic.  Instead:

1. points are pre-aggregated to distinct ``(x, y)`` with weights, so heavy
   ties collapse;
2. ``y`` is cut into value buckets at approximate quantile edges;
3. pairs across buckets come from running sums over the (bucket, x) count
   grid, whose size is buckets times distinct ``x`` (``x`` is a whole-day
   duration here, bounded by the history);
4. pairs inside a bucket are counted per bucket with a sweep over ``x`` and
   a Fenwick tree over ``y`` ranks, vectorised with NumPy in
   ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import ship_package

OUT_SCHEMA = (
    "grp string, bucket double, x long, y double, w_query double, w_all double, w_mark double, "
    "below_left double, equal_left double, mark_same_x_below double, mark_same_x_equal double"
)


def _fenwick_query(tree: np.ndarray, idx: np.ndarray) -> np.ndarray:
    """Prefix sums over 1-based positions ``1..idx`` for many indices at once."""
    total = np.zeros(idx.shape, dtype=float)
    i = idx.copy()
    while True:
        live = i > 0
        if not live.any():
            return total
        total[live] += tree[i[live]]
        i[live] -= i[live] & -i[live]


def _fenwick_add(tree: np.ndarray, idx: np.ndarray, w: np.ndarray) -> None:
    i = idx.copy()
    n = tree.shape[0] - 1
    while True:
        live = i <= n
        if not live.any():
            return
        np.add.at(tree, i[live], w[live])
        i[live] += i[live] & -i[live]


def _count_in_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["x", "y"], kind="mergesort").reset_index(drop=True)
    ys = np.unique(pdf["y"].to_numpy())
    rank = np.searchsorted(ys, pdf["y"].to_numpy()) + 1  # 1-based
    tree = np.zeros(len(ys) + 1)
    below = np.zeros(len(pdf))
    equal = np.zeros(len(pdf))
    mark_below = np.zeros(len(pdf))
    mark_equal = np.zeros(len(pdf))
    x = pdf["x"].to_numpy()
    w_all = pdf["w_all"].to_numpy(dtype=float)
    w_mark = pdf["w_mark"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy()
    starts = np.flatnonzero(np.r_[True, x[1:] != x[:-1]])
    ends = np.r_[starts[1:], len(pdf)]
    for s, e in zip(starts, ends):
        r = rank[s:e]
        lo = _fenwick_query(tree, r - 1)
        at = _fenwick_query(tree, r)
        below[s:e] = lo
        equal[s:e] = at - lo
        # marked points with the same x: sorted by y inside the group
        gy = y[s:e]
        cm = np.cumsum(w_mark[s:e])
        left = np.searchsorted(gy, gy, side="left")
        right = np.searchsorted(gy, gy, side="right")
        before = np.where(left > 0, cm[np.maximum(left - 1, 0)], 0.0)
        through = cm[right - 1]
        mark_below[s:e] = before
        mark_equal[s:e] = through - before
        _fenwick_add(tree, r, w_all[s:e])
    return pd.DataFrame(
        {
            "grp": pdf["grp"].astype(str).to_numpy(),
            "bucket": pdf["bucket"].to_numpy(dtype=float),
            "x": x.astype("int64"),
            "y": y,
            "w_query": pdf["w_query"].to_numpy(dtype=float),
            "w_all": w_all,
            "w_mark": w_mark,
            "below_left": below,
            "equal_left": equal,
            "mark_same_x_below": mark_below,
            "mark_same_x_equal": mark_equal,
        }
    )


def left_below_counts(points: DataFrame, buckets: int | None = None, group: str | None = None) -> DataFrame:
    """Per distinct point: weighted counts of points to the left and below or level.

    ``points`` has ``x`` (whole number), ``y`` (double) and weights
    ``w_all`` (points counted), ``w_query`` (the point's own weight as a
    query) and ``w_mark`` (a marked subset, counted at the same ``x``).
    Returns per distinct ``(x, y)``: ``below_left`` = weight with
    ``x' < x, y' < y``; ``equal_left`` = ``x' < x, y' = y``;
    ``total_left`` = ``x' < x``; ``mark_same_x_below`` / ``_equal`` /
    ``_total`` = marked weight with ``x' = x`` and ``y' < y`` / ``y' = y`` / any ``y'``.
    """
    spark = points.sparkSession
    ship_package(spark)
    grp = F.col(group).cast("string") if group else F.lit("")
    pts = points.groupBy(grp.alias("grp"), F.col("x").cast("long").alias("x"), F.col("y").cast("double").alias("y")).agg(
        F.sum("w_all").cast("double").alias("w_all"),
        F.sum("w_query").cast("double").alias("w_query"),
        F.sum("w_mark").cast("double").alias("w_mark"),
    )
    b = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if b > 1:
        row = pts.agg(F.percentile_approx("y", [i / b for i in range(1, b)], max(10_000, 20 * b)).alias("e")).first()
        edges = sorted({float(v) for v in (row["e"] or []) if v is not None})
    else:
        edges = []
    # a bucketizer needs one inner edge at least; any value keeps the order
    splits = [float("-inf")] + (edges or [0.0]) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="y", outputCol="bucket", handleInvalid="keep").transform(pts)
    inner = bucketed.groupBy("grp", "bucket").applyInPandas(_count_in_bucket, OUT_SCHEMA)
    # grid of weights per (group, bucket, x): buckets x distinct days, small
    grid = bucketed.groupBy("grp", "bucket", "x").agg(F.sum("w_all").alias("g"), F.sum("w_mark").alias("gm"))
    xs = grid.select("grp", "x").distinct()
    bs = grid.select("bucket").distinct()
    dense = xs.crossJoin(F.broadcast(bs)).join(grid, ["grp", "bucket", "x"], "left").fillna(0.0, ["g", "gm"])
    lower_b = Window.partitionBy("grp", "x").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    dense = dense.withColumn("a", F.coalesce(F.sum("g").over(lower_b), F.lit(0.0))).withColumn(
        "am", F.coalesce(F.sum("gm").over(lower_b), F.lit(0.0))
    )
    left_x = Window.partitionBy("grp", "bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    dense = dense.withColumn("cross_below_left", F.coalesce(F.sum("a").over(left_x), F.lit(0.0)))
    per_x = grid.groupBy("grp", "x").agg(F.sum("g").alias("gx"), F.sum("gm").alias("mark_same_x_total"))
    # one row per group and distinct x (whole days): small
    totals = per_x.withColumn(
        "total_left",
        F.coalesce(F.sum("gx").over(Window.partitionBy("grp").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    ).select("grp", "x", "total_left", "mark_same_x_total")
    cross = dense.select("grp", "bucket", "x", "cross_below_left", F.col("am").alias("cross_mark_below")).join(
        F.broadcast(totals), ["grp", "x"]
    )
    out = inner.join(cross, ["grp", "bucket", "x"])
    return out.select(
        "grp",
        "x",
        "y",
        "w_query",
        "w_all",
        "w_mark",
        (F.col("below_left") + F.col("cross_below_left")).alias("below_left"),
        "equal_left",
        "total_left",
        (F.col("mark_same_x_below") + F.col("cross_mark_below")).alias("mark_same_x_below"),
        "mark_same_x_equal",
        "mark_same_x_total",
    )


def concordance(
    scored: DataFrame, risk: str = "risk", duration: str = "duration", event: str = "event", group: str | None = None
) -> DataFrame:
    """Harrell's concordance: pairs, score sum and index, as one row (or one row per ``group``, column ``grp``).

    A pair counts when ``i`` churned and ``j`` lasted longer, or ``j`` was
    censored at the same duration; it scores 1 if ``risk_i > risk_j`` and
    0.5 on a tie.
    """
    ev = F.col(event) == 1
    pts = scored.select(
        (F.col(group).cast("string") if group else F.lit("")).alias("grp"),
        (-F.col(duration)).alias("x"),
        F.col(risk).alias("y"),
        F.lit(1.0).alias("w_all"),
        F.when(ev, 1.0).otherwise(0.0).alias("w_query"),
        F.when(ev, 0.0).otherwise(1.0).alias("w_mark"),
    )
    c = left_below_counts(pts, group="grp")
    q = F.col("w_query")
    pairs = q * (F.col("total_left") + F.col("mark_same_x_total"))
    score = q * (
        F.col("below_left") + F.lit(0.5) * F.col("equal_left") + F.col("mark_same_x_below") + F.lit(0.5) * F.col("mark_same_x_equal")
    )
    out = c.groupBy("grp").agg(F.sum(pairs).cast("bigint").alias("pairs"), F.sum(score).alias("score")).select(
        "grp", "pairs", F.try_divide(F.col("score"), F.col("pairs").cast("double")).alias("c_index")
    )
    return out if group else out.drop("grp")


def kendall_terms(points: DataFrame, x: str, y: str, group: str | None = None) -> DataFrame:
    """Sums for Kendall's tau-b of ``y`` against ``x``: ``n``, ``s = C - D`` and tie statistics.

    One row, or one row per value of ``group`` (column ``grp``).
    """
    grp = F.col(group).cast("string") if group else F.lit("")
    pts = points.select(
        grp.alias("grp"), F.col(x).alias("x"), F.col(y).alias("y"),
        F.lit(1.0).alias("w_all"), F.lit(1.0).alias("w_query"), F.lit(0.0).alias("w_mark"),
    )
    c = left_below_counts(pts, group="grp")
    above_left = F.col("total_left") - F.col("below_left") - F.col("equal_left")
    s = c.groupBy("grp").agg(F.sum(F.col("w_query") * (F.col("below_left") - above_left)).alias("s"), F.sum("w_all").alias("n"))
    tx = pts.groupBy("grp", "x").agg(F.count(F.lit(1)).cast("double").alias("t"))
    ty = pts.groupBy("grp", "y").agg(F.count(F.lit(1)).cast("double").alias("t"))

    def ties(df: DataFrame, p: str) -> DataFrame:
        t = F.col("t")
        return df.groupBy("grp").agg(
            F.sum(t * (t - 1) / 2).alias(f"{p}tie"),
            F.sum(t * (t - 1) * (t - 2)).alias(f"{p}0"),
            F.sum(t * (t - 1) * (2 * t + 5)).alias(f"{p}1"),
        )

    return s.join(ties(tx, "x"), "grp").join(ties(ty, "y"), "grp")
