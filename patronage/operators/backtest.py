"""Backtesting value forecasts against what customers actually bought later.

All splits of a split table are evaluated together: lines are summed up once, per
customer and interval between the splits' cutoffs, and each split combines the
sums of its intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import as_timestamp, whole_days
from patronage.operators.cleaning import usable_lines
from patronage.operators.orders import orders_from_lines
from patronage.operators.ranking import count_below_and_above
from patronage.session import stable

MOST_SPLITS = 500


def holdout_actuals(lines: DataFrame, training: DataFrame, train_cutoff, test_cutoff) -> DataFrame:
    """Per training customer: holdout orders, mean order value and revenue (0 without a purchase)."""
    hold = usable_lines(lines, test_cutoff, train_cutoff)
    orders = orders_from_lines(hold).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("actual_purchases"),
        F.avg(F.col("order_value").cast("double")).alias("actual_aov"),
        F.sum("order_value").cast("decimal(38,4)").alias("actual_revenue"),
    )
    return training.select("customer_id").join(orders, "customer_id", "left").select(
        "customer_id",
        F.coalesce("actual_purchases", F.lit(0)).cast("bigint").alias("actual_purchases"),
        F.coalesce("actual_aov", F.lit(0.0)).alias("actual_aov"),
        F.coalesce("actual_revenue", F.lit(0).cast("decimal(38,4)")).alias("actual_revenue"),
    )


def holdout_totals(lines: DataFrame, train_cutoff, test_cutoff) -> DataFrame:
    """Holdout revenue of all customers, new ones included, as one row."""
    hold = usable_lines(lines, test_cutoff, train_cutoff)
    return hold.agg(F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("holdout_revenue_all"))


@dataclass(frozen=True)
class SplitHistory:
    """Purchases between the cutoffs of all splits.

    The cutoffs cut time into numbered intervals, each with its end.  ``parts``
    has an order's lines of one interval in one row, with the interval of the
    order's part before it (``earlier``, null for the first).  ``summaries`` adds
    them up per customer and interval, and ``splits`` has each split's last
    training interval ``trained`` and last holdout interval ``tested``.
    """

    parts: DataFrame
    summaries: DataFrame
    splits: DataFrame


def split_history(lines: DataFrame, splits: DataFrame) -> SplitHistory:
    """Sum up all lines once, so that any split only combines a few rows per customer."""
    known = splits.select("split_id", "train_cutoff", "test_cutoff").limit(MOST_SPLITS + 1).collect()
    if len(known) > MOST_SPLITS:
        raise ValueError(f"more than {MOST_SPLITS} splits")
    ends = sorted({r[c] for r in known for c in ("train_cutoff", "test_cutoff")})
    rows = [(r["split_id"], r["train_cutoff"], ends.index(r["train_cutoff"]), ends.index(r["test_cutoff"])) for r in known]
    numbered = splits.sparkSession.createDataFrame(rows, "split_id long, train_cutoff timestamp_ntz, trained int, tested int")

    interval = sum(((F.col("invoice_date") > as_timestamp(end)).cast("int") for end in ends), F.lit(0)).alias("interval")
    dated = usable_lines(lines, ends[-1]) if ends else usable_lines(lines).limit(0)
    parts = dated.groupBy("customer_id", "invoice_no", interval).agg(F.min("invoice_date").alias("date"), F.sum("revenue").alias("revenue"))
    before = Window.partitionBy("customer_id", "invoice_no").orderBy("interval")
    parts = stable(parts.withColumn("earlier", F.lag("interval").over(before)))
    placed = F.when(F.col("earlier").isNull(), F.col("date"))  # an order is dated by its first line
    summaries = parts.groupBy("customer_id", "interval", "earlier").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue"), F.min(placed).alias("first_order"), F.max(placed).alias("last_order")
    )
    return SplitHistory(parts, stable(summaries), numbered)


def split_rfm(history: SplitHistory) -> DataFrame:
    """RFM of every split at its own training cutoff, keyed by ``(split_id, customer_id)``."""
    past = history.summaries.join(F.broadcast(history.splits), F.col("interval") <= F.col("trained"))
    sums = past.groupBy("split_id", "train_cutoff", "customer_id").agg(
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.sum(F.when(F.col("earlier").isNull(), F.col("orders"))).alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return sums.select(
        "split_id",
        "customer_id",
        (F.col("orders") - 1).cast("double").alias("frequency"),
        whole_days(F.col("first_order"), F.col("last_order")).alias("recency"),
        whole_days(F.col("first_order"), F.col("train_cutoff")).alias("T"),
        F.when(F.col("orders") > 1, F.col("revenue") / F.col("orders")).alias("monetary_value"),
    ).where(F.col("T") > 0)


def split_holdout_actuals(history: SplitHistory, training: DataFrame | None = None) -> DataFrame:
    """Holdout purchases and revenue of each split's training customers, all splits at once.

    One extra row per split with a null customer holds the holdout of
    customers who were not training customers of that split.  ``training``
    may pass the split RFM table when it is already computed.
    """
    training = (training if training is not None else split_rfm(history)).select("split_id", "customer_id")
    held = (F.col("interval") > F.col("trained")) & (F.col("interval") <= F.col("tested"))
    # an order that goes on from one interval to the next counts once in a holdout
    begun = F.col("earlier").isNull() | (F.col("earlier") <= F.col("trained"))
    sums = history.summaries.join(F.broadcast(history.splits), held).groupBy("split_id", "customer_id")
    sums = sums.agg(F.sum(F.when(begun, F.col("orders")).otherwise(0)).alias("purchases"), F.sum("revenue").alias("revenue"))
    actuals = [F.coalesce("purchases", F.lit(0)).cast("bigint").alias("actual_purchases"), F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("actual_revenue")]
    trained = training.join(sums, ["split_id", "customer_id"], "left").select("split_id", "customer_id", *actuals)
    # an invoice number that two of the other customers share counts once
    others = history.parts.join(F.broadcast(history.splits), held).join(training, ["split_id", "customer_id"], "left_anti")
    others = others.groupBy("split_id").agg(F.count_distinct("invoice_no").alias("purchases"), F.sum("revenue").alias("revenue"))
    every_split = history.splits.select("split_id").join(others, "split_id", "left")
    return trained.unionByName(every_split.select("split_id", F.lit(None).cast("bigint").alias("customer_id"), *actuals))


def holdout_errors(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Unscaled errors: purchases over all customers, order values over eligible buyers.

    Eligible are customers who bought in the holdout and whose order value the
    spend model predicts, i.e. repeat buyers; others only have a fallback value.
    """
    j = predictions.join(actuals, "customer_id")
    diff = F.col("pred_purchases") - F.col("actual_purchases")
    buyer = (F.col("actual_purchases") > 0) & (F.col("frequency") > 0) & (F.col("monetary_value") > 0)
    return j.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.abs(diff)).alias("purchase_mae"),
        F.sqrt(F.avg(diff * diff)).alias("purchase_rmse"),
        F.avg(F.when(buyer, F.abs(F.col("pred_aov") - F.col("actual_aov")))).alias("aov_mae"),
        F.avg(F.when(buyer, F.col("pred_aov"))).alias("mean_pred_aov"),
        F.avg(F.when(buyer, F.col("actual_aov"))).alias("mean_actual_aov"),
        F.avg("pred_purchases").alias("mean_pred_purchases"),
        F.avg("actual_purchases").alias("mean_actual_purchases"),
        F.stddev_samp("pred_purchases").alias("std_pred_purchases"),
        F.stddev_samp("actual_purchases").alias("std_actual_purchases"),
    )


def calibration_scales(predictions: DataFrame, actuals: DataFrame, revenue_all: DataFrame | None = None) -> DataFrame:
    """Actual over predicted totals for purchases and revenue (1 when the prediction is not positive).

    The revenue target includes customers new in the holdout when
    ``revenue_all`` (one row, ``holdout_revenue_all``) is given.
    """
    j = predictions.join(actuals, "customer_id")
    sums = j.agg(
        F.sum("pred_purchases").alias("pred_total_purchases"),
        F.sum("actual_purchases").cast("double").alias("actual_total_purchases"),
        F.sum("clv").alias("pred_total_revenue"),
        F.sum(F.col("actual_revenue").cast("double")).alias("actual_cohort_revenue"),
    )
    if revenue_all is not None:
        sums = sums.crossJoin(revenue_all).withColumn("actual_total_revenue", F.col("holdout_revenue_all")).drop("holdout_revenue_all")
    else:
        sums = sums.withColumn("actual_total_revenue", F.col("actual_cohort_revenue"))
    return sums.select(
        "*",
        F.when(F.col("pred_total_purchases") > 0, F.col("actual_total_purchases") / F.col("pred_total_purchases"))
        .otherwise(F.lit(1.0))
        .alias("purchase_scale"),
        F.when(F.col("pred_total_revenue") > 0, F.col("actual_total_revenue") / F.col("pred_total_revenue"))
        .otherwise(F.lit(1.0))
        .alias("revenue_scale"),
    )


def calibrated_errors(scaled: DataFrame, actuals: DataFrame) -> DataFrame:
    """Errors after scaling to actual totals; revenue metrics only where actual revenue is positive."""
    j = scaled.join(actuals, "customer_id")
    dp = F.col("pred_purchases") - F.col("actual_purchases")
    ar = F.col("actual_revenue").cast("double")
    dr = F.col("clv") - ar
    pos = ar > 0
    return j.agg(
        F.avg(F.abs(dp)).alias("purchase_mae"),
        F.sqrt(F.avg(dp * dp)).alias("purchase_rmse"),
        F.avg(F.abs(dp) / (F.col("actual_purchases") + F.lit(1e-10))).alias("purchase_mape"),
        F.avg(F.when(F.col("actual_purchases") > 0, F.abs(dp) / F.col("actual_purchases"))).alias("purchase_mape_buyers"),
        (F.sum("pred_purchases") - F.sum("actual_purchases")).alias("purchase_total_error"),
        F.avg(F.when(pos, F.abs(dr))).alias("revenue_mae"),
        F.sqrt(F.avg(F.when(pos, dr * dr))).alias("revenue_rmse"),
        F.avg(F.when(pos, F.abs(dr) / ar)).alias("revenue_mape"),
        (F.sum("clv") - F.sum(ar)).alias("revenue_total_error"),
    )


def _value_columns() -> list:
    """Customers, and mean and total of predicted and actual value, of a group of (clv, actual) rows."""
    return [
        F.count(F.lit(1)).alias("customers"),
        F.avg("clv").alias("mean_clv"),
        F.sum("clv").alias("total_clv"),
        F.avg("actual").alias("mean_actual"),
        F.sum("actual").alias("total_actual"),
    ]


def _with_ratio(groups: DataFrame) -> DataFrame:
    """Add predicted over actual value, and whether it is within a factor of two."""
    ratio = F.when(F.col("total_actual") != 0, F.col("total_clv") / F.col("total_actual"))
    return groups.withColumn("pred_actual_ratio", ratio).withColumn("ratio_ok", F.coalesce(F.col("pred_actual_ratio").between(0.5, 2.0), F.lit(False)))


def _value_and_actual(scaled: DataFrame, actuals: DataFrame) -> DataFrame:
    return scaled.select("customer_id", "clv").join(actuals.select("customer_id", F.col("actual_revenue").cast("double").alias("actual")), "customer_id")


def decile_lift(scaled: DataFrame, actuals: DataFrame) -> DataFrame:
    """Predicted and actual value by decile of predicted value (1 lowest), and for all customers as decile 0.

    Decile edges are the interpolated tenths of the predicted values.  A value
    is within edge ``k`` exactly if the number of smaller values is at most
    ``k (n - 1) / 10``, so whole-number positions decide.  If so many customers
    share a value that two edges coincide, equal values are told apart by
    customer id.  Customers without a predicted value are in decile 1.

    ``actual_rises`` says that the mean actual value is not below that of the
    decile before; in row 0 each flag says whether it holds for every decile.
    """
    # read by the ranking and again below
    ranked = count_below_and_above(stable(_value_and_actual(scaled, actuals)), "clv")
    gaps = F.greatest(F.col("n_total") - 1, F.lit(1))
    last = F.col("n_total") - F.col("n_above") - 1
    edge = F.ceil(F.col("n_below") * 10 / gaps)  # first edge that the value reaches
    spans_two_edges = (edge <= 9) & ((edge + 1) * gaps <= 10 * last)
    shared = ranked.agg(F.coalesce(F.bool_or(spans_two_edges), F.lit(False)).alias("shared"))
    among_equals = F.row_number().over(Window.partitionBy("clv").orderBy("customer_id")) - 1
    position = F.col("n_below") + F.when(F.col("shared"), among_equals).otherwise(0)
    decile = F.when(F.col("clv").isNull(), 1).otherwise(F.greatest(F.lit(1), F.ceil(position * 10 / gaps)))
    placed = ranked.crossJoin(F.broadcast(shared)).withColumn("decile", decile.cast("int"))
    # ten rows at most from here on
    before = F.lag("mean_actual").over(Window.orderBy("decile"))
    per = _with_ratio(placed.groupBy("decile").agg(*_value_columns())).withColumn("actual_rises", F.coalesce(F.col("mean_actual") >= before, F.lit(True)))
    flags = per.agg(F.bool_and("ratio_ok").alias("ratio_ok"), F.bool_and("actual_rises").alias("actual_rises"))
    everyone = _with_ratio(placed.agg(*_value_columns())).drop("ratio_ok").crossJoin(flags).withColumn("decile", F.lit(0))
    return per.unionByName(everyone)


def segment_calibration(scaled: DataFrame, actuals: DataFrame, segments: DataFrame) -> DataFrame:
    """Predicted against actual value per behaviour segment, one grouping-sets pass."""
    dims = ["buyer_segment", "tenure_segment", "market_segment"]
    joined = _value_and_actual(scaled, actuals).join(segments.select("customer_id", *dims), "customer_id")
    groups = joined.groupingSets([[d] for d in dims], *dims).agg(*_value_columns(), *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    dimension = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.lit(d)) for d in dims])
    segment = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.col(d)) for d in dims])
    values = ["customers", "mean_clv", "total_clv", "mean_actual", "total_actual"]
    return _with_ratio(groups.select(dimension.alias("dimension"), segment.alias("segment"), *values))


def churn_outcomes(predictions: DataFrame, later_lines: DataFrame) -> DataFrame:
    """Predicted against observed churn per risk bucket, and for all customers.

    ``predictions`` has ``customer_id``, ``risk_bucket`` and
    ``churn_probability``; a customer without any of the ``later_lines`` has
    lapsed.  The Brier score is the mean squared error of the probability.
    """
    buyers = later_lines.select("customer_id", F.lit(0).alias("lapsed")).distinct()
    known = predictions.join(buyers, "customer_id", "left").withColumn("lapsed", F.coalesce("lapsed", F.lit(1)))
    figures = [
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("lapsed"), F.lit(0)).alias("lapsed_customers"),
        F.avg("churn_probability").alias("mean_predicted"),
        F.avg("lapsed").alias("observed_rate"),
        F.avg((F.col("churn_probability") - F.col("lapsed")) ** 2).alias("brier_score"),
    ]
    per_bucket = known.groupBy("risk_bucket").agg(*figures)
    return per_bucket.unionByName(known.agg(*figures).withColumn("risk_bucket", F.lit("All")))
