"""Backtest jobs: holdout actuals, scaled forecasts, one holdout and rolling splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import special
from patronage.operators import backtest, features, segments, value
from patronage.operators.cleaning import usable_lines
from patronage.operators.value import BgNbdModel, GammaGammaModel
from patronage.plans import survival as survival_jobs
from patronage.plans import value as value_jobs
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.session import stable
from patronage.sources.tables import invoice_lines, read_table

MIN_TRAINING_CUSTOMERS = 100


def holdout_actuals(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """What each training customer bought between the cutoff and the end of the holdout."""
    lines = invoice_lines(spark, data_dir)
    training = features.rfm(lines, s.cutoff)
    return backtest.holdout_actuals(lines, training, s.cutoff, s.holdout_end)


def split_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM tables of every backtest split, computed together."""
    return backtest.split_rfm(backtest.split_history(invoice_lines(spark, data_dir), read_table(spark, data_dir, "backtest_splits")))


def split_holdout_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout actuals of every backtest split, computed together."""
    return backtest.split_holdout_actuals(backtest.split_history(invoice_lines(spark, data_dir), read_table(spark, data_dir, "backtest_splits")))


def _horizon(train_cutoff, test_cutoff) -> int:
    return int((test_cutoff - train_cutoff) / dt.timedelta(days=1))


def scaled_forecast(
    lines: DataFrame, train_cutoff, test_cutoff, bg: BgNbdModel, gg: GammaGammaModel, training: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Forecast the holdout and scale it to the actual totals.

    Returns ``(unscaled, scaled, actuals)``.  The purchase target counts the
    training customers' holdout invoices; the revenue target is the holdout
    revenue of all customers, new ones included.
    """
    rfm_table = training if training is not None else features.rfm(lines, train_cutoff)
    horizon = _horizon(train_cutoff, test_cutoff)
    unscaled = value.clv(rfm_table, bg, gg, horizon, fallback="global_mean")
    actuals = backtest.holdout_actuals(lines, rfm_table, train_cutoff, test_cutoff)
    targets = actuals.agg(F.sum("actual_purchases").cast("double").alias("_tp")).crossJoin(
        backtest.holdout_totals(lines, train_cutoff, test_cutoff)
    )
    scaled = value.scale_to_targets(unscaled, F.col("_tp"), F.col("holdout_revenue_all"), targets)
    return unscaled, scaled, actuals


def clv_scaled_to_targets(
    spark: SparkSession,
    data_dir: str,
    s: AnalysisSettings = DEFAULT,
    bg: BgNbdModel = value_jobs.REPORT_BGNBD,
    gg: GammaGammaModel = value_jobs.REPORT_GAMMA_GAMMA,
) -> DataFrame:
    """Forecasts rescaled so totals match the actual holdout purchases and revenue."""
    _, scaled, _ = scaled_forecast(invoice_lines(spark, data_dir), s.cutoff, s.holdout_end, bg, gg)
    return scaled.select("customer_id", "pred_purchases", "pred_aov", "clv")


def _long(df: DataFrame, section: str, key: str | None = None) -> DataFrame:
    metrics = [c for c in df.columns if c != key and dict(df.dtypes)[c] != "string"]  # flags become 1 and 0
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(
        F.lit(section).alias("section"),
        k.alias("key"),
        F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in metrics]), F.array(*[F.col(m).cast("double") for m in metrics]))).alias(
            "metric", "value"
        ),
    )


def clv_holdout_backtest(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Train value models to the cutoff, forecast the holdout and measure the forecast.

    One long table ``(section, key, metric, value)``: unscaled errors,
    calibration scales, errors after scaling, decile lift and the
    calibration of behaviour segments.
    """
    lines = invoice_lines(spark, data_dir)
    training = stable(features.rfm(lines, s.cutoff))
    bg = value.fit_bgnbd(training)
    gg = value.fit_spend_model(training)
    unscaled, scaled, actuals = scaled_forecast(lines, s.cutoff, s.holdout_end, bg, gg, training)
    revenue_all = backtest.holdout_totals(lines, s.cutoff, s.holdout_end)
    seg = segments.behaviour_segments(training, features.primary_country(lines))
    parts = [
        _long(backtest.holdout_errors(unscaled, actuals), "errors"),
        _long(backtest.calibration_scales(unscaled, actuals, revenue_all), "scales"),
        _long(backtest.calibrated_errors(scaled, actuals), "calibrated_errors"),
        _long(backtest.decile_lift(scaled, actuals), "decile_lift", "decile"),
        _long(backtest.segment_calibration(scaled, actuals, seg).withColumn("key", F.concat_ws("=", "dimension", "segment")).drop("dimension", "segment"), "segment_calibration", "key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decile_lift(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Whether customers forecast to be worth more really were, by decile of forecast value, under the report models."""
    lines = invoice_lines(spark, data_dir)
    training = stable(features.rfm(lines, s.cutoff))
    _, scaled, actuals = scaled_forecast(lines, s.cutoff, s.holdout_end, value_jobs.REPORT_BGNBD, value_jobs.REPORT_GAMMA_GAMMA, training)
    return backtest.decile_lift(scaled, actuals)


def segment_calibration(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Behaviour segments whose value is forecast too high or too low, under the report models."""
    lines = invoice_lines(spark, data_dir)
    training = stable(features.rfm(lines, s.cutoff))
    _, scaled, actuals = scaled_forecast(lines, s.cutoff, s.holdout_end, value_jobs.REPORT_BGNBD, value_jobs.REPORT_GAMMA_GAMMA, training)
    return backtest.segment_calibration(scaled, actuals, segments.behaviour_segments(training, features.primary_country(lines)))


def churn_backtest(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Fit the hazard model at the cutoff and compare its churn probabilities with who then stopped buying."""
    cov = survival_jobs.covariates(spark, data_dir, s)
    predictions = survival_jobs.active_predictions(cov, survival_jobs.fit_served_model(cov), s.churn_horizon_days)
    horizon_end = s.cutoff + dt.timedelta(days=s.churn_horizon_days)
    return backtest.churn_outcomes(predictions, usable_lines(invoice_lines(spark, data_dir), horizon_end, s.cutoff))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and evaluate the value models on every split of the split table, all splits together.

    The lines are read once and summed up between the splits' cutoffs, which
    gives RFM and holdout actuals of every split; the models of all splits are
    fitted in shared passes; predictions, calibration scales and
    errors are grouped aggregates keyed by ``split_id``.  A split is skipped
    with fewer than 100 training customers, an empty holdout or a failed
    fit.  ``score`` is the sum over purchases and revenue of MAE relative to
    the mean actual per holdout buyer (lower is better).
    """
    return rolling_results(invoice_lines(spark, data_dir), read_table(spark, data_dir, "backtest_splits"))


def rolling_results(lines: DataFrame, splits_df: DataFrame) -> DataFrame:
    """The rolling backtest of given invoice lines and splits."""
    spark = lines.sparkSession
    history = backtest.split_history(lines, splits_df)
    all_rfm = stable(backtest.split_rfm(history))
    sizes = {r["split_id"]: r["n"] for r in all_rfm.groupBy("split_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    eligible = [sid for sid, n in sizes.items() if n >= MIN_TRAINING_CUSTOMERS]
    train = all_rfm.where(F.col("split_id").isin(eligible))
    status: dict = {}
    try:
        bg = value.fit_bgnbd_groups(train, "split_id")
        gg = value.fit_gamma_gamma_groups(train, "split_id")
    except ValueError as exc:  # too little data to fit; anything else is an error of the job
        bg, gg = {}, {}
        status = {sid: f"skipped: fit failed ({type(exc).__name__})" for sid in eligible}
    fitted = [sid for sid in eligible if sid in bg and sid in gg]
    params = spark.createDataFrame(
        [(sid, bg[sid].r, bg[sid].alpha, bg[sid].a, bg[sid].b, gg[sid].p, gg[sid].q, gg[sid].v) for sid in fitted],
        "split_id bigint, r double, alpha double, a double, b double, p double, q double, v double",
    )
    split_cols = splits_df.select("split_id", "horizon_days")
    # the parameter table has one row per split: broadcast
    scored = train.join(F.broadcast(params.join(split_cols, "split_id")), "split_id")
    e = special.bgnbd_expected_purchases(
        F.col("horizon_days").cast("double"), F.col("r"), F.col("alpha"), F.col("a"), F.col("b"), F.col("frequency"), F.col("recency"), F.col("T")
    )
    ok = (F.col("frequency") > 0) & (F.col("monetary_value") > 0)
    gg_value = special.gamma_gamma_order_value(F.col("p"), F.col("q"), F.col("v"), F.col("frequency"), F.col("monetary_value"))
    fallback = train.groupBy("split_id").agg(F.avg(F.when(ok, F.col("monetary_value"))).alias("_fallback"))
    scored = scored.join(F.broadcast(fallback), "split_id").select(
        "split_id",
        "customer_id",
        e.alias("e"),
        F.when(F.coalesce(ok, F.lit(False)), gg_value).otherwise(F.col("_fallback")).alias("av"),
    )
    actuals = stable(backtest.split_holdout_actuals(history, all_rfm))
    joined = scored.join(actuals.where(F.col("customer_id").isNotNull()), ["split_id", "customer_id"], "left").select(
        "split_id", "customer_id", "e", "av",
        F.coalesce("actual_purchases", F.lit(0)).cast("double").alias("ap"),
        F.coalesce(F.col("actual_revenue").cast("double"), F.lit(0.0)).alias("ar"),
    )
    totals = joined.groupBy("split_id").agg(
        F.sum("e").alias("se"),
        F.sum(F.col("e") * F.col("av")).alias("sea"),
        F.sum("ap").alias("tp"),
        F.count_if(F.col("ap") > 0).alias("buyers"),
    ).join(
        actuals.groupBy("split_id").agg(F.sum(F.col("actual_revenue").cast("double")).alias("tr")), "split_id"
    )
    s1 = F.when(F.col("se") > 0, F.col("tp") / F.col("se")).otherwise(F.lit(1.0))
    totals = totals.withColumn("purchase_scale", s1).withColumn(
        "revenue_scale",
        F.when(F.col("purchase_scale") * F.col("sea") > 0, F.col("tr") / (F.col("purchase_scale") * F.col("sea"))).otherwise(F.lit(1.0)),
    )
    errs = joined.join(F.broadcast(totals.select("split_id", "purchase_scale", "revenue_scale")), "split_id").select(
        "split_id",
        F.abs(F.col("e") * F.col("purchase_scale") - F.col("ap")).alias("pe"),
        F.when(F.col("ar") > 0, F.abs(F.col("e") * F.col("purchase_scale") * F.col("av") * F.col("revenue_scale") - F.col("ar"))).alias("re"),
    ).groupBy("split_id").agg(F.avg("pe").alias("purchase_mae"), F.avg("re").alias("revenue_mae"))
    metrics = {r["split_id"]: r for r in totals.join(errs, "split_id").collect()}
    rows = []
    # one row per split of the short split table
    for sp in splits_df.orderBy("split_id").collect():
        sid = sp["split_id"]
        rec = [sid, sp["train_cutoff"], sp["test_cutoff"], sp["horizon_days"], sizes.get(sid, 0)]
        m = metrics.get(sid)
        if sizes.get(sid, 0) < MIN_TRAINING_CUSTOMERS:
            rows.append(rec + ["skipped: too few training customers"] + [None] * 5)
        elif sid in status or m is None:
            rows.append(rec + [status.get(sid, "skipped: fit failed")] + [None] * 5)
        elif not m["tp"]:
            rows.append(rec + ["skipped: empty holdout"] + [None] * 5)
        else:
            score = None
            if m["buyers"] and m["revenue_mae"] is not None and m["tp"] and m["tr"]:
                score = m["purchase_mae"] / (m["tp"] / m["buyers"]) + m["revenue_mae"] / (m["tr"] / m["buyers"])
            rows.append(rec + ["ok", m["purchase_scale"], m["revenue_scale"], m["purchase_mae"], m["revenue_mae"], score])
    all_rfm.unpersist()
    schema = (
        "split_id bigint, train_cutoff timestamp_ntz, test_cutoff timestamp_ntz, horizon_days int, n_train bigint, "
        "status string, purchase_scale double, revenue_scale double, purchase_mae double, revenue_mae double, score double"
    )
    return spark.createDataFrame(rows, schema)


def scale_recommendation(results: DataFrame) -> DataFrame:
    """Mean, median, deviation and extremes of the scales over good splits, and the best split."""
    ok = results.where(F.col("status") == "ok")
    return ok.agg(
        F.count(F.lit(1)).alias("splits"),
        F.avg("purchase_scale").alias("mean_purchase_scale"),
        F.median("purchase_scale").alias("median_purchase_scale"),
        F.stddev_samp("purchase_scale").alias("std_purchase_scale"),
        F.min("purchase_scale").alias("min_purchase_scale"),
        F.max("purchase_scale").alias("max_purchase_scale"),
        F.avg("revenue_scale").alias("mean_revenue_scale"),
        F.median("revenue_scale").alias("median_revenue_scale"),
        F.stddev_samp("revenue_scale").alias("std_revenue_scale"),
        F.min("revenue_scale").alias("min_revenue_scale"),
        F.max("revenue_scale").alias("max_revenue_scale"),
        F.min_by("split_id", "score").alias("best_split_id"),
    )


def backtest_scale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration scales summarised over the good rolling-backtest splits, with the best split."""
    return scale_recommendation(rolling_backtest(spark, data_dir))
