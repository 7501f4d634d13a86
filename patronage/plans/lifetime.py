"""Remaining-lifetime, segmentation and retention-targeting jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import features, lifetime, retention, survival, value
from patronage.operators.value import BgNbdModel
from patronage.plans import survival as survival_jobs
from patronage.plans import value as value_jobs
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.session import stable
from patronage.sources.tables import invoice_lines, read_table


def remaining_lifetime(lines: DataFrame, s: AnalysisSettings, model: BgNbdModel, n_paths: int = 1000) -> DataFrame:
    customers = features.last_purchase(lines, s.cutoff)
    return lifetime.expected_remaining_lifetime(customers, model, s.inactivity_days, n_paths, s.seed)


def expected_remaining_lifetime(
    spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, model: BgNbdModel = value_jobs.REPORT_BGNBD
) -> DataFrame:
    """Expected days until each customer goes the inactivity window without buying."""
    erl = remaining_lifetime(invoice_lines(spark, data_dir), s, model)
    return erl.select("customer_id", "last_purchase_age_days", "prob_alive", "erl_days")


def expected_lifetime_job(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, horizon_days: int = 365) -> DataFrame:
    """Fit the purchase model, simulate remaining lifetimes, flag churned customers and add profiles.

    Each row carries the lifetime table and the customer's risk-model
    profile (order count, product diversity, tenure).
    """
    lines = invoice_lines(spark, data_dir)
    customers = stable(features.last_purchase(lines, s.cutoff))
    model = value.fit_bgnbd(customers)
    erl = lifetime.expected_remaining_lifetime(customers, model, s.inactivity_days, 1000, s.seed)
    table = lifetime.lifetime_table(erl, horizon_days)
    cov = stable(features.survival_covariates(lines, s.cutoff, s.inactivity_days, s.home_country))
    profile = cov.select("customer_id", "n_orders", "product_diversity", "tenure_days")
    return table.join(profile, "customer_id", "left")


def expected_lifetime_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Mean, median and extremes of remaining lifetime with active and churned counts."""
    return lifetime.lifetime_summary(expected_lifetime_job(spark, data_dir, s))


def risk_labels_all(cov: DataFrame, model) -> DataFrame:
    """Risk labels ranked over all customers (segmentation ranks everyone, not only the active)."""
    scored = cov.select("customer_id", survival.risk_column(model).alias("risk_score"))
    ranked = retention.rank_risk(scored)
    return ranked.select("customer_id", F.col("risk_bucket").alias("risk_label"), "risk_score")


def segment_customers(risk_labels: DataFrame, lifetimes: DataFrame, playbook: DataFrame) -> DataFrame:
    """Twelve risk/lifetime segments with their playbook actions."""
    return retention.segmentation(risk_labels, lifetimes, playbook)


def segmentation_job(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Score risk for all customers, simulate remaining lifetime and cross them into segments.

    Fits the served hazard model and the purchase model at the cutoff.  The
    returned table has one row per segmented customer with the segment's
    size and the customer's place among its ten longest-lived examples.
    """
    lines = invoice_lines(spark, data_dir)
    cov = stable(features.survival_covariates(lines, s.cutoff, s.inactivity_days, s.home_country))
    hazard = survival_jobs.fit_served_model(cov)
    labels = risk_labels_all(cov, hazard)
    customers = stable(features.last_purchase(lines, s.cutoff))
    bg = value.fit_bgnbd(customers)
    erl = lifetime.expected_remaining_lifetime(customers, bg, s.inactivity_days, 1000, s.seed).select("customer_id", "erl_days")
    seg = segment_customers(labels, erl, read_table(spark, data_dir, "segment_playbook"))
    examples = retention.segment_examples(seg).select("customer_id", "example_rank")
    sizes = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_size"))
    return seg.join(F.broadcast(sizes), "segment").join(examples, "customer_id", "left")


def segmentation_counts(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Counts by segment, risk label, life bucket and action tag."""
    return retention.segment_summary(segmentation_job(spark, data_dir, s))


def retention_targets(
    lines: DataFrame,
    s: AnalysisSettings,
    bg: BgNbdModel,
    gg,
    hazard,
    rfm_table: DataFrame | None = None,
    cov: DataFrame | None = None,
) -> DataFrame:
    """Priority of active customers: served value times churn probability over the same horizon."""
    horizon = s.churn_horizon_days
    rfm_table = rfm_table if rfm_table is not None else features.rfm(lines, s.cutoff)
    cov = cov if cov is not None else features.survival_covariates(lines, s.cutoff, s.inactivity_days, s.home_country)
    values = value.clv_calibrated(rfm_table, bg, gg, horizon)
    churn = survival_jobs.churn_table(cov, hazard, horizon)
    return retention.retention_priority(values, churn)


def retention_priority(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Active customers ranked by value at risk, under the report models."""
    lines = invoice_lines(spark, data_dir)
    cov = stable(features.survival_covariates(lines, s.cutoff, s.inactivity_days, s.home_country))
    hazard = survival_jobs.report_model(cov)
    out = retention_targets(lines, s, value_jobs.REPORT_BGNBD, value_jobs.REPORT_GAMMA_GAMMA, hazard, cov=cov)
    ranked = retention.rank_priorities(stable(out.select("customer_id", "clv", "churn_probability", "prioritize_score")))
    return ranked.orderBy("priority_rank")


def retention_budget(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, share: float = 0.2) -> DataFrame:
    """Active customers with the highest value at risk, up to a share of all customers, under the report models."""
    lines = invoice_lines(spark, data_dir)
    cov = stable(features.survival_covariates(lines, s.cutoff, s.inactivity_days, s.home_country))
    hazard = survival_jobs.report_model(cov)
    out = retention_targets(lines, s, value_jobs.REPORT_BGNBD, value_jobs.REPORT_GAMMA_GAMMA, hazard, cov=cov)
    chance = F.when(F.col("churn_probability") < 1e-12, 0.0).otherwise(F.col("churn_probability"))
    scored = out.select("customer_id", "clv", chance.alias("churn_prob"), (F.col("clv") * chance).alias("prioritize_score"))
    kept = retention.retention_budget(stable(scored), cov.count(), share)
    return kept.select("priority_rank", "customer_id", "clv", "churn_prob", F.col("prioritize_score").alias("priority_score"))


def retention_targeting_job(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, share: float = 0.2) -> DataFrame:
    """Fit all three models, rank active customers by value at risk and keep the budget share."""
    lines = invoice_lines(spark, data_dir)
    rfm_table = stable(features.rfm(lines, s.cutoff))
    bg = value.fit_bgnbd(rfm_table)
    gg = value.fit_spend_model(rfm_table)
    cov = stable(features.survival_covariates(lines, s.cutoff, s.inactivity_days, s.home_country))
    hazard = survival_jobs.fit_served_model(cov)
    priorities = stable(retention_targets(lines, s, bg, gg, hazard, rfm_table, cov))
    return retention.retention_budget(priorities, cov.count(), share).select(
        "customer_id", "clv", "churn_probability", "prioritize_score", "priority_rank"
    )


def lifetime_table(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, horizon_days: int = 365) -> DataFrame:
    """Remaining lifetime per customer under the report purchase model, with ``t0``, churned flag and horizon label."""
    erl = remaining_lifetime(invoice_lines(spark, data_dir), s, value_jobs.REPORT_BGNBD)
    return lifetime.lifetime_table(erl, horizon_days)


def segment_examples(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, per_segment: int = 10) -> DataFrame:
    """Each segment's size and its longest-lived customers."""
    seg = segmentation_job(spark, data_dir, s).drop("segment_size", "example_rank")
    return retention.segment_examples(seg, per_segment)


def priority_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Count, mean, largest and smallest retention priority under the report models."""
    return retention.priority_summary(retention_priority(spark, data_dir, s))


def fitted_priority_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Headline figures of retention priority when value and churn models are freshly fitted."""
    lines = invoice_lines(spark, data_dir)
    rfm_table = stable(features.rfm(lines, s.cutoff))
    cov = survival_jobs.covariates(spark, data_dir, s)
    values = value.clv_calibrated(rfm_table, value.fit_bgnbd(rfm_table), value.fit_spend_model(rfm_table), s.churn_horizon_days)
    active = survival_jobs.active_predictions(cov, survival_jobs.fit_served_model(cov), s.churn_horizon_days)
    return retention.retention_priority(values, active).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prioritize_score").alias("mean_priority"),
        F.max("prioritize_score").alias("max_priority"),
        F.min("prioritize_score").alias("min_priority"),
        F.coalesce(F.sum("prioritize_score"), F.lit(0.0)).alias("value_at_risk"),
    )


def customer_profile(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Tenure, orders, value, churn risk and expected remaining lifetime of every active customer, under the report models."""
    lines = invoice_lines(spark, data_dir)
    cov = survival_jobs.covariates(spark, data_dir, s)
    active = survival_jobs.active_predictions(cov, survival_jobs.report_model(cov), s.churn_horizon_days)
    erl = remaining_lifetime(lines, s, value_jobs.REPORT_BGNBD).select("customer_id", F.col("erl_days").alias("expected_remaining_life_days"))
    known = cov.select("customer_id", "n_orders", "product_diversity")
    joined = active.join(known, "customer_id").join(value_jobs.clv_calibrated(spark, data_dir, s).select("customer_id", "clv"), "customer_id", "left")
    return joined.join(erl, "customer_id", "left").select(
        "customer_id",
        "t0",
        F.col("n_orders").cast("double").alias("n_orders"),
        F.col("product_diversity").cast("double").alias("product_diversity"),
        "risk_score",
        "risk_bucket",
        "churn_probability",
        "clv",
        "expected_remaining_life_days",
    )


def customer_rankings(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, n: int = 10) -> DataFrame:
    """The highest and lowest customers by churn risk, churn probability, retention priority and lifetime value."""
    rfm_table = stable(features.rfm(invoice_lines(spark, data_dir), s.cutoff))
    cov = survival_jobs.covariates(spark, data_dir, s)
    active = survival_jobs.active_predictions(cov, survival_jobs.report_model(cov), s.churn_horizon_days)
    served = [value.clv_calibrated(rfm_table, value_jobs.REPORT_BGNBD, value_jobs.REPORT_GAMMA_GAMMA, days) for days in (s.churn_horizon_days, s.clv_horizon_days)]
    measures = {
        "risk_score": active.select("customer_id", F.col("risk_score").alias("value")),
        "churn_probability": active.select("customer_id", F.col("churn_probability").alias("value")),
        "priority_score": retention.retention_priority(served[0], active).select("customer_id", F.col("prioritize_score").alias("value")),
        "clv": served[1].select("customer_id", F.col("clv").alias("value")),
    }
    tables = [table.select(F.lit(name).alias("measure"), "customer_id", "value") for name, table in measures.items()]
    ranked = retention.extremes(stable(reduce(DataFrame.unionByName, tables)), "measure", n=n)
    return ranked.select("measure", "direction", "rank", "customer_id", "value")


def lifetime_extremes(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, n: int = 10) -> DataFrame:
    """Who is expected to leave soonest and who to stay longest, with the expected date of churn."""
    erl = remaining_lifetime(invoice_lines(spark, data_dir), s, value_jobs.REPORT_BGNBD)
    staying = stable(erl.where("erl_days > 0").select("customer_id", "erl_days", F.lit(0).alias("everyone")))
    ranked = retention.extremes(staying, "everyone", "erl_days", n, ("longest", "soonest"))
    churn_date = F.date_add(F.lit(s.cutoff.date()), F.floor("erl_days").cast("int"))
    return ranked.select("direction", "rank", "customer_id", "erl_days", churn_date.alias("expected_churn_date"))
