"""Churn jobs: retention curve, hazard model, risk scores and churn probabilities."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import features, group_survival, movement, retention, sampling, survival
from patronage.operators.survival import CoxModel
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.session import stable
from patronage.sources.tables import invoice_lines

log = logging.getLogger(__name__)

SERVED_COVARIATES = features.SERVED_COX_COVARIATES
# Fixed hazard coefficients (per unit of n_orders, log_monetary_value and
# product_diversity) for reproducible risk reports between refits.
REPORT_COX_COEF = (-0.12, -0.06, -0.008)
CURVE_TIMES = (30, 90, 180, 365)
CHURN_HORIZONS = (7, 30, 60, 90, 180, 365)
# First and last month start with history before it and a full churn window after it.
SNAPSHOTS = (dt.date(2019, 2, 1), dt.date(2021, 10, 1))


def covariates(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """The survival covariate table, materialised once: the jobs below read it several times."""
    return stable(features.survival_covariates(invoice_lines(spark, data_dir), s.cutoff, s.inactivity_days, s.home_country))


def report_model(cov: DataFrame) -> CoxModel:
    return survival.with_training_means(cov, SERVED_COVARIATES, REPORT_COX_COEF)


def survival_curve_job(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Kaplan-Meier retention curve under the inactivity rule; customer and churn counts are logged."""
    report = survival_curve_report(spark, data_dir, s)
    log.info("retention curve: %s", report["counts"])
    return report["curve"]


def survival_curve_report(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> dict:
    """The curve together with total, churned and active customers and the churn rate."""
    cov = covariates(spark, data_dir, s)
    counts = features.customer_counts(cov).first().asDict()
    return {"counts": counts, "curve": survival.kaplan_meier(cov)}


def fit_served_model(cov: DataFrame, penalizer: float = 0.1) -> CoxModel:
    matrix = features.cox_features(cov, SERVED_COVARIATES)
    return survival.fit_cox(matrix, SERVED_COVARIATES, penalizer)


def cox_fit(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Fitted coefficients of the served hazard model and the objective; row counts are logged."""
    cov = covariates(spark, data_dir, s)
    model = fit_served_model(cov)
    log.info("hazard fit: %s", {"train": model.n_train, "validation": 0, "dropped": cov.count() - model.n_train})
    rows = [(n, c, model.objective) for n, c in zip(model.covariates, model.coef)]
    return spark.createDataFrame(rows, "covariate string, coef double, objective double")


def _risk_scores(cov: DataFrame, model: CoxModel, active_only: bool = True) -> DataFrame:
    base = cov.where(F.col("event") == 0) if active_only else cov
    scored = base.select("customer_id", survival.risk_column(model).alias("risk_score"))
    return retention.rank_risk(scored)


def risk_scores(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Risk score, rank, percentile and bucket of active customers."""
    cov = covariates(spark, data_dir, s)
    return _risk_scores(cov, report_model(cov)).select("customer_id", "risk_score", "risk_rank", "risk_percentile", "risk_bucket")


def risk_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Summary of the active customers' risk scores."""
    return retention.risk_summary(risk_scores(spark, data_dir, s))


def cox_survival_curves(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Each customer's survival at 30, 90, 180 and 365 days."""
    cov = covariates(spark, data_dir, s)
    model = report_model(cov)
    base = survival.baseline_hazard(cov, model)
    return survival.survival_at_times(cov, model, base, CURVE_TIMES)


def baseline_hazard(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Breslow baseline cumulative hazard of the report model."""
    cov = covariates(spark, data_dir, s)
    return survival.baseline_hazard(cov, report_model(cov))


def _churn(cov: DataFrame, model: CoxModel, horizons) -> DataFrame:
    base = survival.baseline_hazard(cov, model)
    return survival.churn_probability(cov, model, base, horizons)


def churn_table(cov: DataFrame, model: CoxModel, horizon: int) -> DataFrame:
    out = _churn(cov, model, (horizon,))
    return out.select(
        "customer_id",
        F.col("t0").cast("double").alias("t0"),
        F.lit(int(horizon)).alias("X_days"),
        "survival_at_t0",
        F.col(f"survival_{horizon}").alias("survival_at_t0_plus_X"),
        F.col(f"p_{horizon}").alias("churn_probability"),
    )


def churn_probability(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Probability that each active customer churns within the horizon."""
    cov = covariates(spark, data_dir, s)
    return churn_table(cov, report_model(cov), s.churn_horizon_days)


def churn_by_horizon(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Churn probabilities at 7, 30, 60, 90, 180 and 365 days side by side."""
    cov = covariates(spark, data_dir, s)
    out = _churn(cov, report_model(cov), CHURN_HORIZONS)
    return out.select("customer_id", *[F.col(f"p_{x}") for x in CHURN_HORIZONS])


def churn_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Summary of the active customers' churn probabilities."""
    return retention.churn_summary(churn_probability(spark, data_dir, s))


def risk_scoring_job(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Fit the served hazard model at the cutoff, then score and rank active customers."""
    cov = covariates(spark, data_dir, s)
    model = fit_served_model(cov)
    return _risk_scores(cov, model).select("customer_id", "risk_score", "risk_rank", "risk_percentile", "risk_bucket")


def churn_probability_job(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Fit the hazard model, build its baseline and score churn over the horizon."""
    cov = covariates(spark, data_dir, s)
    return churn_table(cov, fit_served_model(cov), s.churn_horizon_days)


def active_predictions(cov: DataFrame, model: CoxModel, horizon: int) -> DataFrame:
    """Risk score, percentile and bucket, and churn probability over the horizon, of every active customer.

    Probabilities under 1e-12 count as 0.  The table is materialised, as its users read it more than once.
    """
    chance = F.col("churn_probability")
    churn = churn_table(cov, model, horizon).withColumn("churn_probability", F.when(chance < 1e-12, 0.0).otherwise(chance))
    return stable(_risk_scores(cov, model).select("customer_id", "risk_score", "risk_percentile", "risk_bucket").join(churn, "customer_id"))


def fitted_churn_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Headline churn figures of the active customers from a freshly fitted hazard model, as one row."""
    cov = covariates(spark, data_dir, s)
    active = active_predictions(cov, fit_served_model(cov), s.churn_horizon_days)
    churned = cov.agg(F.count_if(F.col("event") == 1).alias("already_churned"))
    chances = retention.churn_summary(active).drop("n")
    return retention.risk_summary(active).crossJoin(churned).crossJoin(chances).select(
        "n", "already_churned", "mean_score", "max_score", "n_high", "n_medium", "n_low",
        "mean_p", "median_p", "min_p", "max_p", "mean_survival_t0", "mean_survival_t0_plus_x",
    )


def risk_bucket_sample(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, per_bucket: int = 5) -> DataFrame:
    """A reproducible random sample of active customers from each risk bucket, with their covariates."""
    sample = sampling.sample_per_stratum(risk_scores(spark, data_dir, s), "risk_bucket", per_bucket, s.seed)
    known = features.scoring_features(invoice_lines(spark, data_dir), s.cutoff)
    return sample.join(known, "customer_id").select(
        "customer_id", "risk_bucket", "risk_score", "risk_percentile", "n_orders", "log_monetary_value", "product_diversity"
    )


def churn_training_panel(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Features of active customers at each month start, and whether they then lapsed."""
    return movement.churn_training_panel(invoice_lines(spark, data_dir), *SNAPSHOTS, s.inactivity_days)


def retention_by_market(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Median lifetime of customers at home and abroad, with a log-rank test of the difference."""
    return group_survival.compare_two_groups(covariates(spark, data_dir, s), F.col("is_uk") == 1, ("home", "abroad"), "market")
