"""Hazard-model diagnostics jobs: residuals, PH test, concordance, reports and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import diagnostics, features, sampling, survival
from patronage.plans import survival as survival_jobs
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.session import stable
from patronage.sources.tables import read_table

# covariates whose effect on the churn hazard is expected to be protective
EXPECTED_NEGATIVE = ("n_orders", "monetary_value", "log_monetary_value", "product_diversity", "log_product_diversity")
PH_SCHEMA = "covariate string, tau double, p_value double, violated boolean"


def schoenfeld_residuals(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Schoenfeld residuals of every churn event under the report coefficients."""
    cov = survival_jobs.covariates(spark, data_dir, s)
    return diagnostics.schoenfeld_residuals(cov, survival_jobs.report_model(cov))


def ph_test(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Proportional-hazards test per covariate plus the global result."""
    cov = survival_jobs.covariates(spark, data_dir, s)
    model = survival_jobs.report_model(cov)
    res = stable(diagnostics.schoenfeld_residuals(cov, model))
    rows = diagnostics.ph_test(res, model.covariates)
    res.unpersist()
    return spark.createDataFrame([(r["covariate"], r["tau"], r["p_value"], r["violated"]) for r in rows], PH_SCHEMA)


def concordance_index(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Harrell's concordance of the report model's scores with observed churn."""
    cov = survival_jobs.covariates(spark, data_dir, s)
    return diagnostics.concordance_index(cov, survival_jobs.report_model(cov))


def _flags(model) -> list[dict]:
    out = []
    for name, c, se, p in zip(model.covariates, model.coef, model.se, model.p_values):
        out.append(
            {
                "unexpected_sign": name in EXPECTED_NEGATIVE and c > 0,
                "unstable": se > 2 * abs(c),
                "not_significant": p > 0.05,
            }
        )
    return out


def _grade(flags: list[dict]) -> str:
    """How far to trust a model, by the number of its warnings; one covariate can have several."""
    warnings = sum(sum(f.values()) for f in flags)
    return "good" if warnings == 0 else "fair" if warnings <= 2 else "poor"


def cox_baseline_report(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Fit the served hazard model and report it per covariate.

    Columns: coefficient, hazard ratio, standard error, p-value, 95%
    interval, direction, warning flags, the PH test result of the
    covariate, and model-level concordance, grade and row counts.
    """
    cov = survival_jobs.covariates(spark, data_dir, s)
    matrix = features.cox_features(cov, survival_jobs.SERVED_COVARIATES)
    n_all = cov.count()
    model = survival.fit_cox(matrix, survival_jobs.SERVED_COVARIATES)
    summary = survival.cox_summary(model)
    flags = _flags(model)
    res = diagnostics.schoenfeld_residuals(cov, model)
    ph = {r["covariate"]: r for r in diagnostics.ph_test(res, model.covariates)}
    c = diagnostics.concordance_index(cov, model).first()
    grade = _grade(flags)
    rows = []
    for srow, f in zip(summary, flags):
        p = ph.get(srow["covariate"], {})
        rows.append(
            (
                srow["covariate"], srow["coef"], srow["hazard_ratio"], srow["se"], srow["p_value"], srow["ci_lower"], srow["ci_upper"],
                srow["direction"], f["unexpected_sign"], f["unstable"], f["not_significant"], p.get("p_value"), p.get("violated"),
                ph["global"]["p_value"], c["c_index"], c["band"], grade, model.n_train, 0, n_all - model.n_train, model.objective,
            )
        )
    schema = (
        "covariate string, coef double, hazard_ratio double, se double, p_value double, ci_lower double, ci_upper double, "
        "direction string, unexpected_sign boolean, unstable boolean, not_significant boolean, ph_p_value double, "
        "ph_violated boolean, ph_global_p_value double, c_index double, c_band string, grade string, n_train bigint, "
        "n_validation bigint, n_dropped bigint, objective double"
    )
    cov.unpersist()
    return spark.createDataFrame(rows, schema)


def cox_model_selection(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, penalizer: float = 0.1) -> DataFrame:
    """Fit every candidate covariate set on an 80/20 split and rank the candidates.

    All candidates share each pass: the fits are one grouped Newton loop,
    the validation concordance one grouped pair count and the PH tests one
    grouped Kendall pass.  Score ``0.5 (C - 0.5) + 0.3 ph_holds + 0.2
    acceptable`` with C on the validation rows; also the number of
    significant terms and the mean absolute coefficient.  Failed fits are
    listed without a rank.
    """
    cov = survival_jobs.covariates(spark, data_dir, s)
    split = stable(sampling.train_validation_split(cov, 0.8, s.seed))
    train = split.where(F.col("is_train"))
    valid = split.where(~F.col("is_train"))
    # the candidate table is a short list of covariate sets
    sets = {str(r["model_id"]): (r["model_id"], r["label"], tuple(r["covariates"])) for r in read_table(spark, data_dir, "covariate_sets").collect()}
    fits = survival.fit_cox_many(train, {k: v[2] for k, v in sets.items()}, penalizer)
    good = {k: m for k, m in fits.items() if isinstance(m, survival.CoxModel)}
    rows = []
    if good:
        conc = {r["grp"]: r for r in diagnostics.concordance_many(valid, good).collect()}
        residuals = None
        for k, m in good.items():
            part = diagnostics.schoenfeld_residuals(train, m).withColumn("model", F.lit(k))
            residuals = part if residuals is None else residuals.unionByName(part)
        # the pair count reads the residuals several times: materialise them once
        residuals = stable(residuals)
        ph = diagnostics.ph_test_many(residuals, good)
    for k, (model_id, label, _) in sorted(sets.items(), key=lambda kv: kv[1][0]):
        m = fits.get(k)
        if not isinstance(m, survival.CoxModel):
            rows.append((model_id, label, f"failed: {type(m).__name__}", None, None, None, None, None, None))
            continue
        c = conc.get(k)
        c_index = c["c_index"] if c is not None else None
        ph_holds = ph[k][0]["violated"] is False
        acceptable = bool(c["acceptable"]) if c is not None and c["acceptable"] is not None else False
        score = 0.5 * ((c_index if c_index is not None else 0.5) - 0.5) + 0.3 * ph_holds + 0.2 * acceptable
        n_sig = sum(p < 0.05 for p in m.p_values)
        mean_abs = sum(abs(x) for x in m.coef) / len(m.coef)
        rows.append((model_id, label, "ok", c_index, ph_holds, acceptable, n_sig, mean_abs, score))
    split.unpersist()
    schema = (
        "model_id bigint, label string, status string, c_index double, ph_holds boolean, acceptable boolean, "
        "significant_terms int, mean_abs_coef double, score double"
    )
    ranked = sorted([r for r in rows if r[2] == "ok"], key=lambda r: (-r[8], r[0]))
    order = {r[0]: i + 1 for i, r in enumerate(ranked)}
    return spark.createDataFrame([(*r, order.get(r[0])) for r in rows], schema + ", rank int")
