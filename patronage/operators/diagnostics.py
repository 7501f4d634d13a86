"""Diagnostics of the hazard model: Schoenfeld residuals, the PH test and concordance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.features import covariate_column
from patronage.operators.pairs import concordance, kendall_terms
from patronage.functions.special import digamma
from patronage.operators.survival import DIRECT_TIES, CoxModel, risk_column


def schoenfeld_residuals(covariates: DataFrame, model: CoxModel) -> DataFrame:
    """One row per (churn event, covariate): covariate minus its risk-weighted Efron mean.

    Per duration the risk-set sums ``R0, R1`` and the event sums ``D0, D1``
    come from one aggregate and reverse running sums over the per-duration
    table; the Efron mean over ``l = 0..d-1`` is a short array fold.
    """
    names = model.covariates
    rows = covariates.select(
        "customer_id",
        F.col("duration").cast("double").alias("duration"),
        F.col("event").cast("int").alias("event"),
        risk_column(model, covariates.columns).alias("_w"),
        *[(F.col(n).cast("double") if n in covariates.columns else covariate_column(n)).alias(f"_x{i}") for i, n in enumerate(names)],
    )
    ev = F.col("event") == 1
    aggs = [F.sum("_w").alias("s0"), F.sum(F.when(ev, F.col("_w")).otherwise(0.0)).alias("d0"), F.sum("event").alias("d")]
    for i in range(len(names)):
        aggs += [
            F.sum(F.col("_w") * F.col(f"_x{i}")).alias(f"s1_{i}"),
            F.sum(F.when(ev, F.col("_w") * F.col(f"_x{i}")).otherwise(0.0)).alias(f"d1_{i}"),
        ]
    per = rows.groupBy("duration").agg(*aggs)
    desc = Window.orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.select("*", F.sum("s0").over(desc).alias("r0"), *[F.sum(f"s1_{i}").over(desc).alias(f"r1_{i}") for i in range(len(names))])
    per = per.where(F.col("d") > 0)
    def step(i):
        def add(acc, l):
            frac = l / F.col("d")
            return acc + (F.col(f"r1_{i}") - frac * F.col(f"d1_{i}")) / (F.col("r0") - frac * F.col("d0"))

        return add

    # mean over l of 1/phi_l in closed form for large ties (digamma difference)
    c = F.col("d0") / F.col("d")
    big = F.col("r0") / c
    inv_phi_mean = (digamma(big + F.lit(1.0)) - digamma(big - F.col("d") + F.lit(1.0))) / (c * F.col("d"))
    means = []
    for i in range(len(names)):
        a = F.col(f"d1_{i}") / F.col("d0")
        closed = a + (F.col(f"r1_{i}") - F.col("r0") * a) * inv_phi_mean
        small = F.aggregate(
            F.sequence(F.lit(0), F.least(F.col("d"), F.lit(DIRECT_TIES)).cast("int") - 1), F.lit(0.0), step(i)
        ) / F.col("d")
        means.append(F.when((F.col("d") <= DIRECT_TIES) | (F.col("d0") <= 0), small).otherwise(closed).alias(f"_m{i}"))
    expected = per.select("duration", *means)
    events = rows.where(ev).join(F.broadcast(expected), "duration")
    long = events.select(
        "customer_id",
        "duration",
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(n) for n in names]).alias("covariate"),
                F.array(*[F.col(f"_x{i}") - F.col(f"_m{i}") for i in range(len(names))]).alias("residual"),
            )
        ).alias("_r"),
    )
    return long.select("customer_id", "duration", F.col("_r.covariate").alias("covariate"), F.col("_r.residual").alias("residual"))


def _normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def fisher_combined(p_values: list[float]) -> float | None:
    """Fisher's method: ``X = -2 sum ln p`` on ``2k`` degrees of freedom."""
    ps = [p for p in p_values if p is not None and not math.isnan(p)]
    if not ps:
        return None
    x = -2.0 * sum(math.log(max(p, 1e-300)) for p in ps)
    half = x / 2.0
    term, total = 1.0, 1.0
    for i in range(1, len(ps)):
        term *= half / i
        total += term
    return math.exp(-half) * total


def ph_test(residuals: DataFrame, names) -> list[dict]:
    """Kendall's tau-b of each covariate's residuals against duration, with p-values.

    Pair counts are exact and distributed (see ``pairs``); only a handful of
    sums per covariate reach the driver, where the normal approximation with
    the tie-corrected variance gives the two-sided p-value.  A first row
    ``global`` combines the p-values by Fisher's method.
    """
    terms = {r["grp"]: r for r in kendall_terms(residuals, "duration", "residual", group="covariate").collect()}
    return _ph_rows(terms, names)


def _ph_rows(terms: dict, names) -> list[dict]:
    out = []
    for name in names:
        t = terms.get(name)
        n = int(t["n"] or 0) if t is not None else 0
        if n < 3:
            out.append({"covariate": name, "tau": None, "p_value": None, "violated": None})
            continue
        tot = n * (n - 1) / 2.0
        s = float(t["s"])
        denom = math.sqrt((tot - t["xtie"]) * (tot - t["ytie"]))
        tau = s / denom if denom > 0 else None
        m = n * (n - 1.0)
        var = (m * (2 * n + 5) - t["x1"] - t["y1"]) / 18.0 + (2 * t["xtie"] * t["ytie"]) / m + t["x0"] * t["y0"] / (9 * m * (n - 2))
        p = _normal_two_sided(s / math.sqrt(var)) if var > 0 else None
        out.append({"covariate": name, "tau": tau, "p_value": p, "violated": (p < 0.05) if p is not None else None})
    g = fisher_combined([r["p_value"] for r in out])
    return [{"covariate": "global", "tau": None, "p_value": g, "violated": (g < 0.05) if g is not None else None}] + out


def _band(c: DataFrame) -> DataFrame:
    band = (
        F.when(F.col("c_index") < 0.5, F.lit("poor"))
        .when(F.col("c_index") < 0.6, F.lit("weak"))
        .when(F.col("c_index") < 0.7, F.lit("moderate"))
        .otherwise(F.lit("good"))
    )
    keep = ["grp"] if "grp" in c.columns else []
    return c.select(*keep, "pairs", "c_index", F.when(F.col("c_index").isNotNull(), band).alias("band"), (F.col("c_index") >= 0.6).alias("acceptable"))


def concordance_index(covariates: DataFrame, model: CoxModel) -> DataFrame:
    """Harrell's C of the model's risk scores with a quality band."""
    scored = covariates.select("duration", "event", risk_column(model, covariates.columns).alias("risk"))
    return _band(concordance(scored))


def concordance_many(covariates: DataFrame, models: dict) -> DataFrame:
    """Harrell's C of several models on the same rows in one pass (column ``grp`` holds the model key).

    Each row is scored by every model (the model list is short), and the
    pair counting runs grouped by model.
    """
    spark = covariates.sparkSession
    keys = spark.createDataFrame([(str(k),) for k in models], "grp string")
    risk = F.lit(None).cast("double")
    for k, m in models.items():
        risk = F.when(F.col("grp") == str(k), risk_column(m, covariates.columns)).otherwise(risk)
    scored = covariates.crossJoin(F.broadcast(keys)).select("grp", "duration", "event", risk.alias("risk"))
    return _band(concordance(scored, group="grp"))


def ph_test_many(residuals: DataFrame, models: dict) -> dict:
    """PH tests of several models in one pair-counting pass.

    ``residuals`` has ``model`` (key as string), ``covariate``,
    ``duration`` and ``residual``.  Returns ``{key: rows as from ph_test}``.
    """
    keyed = residuals.withColumn("_g", F.concat_ws("|", "model", "covariate"))
    terms = {r["grp"]: r for r in kendall_terms(keyed, "duration", "residual", group="_g").collect()}
    out = {}
    for k, m in models.items():
        sub = {name: terms.get(f"{k}|{name}") for name in m.covariates}
        out[k] = _ph_rows(sub, m.covariates)
    return out
