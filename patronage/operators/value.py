"""Purchase (BG/NBD) and spend (Gamma-Gamma) models and the lifetime value built on them.

Fits are penalised maximum likelihood.  The BG/NBD likelihood depends on a
customer only through ``(frequency, recency, T)``, so the fit runs on that
grouped table (its size is bounded by the days of history, not the number
of customers).  The Gamma-Gamma likelihood couples each repeat buyer's
mean spend with the scale parameter, so it runs over the repeat buyers.
Scoring functions take a fitted (or given) model and are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import numpy as np

from patronage.functions.special import (
    bgnbd_expected_purchases,
    bgnbd_probability_alive,
    digamma_np,
    gamma_gamma_order_value,
    lgamma,
    lgamma_np,
    trigamma_np,
)
from patronage.operators.optimize import minimize, minimize_many
from patronage.session import stable


@dataclass(frozen=True)
class BgNbdModel:
    """BG/NBD parameters: purchase rate ``Gamma(r, alpha)``, dropout ``Beta(a, b)``."""

    r: float
    alpha: float
    a: float
    b: float
    objective: float | None = None
    n_customers: int | None = None


@dataclass(frozen=True)
class GammaGammaModel:
    """Gamma-Gamma spend parameters ``p``, ``q``, ``v``."""

    p: float
    q: float
    v: float
    objective: float | None = None
    n_customers: int | None = None


def _lit(v: float) -> Column:
    return F.lit(float(v))


def bgnbd_row_loglik(r, alpha, a, b, x: Column, tx: Column, T: Column) -> Column:
    """BG/NBD log-likelihood of one customer (times already scaled)."""
    r, alpha, a, b = (_lit(v) if not isinstance(v, Column) else v for v in (r, alpha, a, b))
    one = F.lit(1.0)
    head = (
        lgamma(r + x)
        - lgamma(r)
        + r * F.log(alpha)
        + lgamma(a + b)
        + lgamma(b + x)
        - lgamma(b)
        - lgamma(a + b + x)
    )
    term1 = -(r + x) * F.log(alpha + T)
    term2 = F.log(a) - F.log(b + x - one) - (r + x) * F.log(alpha + tx)
    hi = F.when(x > 0, F.greatest(term1, term2)).otherwise(term1)
    lse = F.when(x > 0, hi + F.log1p(F.exp(F.least(term1, term2) - hi))).otherwise(term1)
    return head + lse


def _symmetric(size: int, entries: dict[tuple[int, int], float]) -> np.ndarray:
    out = np.zeros((size, size))
    for (i, j), value in entries.items():
        out[i, j] = out[j, i] = value
    return out


class BgNbdLikelihood:
    """BG/NBD log-likelihood by ``(r, alpha, a, b)``; gamma terms are worked out once per distinct frequency."""

    columns = ("x", "tx", "T")

    @staticmethod
    def sums(params, weight, x, tx, T):
        r, alpha, a, b = params
        u, place = np.unique(x, return_inverse=True)
        w = np.bincount(place, weight)
        total = w.sum()
        value = w @ (lgamma_np(r + u) + lgamma_np(b + u) - lgamma_np(a + b + u))
        value += total * (r * np.log(alpha) - lgamma_np(r) + lgamma_np(a + b) - lgamma_np(b))
        d_r, d_b, d_ab = (w @ digamma_np(z + u) - total * digamma_np(z) for z in (r, b, a + b))
        dd_r, dd_b, dd_ab = (w @ trigamma_np(z + u) - total * trigamma_np(z) for z in (r, b, a + b))
        gradient = np.array([d_r + total * np.log(alpha), total * r / alpha, -d_ab, d_b - d_ab])
        hessian = _symmetric(
            4, {(0, 0): dd_r, (0, 1): total / alpha, (1, 1): -total * r / alpha**2, (2, 2): -dd_ab, (2, 3): -dd_ab, (3, 3): dd_b - dd_ab}
        )

        # a customer is still active, or (with repeat purchases) dropped out after the last one
        again = x > 0
        since = np.where(again, b + x - 1, 1.0)
        active, dropped = -(r + x) * np.log(alpha + T), np.where(again, np.log(a) - np.log(since) - (r + x) * np.log(alpha + tx), -np.inf)
        both = np.logaddexp(active, dropped)
        left, gone = np.exp(active - both), np.exp(dropped - both)
        none = np.zeros_like(x)
        by_active = np.stack([-np.log(alpha + T), -(r + x) / (alpha + T), none, none])
        by_dropped = np.stack([-np.log(alpha + tx), -(r + x) / (alpha + tx), none + 1 / a, -1 / since])
        apart = by_active - by_dropped
        value += weight @ both
        gradient += (by_active * left + by_dropped * gone) @ weight
        hessian += (apart * (weight * left * gone)) @ apart.T
        stay, leave = weight * left, weight * gone
        hessian += _symmetric(
            4,
            {
                (0, 1): -(stay @ (1 / (alpha + T)) + leave @ (1 / (alpha + tx))),
                (1, 1): stay @ ((r + x) / (alpha + T) ** 2) + leave @ ((r + x) / (alpha + tx) ** 2),
                (2, 2): -leave.sum() / a**2,
                (3, 3): leave @ (1 / since**2),
            },
        )
        return value, gradient, hessian


class GammaGammaLikelihood:
    """Gamma-Gamma log-likelihood by ``(p, q, v)`` of mean spends ``m`` over ``x`` orders."""

    columns = ("x", "m")

    @staticmethod
    def sums(params, weight, x, m):
        p, q, v = params
        u, place = np.unique(x, return_inverse=True)
        w = np.bincount(place, weight)
        total, spent, shape = w.sum(), x * m + v, p * x + q
        log_spent = np.log(spent)
        value = w @ (lgamma_np(p * u + q) - lgamma_np(p * u)) - total * lgamma_np(q)
        value += weight @ (q * np.log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x) - shape * log_spent)
        both, own = digamma_np(p * u + q), digamma_np(p * u)
        both_2, own_2 = trigamma_np(p * u + q), trigamma_np(p * u)
        gradient = np.array(
            [
                w @ (u * (both - own)) + weight @ (x * (np.log(m) + np.log(x) - log_spent)),
                w @ both - total * (digamma_np(q) - np.log(v)) - weight @ log_spent,
                total * q / v - weight @ (shape / spent),
            ]
        )
        hessian = {
            (0, 0): w @ (u**2 * (both_2 - own_2)),
            (0, 1): w @ (u * both_2),
            (0, 2): -(weight @ (x / spent)),
            (1, 1): w @ both_2 - total * trigamma_np(q),
            (1, 2): total / v - weight @ (1 / spent),
            (2, 2): -total * q / v**2 + weight @ (shape / spent**2),
        }
        return value, gradient, _symmetric(3, hessian)


def fit_bgnbd(rfm_table: DataFrame, penalizer: float = 0.05) -> BgNbdModel:
    """Fit BG/NBD to all customers of an RFM table.

    Times are divided by ``M = max(T)`` for the fit and ``alpha`` is scaled
    back afterwards; the ridge penalty ``penalizer * (r² + alpha² + a² + b²)``
    applies to the scaled ``alpha`` and is added to the mean negative
    log-likelihood.
    """
    grouped = stable(rfm_table.groupBy("frequency", "recency", "T").agg(F.count(F.lit(1)).alias("n")))
    try:
        stats = grouped.agg(F.sum("n").alias("n"), F.max("T").alias("m")).first()
        n_total = int(stats["n"] or 0)
        if n_total == 0:
            raise ValueError("no customers to fit")
        scale = float(stats["m"])
        table = grouped.select(
            F.col("frequency").alias("x"),
            (F.col("recency") / F.lit(scale)).alias("tx"),
            (F.col("T") / F.lit(scale)).alias("T"),
            "n",
        )
        fit = minimize(table, BgNbdLikelihood(), penalizer, [0.1] * 4, float(n_total))
    finally:
        grouped.unpersist()
    r, alpha, a, b = fit.params.tolist()
    return BgNbdModel(r=r, alpha=alpha * scale, a=a, b=b, objective=fit.objective, n_customers=n_total)


def fit_bgnbd_groups(rfm_table: DataFrame, group: str, penalizer: float = 0.05) -> dict:
    """Fit one BG/NBD model per value of ``group`` (e.g. per backtest split), all in shared passes."""
    grouped = stable(rfm_table.groupBy(group, "frequency", "recency", "T").agg(F.count(F.lit(1)).alias("n")))
    try:
        stats = {r[group]: (int(r["n"]), float(r["m"])) for r in grouped.groupBy(group).agg(F.sum("n").alias("n"), F.max("T").alias("m")).collect()}
        if not stats:
            return {}
        scale = F.max("T").over(Window.partitionBy(group))
        table = grouped.select(
            group,
            F.col("frequency").alias("x"),
            (F.col("recency") / scale).alias("tx"),
            (F.col("T") / scale).alias("T"),
            "n",
        )
        fits = minimize_many(table, group, BgNbdLikelihood(), penalizer, [0.1] * 4, {g: float(n) for g, (n, _) in stats.items()})
    finally:
        grouped.unpersist()
    out = {}
    for g, fit in fits.items():
        r, alpha, a, b = fit.params.tolist()
        out[g] = BgNbdModel(r=r, alpha=alpha * stats[g][1], a=a, b=b, objective=fit.objective, n_customers=stats[g][0])
    return out


def fit_gamma_gamma_groups(rfm_table: DataFrame, group: str, penalizer: float = 0.01) -> dict:
    """Fit one Gamma-Gamma model per value of ``group``, all in shared passes."""
    data = stable(
        gamma_gamma_eligible(rfm_table)
        .groupBy(group, F.col("frequency").alias("x"), F.col("monetary_value").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    try:
        counts = {r[group]: int(r["n"]) for r in data.groupBy(group).agg(F.sum("n").alias("n")).collect()}
        if not counts:
            return {}
        fits = minimize_many(data, group, GammaGammaLikelihood(), penalizer, [0.1] * 3, {g: float(n) for g, n in counts.items()})
    finally:
        data.unpersist()
    return {
        g: GammaGammaModel(*fit.params.tolist(), objective=fit.objective, n_customers=counts[g])
        for g, fit in fits.items()
    }


def bgnbd_objective(rfm_table: DataFrame, model: BgNbdModel, penalizer: float = 0.05) -> float:
    """The fit objective at given (unscaled) parameters, for checking a fit."""
    stats = rfm_table.agg(F.count(F.lit(1)).alias("n"), F.max("T").alias("m")).first()
    scale = float(stats["m"])
    alpha = model.alpha / scale
    ll = bgnbd_row_loglik(
        model.r, alpha, model.a, model.b, F.col("frequency"), F.col("recency") / F.lit(scale), F.col("T") / F.lit(scale)
    )
    total = rfm_table.agg(F.sum(ll)).first()[0]
    return -float(total) / stats["n"] + penalizer * (model.r**2 + alpha**2 + model.a**2 + model.b**2)


def gamma_gamma_row_loglik(p, q, v, x: Column, m: Column) -> Column:
    """Gamma-Gamma log-likelihood of one repeat buyer's mean spend ``m`` over ``x`` orders."""
    p, q, v = (_lit(t) if not isinstance(t, Column) else t for t in (p, q, v))
    px = p * x
    return (
        lgamma(px + q)
        - lgamma(px)
        - lgamma(q)
        + q * F.log(v)
        + (px - F.lit(1.0)) * F.log(m)
        + px * F.log(x)
        - (px + q) * F.log(x * m + v)
    )


def gamma_gamma_eligible(rfm_table: DataFrame) -> DataFrame:
    return rfm_table.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))


def fit_gamma_gamma(rfm_table: DataFrame, penalizer: float = 0.01) -> GammaGammaModel:
    """Fit Gamma-Gamma to repeat buyers with a positive mean order value."""
    data = stable(
        gamma_gamma_eligible(rfm_table)
        .groupBy(F.col("frequency").alias("x"), F.col("monetary_value").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    try:
        n_total = int(data.agg(F.sum("n")).first()[0] or 0)
        if n_total == 0:
            raise ValueError("no repeat buyers to fit")
        fit = minimize(data, GammaGammaLikelihood(), penalizer, [0.1] * 3, float(n_total))
    finally:
        data.unpersist()
    return GammaGammaModel(*fit.params.tolist(), objective=fit.objective, n_customers=n_total)


def fit_spend_model(rfm_table: DataFrame, penalizer: float = 0.01) -> GammaGammaModel:
    """Gamma-Gamma fit, or an undefined model when there is no repeat buyer to learn from.

    The undefined model (NaN parameters, ``n_customers = 0``) gives every
    customer a null expected order value, and the global-mean fallback is
    null as well, so lifetime values are null rather than the job failing.
    """
    try:
        return fit_gamma_gamma(rfm_table, penalizer)
    except ValueError:
        nan = float("nan")
        return GammaGammaModel(p=nan, q=nan, v=nan, objective=None, n_customers=0)


def gamma_gamma_objective(rfm_table: DataFrame, model: GammaGammaModel, penalizer: float = 0.01) -> float:
    data = gamma_gamma_eligible(rfm_table)
    row = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(gamma_gamma_row_loglik(model.p, model.q, model.v, F.col("frequency"), F.col("monetary_value"))).alias("s"),
    ).first()
    return -float(row["s"]) / row["n"] + penalizer * (model.p**2 + model.q**2 + model.v**2)


# ---------------------------------------------------------------- scoring


def probability_alive(rfm_table: DataFrame, model: BgNbdModel) -> DataFrame:
    """RFM plus ``prob_alive`` (exactly 1 for customers without repeat purchases)."""
    pa = bgnbd_probability_alive(model.r, model.alpha, model.a, model.b, F.col("frequency"), F.col("recency"), F.col("T"))
    return rfm_table.withColumn("prob_alive", pa)


def expected_purchases_column(model: BgNbdModel, t: float) -> Column:
    return bgnbd_expected_purchases(
        float(t), model.r, model.alpha, model.a, model.b, F.col("frequency"), F.col("recency"), F.col("T")
    )


def expected_purchases(rfm_table: DataFrame, model: BgNbdModel, t: float = 90.0) -> DataFrame:
    """RFM plus ``expected_purchases`` in the next ``t`` days."""
    return rfm_table.withColumn("expected_purchases", expected_purchases_column(model, t))


GG_ELIGIBLE = "Eligible for GG"
GG_NOT_ELIGIBLE = "Not eligible for GG"


def expected_order_value(rfm_table: DataFrame, model: GammaGammaModel, fallback: str = "global_mean") -> DataFrame:
    """RFM plus ``pred_aov`` and ``gg_status``.

    Eligible customers (repeat buyers with a positive mean) get the model's
    conditional expected order value.  Others get null (``none``), the mean
    observed value of eligible customers (``global_mean``) or 0 (``zero``).
    """
    eligible = (F.col("frequency") > 0) & (F.col("monetary_value") > 0)
    pred = gamma_gamma_order_value(model.p, model.q, model.v, F.col("frequency"), F.col("monetary_value"))
    out = rfm_table.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    if fallback == "global_mean":
        mean_row = out.agg(F.avg(F.when(F.col("_eligible"), F.col("monetary_value"))).alias("_fallback"))
        out = out.crossJoin(F.broadcast(mean_row))
        other = F.col("_fallback")
    elif fallback == "zero":
        other = F.lit(0.0)
    elif fallback == "none":
        other = F.lit(None).cast("double")
    else:
        raise ValueError(f"unknown fallback {fallback!r}")
    out = out.withColumn("pred_aov", F.when(F.col("_eligible"), pred).otherwise(other)).withColumn(
        "gg_status", F.when(F.col("_eligible"), F.lit(GG_ELIGIBLE)).otherwise(F.lit(GG_NOT_ELIGIBLE))
    )
    return out.drop("_eligible", "_fallback")


def clv(
    rfm_table: DataFrame,
    bgnbd: BgNbdModel,
    gamma_gamma: GammaGammaModel,
    horizon_days: float = 180.0,
    fallback: str = "none",
    discount_rate: float = 0.0,
) -> DataFrame:
    """Lifetime value ``clv = pred_purchases * pred_aov`` over the horizon.

    A positive ``discount_rate`` divides the value once by ``1 + rate``.
    """
    scored = expected_order_value(rfm_table, gamma_gamma, fallback).withColumn(
        "pred_purchases", expected_purchases_column(bgnbd, horizon_days)
    )
    value = F.col("pred_purchases") * F.col("pred_aov")
    if discount_rate > 0:
        value = value / F.lit(1.0 + discount_rate)
    return scored.withColumn("clv", value).withColumn("has_valid_clv", F.col("clv").isNotNull())


def scale_to_targets(
    scored: DataFrame,
    purchase_target: Column | None = None,
    revenue_target: Column | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Rescale ``pred_purchases`` then ``pred_aov`` so that totals meet targets.

    Targets are expressions over the unscaled totals ``_sum_e`` and
    ``_sum_ea`` and over the columns of ``targets`` (a one-row DataFrame of
    actual totals).  A step is skipped when its denominator is not positive.
    """
    sums = scored.agg(
        F.sum("pred_purchases").alias("_sum_e"),
        F.sum(F.col("pred_purchases") * F.col("pred_aov")).alias("_sum_ea"),
    )
    if targets is not None:
        sums = sums.crossJoin(targets)
    s1 = F.lit(1.0)
    if purchase_target is not None:
        s1 = F.when(F.col("_sum_e") > 0, purchase_target / F.col("_sum_e")).otherwise(F.lit(1.0))
    sums = sums.withColumn("_s1", s1)
    s2 = F.lit(1.0)
    if revenue_target is not None:
        den = F.col("_s1") * F.col("_sum_ea")
        s2 = F.when(den > 0, revenue_target / den).otherwise(F.lit(1.0))
    sums = sums.withColumn("_s2", s2)
    out = scored.crossJoin(F.broadcast(sums))
    out = out.withColumn("pred_purchases", F.col("pred_purchases") * F.col("_s1")).withColumn(
        "pred_aov", F.col("pred_aov") * F.col("_s2")
    ).withColumn("clv", F.col("pred_purchases") * F.col("pred_aov"))
    return out.drop("_sum_e", "_sum_ea", "_s1", "_s2", *(targets.columns if targets is not None else []))


def clv_calibrated(
    rfm_table: DataFrame,
    bgnbd: BgNbdModel,
    gamma_gamma: GammaGammaModel,
    horizon_days: float = 180.0,
    purchase_factor: float = 1.1,
    revenue_factor: float = 1.7,
) -> DataFrame:
    """The served lifetime value: global-mean spend fallback, then calibration factors.

    Both targets are factors of the unscaled totals, so purchases grow by
    ``purchase_factor`` and the value by ``revenue_factor`` overall.  A
    factor of exactly 1 skips its step.
    """
    base = clv(rfm_table, bgnbd, gamma_gamma, horizon_days, fallback="global_mean")
    pt = F.lit(purchase_factor) * F.col("_sum_e") if purchase_factor != 1.0 else None
    rt = F.lit(revenue_factor) * F.col("_sum_ea") if revenue_factor != 1.0 else None
    return scale_to_targets(base, pt, rt)


def clv_summary(values: DataFrame) -> DataFrame:
    """Customers, repeat customers and mean/largest/smallest lifetime value, as one row."""
    return values.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("frequency") > 0).alias("repeat_customers"),
        F.avg("clv").alias("mean_clv"),
        F.max("clv").alias("max_clv"),
        F.min("clv").alias("min_clv"),
    )
