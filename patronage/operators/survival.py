"""Survival analysis of churn: Kaplan-Meier, the Cox model and its curves.

Everything that scales with customers runs as Spark aggregates grouped by
duration.  Durations are whole days, so the per-duration tables are bounded
by the length of the history (a few thousand rows for decades of data);
windows over them and broadcasts of them are safe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.features import covariate_column
from patronage.operators.optimize import NotConvergedError
from patronage.session import stable

# Largest per-duration table the driver or a broadcast will take.  Durations
# are whole days, so this is far beyond any real history.
MAX_DURATIONS = 2_000_000

# Risks below this, those of accounts with thousands of orders, count as this
# much in hazards and survival: exp() takes them to 0, by which no hazard divides.
SMALLEST_RISK = 1e-300


def kaplan_meier(covariates: DataFrame) -> DataFrame:
    """Product-limit survival curve over all customers.

    ``survival`` at ``t`` is the product over distinct durations ``u <= t``
    of ``1 - d_u / n_u``; a row at time 0 holds survival 1.  Censored
    durations are knots too.  Survival can reach exactly 0 (a running
    product, not a sum of logarithms).
    """
    per = covariates.groupBy("duration").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("event").cast("long")).alias("events")
    )
    # one row per distinct duration: bounded by the days of history
    asc = Window.orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = Window.orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per.withColumn("at_risk", F.sum("n").over(desc)).withColumn(
        "survival", F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(asc)
    )
    total = covariates.agg(F.count(F.lit(1)).alias("at_risk"))
    start = total.select(
        F.lit(0.0).alias("time"), F.lit(1.0).alias("survival"), F.col("at_risk").cast("bigint"), F.lit(0).cast("bigint").alias("events")
    )
    body = curve.select(
        F.col("duration").cast("double").alias("time"),
        "survival",
        F.col("at_risk").cast("bigint"),
        F.col("events").cast("bigint"),
    )
    return start.unionByName(body.where(F.col("time") != 0))


# ------------------------------------------------------------------ Cox


@dataclass(frozen=True)
class CoxModel:
    """A fitted proportional-hazards model.

    ``coef`` is per original covariate unit; ``means`` are the training
    means used to centre scores.  ``se`` and ``p_values`` come from the
    penalised information matrix.
    """

    covariates: tuple[str, ...]
    coef: tuple[float, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...] = ()
    se: tuple[float, ...] = ()
    p_values: tuple[float, ...] = ()
    objective: float | None = None
    n_train: int = 0
    n_events: int = 0
    penalizer: float = 0.1
    iterations: int = 0
    extra: dict = field(default_factory=dict)


def _design(matrix: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list[float], list[float], int]:
    stats = matrix.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.stddev_samp(n).alias(f"s{i}") for i, n in enumerate(names)],
    ).first()
    n = int(stats["n"])
    means = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(len(names))]
    sds = [float(stats[f"s{i}"]) if stats[f"s{i}"] not in (None, 0.0) and not math.isnan(stats[f"s{i}"]) else 1.0 for i in range(len(names))]
    z = matrix.select(
        F.col("duration").cast("double").alias("duration"),
        F.col("event").cast("int").alias("event"),
        *[((F.col(n) - F.lit(means[i])) / F.lit(sds[i])).alias(f"z{i}") for i, n in enumerate(names)],
    )
    return z, means, sds, n


def _known_durations() -> Column:
    """About how many distinct durations there are, for ``_check_durations``."""
    return F.approx_count_distinct("duration").alias("durations")


def _check_durations(found: int) -> None:
    """Fail before a table with one row per duration is sent to the driver, if it would be too large."""
    if found > MAX_DURATIONS:
        raise ValueError(f"about {found} distinct durations exceed the supported {MAX_DURATIONS}; durations should be whole days")


def _duration_sums(z: DataFrame, beta: np.ndarray, k: int) -> DataFrame:
    """Per duration: sums of ``w, wz, wzz'`` over its rows and over its events, and its event count."""
    eta = F.lit(0.0)
    for i in range(k):
        eta = eta + F.lit(float(beta[i])) * F.col(f"z{i}")
    w = F.exp(eta)
    ev = F.col("event") == 1
    aggs = [F.sum(w).alias("s0"), F.sum(F.when(ev, w).otherwise(0.0)).alias("d0"), F.sum(F.col("event")).alias("d")]
    for i in range(k):
        aggs += [
            F.sum(w * F.col(f"z{i}")).alias(f"s1_{i}"),
            F.sum(F.when(ev, w * F.col(f"z{i}")).otherwise(0.0)).alias(f"d1_{i}"),
        ]
        for j in range(i, k):
            zz = F.col(f"z{i}") * F.col(f"z{j}")
            aggs += [
                F.sum(w * zz).alias(f"s2_{i}_{j}"),
                F.sum(F.when(ev, w * zz).otherwise(0.0)).alias(f"d2_{i}_{j}"),
            ]
    return z.groupBy("duration").agg(*aggs)


# ties up to this many events are summed term by term; larger ties use the
# closed forms in log-gamma, digamma and trigamma, so one duration holding
# a large share of all events costs the same as any other
DIRECT_TIES = 64


def efron_terms(d: int, r0: float, d0: float, r1, d1, r2, d2):
    """Efron sums for one duration: ``sum ln phi``, ``sum mu`` and ``sum (R2 - u D2)/phi - mu mu'``.

    ``phi_l = R0 - (l/d) D0`` and ``mu_l = (R1 - (l/d) D1) / phi_l`` for
    ``l = 0..d-1``.
    """
    from patronage.functions.special import digamma_np, lgamma_np, trigamma_np

    if d <= DIRECT_TIES or d0 <= 0:
        frac = np.arange(d) / d
        phi = r0 - frac * d0
        mu = (r1[None, :] - frac[:, None] * d1[None, :]) / phi[:, None]
        second = (r2[None, :, :] - frac[:, None, None] * d2[None, :, :]) / phi[:, None, None]
        return float(np.log(phi).sum()), mu.sum(axis=0), (second - mu[:, :, None] * mu[:, None, :]).sum(axis=0)
    c = d0 / d
    big = r0 / c
    lo, hi = np.array([big - d + 1.0]), np.array([big + 1.0])
    sum_log = d * np.log(c) + float(lgamma_np(hi)[0] - lgamma_np(lo)[0])
    s1 = float(digamma_np(hi)[0] - digamma_np(lo)[0]) / c
    s2 = float(trigamma_np(lo)[0] - trigamma_np(hi)[0]) / (c * c)
    a = d1 / d0
    b = r1 - r0 * a
    mu_sum = d * a + b * s1
    second = d * (d2 / d0) + (r2 - r0 * d2 / d0) * s1
    mumu = d * np.outer(a, a) + (np.outer(a, b) + np.outer(b, a)) * s1 + np.outer(b, b) * s2
    return float(sum_log), mu_sum, second - mumu


def _cox_step(z: DataFrame, beta: np.ndarray, k: int) -> tuple[float, np.ndarray, np.ndarray]:
    """The Efron terms ``-sum ln phi``, ``-sum mu`` and the information, summed over durations.

    Spark reduces the customers to one row of sums per distinct duration;
    that table is bounded by the days of history (checked before the fit), so the risk-set
    running sums and the Efron terms (closed forms for large ties) are
    finished on the driver.
    """
    return _finish_step(_duration_sums(z, beta, k).collect(), k)


def _finish_step(per: list, k: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Risk-set running sums from the longest duration down, then the Efron terms of each duration."""
    per = sorted(per, key=lambda r: -r["duration"])
    r0 = 0.0
    r1 = np.zeros(k)
    r2 = np.zeros((k, k))
    obj = 0.0
    grad = np.zeros(k)
    info = np.zeros((k, k))
    for rec in per:
        r0 += rec["s0"]
        for i in range(k):
            r1[i] += rec[f"s1_{i}"]
            for j in range(i, k):
                r2[i, j] += rec[f"s2_{i}_{j}"]
                r2[j, i] = r2[i, j]
        d = int(rec["d"] or 0)
        if d == 0:
            continue
        d1 = np.array([rec[f"d1_{i}"] for i in range(k)])
        d2 = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                d2[i, j] = d2[j, i] = rec[f"d2_{i}_{j}"]
        sum_log, mu_sum, info_part = efron_terms(d, r0, rec["d0"], r1.copy(), d1, r2.copy(), d2)
        obj -= sum_log
        grad -= mu_sum
        info += info_part
    return obj, grad, info


def fit_cox(
    matrix: DataFrame,
    covariates=("n_orders", "log_monetary_value", "product_diversity"),
    penalizer: float = 0.1,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> CoxModel:
    """Ridge-penalised Cox regression with Efron ties.

    ``matrix`` has ``duration``, ``event`` and the covariate columns.  The
    covariates are standardised (mean, sample deviation); the objective
    ``sum_events z.beta - sum ln(phi) - n * penalizer * |beta|^2 / 2`` is
    maximised by Newton steps, each one Spark aggregate by duration.  A fit that
    still improves after ``max_iter`` steps fails.
    """
    names = tuple(covariates)
    k = len(names)
    z, means, sds, n = _design(matrix, names)
    z = stable(z)
    try:
        ev_sum = z.agg(_known_durations(), F.sum("event").alias("e"), *[F.sum(F.when(F.col("event") == 1, F.col(f"z{i}")).otherwise(0.0)).alias(f"ez{i}") for i in range(k)]).first()
        _check_durations(ev_sum["durations"])
        n_events = int(ev_sum["e"] or 0)
        ez = np.array([float(ev_sum[f"ez{i}"] or 0.0) for i in range(k)])
        beta = np.zeros(k)

        def evaluate(b):
            part, grad, info = _cox_step(z, b, k)
            obj = float(ez @ b) + part - n * penalizer * float(b @ b) / 2.0
            grad = ez + grad - n * penalizer * b
            info = info + n * penalizer * np.eye(k)
            return obj, grad, info

        obj, grad, info = evaluate(beta)
        it = 0
        for it in range(1, max_iter + 1):
            step = np.linalg.solve(info, grad)
            t = 1.0
            while True:
                cand = beta + t * step
                c_obj, c_grad, c_info = evaluate(cand)
                if c_obj >= obj - 1e-12 * abs(obj) or t < 1e-6:
                    break
                t /= 2.0
            improvement = c_obj - obj
            beta, obj, grad, info = cand, c_obj, c_grad, c_info
            if abs(improvement) <= tol * (1.0 + abs(obj)):
                break
        else:
            raise NotConvergedError(f"the hazard fit still improves after {max_iter} steps")
        cov = np.linalg.inv(info)
        se_std = np.sqrt(np.maximum(np.diag(cov), 0.0))
    finally:
        z.unpersist()
    coef = tuple(float(beta[i] / sds[i]) for i in range(k))
    se = tuple(float(se_std[i] / sds[i]) for i in range(k))
    pvals = tuple(float(math.erfc(abs(c / s) / math.sqrt(2.0))) if s > 0 else float("nan") for c, s in zip(coef, se))
    return CoxModel(
        covariates=names,
        coef=coef,
        means=tuple(means),
        sds=tuple(sds),
        se=se,
        p_values=pvals,
        objective=float(obj),
        n_train=n,
        n_events=n_events,
        penalizer=penalizer,
        iterations=it,
    )


def cox_objective(matrix: DataFrame, model: CoxModel) -> float:
    """The penalised Efron objective at a model's coefficients (standardised units)."""
    names = model.covariates
    z, means, sds, n = _design(matrix, names)
    beta = np.array([model.coef[i] * sds[i] for i in range(len(names))])
    ev = z.agg(_known_durations(), *[F.sum(F.when(F.col("event") == 1, F.col(f"z{i}")).otherwise(0.0)).alias(f"ez{i}") for i in range(len(names))]).first()
    _check_durations(ev["durations"])
    ez = np.array([float(ev[f"ez{i}"] or 0.0) for i in range(len(names))])
    part, _, _ = _cox_step(z, beta, len(names))
    return float(ez @ beta) + part - n * model.penalizer * float(beta @ beta) / 2.0


def cox_summary(model: CoxModel) -> list[dict]:
    """Per covariate: coefficient, hazard ratio, standard error, p-value and interval."""
    out = []
    for name, c, s, p in zip(model.covariates, model.coef, model.se, model.p_values):
        out.append(
            {
                "covariate": name,
                "coef": c,
                "hazard_ratio": math.exp(c),
                "se": s,
                "p_value": p,
                "ci_lower": c - 1.959963984540054 * s,
                "ci_upper": c + 1.959963984540054 * s,
                "direction": "lowers churn hazard" if c < 0 else "raises churn hazard",
            }
        )
    return out


# ------------------------------------------------------- scoring and curves


def risk_column(model: CoxModel, available=()) -> Column:
    """Partial hazard ``exp(sum coef * (x - training mean))``.

    A covariate already present as a column (listed in ``available``, e.g.
    the columns of a model matrix) is used as is; otherwise it is built from
    the survival covariates.
    """
    eta = F.lit(0.0)
    for name, c, m in zip(model.covariates, model.coef, model.means):
        x = F.col(name).cast("double") if name in available else covariate_column(name)
        eta = eta + F.lit(float(c)) * (x - F.lit(float(m)))
    return F.exp(eta)


def _hazard_risk(covariates: DataFrame, model: CoxModel) -> Column:
    """The partial hazard of each row, never 0."""
    return F.greatest(risk_column(model, covariates.columns), F.lit(SMALLEST_RISK))


def with_training_means(covariates: DataFrame, names, coef) -> CoxModel:
    """A model from given coefficients, centred on the means of ``covariates``."""
    names = tuple(names)
    row = covariates.agg(*[F.avg(covariate_column(n)).alias(f"m{i}") for i, n in enumerate(names)]).first()
    means = tuple(float(row[f"m{i}"]) for i in range(len(names)))
    return CoxModel(covariates=names, coef=tuple(float(c) for c in coef), means=means)


def baseline_hazard(covariates: DataFrame, model: CoxModel) -> DataFrame:
    """Breslow cumulative baseline hazard at every distinct training duration.

    ``H0(u) = sum over knots k <= u of d_k / (sum of risk with duration >= k)``.
    Columns: ``time`` (double), ``events``, ``risk_set``, ``cumulative_hazard``.
    """
    per = covariates.withColumn("_risk", _hazard_risk(covariates, model)).groupBy("duration").agg(
        F.sum("_risk").alias("_r"), F.sum(F.col("event").cast("long")).alias("events")
    )
    desc = Window.orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = Window.orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.withColumn("risk_set", F.sum("_r").over(desc))
    return per.select(
        F.col("duration").cast("double").alias("time"),
        "events",
        "risk_set",
        F.sum(F.col("events") / F.col("risk_set")).over(asc).alias("cumulative_hazard"),
    )


def day_grid(baseline: DataFrame, last_day: int) -> DataFrame:
    """For every whole day 0..last_day, the knots around it and their hazards.

    Columns ``day``, ``k1, h1`` (last knot at or before the day, else the
    first knot) and ``k2, h2`` (first knot at or after the day, else the last
    knot).  The grid has one row per day of history, so it is small.
    """
    spark = baseline.sparkSession
    if last_day > MAX_DURATIONS:
        raise ValueError(f"day grid of {last_day} days is larger than supported")
    knots = baseline.select(F.col("time").cast("long").alias("day"), F.col("cumulative_hazard").alias("h"))
    days = spark.range(0, last_day + 1).withColumnRenamed("id", "day")
    merged = days.join(knots, "day", "full")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    kd = F.when(F.col("h").isNotNull(), F.col("day"))
    kh = F.when(F.col("h").isNotNull(), F.col("h"))
    grid = merged.select(
        "day",
        F.last(kd, ignorenulls=True).over(before).alias("k1"),
        F.last(kh, ignorenulls=True).over(before).alias("h1"),
        F.first(kd, ignorenulls=True).over(after).alias("k2"),
        F.first(kh, ignorenulls=True).over(after).alias("h2"),
    )
    ends = knots.agg(
        F.min_by("day", "day").alias("fk"), F.min_by("h", "day").alias("fh"), F.max_by("day", "day").alias("lk"), F.max_by("h", "day").alias("lh")
    )
    grid = grid.crossJoin(F.broadcast(ends)).select(
        "day",
        F.coalesce("k1", "fk").alias("k1"),
        F.coalesce("h1", "fh").alias("h1"),
        F.coalesce("k2", "lk").alias("k2"),
        F.coalesce("h2", "lh").alias("h2"),
    )
    return grid


def interpolated_survival(grid_prefix: str, risk: Column) -> Column:
    """Survival at a grid day: linear in S between the bracketing knots."""
    k1, h1, k2, h2, day = (F.col(f"{grid_prefix}{c}") for c in ("k1", "h1", "k2", "h2", "day"))
    s1 = F.exp(-h1 * risk)
    s2 = F.exp(-h2 * risk)
    frac = F.when(k2 > k1, (day - k1).cast("double") / (k2 - k1).cast("double")).otherwise(F.lit(0.0))
    return s1 + frac * (s2 - s1)


def _grid_join(df: DataFrame, grid: DataFrame, day_col: Column, prefix: str) -> DataFrame:
    g = grid.select(*[F.col(c).alias(f"{prefix}{c}") for c in grid.columns])
    return df.join(F.broadcast(g), day_col.cast("long") == F.col(f"{prefix}day"), "left")


def survival_at_times(covariates: DataFrame, model: CoxModel, baseline: DataFrame, times) -> DataFrame:
    """Each customer's survival at the requested whole-day times: ``(customer_id, time, survival)``."""
    last = max(int(max(times)), int(baseline.agg(F.max("time")).first()[0] or 0))
    grid = day_grid(baseline, last)
    spark = covariates.sparkSession
    tt = spark.createDataFrame([(int(t),) for t in times], "time int")
    scored = covariates.select("customer_id", _hazard_risk(covariates, model).alias("_risk")).crossJoin(F.broadcast(tt))
    joined = _grid_join(scored, grid, F.col("time"), "g_")
    return joined.select("customer_id", "time", interpolated_survival("g_", F.col("_risk")).alias("survival"))


def churn_probability(
    covariates: DataFrame, model: CoxModel, baseline: DataFrame, horizons=(90,), active_only: bool = True
) -> DataFrame:
    """Probability of churning within each horizon for customers still active.

    ``p = 1 - S(t0 + X) / S(t0)`` with ``t0`` the tenure, clamped to
    ``[0, 1]`` and 1 when ``S(t0) = 0``.  Curves are looked up on a day grid
    (one broadcast row per day of history), never built per customer.
    Columns: ``customer_id, t0, survival_at_t0`` and per horizon
    ``survival_<X>``, ``p_<X>``.
    """
    base = covariates.where(F.col("event") == 0) if active_only else covariates
    t_max = int(base.agg(F.max("tenure_days")).first()[0] or 0)
    b_max = int(baseline.agg(F.max("time")).first()[0] or 0)
    grid = day_grid(baseline, max(t_max + max(horizons), b_max))
    out = base.select("customer_id", F.col("tenure_days").alias("t0"), _hazard_risk(base, model).alias("_risk"))
    out = _grid_join(out, grid, F.col("t0"), "a_")
    out = out.withColumn("survival_at_t0", interpolated_survival("a_", F.col("_risk"))).drop(*[c for c in out.columns if c.startswith("a_")])
    for x in horizons:
        pre = f"h{x}_"
        out = _grid_join(out, grid, F.col("t0") + F.lit(int(x)), pre)
        s = interpolated_survival(pre, F.col("_risk"))
        p = F.when(
            F.col("survival_at_t0") <= 0, F.lit(1.0)
        ).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(1.0) - s / F.col("survival_at_t0"))))
        out = out.withColumn(f"survival_{x}", s).withColumn(f"p_{x}", p)
        out = out.drop(*[c for c in out.columns if c.startswith(pre)])
    return out.drop("_risk")


def fit_cox_many(
    covariates: DataFrame,
    model_sets: dict,
    penalizer: float = 0.1,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> dict:
    """Fit one Cox model per covariate set, all sets sharing each Newton pass.

    ``model_sets`` maps a key to covariate names.  The design holds one row
    per (set, customer) with the set's standardised covariates in
    ``z0..z{K-1}`` (zero-padded to the longest set; a zero column keeps a
    zero coefficient under the ridge penalty).  Each pass is one aggregate
    grouped by (set, duration) with each set's coefficients joined from a
    table of one row per set.  Returns ``{key: CoxModel}``; a set whose fit
    fails maps to the exception.
    """
    spark = covariates.sparkSession
    keys = [str(k) for k in model_sets]
    sets = {str(k): tuple(v) for k, v in model_sets.items()}
    width = max(len(v) for v in sets.values())
    schema = "model string, " + ", ".join(f"name{j} string" for j in range(width))
    rows = [(k, *(list(sets[k]) + [None] * (width - len(sets[k])))) for k in keys]
    models = spark.createDataFrame(rows, schema)
    known = sorted({n for v in sets.values() for n in v})
    for n in known:
        covariate_column(n)  # unknown names fail here

    def value_of(j: int) -> Column:
        expr = F.lit(None).cast("double")
        for n in known:
            expr = F.when(F.col(f"name{j}") == n, covariate_column(n)).otherwise(expr)
        return F.when(F.col(f"name{j}").isNull(), F.lit(0.0)).otherwise(expr)

    # one row per set and customer; the set table is a short list
    design = covariates.crossJoin(F.broadcast(models)).select(
        "model",
        F.col("duration").cast("double").alias("duration"),
        F.col("event").cast("int").alias("event"),
        *[value_of(j).alias(f"x{j}") for j in range(width)],
    ).dropna()
    stats = {
        r["model"]: r
        for r in design.groupBy("model")
        .agg(
            _known_durations(),
            F.count(F.lit(1)).alias("n"),
            F.sum("event").alias("e"),
            *[F.avg(f"x{j}").alias(f"m{j}") for j in range(width)],
            *[F.stddev_samp(f"x{j}").alias(f"s{j}") for j in range(width)],
        )
        .collect()
    }

    for found in stats.values():
        _check_durations(found["durations"])

    def sd(r, j):
        v = r[f"s{j}"]
        return float(v) if v not in (None, 0.0) and not math.isnan(v) else 1.0

    stat_rows = [(k, *[float(stats[k][f"m{j}"] or 0.0) for j in range(width)], *[sd(stats[k], j) for j in range(width)]) for k in stats]
    stat_df = spark.createDataFrame(stat_rows, "model string, " + ", ".join([f"m{j} double" for j in range(width)] + [f"s{j} double" for j in range(width)]))
    z = (
        design.join(F.broadcast(stat_df), "model")
        .select("model", "duration", "event", *[((F.col(f"x{j}") - F.col(f"m{j}")) / F.col(f"s{j}")).alias(f"z{j}") for j in range(width)])
    )
    z = stable(z)
    ez = {
        r["model"]: np.array([float(r[f"ez{j}"] or 0.0) for j in range(width)])
        for r in z.groupBy("model").agg(*[F.sum(F.when(F.col("event") == 1, F.col(f"z{j}")).otherwise(0.0)).alias(f"ez{j}") for j in range(width)]).collect()
    }

    def evaluate(betas: dict) -> dict:
        params = spark.createDataFrame(
            [(k, *[float(b) for b in beta]) for k, beta in betas.items()], "model string, " + ", ".join(f"b{j} double" for j in range(width))
        )
        eta = F.lit(0.0)
        for j in range(width):
            eta = eta + F.col(f"b{j}") * F.col(f"z{j}")
        w = F.exp(eta)
        ev = F.col("event") == 1
        aggs = [F.sum(w).alias("s0"), F.sum(F.when(ev, w).otherwise(0.0)).alias("d0"), F.sum("event").alias("d")]
        for i in range(width):
            aggs += [F.sum(w * F.col(f"z{i}")).alias(f"s1_{i}"), F.sum(F.when(ev, w * F.col(f"z{i}")).otherwise(0.0)).alias(f"d1_{i}")]
            for j in range(i, width):
                zz = F.col(f"z{i}") * F.col(f"z{j}")
                aggs += [F.sum(w * zz).alias(f"s2_{i}_{j}"), F.sum(F.when(ev, w * zz).otherwise(0.0)).alias(f"d2_{i}_{j}")]
        per = z.join(F.broadcast(params), "model").groupBy("model", "duration").agg(*aggs).collect()
        grouped: dict = {}
        for rec in per:
            grouped.setdefault(rec["model"], []).append(rec)
        out = {}
        for k, recs in grouped.items():
            obj, grad, info = _finish_step(recs, width)
            n = int(stats[k]["n"])
            b = np.asarray(betas[k], dtype=float)
            obj = float(ez[k] @ b) + obj - n * penalizer * float(b @ b) / 2.0
            grad = ez[k] + grad - n * penalizer * b
            info = info + n * penalizer * np.eye(width)
            out[k] = (obj, grad, info)
        return out

    results: dict = {}
    try:
        live = [k for k in keys if k in stats and int(stats[k]["e"] or 0) > 0]
        for k in keys:
            if k not in live:
                results[k] = ValueError("no events to fit")
        state = {k: {"beta": np.zeros(width), "t": 1.0, "iters": 0} for k in live}
        first = evaluate({k: st["beta"] for k, st in state.items()})
        for k, st in state.items():
            st["obj"], st["grad"], st["info"] = first[k]
        active = set(live)
        while running := [k for k in active if state[k]["iters"] < max_iter]:
            cands = {}
            for k in running:
                st = state[k]
                st["step"] = np.linalg.solve(st["info"], st["grad"])
                cands[k] = st["beta"] + st["t"] * st["step"]
            evals = evaluate(cands)
            for k in running:
                st = state[k]
                c_obj, c_grad, c_info = evals[k]
                if c_obj >= st["obj"] - 1e-12 * abs(st["obj"]) or st["t"] < 1e-6:
                    improvement = c_obj - st["obj"]
                    st.update(beta=cands[k], obj=c_obj, grad=c_grad, info=c_info, t=1.0)
                    st["iters"] += 1
                    if abs(improvement) <= tol * (1.0 + abs(c_obj)):
                        active.discard(k)
                else:
                    st["t"] /= 2.0
        for k in active:
            results[k] = NotConvergedError(f"the hazard fit still improves after {max_iter} steps")
        for k in live:
            if k in active:
                continue
            st = state[k]
            names = sets[k]
            kk = len(names)
            sds = [sd(stats[k], j) for j in range(kk)]
            means = [float(stats[k][f"m{j}"] or 0.0) for j in range(kk)]
            cov_std = np.linalg.inv(st["info"])
            se_std = np.sqrt(np.maximum(np.diag(cov_std), 0.0))
            coef = tuple(float(st["beta"][j] / sds[j]) for j in range(kk))
            se = tuple(float(se_std[j] / sds[j]) for j in range(kk))
            pvals = tuple(float(math.erfc(abs(c / e) / math.sqrt(2.0))) if e > 0 else float("nan") for c, e in zip(coef, se))
            results[k] = CoxModel(
                covariates=names, coef=coef, means=tuple(means), sds=tuple(sds), se=se, p_values=pvals,
                objective=float(st["obj"]), n_train=int(stats[k]["n"]), n_events=int(stats[k]["e"] or 0),
                penalizer=penalizer, iterations=st["iters"],
            )
    finally:
        z.unpersist()
    return results
