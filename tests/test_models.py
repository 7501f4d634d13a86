"""Model fits: optimality against independent evaluations, recovery of known parameters."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import features, optimize, survival, value
from tests.conftest import sf_dir
from patronage.sources.tables import invoice_lines


@pytest.fixture(scope="module")
def rfm_table(spark):
    return features.rfm(invoice_lines(spark, sf_dir("0.01")), "2021-09-30").cache()


def test_bgnbd_fit_is_a_minimum(rfm_table):
    m = value.fit_bgnbd(rfm_table)
    assert math.isclose(value.bgnbd_objective(rfm_table, m), m.objective, rel_tol=1e-9, abs_tol=1e-9)
    for name in ("r", "alpha", "a", "b"):
        for f in (0.98, 1.02):
            moved = value.BgNbdModel(**{**{k: getattr(m, k) for k in ("r", "alpha", "a", "b")}, name: getattr(m, name) * f})
            assert value.bgnbd_objective(rfm_table, moved) >= m.objective - 1e-9


def test_gamma_gamma_fit_is_a_minimum(rfm_table):
    m = value.fit_gamma_gamma(rfm_table)
    assert math.isclose(value.gamma_gamma_objective(rfm_table, m), m.objective, rel_tol=1e-9)
    for name in ("p", "q", "v"):
        moved = value.GammaGammaModel(**{**{k: getattr(m, k) for k in ("p", "q", "v")}, name: getattr(m, name) * 1.02})
        assert value.gamma_gamma_objective(rfm_table, moved) >= m.objective - 1e-9


def _numpy_efron(d, e, X, beta, pen):
    n = len(d)
    z = (X - X.mean(0)) / X.std(0, ddof=1)
    w = np.exp(z @ beta)
    obj = float((z[e == 1] @ beta).sum()) - n * pen * beta @ beta / 2
    for t in np.unique(d[e == 1]):
        risk = d >= t
        ev = (d == t) & (e == 1)
        k = ev.sum()
        r0, d0 = w[risk].sum(), w[ev].sum()
        for l in range(k):
            obj -= math.log(r0 - l / k * d0)
    return obj


def test_cox_fit_matches_numpy_objective(spark):
    cov = features.survival_covariates(invoice_lines(spark, sf_dir("0.01")), "2021-09-30")
    names = ("n_orders", "log_monetary_value", "product_diversity")
    matrix = features.cox_features(cov, names)
    model = survival.fit_cox(matrix, names, 0.1)
    pdf = matrix.toPandas()
    X = pdf[list(names)].to_numpy(float)
    d, e = pdf["duration"].to_numpy(float), pdf["event"].to_numpy(int)
    sd = X.std(0, ddof=1)
    beta = np.array(model.coef) * sd
    best = _numpy_efron(d, e, X, beta, 0.1)
    assert math.isclose(best, model.objective, rel_tol=1e-9)
    for i in range(3):
        for s in (-0.01, 0.01):
            b = beta.copy()
            b[i] += s
            assert _numpy_efron(d, e, X, b, 0.1) <= best + 1e-9


@pytest.mark.parametrize("likelihood, params", [(value.BgNbdLikelihood, (0.7, 0.2, 0.9, 2.5)), (value.GammaGammaLikelihood, (2.2, 3.4, 0.6))])
def test_exact_derivatives_match_differences(likelihood, params):
    draw = np.random.default_rng(9)
    x = draw.integers(0 if likelihood is value.BgNbdLikelihood else 1, 12, 300).astype(float)
    rows = {"x": x, "T": draw.uniform(0.5, 1, 300), "m": draw.uniform(0.1, 9, 300)}
    rows["tx"] = np.where(x > 0, rows["T"] * draw.uniform(0, 1, 300), 0)
    data = [draw.integers(1, 5, 300).astype(float), *(rows[c] for c in likelihood.columns)]
    _, gradient, hessian = likelihood.sums(params, *data)
    for i in range(len(params)):
        up, down = ([v + step * (j == i) for j, v in enumerate(params)] for step in (1e-5, -1e-5))
        (high, high_slope, _), (low, low_slope, _) = likelihood.sums(up, *data), likelihood.sums(down, *data)
        assert gradient[i] == pytest.approx((high - low) / 2e-5, rel=1e-6, abs=1e-4)
        assert hessian[i] == pytest.approx((high_slope - low_slope) / 2e-5, rel=1e-5, abs=1e-3)


def test_likelihoods_equal_the_column_expressions(rfm_table):
    model = value.BgNbdModel(0.8, 50.0, 0.7, 2.5)
    rows = rfm_table.toPandas()
    total, _, _ = value.BgNbdLikelihood.sums((0.8, 50.0, 0.7, 2.5), np.ones(len(rows)), *(rows[c].to_numpy(float) for c in ("frequency", "recency", "T")))
    ll = value.bgnbd_row_loglik(model.r, model.alpha, model.a, model.b, F.col("frequency"), F.col("recency"), F.col("T"))
    assert total == pytest.approx(rfm_table.agg(F.sum(ll)).first()[0], rel=1e-10)


def test_a_fit_that_does_not_end_fails(spark):
    table = spark.createDataFrame([(3.0, 5.0, 2), (1.0, 8.0, 1)], "x double, m double, n long")
    with pytest.raises(optimize.NotConvergedError):
        optimize.minimize(table, value.GammaGammaLikelihood(), 0.01, [0.1] * 3, 3.0, most_steps=2)
