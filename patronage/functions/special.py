"""Special functions as Spark column expressions.

Spark SQL has no log-gamma or hypergeometric function, and the purchase and
spend models need both.  Keeping them as column expressions keeps the model
sums inside the JVM instead of a Python UDF.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation of the gamma function with g = 7 and nine
# coefficients (the widely published set, relative error about 1e-15).
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def _lgamma_right(z: Column) -> Column:
    """log Gamma(z) for z >= 0.5."""
    zm = z - F.lit(1.0)
    series = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + F.lit(c) / (zm + F.lit(float(i)))
    t = zm + F.lit(LANCZOS_G + 0.5)
    return F.lit(_HALF_LOG_2PI) + (zm + F.lit(0.5)) * F.log(t) - t + F.log(series)


def lgamma(z: Column) -> Column:
    """Natural log of the gamma function for positive ``z``.

    Values below 0.5 use the reflection formula, so tiny arguments (a
    parameter near zero) stay accurate.
    """
    reflected = F.log(F.lit(math.pi) / F.abs(F.sin(F.lit(math.pi) * z))) - _lgamma_right(F.lit(1.0) - z)
    return F.when(z < F.lit(0.5), reflected).otherwise(_lgamma_right(z))


def lgamma_np(z):
    """NumPy log-gamma for positive arrays, the same Lanczos form as ``lgamma``."""
    import numpy as np

    z = np.asarray(z, dtype=float)
    small = z < 0.5
    zz = np.where(small, 1.0 - z, z)
    zm = zz - 1.0
    series = np.full_like(zm, LANCZOS_COEFFICIENTS[0])
    for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + c / (zm + i)
    t = zm + LANCZOS_G + 0.5
    right = _HALF_LOG_2PI + (zm + 0.5) * np.log(t) - t + np.log(series)
    with np.errstate(all="ignore"):
        reflected = np.log(math.pi / np.abs(np.sin(math.pi * z))) - right
    return np.where(small, reflected, right)


SHIFT = 10.0  # the asymptotic series below are used from this argument on


def _shift_up(x, times: int = 10):
    """Pairs (x + times, sum of the recurrence terms) for argument shifting."""
    import numpy as np

    x = np.asarray(x, dtype=float)
    acc1 = np.zeros_like(x)
    acc2 = np.zeros_like(x)
    y = x.copy()
    for _ in range(times):
        small = y < SHIFT
        acc1 = np.where(small, acc1 + 1.0 / y, acc1)
        acc2 = np.where(small, acc2 + 1.0 / (y * y), acc2)
        y = np.where(small, y + 1.0, y)
    return y, acc1, acc2


def digamma_np(x):
    """Digamma for positive arrays: recurrence up to 10, then the asymptotic series."""
    import numpy as np

    y, acc1, _ = _shift_up(x)
    inv = 1.0 / y
    inv2 = inv * inv
    series = np.log(y) - 0.5 * inv - inv2 * (
        1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 * (1 / 132 - inv2 * (691 / 32760 - inv2 / 12)))))
    )
    return series - acc1


def trigamma_np(x):
    """Trigamma for positive arrays: recurrence up to 10, then the asymptotic series."""
    import numpy as np

    y, _, acc2 = _shift_up(x)
    inv = 1.0 / y
    inv2 = inv * inv
    series = inv + 0.5 * inv2 + inv * inv2 * (
        1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30 - inv2 * (5 / 66 - inv2 * (691 / 2730 - inv2 * 7 / 6)))))
    )
    return series + acc2


def digamma(x: Column) -> Column:
    """Digamma of a positive column.

    Arguments below 10 are shifted up with the recurrence (a fold over at
    most ten terms), then the asymptotic series is used.  The argument
    expression appears a fixed number of times, so the expression stays small.
    """
    shift = F.greatest(F.lit(0), F.ceil(F.lit(SHIFT) - x)).cast("int")
    recurrence = F.when(
        shift > 0,
        F.aggregate(F.sequence(F.lit(0), shift - 1), F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / (x + i)),
    ).otherwise(F.lit(0.0))
    y = x + shift
    inv2 = F.lit(1.0) / (y * y)
    tail = inv2 * (
        F.lit(1 / 12)
        - inv2 * (F.lit(1 / 120) - inv2 * (F.lit(1 / 252) - inv2 * (F.lit(1 / 240) - inv2 * (F.lit(1 / 132) - inv2 * F.lit(691 / 32760)))))
    )
    return F.log(y) - F.lit(0.5) / y - tail - recurrence


def expected_purchases_np(t, r, alpha, a, b, x, tx, T) -> "np.ndarray":
    """Conditional expected purchases of the BG/NBD model in the next ``t`` days (NumPy).

    ``E = P(alive) * c/(a-1) * [1 - (1-z)^(r+x) 2F1(r+x, b+x; c; z)]`` with
    ``z = t/(alpha+T+t)`` and ``c = a+b+x-1``.  The bracket is evaluated
    through Euler's transformation ``(1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)``,
    whose series converges at a rate independent of ``x``, and the factors
    ``c`` and ``a-1`` are folded into the series so that ``a = 1`` and
    ``c = 0`` (removable singularities) stay finite.  Each row sums enough
    terms for its ``z`` (``series_term_count``); rows leave the loop when
    done, so the cost follows the rows that need many terms.
    """
    import numpy as np

    arrays = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (t, r, alpha, a, b, x, tx, T)))
    t, r, alpha, a, b, x, tx, T = (v.astype(float) for v in arrays)
    z = t / (alpha + T + t)
    c = a + b + x - 1.0
    A = a + b - 1.0 - r
    B = a - 1.0
    log1mz = np.log1p(-z)
    with np.errstate(all="ignore"):
        head = np.where(np.abs(B) < 1e-12, -log1mz, -np.expm1(B * log1mz) / np.where(np.abs(B) < 1e-12, 1.0, B))
    w = A * z
    total = w.copy()
    n_terms = series_term_count(z)
    idx = np.flatnonzero(n_terms >= 1)
    k = 1
    while idx.size:
        kk = float(k)
        w[idx] = w[idx] * (A[idx] + kk) * (B[idx] + kk) * z[idx] / ((c[idx] + kk) * (kk + 1.0))
        total[idx] += w[idx]
        k += 1
        idx = idx[n_terms[idx] >= k]
    bracket = c * head - np.exp(B * log1mz) * total
    with np.errstate(all="ignore"):
        odds = a / (b + x - 1.0) * np.exp((r + x) * (np.log(alpha + T) - np.log(alpha + tx)))
    palive = np.where(x <= 0, 1.0, 1.0 / (1.0 + odds))
    return palive * bracket


def series_term_count(z, tolerance_digits: float = 18.0, cap: int = 200_000):
    """Terms for a power series in ``z`` (ratio tending to ``z``) to fall below 10^-digits."""
    import numpy as np

    logz = np.log(np.maximum(np.asarray(z, dtype=float), 1e-300))
    k = np.ceil(-tolerance_digits * math.log(10.0) / np.minimum(logz, -1e-12))
    if k.size and np.nanmax(k) > cap:
        raise ValueError(f"the expected-purchases series needs more than {cap} terms; its horizon is too long for the model")
    return (np.maximum(k, 1) + 20).astype(np.int64)


def _expected_purchases_batch(
    t: pd.Series, r: pd.Series, alpha: pd.Series, a: pd.Series, b: pd.Series, x: pd.Series, tx: pd.Series, T: pd.Series
) -> pd.Series:
    return pd.Series(expected_purchases_np(t, r, alpha, a, b, x, tx, T))


_UDFS: dict = {}


def _expected_purchases_udf(*cols: Column) -> Column:
    # wrapped on first use: a pandas UDF needs a running session
    if "expected_purchases" not in _UDFS:
        _UDFS["expected_purchases"] = F.pandas_udf(_expected_purchases_batch, "double")
    return _UDFS["expected_purchases"](*cols)


def bgnbd_expected_purchases(t, r, alpha, a, b, x: Column, tx: Column, T: Column) -> Column:
    """Conditional expected purchases in the next ``t`` days as a column (see ``expected_purchases_np``).

    The hypergeometric series needs a loop per row, which Spark would only
    interpret; it runs instead in an Arrow-batched pandas UDF that loops
    over terms for a whole batch of customers at once.  Model parameters may
    be numbers or columns.
    """
    from pyspark.sql import SparkSession

    from patronage.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    lit = _as_column
    return _expected_purchases_udf(lit(t), lit(r), lit(alpha), lit(a), lit(b), x.cast("double"), tx.cast("double"), T.cast("double"))


def bgnbd_probability_alive(r, alpha, a, b, x: Column, tx: Column, T: Column) -> Column:
    """P(alive) of the BG/NBD model: exactly 1 for customers without repeat purchases."""
    lit = _as_column
    r, alpha, a, b = (lit(v) for v in (r, alpha, a, b))
    one = F.lit(1.0)
    log_ratio = (r + x) * (F.log(alpha + T) - F.log(alpha + tx))
    odds = a / (b + x - one) * F.exp(log_ratio)
    return F.when(x <= F.lit(0.0), one).otherwise(one / (one + odds))


def gamma_gamma_order_value(p, q, v, x: Column, m: Column) -> Column:
    """Expected order value under the Gamma-Gamma model: ``p(v + x m)/(p x + q - 1)``.

    Null when the denominator is not positive (the model has no finite mean
    for that customer).
    """
    lit = _as_column
    p, q, v = lit(p), lit(q), lit(v)
    den = p * x + q - F.lit(1.0)
    return F.when(den > F.lit(0.0), p * (v + x * m) / den)
