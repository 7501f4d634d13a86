"""Expected remaining lifetime: days until a customer goes a full window without buying.

The expectation has no closed form under the BG/NBD posterior, so it is
estimated by simulation.  Every random draw is a hash of
``(seed, customer_id, path, round)``, so results do not depend on row order,
batching or partitioning; the simulation runs vectorised over all paths of
a batch of customers inside ``mapInPandas`` tasks.  Customers already inactive for the window
get 0 without simulating.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.special import bgnbd_probability_alive
from patronage.operators.value import BgNbdModel
from patronage.session import ship_package

# expected purchases per window from which on a pause of a whole window is ruled out;
# its probability is below 1e-13 for each purchase
FREQUENT = 30.0
OUTPUT_SCHEMA = "customer_id long, erl_simulated_if_alive double"


_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_KEY_CUSTOMER = np.uint64(0xD1B54A32D192ED03)
_KEY_PATH = np.uint64(0xABC98388FB8FAC03)
_KEY_ROUND = np.uint64(0x8CB92BA72F3D8DD7)


def _splitmix(z: np.ndarray) -> np.ndarray:
    z = z + _GOLDEN
    z = (z ^ (z >> np.uint64(30))) * _MIX1
    z = (z ^ (z >> np.uint64(27))) * _MIX2
    return z ^ (z >> np.uint64(31))


def counter_uniform(seed: int, customer: np.ndarray, path: np.ndarray, round_: int, kind: int) -> np.ndarray:
    """Uniforms in (0, 1) from a hash of (seed, customer, path, round, kind).

    Every draw is a function of its coordinates only, so a customer's paths
    come out the same however customers are batched or partitioned.
    """
    with np.errstate(over="ignore"):
        key = (
            np.uint64(seed & 0xFFFFFFFFFFFFFFFF)
            ^ (customer.astype(np.uint64) * _KEY_CUSTOMER)
            ^ (path.astype(np.uint64) * _KEY_PATH)
            ^ (np.uint64(round_) * _KEY_ROUND)
            ^ np.uint64(kind)
        )
        bits = _splitmix(_splitmix(key))
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * (1.0 / 9007199254740992.0)


def simulate_live_paths(
    seed: int, customer: np.ndarray, path: np.ndarray, lam: np.ndarray, p_drop: np.ndarray,
    age: np.ndarray, window: float, max_days: float,
) -> np.ndarray:
    """Remaining lifetime of live paths with known purchase rate and dropout probability.

    All paths of many customers advance together, one purchase round at a
    time: a gap reaching the window ends the path when the window closes;
    otherwise the customer buys, drops out with probability ``p_drop``
    (ending a window later, at ``max_days`` at the latest) and a purchase time past ``max_days`` ends the
    path there.  Finished paths leave the working arrays.

    Very frequent buyers practically never pause for a whole window (see
    ``FREQUENT``).  After the first purchase only the dropout can end their path,
    so the number of purchases up to it and the time they take are drawn at once,
    and a customer's many orders cost no more than a few.
    """
    n = lam.size
    out = np.zeros(n)
    idx = np.arange(n)
    time = np.zeros(n)
    cur_age = age.astype(float).copy()
    r = 0
    while idx.size:
        u = counter_uniform(seed, customer[idx], path[idx], r, 0)
        gap = -np.log(u) / lam[idx]
        ends = cur_age[idx] + gap >= window
        done = idx[ends]
        out[done] = time[done] + window - cur_age[done]
        keep = ~ends
        idx, gap = idx[keep], gap[keep]
        time[idx] += gap
        cur_age[idx] = 0.0
        drop = counter_uniform(seed, customer[idx], path[idx], r, 1) < p_drop[idx]
        out[idx[drop]] = np.minimum(time[idx[drop]] + window, max_days)
        # the cap is checked on the purchase time, dropped or not
        over = time[idx] > max_days
        out[idx[over]] = max_days
        idx = idx[~(drop | over)]
        if r == 0:
            frequent = lam[idx] * window >= FREQUENT
            out[idx[frequent]] = _frequent_buyers(seed, customer, path, lam, p_drop, time, idx[frequent], window, max_days)
            idx = idx[~frequent]
        r += 1
    return out


def _frequent_buyers(seed, customer, path, lam, p_drop, time, idx, window: float, max_days: float) -> np.ndarray:
    """Remaining lifetime of the paths ``idx`` that end by dropout alone, a purchase having just been made."""
    u = counter_uniform(seed, customer[idx], path[idx], 0, 6)
    with np.errstate(divide="ignore"):
        purchases = np.clip(np.ceil(np.log(u) / np.log1p(-p_drop[idx])), 1, 1e12)  # geometric
    taken = _gamma_from_counters(seed, customer[idx], path[idx], purchases, 7) / lam[idx]
    return np.minimum(time[idx] + taken + window, max_days)


def simulate_customers(
    pdf: pd.DataFrame, model: BgNbdModel, window: float, n_paths: int, seed: int, max_days: float
) -> np.ndarray:
    """Mean remaining lifetime of each customer in ``pdf`` over ``n_paths`` simulated futures.

    With probability ``1 - prob_alive`` a path's customer has already
    dropped out and the path ends when the window closes (``window - age``).
    Live paths draw a purchase rate ``Gamma(r + x, alpha + T)`` and a dropout
    probability ``Beta(a, b + x)`` from the customer's posterior.
    """
    m = len(pdf)
    if m == 0:
        return np.zeros(0)
    cid = pdf["customer_id"].to_numpy().astype(np.int64)
    x = pdf["frequency"].to_numpy(float)
    T = pdf["T"].to_numpy(float)
    age = pdf["age"].to_numpy(float)
    pa = pdf["prob_alive"].to_numpy(float)
    customer = np.repeat(cid, n_paths)
    path = np.tile(np.arange(n_paths, dtype=np.int64), m)
    owner = np.repeat(np.arange(m), n_paths)
    alive = counter_uniform(seed, customer, path, 0, 2) < np.repeat(pa, n_paths)
    result = np.repeat(window - age, n_paths)
    live = np.flatnonzero(alive)
    if live.size:
        # posterior draws come from the counter stream too, so they are
        # reproducible per path
        shape_l = model.r + x[owner[live]]
        rate_l = model.alpha + T[owner[live]]
        lam = _gamma_from_counters(seed, customer[live], path[live], shape_l, 3) / rate_l
        g1 = _gamma_from_counters(seed, customer[live], path[live], np.full(live.size, model.a), 4)
        g2 = _gamma_from_counters(seed, customer[live], path[live], model.b + x[owner[live]], 5)
        p_drop = g1 / (g1 + g2)
        result[live] = simulate_live_paths(seed, customer[live], path[live], lam, p_drop, age[owner[live]], window, max_days)
    return np.bincount(owner, weights=result, minlength=m) / n_paths


def _gamma_from_counters(seed: int, customer: np.ndarray, path: np.ndarray, shape: np.ndarray, kind: int) -> np.ndarray:
    """Standard gamma variates by Marsaglia and Tsang's method on counter uniforms.

    Shapes below 1 use the boost ``G(a) = G(a + 1) * U^(1/a)``.  Rejected
    proposals retry with the next counter round, so each draw depends only
    on its coordinates.
    """
    shape = np.asarray(shape, dtype=float)
    small = shape < 1.0
    a = np.where(small, shape + 1.0, shape)
    d = a - 1.0 / 3.0
    c = 1.0 / np.sqrt(9.0 * d)
    out = np.empty(shape.size)
    pending = np.arange(shape.size)
    attempt = 0
    while pending.size:
        u1 = counter_uniform(seed, customer[pending], path[pending], attempt, kind * 16 + 6)
        u2 = counter_uniform(seed, customer[pending], path[pending], attempt, kind * 16 + 7)
        u3 = counter_uniform(seed, customer[pending], path[pending], attempt, kind * 16 + 8)
        # Box-Muller normal from two uniforms
        z = np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)
        v = (1.0 + c[pending] * z) ** 3
        ok = (v > 0) & (np.log(u3) < 0.5 * z * z + d[pending] - d[pending] * v + d[pending] * np.log(np.where(v > 0, v, 1.0)))
        done = pending[ok]
        out[done] = d[done] * v[ok]
        pending = pending[~ok]
        attempt += 1
    boost = counter_uniform(seed, customer, path, 0, kind * 16 + 9)
    return np.where(small, out * boost ** (1.0 / np.where(small, shape, 1.0)), out)


def _simulator(model: BgNbdModel, window: float, n_paths: int, seed: int, max_days: float, chunk: int = 256):
    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start : start + chunk]
                vals = simulate_customers(part, model, window, n_paths, seed, max_days)
                yield pd.DataFrame({"customer_id": part["customer_id"].astype("int64").to_numpy(), "erl_simulated_if_alive": vals})

    return run


def expected_remaining_lifetime(
    customers: DataFrame,
    model: BgNbdModel,
    inactivity_days: int = 90,
    n_paths: int = 1000,
    seed: int = 42,
    max_days: float = 1825.0,
) -> DataFrame:
    """``customer_id, last_purchase_age_days, prob_alive, erl_days`` for every customer.

    ``customers`` has RFM columns and ``last_purchase_age_days``.  Only
    customers younger than the window are simulated (the filter runs before
    the Python stage, which Catalyst cannot push through).
    """
    ship_package(customers.sparkSession)
    w = float(inactivity_days)
    pa = bgnbd_probability_alive(model.r, model.alpha, model.a, model.b, F.col("frequency"), F.col("recency"), F.col("T"))
    base = customers.select(
        "customer_id", "frequency", "recency", "T", F.col("last_purchase_age_days").alias("age"), pa.alias("prob_alive")
    )
    active = base.where(F.col("age") < F.lit(w)).select("customer_id", "frequency", "T", "age", "prob_alive")
    # the simulation is CPU-bound on few bytes per customer: spread it over
    # all cores instead of letting size-based coalescing pack it into one task
    slots = customers.sparkSession.sparkContext.defaultParallelism
    active = active.repartition(max(1, int(slots)), "customer_id")
    sims = active.mapInPandas(_simulator(model, w, n_paths, seed, max_days), OUTPUT_SCHEMA)
    out = base.join(sims, "customer_id", "left")
    return out.select(
        "customer_id",
        F.col("age").cast("int").alias("last_purchase_age_days"),
        "prob_alive",
        F.when(F.col("age") >= F.lit(w), F.lit(0.0)).otherwise(F.col("erl_simulated_if_alive")).alias("erl_days"),
        "erl_simulated_if_alive",
        "T",
    )


def lifetime_table(erl: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Remaining lifetime with ``t0 = T``, churned flags and the echoed horizon label."""
    return erl.select(
        "customer_id",
        F.col("erl_days").alias("expected_remaining_life_days"),
        F.col("T").alias("t0"),
        (F.col("erl_days") == 0).alias("is_already_churned"),
        "prob_alive",
        "last_purchase_age_days",
        F.lit(int(horizon_days)).alias("H_days"),
    )


def lifetime_summary(table: DataFrame) -> DataFrame:
    """Mean, exact median, min and max remaining lifetime (churned zeros included), mean t0, counts."""
    from patronage.operators.ranking import exact_median

    agg = table.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("expected_remaining_life_days").alias("mean_erl_days"),
        F.min("expected_remaining_life_days").alias("min_erl_days"),
        F.max("expected_remaining_life_days").alias("max_erl_days"),
        F.avg("t0").alias("mean_t0"),
        F.count_if(~F.col("is_already_churned")).alias("active_customers"),
        F.count_if(F.col("is_already_churned")).alias("churned_customers"),
    )
    return agg.crossJoin(exact_median(table, "expected_remaining_life_days").withColumnRenamed("median", "median_erl_days"))
