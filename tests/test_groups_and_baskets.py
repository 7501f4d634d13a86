"""Quantiles by group, segment values and frequent product pairs against plain computations."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from patronage.operators.baskets import bundle_candidates
from patronage.operators.ranking import grouped_quantiles
from patronage.operators.retention import segment_summary, segment_value_report


@pytest.mark.parametrize("least_values", [10, 100_000])
def test_grouped_quantiles_match_numpy(spark, least_values):
    draw = np.random.default_rng(4)
    rows = [("big", float(v)) for v in draw.normal(size=3000).round(2)] + [("tied", 1.0)] * 50 + [("tied", 2.0)] * 50
    rows += [(None, 5.0), (None, 7.0), ("one", 3.0), ("empty", None), ("big", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r.g: (r.q0, r.q1, r.q2) for r in grouped_quantiles(table, ["g"], "v", [0.1, 0.5, 1.0], least_values=least_values).collect()}
    values = defaultdict(list)
    for g, v in rows:
        if v is not None:
            values[g].append(v)
    assert set(got) == set(values)
    for g, found in values.items():
        assert got[g] == pytest.approx(tuple(np.quantile(found, [0.1, 0.5, 1.0])))


SEGMENTS = [(1, "High/VIP", "High", "VIP", "save", 800.0), (2, "High/VIP", "High", "VIP", "save", 900.0), (3, "Low/Stable", "Low", "Stable", "keep", 100.0)]
SEGMENT_SCHEMA = "customer_id long, segment string, risk_label string, life_bucket string, action_tag string, erl_days double"


def test_segment_values(spark):
    segments = spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA)
    values = spark.createDataFrame([(1, 10.0), (2, None), (9, 99.0)], "customer_id long, clv double")
    playbook = spark.createDataFrame([("High/VIP", "save"), ("Low/VIP", "thank")], "segment string, action_tag string")
    got = {r.segment: tuple(r)[1:] for r in segment_value_report(segments, values, playbook).collect()}
    assert got == {
        "High/VIP": ("save", 2, pytest.approx(2 / 3), 850.0, 850.0, 10.0),
        "Low/Stable": ("Unknown", 1, pytest.approx(1 / 3), 100.0, 100.0, 0.0),
        "Low/VIP": ("thank", 0, 0.0, None, None, 0.0),
        "All": (None, 3, 1.0, 600.0, 800.0, 10.0),
    }
    nobody = {r.segment: tuple(r)[1:] for r in segment_value_report(segments.limit(0), values, playbook).collect()}
    assert nobody["All"] == (None, 0, None, None, None, 0.0) and nobody["Low/VIP"] == ("thank", 0, None, None, None, 0.0)


def test_segment_counts_have_medians(spark):
    got = {(r.dimension, r.value): (r.customers, r.median_erl_days) for r in segment_summary(spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA)).collect()}
    assert got["segment", "High/VIP"] == (2, 850.0) and got["risk_label", "Low"] == (1, 100.0) and len(got) == 8


@pytest.mark.parametrize("block", [3, 64])
def test_frequent_pairs_equal_a_plain_count(spark, block):
    draw = np.random.default_rng(5)
    orders = [(i % 50, f"i{i}", {f"p{j}" for j in np.minimum(draw.geometric(0.15, draw.integers(1, 12)), 40)}) for i in range(200)]
    orders.append((7, "long", {f"p{j}" for j in range(300)}))  # holds every product
    lines = [(c, i, p) for c, i, products in orders for p in products for _ in range(1 + len(p) % 2)]  # a repeated line counts once
    got = {tuple(r)[:2]: tuple(r)[2:] for r in bundle_candidates(spark.createDataFrame(lines, "customer_id long, invoice_no string, stock_code string"), 0.05, block).collect()}
    single = Counter(p for _, _, products in orders for p in products)
    pairs = Counter(pair for _, _, products in orders for pair in combinations(sorted(products), 2))
    n = len(orders)
    want = {(a, b): (k, k / single[a], k / single[b], k * n / (single[a] * single[b])) for (a, b), k in pairs.items() if k >= 0.05 * n}
    assert len(want) > 5 and set(got) == set(want)
    assert all(got[pair] == pytest.approx(want[pair]) for pair in want)
