"""The PH test, export records and sampling against direct computations on collected results."""

import itertools
import json
import math

import pytest

from patronage.plans import diagnostics, oracles, reports, sources
from patronage.plans import features as feature_jobs
from tests.compare import duckdb_result
from tests.conftest import sf_dir


def _kendall(xs, ys):
    n = len(xs)
    s = 0
    for i, j in itertools.combinations(range(n), 2):
        s += (1 if xs[i] > xs[j] else -1 if xs[i] < xs[j] else 0) * (1 if ys[i] > ys[j] else -1 if ys[i] < ys[j] else 0)

    def tie_stats(v):
        counts = {}
        for t in v:
            counts[t] = counts.get(t, 0) + 1
        c = [k for k in counts.values() if k > 1]
        return sum(k * (k - 1) / 2 for k in c), sum(k * (k - 1) * (k - 2) for k in c), sum(k * (k - 1) * (2 * k + 5) for k in c)

    xt, x0, x1 = tie_stats(xs)
    yt, y0, y1 = tie_stats(ys)
    tot = n * (n - 1) / 2
    tau = s / math.sqrt((tot - xt) * (tot - yt))
    m = n * (n - 1.0)
    var = (m * (2 * n + 5) - x1 - y1) / 18 + 2 * xt * yt / m + x0 * y0 / (9 * m * (n - 2))
    return tau, math.erfc(abs(s / math.sqrt(var)) / math.sqrt(2))


def test_ph_test_matches_direct_kendall(spark):
    d = sf_dir("0.001")
    got = {r["covariate"]: r for r in diagnostics.ph_test(spark, d).collect()}
    res = diagnostics.schoenfeld_residuals(spark, d).toPandas()
    ps = []
    for name, sub in res.groupby("covariate"):
        tau, p = _kendall(list(sub["duration"]), list(sub["residual"]))
        assert got[name]["tau"] == pytest.approx(tau, rel=1e-9)
        assert got[name]["p_value"] == pytest.approx(p, rel=1e-6)
        ps.append(p)
    x = -2 * sum(math.log(p) for p in ps)
    fisher = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(len(ps)))
    assert got["global"]["p_value"] == pytest.approx(fisher, rel=1e-9)


def test_export_records_round_trip(spark):
    d = sf_dir("0.001")
    records = [json.loads(r["record"]) for r in sources.export_records(spark, d).collect()]
    expected = duckdb_result(d, oracles.sql_text("invoice_orders"))
    assert len(records) == len(expected)
    want = {(int(r.customer_id), r.invoice_no): r for r in expected.itertuples()}
    for rec in records:
        assert set(rec) == {"customer_id", "invoice_no", "order_date", "order_value"}
        w = want[(rec["customer_id"], rec["invoice_no"])]
        assert rec["order_date"] == w.order_date.strftime("%Y-%m-%dT%H:%M:%S")
        assert float(rec["order_value"]) == pytest.approx(float(w.order_value), abs=1e-9)


def test_train_split_is_exact_and_stable(spark):
    d = sf_dir("0.01")
    a = reports.train_validation_split(spark, d).toPandas()
    n = len(a)
    assert a["is_train"].sum() == math.floor(n * 0.8)
    assert a["customer_id"].is_unique
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = reports.train_validation_split(spark, d).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert set(a[a.is_train].customer_id) == set(b[b.is_train].customer_id)


def test_sample_is_reproducible_subset(spark):
    d = sf_dir("0.01")
    s1 = reports.sample_customers(spark, d).toPandas()
    rfm = feature_jobs.rfm(spark, d).toPandas().set_index("customer_id")
    assert len(s1) == min(100, len(rfm)) and s1["customer_id"].is_unique
    for r in s1.itertuples():
        assert rfm.loc[r.customer_id, "T"] == r.T
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        s2 = reports.sample_customers(spark, d).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert set(s1.customer_id) == set(s2.customer_id)


def test_approximate_reports_within_bounds(spark):
    d = sf_dir("0.01")
    approx = {r["country"]: r for r in reports.approx_customers_by_country(spark, d).collect()}
    exact = {r["country"]: r for r in reports.revenue_by_country(spark, d).collect()}
    assert set(approx) == set(exact)
    for k, r in approx.items():
        assert abs(r["customers_approx"] - exact[k]["customers"]) <= 0.05 * exact[k]["customers"]
    prof = {r["column_name"]: r for r in reports.approx_column_profile(spark, d).collect()}
    rfm = feature_jobs.rfm(spark, d).toPandas()
    for col in ["frequency", "recency", "T", "monetary_value"]:
        v = sorted(rfm[col].dropna())
        n = len(v)
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            c = prof[col][key]
            assert c in v
            assert sum(x <= c for x in v) >= (q - 0.01) * n and sum(x >= c for x in v) >= (1 - q - 0.01) * n


def test_approximate_cap_within_rank_bounds(spark):
    d = sf_dir("0.01")
    out = feature_jobs.approx_order_value_cap(spark, d).toPandas()
    orders = feature_jobs.invoice_orders(spark, d).toPandas()
    vals = sorted(float(v) for v in orders["order_value"])
    cap = out.loc[out.capped, "order_value"].max() if out.capped.any() else max(vals)
    n = len(vals)
    assert cap in vals
    assert sum(v <= cap for v in vals) >= 0.989 * n and sum(v >= cap for v in vals) >= 0.009 * n


def test_clean_table_is_replaced_by_each_load(spark, tmp_path):
    from patronage.plans import features as jobs

    root = str(tmp_path / "transactions")
    first = jobs.clean_transactions(spark, sf_dir("0.001"), root)
    want = sorted(first.toPandas()["invoice_no"])
    assert sorted(jobs.clean_transactions(spark, sf_dir("0.001"), root).toPandas()["invoice_no"]) == want
    assert sorted(first.toPandas()["invoice_no"]) == want  # readers of the former load go on
    months = {p.name for load in (tmp_path / "transactions").glob("load=*") for p in load.glob("invoice_month=*")}
    assert len(months) > 30
