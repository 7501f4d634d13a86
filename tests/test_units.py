"""Unit tests on small inputs built here, including odd rows (ties, nulls, repeats)."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.functions.special import bgnbd_expected_purchases, bgnbd_probability_alive, lgamma, lgamma_np
from patronage.operators import features, pairs, ranking
from patronage.sources import retail_csv
from patronage.sources.tables import INVOICE_LINES_SCHEMA


def test_lgamma_matches_math(spark):
    zs = [1e-10, 1e-3, 0.3, 0.5, 1.0, 2.5, 10.0, 123.4, 5e4]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(lgamma(F.col("z"))).collect()]
    for z, g in zip(zs, got):
        assert math.isclose(g, math.lgamma(z), rel_tol=1e-12, abs_tol=1e-11)
    assert np.allclose(lgamma_np(np.array(zs)), [math.lgamma(z) for z in zs], rtol=1e-12, atol=1e-11)


def test_bgnbd_spot_values(spark):
    df = spark.createDataFrame([(2.0, 30.43, 38.86)], "x double, tx double, T double")
    row = df.select(
        bgnbd_probability_alive(0.243, 4.414, 0.793, 2.426, F.col("x"), F.col("tx"), F.col("T")).alias("p"),
        bgnbd_expected_purchases(39.0, 0.243, 4.414, 0.793, 2.426, F.col("x"), F.col("tx"), F.col("T")).alias("e"),
    ).first()
    assert math.isclose(row["p"], 0.726579, abs_tol=1e-6)
    assert math.isclose(row["e"], 1.226028, abs_tol=1e-6)


def test_expected_purchases_finite_at_singularities(spark):
    # a = 1 and a + b + x - 1 = 0 are removable singularities
    df = spark.createDataFrame([(0.0, 0.0, 30.0)], "x double, tx double, T double")
    e1 = df.select(bgnbd_expected_purchases(90.0, 0.8, 50.0, 1.0, 2.5, F.col("x"), F.col("tx"), F.col("T"))).first()[0]
    e2 = df.select(bgnbd_expected_purchases(90.0, 0.8, 50.0, 0.4, 0.6, F.col("x"), F.col("tx"), F.col("T"))).first()[0]
    near = df.select(bgnbd_expected_purchases(90.0, 0.8, 50.0, 1.0 + 1e-7, 2.5, F.col("x"), F.col("tx"), F.col("T"))).first()[0]
    assert math.isfinite(e1) and math.isfinite(e2) and e1 >= 0 and e2 >= 0
    assert math.isclose(e1, near, rel_tol=1e-5)


def _lines(spark, rows):
    out = []
    for cid, inv, ts, qty, price, code in rows:
        out.append((inv, code, "ITEM", qty, dt.datetime.fromisoformat(ts), price, cid, "United Kingdom", dt.datetime(2024, 1, 1)))
    from decimal import Decimal

    out = [(a, b, c, d, e, Decimal(str(f)) if f is not None else None, g, h, i) for a, b, c, d, e, f, g, h, i in out]
    return spark.createDataFrame(out, INVOICE_LINES_SCHEMA)


def test_rfm_basic_case(spark):
    # made-up invoice lines for the test, with odd rows among them
    lines = _lines(
        spark,
        [
            (1, "A1", "2023-01-01 10:00:00", 1, 100.0, "P1"),
            (1, "A2", "2023-01-15 10:00:00", 1, 150.0, "P1"),
            (2, "B1", "2023-01-10 10:00:00", 1, 200.0, "P1"),
            (2, "B2", "2023-02-01 10:00:00", 1, 180.0, "P1"),
            (2, "B3", "2023-02-15 10:00:00", 1, 220.0, "P1"),
            (3, "K1", "2023-01-20 10:00:00", 1, 50.0, "P1"),
            # odd rows: cancelled, zero price, missing customer, line after the cutoff
            (3, "K9", "2023-01-21 10:00:00", 1, 0.0, "P1"),
            (None, "G1", "2023-01-22 10:00:00", 1, 10.0, "P1"),
            (4, "CX", "2023-01-22 10:00:00", 1, 10.0, "P1"),
            (3, "K2", "2023-03-01 10:00:00", 1, 50.0, "P1"),
        ],
    ).withColumn("invoice_no", F.when(F.col("invoice_no") == "CX", F.lit("C100")).otherwise(F.col("invoice_no")))
    got = {r["customer_id"]: r for r in features.rfm(lines, "2023-03-01").collect()}
    assert (got[1]["frequency"], got[1]["recency"], got[1]["T"], got[1]["monetary_value"]) == (1, 14, 58, 125)
    assert (got[2]["frequency"], got[2]["recency"], got[2]["T"], got[2]["monetary_value"]) == (2, 36, 49, 200)
    assert (got[3]["frequency"], got[3]["monetary_value"]) == (0, None)
    assert set(got) == {1, 2, 3}


def test_rfm_several_lines_per_invoice(spark):
    # made-up invoice lines for the test
    lines = _lines(
        spark,
        [
            (1, "A1", "2023-01-01 00:00:00", 1, 50.0, "P1"),
            (1, "A1", "2023-01-01 00:00:00", 1, 50.0, "P2"),
            (1, "A2", "2023-01-15 00:00:00", 1, 75.0, "P1"),
            (1, "A2", "2023-01-15 00:01:00", 1, 75.0, "P1"),
        ],
    )
    r = features.rfm(lines, "2023-03-01").first()
    assert r["frequency"] == 1 and r["monetary_value"] == 125


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    vals = [rng.choice([1.0, 2.0, 2.0, 5.0]) for _ in range(200)] + [rng.random() * 100 for _ in range(300)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = ranking.exact_quantiles(df, "v", probs, buckets=5).first()
    arr = np.array([v for v in vals if v is not None])
    for i, q in enumerate(probs):
        assert math.isclose(got[f"q{i}"], float(np.quantile(arr, q)), rel_tol=1e-12)


def test_count_below_and_above_with_ties(spark):
    vals = [3, 1, 2, 2, 2, 5, 3, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v long")
    got = {r["id"]: (r["n_below"], r["n_above"]) for r in ranking.count_below_and_above(df, "v", buckets=3).collect()}
    clean = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == (sum(w < v for w in clean), sum(w > v for w in clean))


def _brute_concordance(rows):
    pairs_n, score = 0, 0.0
    for (ri, di, ei), (rj, dj, ej) in itertools.permutations(rows, 2):
        if ei == 1 and (dj > di or (ej == 0 and dj == di)):
            pairs_n += 1
            score += 1.0 if ri > rj else (0.5 if ri == rj else 0.0)
    return pairs_n, score / pairs_n


def test_concordance_matches_brute_force(spark):
    # random made-up scores and durations with many ties
    rng = random.Random(3)
    rows = [(float(rng.choice([0.1, 0.5, 0.5, 1.0, rng.random()])), float(rng.randint(1, 12)), rng.randint(0, 1)) for _ in range(150)]
    df = spark.createDataFrame(rows, "risk double, duration double, event int")
    got = pairs.concordance(df).first()
    want_pairs, want_c = _brute_concordance(rows)
    assert got["pairs"] == want_pairs
    assert math.isclose(got["c_index"], want_c, rel_tol=1e-12)


def test_kendall_terms_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(1, 9)), float(rng.choice([0.0, 1.0, rng.random()]))) for _ in range(120)]
    df = spark.createDataFrame(rows, "duration double, residual double")
    t = pairs.kendall_terms(df, "duration", "residual").first()
    s = sum(np.sign(a[0] - b[0]) * np.sign(a[1] - b[1]) for a, b in itertools.combinations(rows, 2))
    assert t["n"] == len(rows)
    assert t["s"] == pytest.approx(s)


def test_csv_headers_and_parsing(spark):
    # made-up export rows for the test
    raw = spark.createDataFrame(
        [("536365", "85123A", "WHITE, \"HEART\"", " 6", "12/1/2010 8:26", "2.55", "17850.0", "United Kingdom"),
         ("C536379", "D", "Discount", "-1", "2010-12-01 09:41:00", "27.50", "", "United Kingdom"),
         ("536380", "22", "X", "", "garbage", "1", "abc", "France")],
        "`Invoice No` string, StockCode string, Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string",
    )
    typed = retail_csv.typed_lines(raw).collect()
    assert typed[0]["quantity"] == 6 and typed[0]["customer_id"] == 17850
    assert typed[0]["invoice_date"] == dt.datetime(2010, 12, 1, 8, 26)
    assert typed[1]["invoice_date"] == dt.datetime(2010, 12, 1, 9, 41) and typed[1]["customer_id"] is None
    assert typed[2]["quantity"] is None and typed[2]["invoice_date"] is None and typed[2]["customer_id"] is None
    with pytest.raises(retail_csv.MissingColumnsError, match="Country, UnitPrice"):
        retail_csv.typed_lines(raw.drop("UnitPrice", "Country"))


@pytest.mark.parametrize("lam, p", [(0.02, 0.3), (0.3, 0.05), (0.5, 0.01), (40.0, 0.002)])
def test_simulated_paths_match_closed_form(lam, p):
    from patronage.operators.lifetime import simulate_live_paths

    window, age = 90.0, 10.0
    n = 200_000
    customer = np.zeros(n, dtype=np.int64)
    out = simulate_live_paths(42, customer, np.arange(n), np.full(n, lam), np.full(n, p), np.full(n, age), window, 1e12)
    k0 = 1 - math.exp(-lam * (window - age))
    k = 1 - math.exp(-lam * window)
    expected = k0 / lam + k0 * (p * window + (1 - p) * k / lam) / (1 - (1 - p) * k)
    assert abs(out.mean() - expected) < 4 * out.std() / math.sqrt(n)


def test_very_many_orders_cost_no_more_than_a_few():
    import time

    import pandas as pd

    from patronage.operators.lifetime import simulate_customers
    from patronage.operators.value import BgNbdModel

    def seconds(orders):
        pdf = pd.DataFrame({"customer_id": range(50), "frequency": float(orders), "T": 1000.0, "age": 1.0, "prob_alive": 1.0})
        begin = time.process_time()
        found = simulate_customers(pdf, BgNbdModel(0.8, 50.0, 0.7, 2.5), 90.0, 1000, 42, 1825.0)
        assert ((found > 0) & (found <= 1825)).all()
        return time.process_time() - begin

    seconds(50)
    assert seconds(50_000) < 3 * seconds(50)


def test_simulation_independent_of_batching():
    import pandas as pd

    from patronage.operators.lifetime import simulate_customers
    from patronage.operators.value import BgNbdModel

    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "customer_id": np.arange(60),
            "frequency": rng.integers(0, 30, 60).astype(float),
            "T": 400.0,
            "age": rng.integers(0, 89, 60).astype(float),
            "prob_alive": rng.random(60),
        }
    )
    model = BgNbdModel(0.8, 50.0, 0.7, 2.5)
    whole = simulate_customers(pdf, model, 90.0, 200, 42, 1825.0)
    parts = np.concatenate([simulate_customers(pdf.iloc[i : i + 7], model, 90.0, 200, 42, 1825.0) for i in range(0, 60, 7)])
    assert np.array_equal(whole, parts)
    assert np.all(whole >= 0)
    # an already lapsed path ends when the window closes
    dead = simulate_customers(pdf.assign(prob_alive=0.0), model, 90.0, 50, 42, 1825.0)
    assert np.allclose(dead, 90.0 - pdf["age"].to_numpy())


def test_remaining_lifetime_five_customers(spark):
    from patronage.operators.lifetime import expected_remaining_lifetime
    from patronage.operators.value import BgNbdModel

    # frequency, recency, T and the age of the last purchase at 2023-06-01
    rows = [(1, 0.0, 0.0, 30.0, None, 106), (2, 1.0, 10.0, 40.0, 100.0, 96), (3, 2.0, 30.0, 60.0, 150.0, 78),
            (4, 3.0, 60.0, 90.0, 200.0, 47), (5, 5.0, 90.0, 120.0, 250.0, 17)]
    customers = spark.createDataFrame(
        rows, "customer_id long, frequency double, recency double, T double, monetary_value double, last_purchase_age_days int"
    )
    out = {r["customer_id"]: r for r in expected_remaining_lifetime(customers, BgNbdModel(0.8, 50.0, 0.7, 2.5), 90, 100, 42).collect()}
    assert len(out) == 5
    assert out[1]["erl_days"] == 0.0 and out[2]["erl_days"] == 0.0
    assert all(out[i]["erl_days"] > 0 for i in (3, 4, 5))


def test_kaplan_meier_can_reach_zero_and_never_rises(spark):
    from patronage.operators.survival import kaplan_meier

    # durations and churn flags of made-up customers; everyone left by day 30
    rows = [(1, 10.0, 1), (2, 10.0, 0), (3, 20.0, 1), (4, 30.0, 1), (5, 30.0, 1)]
    cov = spark.createDataFrame(rows, "customer_id long, duration double, event int")
    curve = sorted((r["time"], r["survival"], r["at_risk"], r["events"]) for r in kaplan_meier(cov).collect())
    assert curve[0] == (0.0, 1.0, 5, 0)
    assert curve[1] == (10.0, 0.8, 5, 1)
    assert curve[2][1] == pytest.approx(0.8 * (1 - 1 / 3))
    assert curve[-1] == (30.0, 0.0, 2, 2)
    assert all(a[1] >= b[1] for a, b in zip(curve, curve[1:]))


def test_summaries_of_empty_inputs(spark):
    from patronage.operators import retention

    empty = spark.createDataFrame([], "customer_id long, risk_score double, risk_bucket string")
    r = retention.risk_summary(empty).first()
    assert (r["n"], r["n_high"], r["n_medium"], r["n_low"]) == (0, 0, 0, 0) and r["mean_score"] is None
    probs = spark.createDataFrame([], "customer_id long, churn_probability double, survival_at_t0 double, survival_at_t0_plus_X double")
    c = retention.churn_summary(probs).first()
    assert c["n"] == 0 and c["median_p"] is None


def test_cox_fit_without_events_keeps_zero_coefficients(spark):
    from patronage.operators.survival import fit_cox

    # made-up customers for the test, none of whom churned
    rows = [(float(d), 0, float(d % 3), float(d % 5)) for d in range(1, 40)]
    m = spark.createDataFrame(rows, "duration double, event int, n_orders double, product_diversity double")
    model = fit_cox(m, ("n_orders", "product_diversity"))
    assert model.n_events == 0 and all(c == 0.0 for c in model.coef)


def test_value_without_repeat_buyers(spark):
    from patronage.operators import value

    # made-up customers who each bought once
    rfm_table = spark.createDataFrame(
        [(1, 0.0, 0.0, 30.0, None), (2, 0.0, 0.0, 45.0, None)], "customer_id long, frequency double, recency double, T double, monetary_value double"
    )
    gg = value.fit_spend_model(rfm_table)
    assert gg.n_customers == 0
    out = value.clv_calibrated(rfm_table, value.BgNbdModel(0.8, 50.0, 0.7, 2.5), gg, 180).collect()
    assert len(out) == 2 and all(r["clv"] is None and r["pred_purchases"] > 0 for r in out)


def test_sql_runner_guard_and_limits(spark):
    from pyspark.errors import ParseException

    from patronage.sources import sql

    df = spark.range(50).withColumnRenamed("id", "v")
    sql.register_tables(spark, {"numbers": df})
    assert sql.run_query(spark, "SELECT v FROM numbers", limit=7).count() == 7
    assert sql.run_query(spark, "-- comment\nWITH t AS (SELECT v FROM numbers) SELECT * FROM t", limit=100, max_rows=20).count() == 20
    for bad in ["DROP VIEW numbers", "SELECT 1; SELECT 2", "INSERT INTO numbers VALUES (1)", ""]:
        with pytest.raises((ValueError, ParseException)):
            sql.run_query(spark, bad)


def test_retention_budget_size_and_ties(spark):
    from patronage.operators import retention

    # made-up priorities: 10 scored customers, two of them tied
    scores = [9.0, 8.0, 7.0, 6.0, 5.0, 5.0, 3.0, 2.0, 1.0, 0.5]
    pr = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "customer_id long, prioritize_score double")

    def picked(total, share):
        return {r["customer_id"]: r["priority_rank"] for r in retention.retention_budget(pr, total, share).collect()}

    assert picked(10, 0.2) == {0: 1, 1: 2}
    assert picked(10, 0.5) == {0: 1, 1: 2, 2: 3, 3: 4, 4: 5}  # equal scores by smaller id
    assert picked(30, 0.2) == {i: i + 1 for i in range(6)}  # a share of the customer base, not of the scored
    assert len(picked(100, 0.2)) == 10


def test_cutoff_does_not_depend_on_the_session_time_zone(spark):
    import datetime

    from patronage.functions.dates import as_timestamp

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            for value in ("2021-09-30", datetime.date(2021, 9, 30), datetime.datetime(2021, 9, 30)):
                assert spark.range(1).select(as_timestamp(value).cast("string")).first()[0] == "2021-09-30 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sql_runner_refuses_writes_and_keeps_the_callers_limit(spark, tmp_path):
    from patronage.sources import sql

    sql.register_tables(spark, {"many": spark.range(5000)})
    target = tmp_path / "written"
    writes = [
        f"WITH t AS (SELECT id FROM many) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT id FROM t",
        "WITH t AS (SELECT 1 AS id) INSERT INTO many SELECT id FROM t",
        "FROM many INSERT INTO a SELECT id INSERT INTO b SELECT id",
        "CREATE TABLE copy AS SELECT 1",
    ]
    for text in writes:
        with pytest.raises(ValueError):
            sql.run_query(spark, text)
    assert not target.exists()
    for text, rows in {
        "SELECT id FROM many": 1000,
        "SELECT id FROM many LIMIT 3000": 3000,
        "SELECT id FROM many LIMIT 3000 -- note": 3000,
        "SELECT id FROM many LIMIT 1000 + 1000;": 2000,
        "WITH t AS (SELECT id FROM many) SELECT id FROM t LIMIT 1500 OFFSET 10": 1500,
        "SELECT id FROM (SELECT id FROM many LIMIT 4000)": 1000,
        "SELECT ';' AS sign, 'LIMIT 9' AS text": 1,
    }.items():
        assert sql.run_query(spark, text).count() == rows, text


def test_preview_shortens_only_long_results(spark):
    from patronage.sources import sql

    long, short = (sql.preview(spark.range(n)) for n in (101, 100))
    assert (len(long.rows), long.total_rows, long.shortened) == (25, 101, True)
    assert (len(short.rows), short.total_rows, short.shortened) == (100, 100, False)


def test_model_grade_counts_every_warning():
    from patronage.plans.diagnostics import _grade

    quiet, loud = ({"unexpected_sign": f, "unstable": f, "not_significant": f} for f in (False, True))
    assert [_grade(flags) for flags in ([quiet], [quiet, quiet | {"unstable": True}], [loud, quiet])] == ["good", "fair", "poor"]


def test_a_dropout_late_in_the_horizon_ends_at_the_cap():
    import numpy as np

    from patronage.operators.lifetime import simulate_live_paths

    # buys about every 30 days and always drops out at the first purchase; the cap is 40 days
    one = np.ones(500)
    days = simulate_live_paths(1, one.astype(int), np.arange(500), one / 30, one, 0 * one, 90.0, 40.0)
    assert days.max() <= 90.0 and (days == 40.0).mean() > 0.9


def test_shared_invoice_number_counts_once_in_a_split(spark):
    from patronage.operators.backtest import split_history, split_holdout_actuals

    # made-up lines: two customers who are new in the holdout share invoice 7
    lines = spark.sql(
        """SELECT invoice_no, 'A' AS stock_code, 'x' AS description, 1L AS quantity, TIMESTAMP_NTZ '2021-02-01 00:00:00' AS invoice_date,
                  CAST(2 AS DECIMAL(12,4)) AS unit_price, customer_id, 'France' AS country
           FROM VALUES ('7', 1L), ('7', 2L), ('8', 2L) AS t(invoice_no, customer_id)"""
    )
    splits = spark.sql("SELECT 1L AS split_id, TIMESTAMP_NTZ '2021-01-01 00:00:00' AS train_cutoff, TIMESTAMP_NTZ '2021-03-01 00:00:00' AS test_cutoff")
    (row,) = split_holdout_actuals(split_history(lines, splits)).collect()
    assert (row["customer_id"], row["actual_purchases"], float(row["actual_revenue"])) == (None, 2, 6.0)
