"""Backtest tables, rankings and lookups on small made-up customer tables with known answers."""

import numpy as np
import pytest

from patronage.operators import backtest, lookup, retention


def _forecast(spark, values):
    scaled = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "customer_id long, clv double")
    actuals = spark.createDataFrame([(i, float(i)) for i in range(len(values))], "customer_id long, actual_revenue double")
    return scaled, actuals


def test_deciles_follow_interpolated_edges(spark):
    rng = np.random.default_rng(4)
    values = np.round(rng.exponential(100, 70), 0)  # some ties
    edges = np.quantile(values, np.arange(11) / 10)
    assert len(set(edges)) == 11
    want = np.bincount([next(k for k in range(1, 11) if v <= edges[k] + 1e-9) for v in values], minlength=11)
    got = {r["decile"]: r for r in backtest.decile_lift(*_forecast(spark, [*values.tolist(), None])).collect()}
    want[1] += 1  # the customer without a forecast
    assert [got[k]["customers"] for k in range(1, 11)] == want[1:].tolist()
    assert got[0]["customers"] == 71 and got[0]["total_clv"] == pytest.approx(values.sum())
    assert got[0]["actual_rises"] == all(got[k]["actual_rises"] for k in range(1, 11))


def test_deciles_of_one_value_go_by_customer_id(spark):
    got = {r["decile"]: r for r in backtest.decile_lift(*_forecast(spark, [5.0] * 11)).collect()}
    assert [got[k]["customers"] for k in range(1, 11)] == [2] + [1] * 9
    assert all(got[k]["actual_rises"] for k in range(11))
    assert got[1]["total_actual"] == 1.0 and got[10]["mean_actual"] == 10.0


def test_churn_outcomes_per_bucket(spark):
    known = spark.createDataFrame([(1, "High", 0.9), (2, "High", 0.5), (3, "Low", 0.2)], "customer_id long, risk_bucket string, churn_probability double")
    later = spark.createDataFrame([(2,), (2,), (9,)], "customer_id long")
    got = {r["risk_bucket"]: r for r in backtest.churn_outcomes(known, later).collect()}
    assert (got["High"]["customers"], got["High"]["lapsed_customers"], got["High"]["observed_rate"]) == (2, 1, 0.5)
    assert got["High"]["brier_score"] == pytest.approx((0.01 + 0.25) / 2)
    assert (got["All"]["customers"], got["All"]["lapsed_customers"]) == (3, 2)
    (none,) = backtest.churn_outcomes(known.limit(0), later).collect()
    assert (none["risk_bucket"], none["customers"], none["lapsed_customers"], none["mean_predicted"]) == ("All", 0, 0, None)


def test_extremes_break_ties_by_id_and_put_nulls_last(spark):
    rows = [("m", 4, 1.0), ("m", 3, 1.0), ("m", 2, None), ("m", 1, 7.0), ("n", 5, 2.0)]
    values = spark.createDataFrame(rows, "measure string, customer_id long, value double")
    got = {(r["measure"], r["direction"], r["rank"]): r["customer_id"] for r in retention.extremes(values, "measure", n=4).collect()}
    assert [got["m", "highest", k] for k in range(1, 5)] == [1, 3, 4, 2]
    assert [got["m", "lowest", k] for k in range(1, 5)] == [3, 4, 1, 2]
    assert got["n", "lowest", 1] == got["n", "highest", 1] == 5 and len(got) == 10


def test_lookup_results_follow_the_mode(spark):
    # made-up requests with repeated, padded and senseless references
    requests = spark.createDataFrame(
        [(1, ["7", " 7.0 ", "abc", None, "8"], "value"), (2, ["7", "9"], "risk"), (3, ["7"], "Risk"), (4, [], "risk")],
        "request_id long, customer_refs array<string>, mode string",
    )
    known = spark.createDataFrame([(7, 0), (9, 1)], "customer_id long, event int")
    values = spark.createDataFrame([(7, 50.0, 2.0), (9, 1.0, 1.0)], "customer_id long, clv double, pred_purchases double")
    risks = spark.createDataFrame([(7, 0.4, 1, "Low")], "customer_id long, risk_score double, risk_rank int, risk_bucket string")
    got = {(r["request_id"], r["customer_id"]): tuple(r)[3:] for r in lookup.requested_results(requests, known, values, risks).collect()}
    assert got == {
        (1, 7): ("found", 50.0, 2.0, None, None, None),
        (1, 8): ("missing", None, None, None, None, None),
        (2, 7): ("found", None, None, 0.4, 1, "Low"),
        (2, 9): ("already_churned", None, None, None, None, None),
        (3, 7): ("found", None, None, None, None, None),
    }


def test_order_value_errors_leave_out_one_time_buyers(spark):
    predicted = spark.createDataFrame(
        [(1, 2.0, 10.0, 1.0, 12.0), (2, 1.0, 99.0, 0.0, None), (3, 0.0, 50.0, 3.0, 50.0)],
        "customer_id long, pred_purchases double, pred_aov double, frequency double, monetary_value double",
    )
    actual = spark.createDataFrame([(1, 1, 14.0), (2, 1, 5.0), (3, 0, 0.0)], "customer_id long, actual_purchases long, actual_aov double")
    got = backtest.holdout_errors(predicted, actual).first()
    assert (got["customers"], got["aov_mae"], got["mean_pred_aov"], got["mean_actual_aov"]) == (3, 4.0, 10.0, 14.0)
    assert got["purchase_mae"] == pytest.approx(1 / 3)
