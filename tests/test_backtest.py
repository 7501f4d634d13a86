"""Backtest splits against single cutoffs, and the rolling backtest against one split at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.operators import backtest, features, value
from patronage.plans import backtest as jobs
from patronage.sources.tables import invoice_lines, read_table
from tests.compare import assert_same
from tests.conftest import sf_dir

DAY = dt.datetime(2021, 1, 1)
SPLIT_SCHEMA = "split_id long, train_cutoff timestamp_ntz, test_cutoff timestamp_ntz, horizon_days int"


def test_orders_across_cutoffs_count_once(spark):
    # made-up lines as (customer, invoice, day, value); invoices 2 and 3 go on after a cutoff
    lines = [(1, "1", 0, 5), (1, "2", 9, 3), (1, "2", 11, 4), (1, "3", 19, 2), (1, "3", 21, 8), (1, "4", 31, 1), (2, "5", 12, 6), (2, "5", 22, 6), (3, "6", 10, 7)]
    rows = [(str(i), "p", 1, DAY + dt.timedelta(days=day), paid, customer, "France") for customer, i, day, paid in lines]
    table = spark.createDataFrame(rows, "invoice_no string, stock_code string, quantity long, invoice_date timestamp_ntz, unit_price int, customer_id long, country string")
    table = table.withColumn("unit_price", F.col("unit_price").cast("decimal(12,4)"))
    splits = [(1, DAY + dt.timedelta(days=10), DAY + dt.timedelta(days=20), 10), (2, DAY + dt.timedelta(days=20), DAY + dt.timedelta(days=40), 20)]
    history = backtest.split_history(table, spark.createDataFrame(splits, SPLIT_SCHEMA))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in backtest.split_rfm(history).collect()}
    # customer 3 first bought at the first cutoff, so has no history there
    assert got == {(1, 1): (1.0, 9.0, 10.0, 4.0), (2, 1): (2.0, 19.0, 20.0, 14 / 3), (2, 2): (0.0, 0.0, 8.0, None), (2, 3): (0.0, 0.0, 10.0, None)}
    held = {tuple(r)[:2]: (r.actual_purchases, float(r.actual_revenue)) for r in backtest.split_holdout_actuals(history).collect()}
    assert held == {(1, 1): (2, 6.0), (1, None): (1, 6.0), (2, 1): (2, 9.0), (2, 2): (1, 6.0), (2, 3): (0, 0.0), (2, None): (0, 0.0)}


def test_rolling_backtest_equals_single_splits(spark):
    lines = invoice_lines(spark, sf_dir("0.01"))
    known = read_table(spark, sf_dir("0.01"), "backtest_splits").where("split_id = 4").select("split_id", "train_cutoff", "test_cutoff", "horizon_days")
    early, late = dt.datetime(2019, 1, 3), dt.datetime(2030, 1, 1)
    odd = spark.createDataFrame([(50, early, dt.datetime(2019, 3, 1), 57), (60, late, dt.datetime(2030, 3, 1), 59)], SPLIT_SCHEMA)
    got = {r.split_id: r for r in jobs.rolling_results(lines, known.union(odd)).collect()}
    assert {i: r.status for i, r in got.items()} == {4: "ok", 50: "skipped: too few training customers", 60: "skipped: empty holdout"}

    split = known.first()
    rfm = features.rfm(lines, split.train_cutoff).cache()
    purchases = value.expected_purchases(rfm, value.fit_bgnbd(rfm), split.horizon_days).select("customer_id", "expected_purchases")
    orders = value.expected_order_value(rfm, value.fit_gamma_gamma(rfm), "global_mean").select("customer_id", "pred_aov")
    actual = backtest.holdout_actuals(lines, rfm, split.train_cutoff, split.test_cutoff)
    table = purchases.join(orders, "customer_id").join(actual, "customer_id").toPandas()
    scale = table.actual_purchases.sum() / table.expected_purchases.sum()
    assert got[4].n_train == len(table)
    assert got[4].purchase_scale == pytest.approx(scale, rel=1e-6)
    assert got[4].purchase_mae == pytest.approx((table.expected_purchases * scale - table.actual_purchases).abs().mean(), rel=1e-6)
    held = backtest.holdout_totals(lines, split.train_cutoff, split.test_cutoff).first()[0]
    assert got[4].revenue_scale == pytest.approx(held / (scale * (table.expected_purchases * table.pred_aov).sum()), rel=1e-6)


def test_scale_recommendation_takes_good_splits_only(spark):
    rows = [(1, "ok", 1.0, 2.0, 0.5), (2, "ok", 3.0, 4.0, 0.4), (3, "ok", 8.0, 9.0, 0.9), (4, "skipped: empty holdout", None, None, None)]
    got = jobs.scale_recommendation(spark.createDataFrame(rows, "split_id long, status string, purchase_scale double, revenue_scale double, score double")).toPandas()
    want = dict(splits=3, mean_purchase_scale=4.0, median_purchase_scale=3.0, std_purchase_scale=13**0.5, min_purchase_scale=1.0, max_purchase_scale=8.0)
    want |= dict(mean_revenue_scale=5.0, median_revenue_scale=4.0, std_revenue_scale=13**0.5, min_revenue_scale=2.0, max_revenue_scale=9.0, best_split_id=2)
    assert_same(got, type(got)([want]))
