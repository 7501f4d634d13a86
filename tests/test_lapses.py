"""Alerts of customers who stopped buying are corrected by purchases that arrive late."""

import datetime as dt
import random

import numpy as np

from patronage.sources.tables import INVOICE_LINES_SCHEMA
from patronage.streaming.lapses import join_spells, read_lapse_alerts, run_lapse_stream

START = dt.datetime(2021, 1, 1)


def test_spells_don_t_depend_on_the_order_of_arrival():
    draw = random.Random(1)
    for _ in range(200):
        times = [draw.randrange(400) for _ in range(draw.randint(1, 30))]
        starts = ends = np.array([], dtype=np.int64)
        for at in range(0, len(times), 4):
            part = np.array(times[at : at + 4])
            starts, ends = join_spells(np.concatenate([starts, part]), np.concatenate([ends, part]), 20)
        inner = sorted(set(times))
        gaps = [(a, b) for a, b in zip(inner, inner[1:]) if b - a >= 20]
        assert starts.tolist() == [inner[0], *[b for _, b in gaps]] and ends.tolist() == [*[a for a, _ in gaps], inner[-1]]


def test_late_purchases_correct_alerts(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("drops", "changes", "checkpoint"))

    def deliver(days, now=300):
        rows = [("i", "x", None, 1, START + dt.timedelta(days=d), 1, 7, None, START) for d in days]
        lines = spark.createDataFrame([(*r[:5], None, *r[6:]) for r in rows], INVOICE_LINES_SCHEMA).selectExpr(*[c if c != "unit_price" else "cast(1 as decimal(12,4)) unit_price" for c in INVOICE_LINES_SCHEMA.names])
        lines.coalesce(1).write.mode("append").parquet(source)
        run_lapse_stream(spark, source, table, checkpoint)
        alerts = read_lapse_alerts(spark, table, START + dt.timedelta(days=now)).orderBy("last_purchase").collect()
        return [((r.last_purchase - START).days, (r.lapsed_at - START).days, r.returned_at and (r.returned_at - START).days) for r in alerts]

    assert deliver([0, 10]) == [(10, 100, None)]
    assert deliver([200]) == [(10, 100, 200), (200, 290, None)]
    assert deliver([150]) == [(10, 100, 150), (200, 290, None)]  # late: the customer returned sooner
    assert deliver([80]) == [(200, 290, None)]  # late: the customer never lapsed
    assert deliver([80, 80], now=289) == []  # not due yet


def test_customers_share_their_state(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("drops", "changes", "checkpoint"))
    lines = spark.range(600).selectExpr("'i' invoice_no", "'x' stock_code", "1L quantity", "timestamp_ntz'2021-01-01' invoice_date", "cast(1 as decimal(12,4)) unit_price", "id customer_id")
    lines.coalesce(1).write.parquet(source)
    run_lapse_stream(spark, source, table, checkpoint)
    assert spark.read.format("statestore").load(checkpoint).count() <= 256
    alerts = read_lapse_alerts(spark, table, START + dt.timedelta(days=90)).collect()
    assert sorted(a.customer_id for a in alerts) == list(range(600)) and {a.last_purchase for a in alerts} == {START}
