"""Alerts for customers who stopped buying, kept right while late lines arrive.

A customer's purchases form spells: runs in which no two neighbours are a whole
inactivity window apart.  Each spell's end is an alert that falls due one window later, and
the next spell's start, if there is one, is the customer's return.  A late purchase
can only lengthen, join or add spells, so the stream keeps spells as its state, at most one
per window of history however often a customer buys, and no watermark drops a line.

The stream appends changes: an alert raised or corrected, or withdrawn when a late purchase
disproves it.  The newest change of each alert counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from patronage.functions.dates import as_timestamp
from patronage.operators.cleaning import usable_lines
from patronage.session import ship_package
from patronage.sources.tables import INVOICE_LINES_SCHEMA
from patronage.streaming.sinks import append_stream

# times in microseconds; ``change`` counts the updates, and a withdrawn alert is not ``valid``
CHANGES_SCHEMA = "customer_id long, last_purchase long, returned_at long, valid boolean, change long"
# ``spells`` holds the customers, starts and ends of a group's spells, as three rows of 64-bit integers
STATE_SCHEMA = "spells binary, change long"
MICROSECONDS_PER_DAY = 86_400_000_000
# Customers share the state of their group, so that an update costs one call per group and not per customer.
# Progress kept under another number can't be resumed.
CUSTOMER_GROUPS = 256
NEVER = np.iinfo(np.int64).min


def join_customers_spells(spells: np.ndarray, window: int) -> np.ndarray:
    """Join each customer's spells that overlap or lie less than ``window`` apart; a single purchase is a spell of its own.

    ``spells`` and the result hold customers, starts and ends in three rows.
    """
    customers, starts, ends = spells[:, np.lexsort((spells[1], spells[0]))]
    ends = pd.Series(ends).groupby(customers).cummax().to_numpy()
    apart = (customers[1:] != customers[:-1]) | (starts[1:] - ends[:-1] >= window)
    first, last = np.concatenate([[True], apart]), np.concatenate([apart, [True]])
    return np.stack([customers[first], starts[first], ends[last]])


def join_spells(starts: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``join_customers_spells`` for the spells of one customer."""
    _, starts, ends = join_customers_spells(np.stack([np.zeros_like(starts), starts, ends]), window)
    return starts, ends


def _alerts(spells: np.ndarray) -> pd.DataFrame:
    """Each spell's end with the start of the customer's next one."""
    customers, starts, ends = spells
    back = np.full(len(ends), NEVER)
    back[:-1] = np.where(customers[1:] == customers[:-1], starts[1:], NEVER)
    return pd.DataFrame({"customer_id": customers, "last_purchase": ends, "returned_at": back})


def _update_spells(window: int):
    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, change = state.get if state.exists else (b"", 0)
        old = spells = np.frombuffer(held, dtype=np.int64).reshape(3, -1)
        for batch in batches:
            times = batch["time"].to_numpy(dtype=np.int64)
            bought = np.stack([batch["customer_id"].to_numpy(dtype=np.int64), times, times])
            spells = join_customers_spells(np.concatenate([spells, bought], axis=1), window)
        state.update((spells.tobytes(), change + 1))
        before, now = _alerts(old), _alerts(spells)
        # alerts that stay as they are stand in both tables
        changed = pd.concat([now.assign(valid=True), before.assign(valid=False)]).drop_duplicates(["customer_id", "last_purchase", "returned_at"], keep=False)
        # a corrected alert is raised anew, not withdrawn
        changed = changed.drop_duplicates(["customer_id", "last_purchase"]).assign(change=change + 1)
        known = changed["valid"] & (changed["returned_at"] != NEVER)
        yield changed.assign(returned_at=changed["returned_at"].astype("Int64").where(known))

    return update


def run_lapse_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    until: dt.datetime | None = None,
    inactivity_days: int = 90,
    max_files_per_trigger: int = 32,
    max_batches: int | None = None,
) -> None:
    """Add the alert changes of all available line files to ``table_dir``; purchases after ``until`` are left out."""
    ship_package(spark)
    stream = spark.readStream.schema(INVOICE_LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    micros = F.timestamp_diff("MICROSECOND", as_timestamp("1970-01-01"), F.col("invoice_date"))
    group = F.pmod(F.hash("customer_id"), F.lit(CUSTOMER_GROUPS)).alias("customer_group")
    purchases = usable_lines(stream, until).select(group, "customer_id", micros.alias("time"))
    changes = purchases.groupBy("customer_group").applyInPandasWithState(
        _update_spells(inactivity_days * MICROSECONDS_PER_DAY), CHANGES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    append_stream(changes, table_dir, checkpoint, max_batches=max_batches)


def read_lapse_alerts(spark: SparkSession, table_dir: str, now: dt.datetime, inactivity_days: int = 90) -> DataFrame:
    """The alerts that are due at ``now``: last purchase, when the customer lapsed, and the return if there was one."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(table_dir)
    newest = changes.groupBy("customer_id", "last_purchase").agg(F.max_by(F.struct("returned_at", "valid"), "change").alias("a")).where("a.valid")

    def time(column: str):
        return F.timestamp_add("MICROSECOND", F.col(column), as_timestamp("1970-01-01"))

    alerts = newest.select("customer_id", time("last_purchase").alias("last_purchase"), time("a.returned_at").alias("returned_at"))
    lapsed = F.col("last_purchase") + F.make_dt_interval(days=F.lit(inactivity_days))
    return alerts.select("customer_id", "last_purchase", lapsed.alias("lapsed_at"), "returned_at").where(F.col("lapsed_at") <= as_timestamp(now))
