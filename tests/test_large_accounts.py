"""Hazard jobs on tables in which one account has so many orders that its risk is too small for a double."""

import pytest
from pyspark.sql import functions as F

from patronage.plans import oracles
from patronage.plans.registry import JOBS
from patronage.sources.tables import INVOICE_LINES_SCHEMA
from tests.compare import assert_same, duckdb_result

NAMES = [
    "baseline_hazard",
    "churn_by_horizon",
    "churn_probability",
    "churn_summary",
    "cox_survival_curves",
    "customer_profile",
    "priority_summary",
    "customer_rankings",
    "retention_budget",
    "retention_priority",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Lines made up for the test: account 1 orders 7,000 times from the first day on, fifty others three times each."""
    folder = str(tmp_path_factory.mktemp("large-account"))
    large = spark.range(7000).select(F.lit(1).alias("customer_id"), (F.col("id") * 205).alias("minute"))
    start = (F.col("id") + 1) * 15
    last = F.when(F.col("id") % 2 == 0, 985).otherwise(start + 30)
    small = spark.range(50).select((F.col("id") + 2).alias("customer_id"), F.explode(F.array(start, start + 20, last)).alias("day"))
    orders = large.union(small.select("customer_id", F.col("day") * 1440))
    lines = orders.select(
        F.concat_ws("-", "customer_id", "minute").alias("invoice_no"),
        F.lit("10001").alias("stock_code"),
        F.lit("MUG").alias("description"),
        F.lit(2).alias("quantity"),
        F.timestamp_add("MINUTE", F.col("minute").cast("int"), F.lit("2019-01-02").cast("timestamp_ntz")).alias("invoice_date"),
        F.lit(5).alias("unit_price"),
        "customer_id",
        F.lit("United Kingdom").alias("country"),
        F.lit("2022-01-01").alias("ingested_at"),
    )
    typed = lines.select(*[F.col(f.name).cast(f.dataType) for f in INVOICE_LINES_SCHEMA.fields])
    typed.coalesce(1).write.parquet(f"{folder}/invoice_lines")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_a_risk_of_zero_divides_no_hazard(spark, data_dir, name):
    found = JOBS[name](spark, data_dir).toPandas()
    assert len(found) and not found.drop(columns="clv", errors="ignore").isna().any(axis=None)
    if name in oracles.available():
        sql = f"WITH invoice_lines AS (FROM read_parquet('{data_dir}/invoice_lines/*.parquet')), {oracles.sql_text(name).split('WITH ', 1)[1]}"
        assert_same(found, duckdb_result(data_dir, sql), rel=1e-9, abs_tol=1e-9)
