"""Loading and exporting jobs: the CSV load, JSON export and ad-hoc SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import orders
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.session import run_folder
from patronage.sources import export, retail_csv, sql
from patronage.sources.tables import invoice_lines, read_table

log = logging.getLogger(__name__)


def retail_etl(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load raw CSV export rows: check headers, parse, flag, write audit and clean tables.

    Tables are replaced (not appended) below ``output_dir`` (a new folder in the
    shared checkpoint folder by default), laid out by invoice month.  The load
    report is logged.  Returns the clean lines read back from the written table.
    """
    audited = retail_csv.audit_table(retail_csv.typed_lines(read_table(spark, data_dir, "retail_csv_rows")))
    out = output_dir or run_folder(spark, "retail-etl")
    audit_path, clean_path = f"{out}/transactions_all", f"{out}/transactions"
    retail_csv.write_tables(audited.select(*retail_csv.AUDIT_SCHEMA.names), audit_path, clean_path)
    log.info("retail load: %s", retail_csv.load_report(retail_csv.read_audit_table(spark, audit_path)).first().asDict())
    return retail_csv.read_clean_table(spark, clean_path)


def retail_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, clean rows and the date range of a CSV load."""
    raw = read_table(spark, data_dir, "retail_csv_rows")
    return retail_csv.load_report(retail_csv.audit_table(retail_csv.typed_lines(raw)))


def export_records(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, output_dir: str | None = None) -> DataFrame:
    """The order table as JSON records, written as JSON lines and read back.

    The files go to ``output_dir``, which must be new; by default it is a folder in
    the shared checkpoint folder.
    """
    table = orders.invoice_orders(invoice_lines(spark, data_dir), s.cutoff).select("customer_id", "invoice_no", "order_date", "order_value")
    out = output_dir or run_folder(spark, "order-records")
    export.write_json_lines(table, out)
    return spark.read.text(out).withColumnRenamed("value", "record")


def sql_query(spark: SparkSession, data_dir: str, text: str | None = None, limit: int = sql.DEFAULT_LIMIT) -> DataFrame:
    """Run a read-only statement over the warehouse tables (the clean lines as ``transactions``)."""
    lines = invoice_lines(spark, data_dir)
    from patronage.operators.cleaning import clean_transactions, quality_flags

    sql.register_tables(
        spark,
        {"invoice_lines": lines, "transactions": clean_transactions(lines), "transactions_all": quality_flags(lines)},
    )
    text = text or (
        "SELECT country, count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue "
        "FROM transactions GROUP BY country ORDER BY revenue DESC"
    )
    return sql.run_query(spark, text, limit)


