"""Dropped CSV files with line breaks, odd headers and records that don't fit, all made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.sources import retail_csv

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def test_each_record_is_loaded_or_rejected(spark, tmp_path):
    drops, tables = tmp_path / "drops", str(tmp_path / "tables")
    drops.mkdir()
    records = ['1,A,"MUG, \n""BLUE""",2, 1/2/2021 10:00,3.5,17.0,France', "2,B,3,1/2/2021 10:00,1,18,France", "C3,A,cup,1,2021-01-03 09:00:00,1,18,France,more", "C4,A,cup,1,,1,18,"]
    (drops / "one.csv").write_text("\n".join([HEADER, *records]) + "\n")
    (drops / "two.csv").write_text("Country,Invoice No,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\nSpain,5,D,pen,1,2021-02-03 09:00:00,1,19\n")
    report = retail_csv.load_csv_drops(spark, str(drops), tables)
    assert {k: str(v) for k, v in report.items()} == {
        "records": "5", "rejected": "2", "loaded": "3", "clean_rows": "2", "first_date": "2021-01-02 10:00:00", "last_date": "2021-02-03 09:00:00",
    }
    found = retail_csv.read_drop_records(spark, tables).collect()
    assert sorted(r.rejected_record for r in found if r.status == "rejected") == records[1:3]
    rows = {r.invoice_no: tuple(r)[3:] for r in found if r.status == "loaded"}
    assert rows["1"] == ("A", 'MUG, \n"BLUE"', "2", " 1/2/2021 10:00", "3.5", "17.0", "France", None)
    assert rows["C4"] == ("A", "cup", "1", None, "1", "18", None, None)
    assert rows["5"][-2] == "Spain"
    assert {r.invoice_no for r in retail_csv.read_clean_table(spark, f"{tables}/transactions").collect()} == {"1", "5"}


def test_a_header_without_required_columns_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice,Country\n1,A,1,,1,x\n")
    with pytest.raises(retail_csv.MissingColumnsError, match="CustomerID, Description"):
        retail_csv.read_csv_drops(spark, str(tmp_path))


def test_dates_are_read_in_both_layouts_only(spark):
    wanted = {
        "1/2/2021 9:05": dt.datetime(2021, 1, 2, 9, 5),
        " 11/12/2021 23:59 ": dt.datetime(2021, 11, 12, 23, 59),
        "2021-01-02 10:11:12": dt.datetime(2021, 1, 2, 10, 11, 12),
        "2/30/2021 10:00": None,
        "13/2/2021 10:00": None,
        "1/2/2021 24:00": None,
        "1/2/21 10:00": None,
        "1/2/2021  10:00": None,
        "2021-02-30 10:11:12": None,
        "2021-01-02T10:11:12": None,
        "": None,
    }
    rows = spark.createDataFrame([(text,) for text in wanted], "text string")
    assert {r.text: r.date for r in rows.select("text", retail_csv.parse_date(F.col("text")).alias("date")).collect()} == wanted


def test_lines_are_worked_out_once_for_both_tables(spark, tmp_path):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def number(i):
        worked_out.add(1)
        return str(i)

    lines = spark.range(20).select(
        number("id").alias("InvoiceNo"), F.lit("A").alias("StockCode"), F.lit("cup").alias("Description"), F.lit("1").alias("Quantity"),
        F.lit("1/2/2021 10:00").alias("InvoiceDate"), F.lit("2.5").alias("UnitPrice"), F.lit("17").alias("CustomerID"), F.lit("France").alias("Country"),
    )
    audited = retail_csv.audit_table(retail_csv.typed_lines(lines))
    retail_csv.write_tables(audited, f"{tmp_path}/audit", f"{tmp_path}/clean")
    assert retail_csv.read_clean_table(spark, f"{tmp_path}/clean").count() == 20
    assert worked_out.value == 20
