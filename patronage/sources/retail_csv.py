"""Loading raw retail CSV exports: header checks, type parsing, defect flags, tables.

Every field of an export arrives as text.  Headers lose their spaces and
must name the required columns; dates are month-first ``M/D/YYYY H:MM``
or ISO ``YYYY-MM-DD HH:MM:SS``; numbers are trimmed; customer ids exported
through a float column (``17850.0``) are read as integers.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.cleaning import CLEAN_COLUMNS, quality_flags
from patronage.functions.flags import FLAGS
from patronage.session import stable
from patronage.sources import loads
from patronage.sources.tables import INVOICE_LINES_SCHEMA

REQUIRED_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
LINE_NAMES = dict(zip(REQUIRED_COLUMNS, ("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country")))
_LINE_FIELDS = [f for f in INVOICE_LINES_SCHEMA.fields if f.name != "ingested_at"]
CLEAN_SCHEMA = T.StructType([*_LINE_FIELDS, T.StructField("revenue", T.DecimalType(33, 4))])
AUDIT_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, *[T.StructField(name, T.BooleanType()) for name in (*FLAGS, "include_clean")]])
# accepted date layouts of the exports: month-first M/D/YYYY H:MM and ISO
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


class MissingColumnsError(ValueError):
    pass


def normalise_headers(raw: DataFrame) -> DataFrame:
    """Remove all spaces from column names and fail naming missing required columns (sorted)."""
    renamed = raw.toDF(*["".join(c.split()) for c in raw.columns])
    missing = sorted(set(REQUIRED_COLUMNS) - set(renamed.columns))
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return renamed


def parse_date(text: Column) -> Column:
    """Zone-less timestamp from either layout; anything else (or an impossible date) is null.

    Fields are taken apart by place and assembled without a time zone, so
    the result never depends on the session's zone or its daylight saving.
    Patterns only tell the layouts apart: one match for each field is slow.
    """
    t = F.trim(text)

    def number(part: Column, start: int = 1, length: int = 2) -> Column:
        return F.substring(part, start, length).try_cast("int")

    month, day, rest = (F.substring_index(F.substring_index(t, "/", n), "/", -1) for n in (1, 2, 3))
    hour = F.substring_index(F.substring_index(rest, ":", 1), " ", -1)
    minute = F.substring_index(rest, ":", -1)
    month_first = F.try_make_timestamp_ntz(number(rest, 1, 4), number(month), number(day), number(hour), number(minute), F.lit(0))
    iso = F.try_make_timestamp_ntz(number(t, 1, 4), number(t, 6), number(t, 9), number(t, 12), number(t, 15), number(t, 18))
    return F.when(t.rlike(MONTH_FIRST), month_first).when(t.rlike(ISO), iso)


def parse_integer(text: Column) -> Column:
    """Integer text after trimming; ``12.0`` is 12; anything else is null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0+)?$"), F.regexp_replace(t, r"\.0+$", "").try_cast("bigint"))


def parse_decimal(text: Column, precision: int = 12, scale: int = 4) -> Column:
    return F.trim(text).try_cast(f"decimal({precision},{scale})")


def typed_lines(raw: DataFrame) -> DataFrame:
    """Typed invoice lines from export rows (text unchanged, numbers and dates parsed)."""
    df = normalise_headers(raw)
    extra = [c for c in df.columns if c not in REQUIRED_COLUMNS]
    return df.select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        parse_integer(F.col("Quantity")).alias("quantity"),
        parse_date(F.col("InvoiceDate")).alias("invoice_date"),
        parse_decimal(F.col("UnitPrice")).alias("unit_price"),
        parse_integer(F.col("CustomerID")).alias("customer_id"),
        F.col("Country").alias("country"),
        *extra,
    )


def _header_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each distinct header below ``path``, with spaces taken out of the column names."""
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.select("value", F.col("_metadata.file_path").alias("file"), "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    headers = first.where("file_block_start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    names = F.split(F.regexp_replace("header", r'[\s"\uFEFF]', ""), ",")
    # the metadata give paths in their encoded form
    return {tuple(r["names"]): [unquote(file) for file in r["files"]] for r in headers.groupBy(names.alias("names")).agg(F.collect_list("file").alias("files")).collect()}


def read_csv_drops(spark: SparkSession, path: str, source: str = "_metadata.file_name") -> DataFrame:
    """Every record of the CSV files below ``path``: either its fields as text, or ``rejected_record``.

    Quoted fields may hold commas, doubled quotes and line breaks.  A record with
    more or fewer fields than its file's header is rejected with its text as it
    stands; fields are never shifted or filled up.  Files may order their columns
    differently; one that lacks a required column fails the load.  ``source``
    names the column for ``source_file``, by default the file's name; columns from
    folder names count too.
    """
    parts, layouts = [], _header_layouts(spark, path)
    for names, files in layouts.items():
        missing = sorted(set(REQUIRED_COLUMNS) - set(names))
        if missing:
            raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
        schema = T.StructType([T.StructField(name, T.StringType()) for name in (*names, "rejected_record")])
        reader = spark.read.schema(schema).option("columnNameOfCorruptRecord", "rejected_record").option("basePath", path)
        reader = reader.option("header", True).option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"')
        whole = F.col("rejected_record").isNull()
        fields = [F.when(whole & (F.col(name) != ""), F.col(name)).alias(name) for name in REQUIRED_COLUMNS]
        parts.append(reader.csv(files if len(layouts) > 1 else path).select(F.col(source).cast("string").alias("source_file"), *fields, "rejected_record"))
    if not parts:
        raise FileNotFoundError(f"no CSV file with a header below {path}")
    return reduce(DataFrame.unionByName, parts)


def load_csv_drops(spark: SparkSession, path: str, output_dir: str, source: str = "_metadata.file_name") -> dict:
    """Load dropped CSV files into an audit, a clean and a rejected table below ``output_dir``; returns the load report.

    The files are parsed once; each table is replaced by a new load.
    """
    records = stable(read_csv_drops(spark, path, source))
    loaded = records.where("rejected_record is null").drop("rejected_record")
    audited = audit_table(typed_lines(loaded))
    loads.write_load(records.where("rejected_record is not null").select("source_file", "rejected_record"), f"{output_dir}/rejected")
    loads.write_load(loaded, f"{output_dir}/records")
    write_tables(audited.select(*AUDIT_SCHEMA.names), f"{output_dir}/transactions_all", f"{output_dir}/transactions")
    report = load_report(read_audit_table(spark, f"{output_dir}/transactions_all")).first().asDict()
    total = records.count()
    return {"records": total, "rejected": total - report["total_rows"], "loaded": report.pop("total_rows")} | report


def read_drop_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each record of the newest load, with status ``loaded`` or ``rejected``."""
    text = [f"{name} string" for name in REQUIRED_COLUMNS]
    loaded = loads.read_newest_load(spark, f"{output_dir}/records", T._parse_datatype_string(", ".join(["source_file string", *text])))
    rejected = loads.read_newest_load(spark, f"{output_dir}/rejected", T._parse_datatype_string("source_file string, rejected_record string"))
    both = loaded.withColumn("status", F.lit("loaded")).unionByName(rejected.withColumn("status", F.lit("rejected")), allowMissingColumns=True)
    fields = [F.col(name).alias(LINE_NAMES[name]) for name in REQUIRED_COLUMNS]
    return both.select("source_file", "status", *fields, "rejected_record")


def audit_table(typed: DataFrame) -> DataFrame:
    """Every line with revenue, the five defect flags and ``include_clean``."""
    return quality_flags(typed)


def clean_table(audited: DataFrame) -> DataFrame:
    return audited.where(F.col("include_clean")).select(*CLEAN_COLUMNS)


def load_report(audited: DataFrame) -> DataFrame:
    """Total rows, clean rows, first and last parsed date, as one row."""
    return audited.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("include_clean")).alias("clean_rows"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def write_tables(audited: DataFrame, audit_root: str, clean_root: str) -> None:
    """Replace the audit and clean tables by new loads, laid out by invoice month and customer.

    The lines are worked out once and kept: each table reads them twice, first
    to find the ranges by which they are dealt to tasks.
    """
    audited = stable(audited)
    loads.write_by_month(audited, audit_root)
    loads.write_by_month(clean_table(audited), clean_root)


def read_clean_table(spark: SparkSession, clean_root: str) -> DataFrame:
    """The clean table as last loaded."""
    return loads.read_newest_load(spark, clean_root, CLEAN_SCHEMA)


def read_audit_table(spark: SparkSession, audit_root: str) -> DataFrame:
    """The audit table as last loaded."""
    return loads.read_newest_load(spark, audit_root, AUDIT_SCHEMA)
