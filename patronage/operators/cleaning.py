"""Line-level cleaning: defect flags, the clean table and the modelling window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import flags
from patronage.functions.dates import as_timestamp

CLEAN_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "revenue",
]

ANALYTIC_COLUMNS = ["customer_id", "invoice_no", "invoice_date", "revenue", "stock_code", "country"]


def quality_flags(lines: DataFrame) -> DataFrame:
    """Every line, unchanged, plus revenue, five defect flags and ``include_clean``.

    Flags are never null: a missing quantity or price sets no flag.
    """
    cols = flags.flag_columns()
    out = lines.withColumn("revenue", flags.revenue()).withColumns(cols)
    bad = None
    for name in cols:
        bad = F.col(name) if bad is None else (bad | F.col(name))
    return out.withColumn("include_clean", ~bad)


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Clean lines with revenue, nine columns, text as stored; repeats kept."""
    return lines.where(flags.is_clean()).select(*CLEAN_COLUMNS[:-1], flags.revenue().alias("revenue"))


def scan_transactions(lines: DataFrame) -> DataFrame:
    """The six analytic columns of every clean line (all dates, no row cap)."""
    return clean_transactions(lines).select(*ANALYTIC_COLUMNS)


def usable_lines(lines: DataFrame, cutoff=None, start=None) -> DataFrame:
    """Clean, fully priced lines with a customer, optionally within ``(start, cutoff]``.

    The cutoff is a timestamp: lines later on the cutoff day are excluded and
    a line at exactly the cutoff is included.
    """
    cond = flags.is_usable()
    if cutoff is not None:
        cond = cond & (F.col("invoice_date") <= as_timestamp(cutoff))
    if start is not None:
        cond = cond & (F.col("invoice_date") > as_timestamp(start))
    return lines.where(cond).withColumn("revenue", flags.revenue())


def observation_window(lines: DataFrame, cutoff) -> DataFrame:
    """Modelling lines up to the cutoff: known customer, positive revenue."""
    return usable_lines(lines, cutoff).select(*ANALYTIC_COLUMNS)
