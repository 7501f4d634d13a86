"""Streaming ingest of dropped CSV export files into one table of audited lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from patronage.operators.cleaning import CLEAN_COLUMNS
from patronage.sources import retail_csv
from patronage.streaming.sinks import append_stream

CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in retail_csv.REQUIRED_COLUMNS])


def ingest_csv_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, max_files_per_trigger: int = 16, max_batches: int | None = None
) -> None:
    """Ingest every available file of ``source`` (a folder or glob of CSV exports), oldest first.

    Each line is parsed, flagged and appended to the table in ``table_dir``, whose
    clean lines stand apart in a partition.  ``checkpoint`` keeps the progress, so a
    restarted run goes on where the last one ended; ``max_batches`` stops early.
    """
    stream = (
        spark.readStream.schema(CSV_TEXT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .csv(source)
    )
    audited = retail_csv.audit_table(retail_csv.typed_lines(stream))
    append_stream(audited, table_dir, checkpoint, ("include_clean",), max_batches)


def read_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """All lines ingested so far, with their defect flags."""
    return spark.read.schema(retail_csv.AUDIT_SCHEMA).parquet(table_dir)


def read_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean lines ingested so far."""
    return read_audit(spark, table_dir).where("include_clean").select(*CLEAN_COLUMNS)
