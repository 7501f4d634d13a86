"""Exporting result tables as JSON records for downstream services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_records(df: DataFrame, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss") -> DataFrame:
    """One JSON object per row in column ``record``; decimals keep their exact value."""
    return df.select(F.to_json(F.struct(*df.columns), {"timestampNTZFormat": timestamp_format, "timestampFormat": timestamp_format}).alias("record"))


def write_json_lines(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss") -> None:
    """Write the rows as JSON lines to a new folder (one file per partition); an existing folder is an error."""
    df.write.mode("errorifexists").option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format).json(path)
