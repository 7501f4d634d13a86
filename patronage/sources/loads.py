"""Tables that are replaced as a whole: every load is a partition of its own, and readers take the newest.

Spark writes a load's files in full before it shows any, and nothing is ever
overwritten, so a failed load changes nothing and readers of the former load go
on undisturbed.  Old ``load=...`` folders can be dropped at any time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_load(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` below ``root`` as its newest load; returns the load's name."""
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/load={load}")
    return load


def read_loads(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All loads below ``root``, told apart by column ``load``; no rows if there is none yet."""
    whole = StructType(list(schema.fields)).add("load", StringType())
    try:
        return spark.read.schema(whole).parquet(root).select(whole.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], whole)


def read_newest_load(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of the newest load below ``root``."""
    loads = read_loads(spark, root, schema)
    newest = loads.agg(F.max("load")).first()[0]
    return loads.where(F.col("load") == F.lit(newest)).drop("load")


def write_by_month(lines: DataFrame, root: str) -> str:
    """Write invoice lines as a new load, laid out by invoice month and customer.

    Lines are dealt to tasks by ranges of month, customer and invoice, so the
    number of tasks follows the data, a busy month or customer is shared out, and
    customer filters skip most files of a month.
    """
    order = ["invoice_month", "customer_id", "invoice_no"]
    dated = lines.withColumn("invoice_month", F.date_format("invoice_date", "yyyy-MM"))
    return write_load(dated.repartitionByRange(*order).sortWithinPartitions(*order), root, ("invoice_month",))
