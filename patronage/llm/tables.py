"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from patronage.session import ship_package


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder; a cluster must name
    a folder that the driver and all executors reach.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="patronage-shared-")
        sc.setCheckpointDir(folder)
    return folder


def written(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    Losing an executor later costs a read of these files, not a new
    computation, and tables that were sampled or bucketed stay as they are.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_python(df: DataFrame) -> DataFrame:
    """Make this package importable by the Python workers that serve ``df``."""
    ship_package(df.sparkSession)
    return df
