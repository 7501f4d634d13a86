"""Reproducible sampling and splits keyed on the customer, not on row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import count_below_and_above


def seeded_key(seed: int, key: str = "customer_id"):
    """A pseudo-random 64-bit key from the seed and the customer id only."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def train_validation_split(df: DataFrame, train_frac: float = 0.8, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Every row with ``is_train``; exactly ``floor(n * train_frac)`` rows are in training.

    Rows are ordered by a hash of seed and key (ties broken by the key) and
    the lowest positions train.  The position is a global rank computed
    without a single-task sort, so the split is identical across reruns and
    partitionings.
    """
    keyed = df.withColumn("_order", F.struct(seeded_key(seed, key).alias("h"), F.col(key).alias("k")))
    ranked = count_below_and_above(keyed, "_order", bucket_key=F.col("value.h").cast("double"))
    limit = F.floor(F.lit(float(train_frac)) * F.col("n_total"))
    return ranked.withColumn("is_train", F.col("n_below") < limit).drop("_order", "n_below", "n_above", "n_total")


def sample_rows(df: DataFrame, n: int = 100, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a hash of seed and key (a top-k, not a sort)."""
    return (
        df.withColumn("_h", seeded_key(seed, key))
        .orderBy("_h", key)
        .limit(n)
        .drop("_h")
    )


def sample_per_stratum(
    df: DataFrame, stratum: str, n: int = 10, seed: int = 42, key: str = "customer_id", salts: int = 16
) -> DataFrame:
    """Up to ``n`` rows per stratum, chosen by the same hash.

    Two rounds of per-slice top-k, so a large stratum is never sorted whole
    in one task.
    """
    from pyspark.sql import Window

    keyed = df.withColumn("_h", seeded_key(seed, key)).withColumn("_salt", F.pmod(F.col("_h"), F.lit(salts)))
    first = keyed.withColumn("_r", F.row_number().over(Window.partitionBy(stratum, "_salt").orderBy("_h", key))).where(
        F.col("_r") <= n
    )
    return (
        first.withColumn("_r", F.row_number().over(Window.partitionBy(stratum).orderBy("_h", key)))
        .where(F.col("_r") <= n)
        .drop("_h", "_r", "_salt")
    )
