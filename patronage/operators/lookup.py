"""Resolving customer references typed by people or other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# digits, optionally followed by '.0' (ids exported through a float column)
ID_PATTERN = r"^[0-9]+(\.0)?$"


def parse_customer_ref(ref) -> F.Column:
    """The integer a reference denotes after trimming blanks, else null."""
    t = F.trim(ref)
    digits = F.regexp_replace(t, r"\.0$", "")
    return F.when(t.rlike(ID_PATTERN), digits.try_cast("bigint"))


def resolve_requests(requests: DataFrame, known: DataFrame) -> DataFrame:
    """One row per requested reference with its status.

    ``known`` has ``customer_id`` and ``event`` (1 if churned).  Status is
    ``invalid`` (not an id), ``missing`` (not known), ``already_churned``
    (asked in ``risk`` mode about a churned customer) or ``found``.
    """
    refs = requests.select(
        "request_id",
        "mode",
        F.posexplode_outer("customer_refs").alias("_pos", "ref"),
    ).where(F.col("_pos").isNotNull())
    refs = refs.withColumn("position", (F.col("_pos") + 1).cast("int")).withColumn("customer_id", parse_customer_ref(F.col("ref")))
    k = known.select("customer_id", F.col("event").alias("_event"), F.lit(True).alias("_known"))
    out = refs.join(k, "customer_id", "left")
    status = (
        F.when(F.col("customer_id").isNull(), F.lit("invalid"))
        .when(F.col("_known").isNull(), F.lit("missing"))
        .when((F.col("mode") == "risk") & (F.col("_event") == 1), F.lit("already_churned"))
        .otherwise(F.lit("found"))
    )
    return out.select("request_id", "position", "ref", "customer_id", status.alias("status"))


def filter_by_customer_ids(result: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a result table for the requested ids (a semi join, so large id lists work)."""
    return result.join(ids.select("customer_id").distinct(), "customer_id", "left_semi")


def requested_results(requests: DataFrame, known: DataFrame, values: DataFrame, risks: DataFrame) -> DataFrame:
    """One row per request and customer it names, with the results that its mode asks for.

    ``values`` (``clv``, ``pred_purchases``) answer mode ``value``; ``risks``
    (``risk_score``, ``risk_rank``, ``risk_bucket``) answer mode ``risk``.
    Customers who are missing or already churned have no results.
    """
    asked = resolve_requests(requests, known).where(F.col("customer_id").isNotNull()).select("request_id", "customer_id", "status").distinct()
    asked = asked.join(requests.select("request_id", "mode"), "request_id")
    wanted = F.when(F.col("status") == "found", F.col("mode"))
    joined = asked.withColumn("_wanted", wanted).join(values.select("customer_id", "clv", "pred_purchases"), "customer_id", "left")
    joined = joined.join(risks.select("customer_id", "risk_score", "risk_rank", "risk_bucket"), "customer_id", "left")
    shown = [F.when(F.col("_wanted") == "value", F.col(c)).alias(c) for c in ("clv", "pred_purchases")]
    shown += [F.when(F.col("_wanted") == "risk", F.col(c)).alias(c) for c in ("risk_score", "risk_rank", "risk_bucket")]
    return joined.select("request_id", "customer_id", "mode", "status", *shown)
