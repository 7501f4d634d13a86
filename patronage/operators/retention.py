"""Risk scores, retention priorities and customer segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.ranking import count_below_and_above, grouped_quantiles
from patronage.session import bounded_broadcast, stable

HIGH, MEDIUM, LOW = "High", "Medium", "Low"


def round2_half_even(x: Column) -> Column:
    """Round to two decimals, ties to even on the scaled value (``rint(100 x) / 100``)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def risk_bucket(percentile: Column) -> Column:
    return F.when(percentile >= 90, F.lit(HIGH)).when(percentile >= 70, F.lit(MEDIUM)).otherwise(F.lit(LOW))


def rank_risk(scored: DataFrame, score: str = "risk_score") -> DataFrame:
    """Add ``risk_rank`` (1 + higher scores), ``risk_percentile`` and ``risk_bucket``.

    The percentile is ``(1 + number with a lower score) / n * 100``; ties
    share a rank.  Ranks are global but computed without a single-task sort.
    """
    ranked = count_below_and_above(scored, score)
    pct = round2_half_even((F.col("n_below") + 1).cast("double") / F.col("n_total").cast("double") * F.lit(100.0))
    return (
        ranked.withColumn("risk_rank", (F.col("n_above") + 1).cast("int"))
        .withColumn("risk_percentile", pct)
        .withColumn("risk_bucket", risk_bucket(F.col("risk_percentile")))
        .drop("n_below", "n_above", "n_total")
    )


def risk_summary(ranked: DataFrame) -> DataFrame:
    """Count, mean and largest score and bucket sizes (zeros on empty input), as one row."""
    return ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("risk_score").alias("mean_score"),
        F.max("risk_score").alias("max_score"),
        F.count_if(F.col("risk_bucket") == HIGH).alias("n_high"),
        F.count_if(F.col("risk_bucket") == MEDIUM).alias("n_medium"),
        F.count_if(F.col("risk_bucket") == LOW).alias("n_low"),
    )


def churn_summary(probabilities: DataFrame, p: str = "churn_probability") -> DataFrame:
    """Count, mean, exact median, extremes of churn probability and mean survival values."""
    from patronage.operators.ranking import exact_median

    agg = probabilities.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_p"),
        F.min(p).alias("min_p"),
        F.max(p).alias("max_p"),
        F.avg("survival_at_t0").alias("mean_survival_t0"),
        F.avg("survival_at_t0_plus_X").alias("mean_survival_t0_plus_x"),
    )
    med = exact_median(probabilities, p).withColumnRenamed("median", "median_p")
    return agg.crossJoin(med).select("n", "mean_p", "median_p", "min_p", "max_p", "mean_survival_t0", "mean_survival_t0_plus_x")


def retention_priority(clv_table: DataFrame, churn: DataFrame, p: str = "churn_probability") -> DataFrame:
    """Priority ``clv * churn_probability`` for active customers with a value, highest first.

    The value table is de-duplicated by customer first.
    """
    values = clv_table.where(F.col("clv").isNotNull()).dropDuplicates(["customer_id"]).select("customer_id", "clv")
    joined = churn.select("customer_id", F.col(p).alias("churn_probability")).join(values, "customer_id")
    return joined.withColumn("prioritize_score", F.col("clv") * F.col("churn_probability"))


def priority_summary(priorities: DataFrame) -> DataFrame:
    return priorities.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prioritize_score").alias("mean_score"),
        F.max("prioritize_score").alias("max_score"),
        F.min("prioritize_score").alias("min_score"),
    )


def rank_priorities(priorities: DataFrame) -> DataFrame:
    """Number all customers by ``prioritize_score``, highest first, equal scores by smaller customer id.

    ``priorities`` must be materialised, as it is read more than once.
    """
    ranked = count_below_and_above(priorities, "prioritize_score")
    among_equals = F.row_number().over(Window.partitionBy("prioritize_score").orderBy("customer_id"))
    return ranked.withColumn("priority_rank", (F.col("n_above") + among_equals).cast("long")).drop("n_below", "n_above", "n_total")


def retention_budget(priorities: DataFrame, total_customers: int, share: float = 0.2) -> DataFrame:
    """The highest-priority customers up to ``share`` of the ``total_customers`` of the customer base."""
    return rank_priorities(priorities).where(F.col("priority_rank") <= int(share * total_customers + 1e-9))


def extremes(values: DataFrame, group: str, value: str = "value", n: int = 10, names: tuple[str, str] = ("highest", "lowest")) -> DataFrame:
    """The ``n`` highest and ``n`` lowest customers of each group, with ``direction`` and ``rank``.

    Equal values go by smaller customer id and nulls come last, in both
    directions.  Spark keeps only the first ``n`` rows of a group in every
    task before it compares them across tasks.
    """

    def first(direction: str, order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(group).orderBy(order, "customer_id")).cast("int")
        return values.withColumn("rank", place).where(F.col("rank") <= n).withColumn("direction", F.lit(direction))

    return first(names[0], F.desc_nulls_last(value)).unionByName(first(names[1], F.asc_nulls_last(value)))


LIFE_BUCKETS = ("At-Risk", "Stable", "Valued", "VIP")


def life_bucket(erl: Column) -> Column:
    """At-Risk up to 90 days, Stable up to 270, Valued up to 720, VIP beyond."""
    return (
        F.when(erl <= 90, F.lit("At-Risk"))
        .when(erl <= 270, F.lit("Stable"))
        .when(erl <= 720, F.lit("Valued"))
        .otherwise(F.lit("VIP"))
    )


def segmentation(risk_labels: DataFrame, lifetimes: DataFrame, playbook: DataFrame) -> DataFrame:
    """Cross the risk label with a remaining-lifetime bucket and attach the playbook action.

    ``risk_labels``: ``customer_id, risk_label``; ``lifetimes``:
    ``customer_id, erl_days``.  Customers with no remaining lifetime are
    left out.  The playbook is a short table of actions per segment, so it is
    broadcast; a segment without an entry gets ``Unknown``.
    """
    seg = (
        risk_labels.join(lifetimes.where(F.col("erl_days") > 0), "customer_id")
        .withColumn("life_bucket", life_bucket(F.col("erl_days")))
        .withColumn("segment", F.concat_ws("/", F.col("risk_label"), F.col("life_bucket")))
    )
    actions = bounded_broadcast(playbook.select("segment", "action_tag", "recommended_action"))
    out = seg.join(actions, "segment", "left")
    return out.select(
        "customer_id",
        "risk_label",
        F.col("erl_days").cast("double").alias("erl_days"),
        "life_bucket",
        "segment",
        F.coalesce("action_tag", F.lit("Unknown")).alias("action_tag"),
        F.coalesce("recommended_action", F.lit("Unknown")).alias("recommended_action"),
    )


def segment_order(df: DataFrame) -> DataFrame:
    """Sort High, Medium, Low, then by remaining lifetime, longest first."""
    order = F.when(F.col("risk_label") == HIGH, 0).when(F.col("risk_label") == MEDIUM, 1).otherwise(2)
    return df.orderBy(order, F.desc("erl_days"), "customer_id")


def segment_examples(segments: DataFrame, per_segment: int = 10, salts: int = 16) -> DataFrame:
    """Each segment's size and its ``per_segment`` longest-lived customers.

    A segment can hold a large share of all customers, so the top list is
    found in two rounds: first within ``(segment, salt)`` slices, then over
    the few survivors of each segment.  No task sorts a whole segment.
    """
    salted = segments.withColumn("_salt", F.pmod(F.xxhash64("customer_id"), F.lit(salts)))
    order = [F.desc("erl_days"), F.asc("customer_id")]
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("segment", "_salt").orderBy(*order))).where(
        F.col("_r") <= per_segment
    )
    top = first.withColumn("example_rank", F.row_number().over(Window.partitionBy("segment").orderBy(*order))).where(
        F.col("example_rank") <= per_segment
    )
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_size"))
    return top.drop("_salt", "_r").join(F.broadcast(sizes), "segment")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers per segment, risk label, life bucket and action tag, with their mean and exact median remaining lifetime."""
    dims = ["segment", "risk_label", "life_bucket", "action_tag"]
    entries = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
    rows = stable(segments.select(entries.alias("e"), "erl_days").select("e.*", "erl_days"))
    counts = rows.groupBy("dimension", "value").agg(F.count("*").alias("customers"), F.avg("erl_days").alias("mean_erl_days"))
    medians = grouped_quantiles(rows, ["dimension", "value"], "erl_days", [0.5]).withColumnRenamed("q0", "median_erl_days")
    same = counts["dimension"].eqNullSafe(medians["dimension"]) & counts["value"].eqNullSafe(medians["value"])
    return counts.join(medians, same, "left").select(counts["dimension"], counts["value"], "customers", "mean_erl_days", "median_erl_days")


def segment_value_report(segments: DataFrame, values: DataFrame, playbook: DataFrame) -> DataFrame:
    """What each segment is worth: customers, remaining lifetime and lifetime value, next to its action.

    ``segments`` has one row per customer with ``segment`` and ``erl_days``,
    ``values`` their ``clv`` (none or null counts as 0).  Segments of the
    playbook without customers are kept; the row ``All`` covers all customers.
    """
    worth = segments.select("customer_id", "segment", "erl_days").join(values.select("customer_id", "clv"), "customer_id", "left")
    everyone = F.explode(F.array(F.col("segment"), F.lit("All")))
    rows = stable(worth.select(everyone.alias("segment"), "erl_days", F.coalesce("clv", F.lit(0.0)).alias("clv")))
    sums = rows.groupBy("segment").agg(F.count("*").alias("customers"), F.avg("erl_days").alias("mean_erl_days"), F.sum("clv").alias("total_clv"))
    medians = grouped_quantiles(rows, ["segment"], "erl_days", [0.5]).withColumnRenamed("q0", "median_erl_days")
    actions = playbook.select("segment", "action_tag", F.lit(True).alias("listed"))
    total = sums.sparkSession.range(1).select(F.lit("All").alias("segment"), F.lit(None).cast("string").alias("action_tag"), F.lit(True).alias("listed"))
    joined = actions.unionByName(total).join(sums.join(medians, "segment", "left"), "segment", "full")
    counted = joined.withColumn("customers", F.coalesce("customers", F.lit(0)))
    # one row per segment, so a single window over them is small
    everyone_count = F.max(F.when(F.col("segment") == "All", F.col("customers"))).over(Window.partitionBy())
    return counted.select(
        "segment",
        F.when(F.col("listed"), F.col("action_tag")).otherwise(F.lit("Unknown")).alias("action_tag"),
        "customers",
        F.when(everyone_count > 0, F.col("customers") / everyone_count).alias("customer_share"),
        "mean_erl_days",
        "median_erl_days",
        F.coalesce("total_clv", F.lit(0.0)).alias("total_clv"),
    )
