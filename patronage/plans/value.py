"""Lifetime-value jobs: model fits, scoring under given models, served value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import features, value
from patronage.operators.value import BgNbdModel, GammaGammaModel
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.session import stable
from patronage.sources.tables import invoice_lines

# Fixed model parameters for reproducible scoring reports: scoring with
# stated parameters instead of a fresh fit makes runs comparable over time.
REPORT_BGNBD = BgNbdModel(r=0.8, alpha=50.0, a=0.7, b=2.5)
REPORT_GAMMA_GAMMA = GammaGammaModel(p=2.2, q=3.4, v=60.0)


def _rfm(spark: SparkSession, data_dir: str, s: AnalysisSettings) -> DataFrame:
    """The RFM table, materialised once: fits and calibrated scoring read it several times."""
    return stable(features.rfm(invoice_lines(spark, data_dir), s.cutoff))


def bgnbd_fit(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, penalizer: float = 0.05) -> DataFrame:
    """Fitted BG/NBD parameters and objective, as one row."""
    m = value.fit_bgnbd(_rfm(spark, data_dir, s), penalizer)
    return spark.createDataFrame(
        [(m.r, m.alpha, m.a, m.b, m.objective)], "r double, alpha double, a double, b double, objective double"
    )


def gamma_gamma_fit(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, penalizer: float = 0.01) -> DataFrame:
    """Fitted Gamma-Gamma parameters, objective and number of repeat buyers, as one row."""
    m = value.fit_spend_model(_rfm(spark, data_dir, s), penalizer)
    # no repeat buyers: null parameters and zero customers
    row = [None if isinstance(x, float) and x != x else x for x in (m.p, m.q, m.v, m.objective)] + [m.n_customers]
    return spark.createDataFrame([tuple(row)], "p double, q double, v double, objective double, n_customers bigint")


def probability_alive(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, model: BgNbdModel = REPORT_BGNBD) -> DataFrame:
    """Probability that each customer is still active."""
    out = value.probability_alive(_rfm(spark, data_dir, s), model)
    return out.select("customer_id", "frequency", "recency", "T", "prob_alive")


def expected_purchases(
    spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, model: BgNbdModel = REPORT_BGNBD, t: float = 90.0
) -> DataFrame:
    """Expected purchases per customer in the next ``t`` days."""
    out = value.expected_purchases(_rfm(spark, data_dir, s), model, t)
    return out.select("customer_id", "frequency", "expected_purchases")


def expected_order_value(
    spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, model: GammaGammaModel = REPORT_GAMMA_GAMMA
) -> DataFrame:
    """Expected order value with the global-mean fallback."""
    out = value.expected_order_value(_rfm(spark, data_dir, s), model, "global_mean")
    return out.select("customer_id", "frequency", "monetary_value", "pred_aov", "gg_status")


def clv(
    spark: SparkSession,
    data_dir: str,
    s: AnalysisSettings = DEFAULT,
    bgnbd: BgNbdModel = REPORT_BGNBD,
    gamma_gamma: GammaGammaModel = REPORT_GAMMA_GAMMA,
) -> DataFrame:
    """Lifetime value over the horizon without fallback or discount."""
    out = value.clv(_rfm(spark, data_dir, s), bgnbd, gamma_gamma, s.clv_horizon_days, fallback="none")
    return out.select("customer_id", "pred_purchases", "pred_aov", "clv", "has_valid_clv")


def served_clv(
    spark: SparkSession,
    data_dir: str,
    s: AnalysisSettings = DEFAULT,
    bgnbd: BgNbdModel = REPORT_BGNBD,
    gamma_gamma: GammaGammaModel = REPORT_GAMMA_GAMMA,
) -> DataFrame:
    """The served (calibrated) lifetime value table with all RFM columns."""
    return value.clv_calibrated(_rfm(spark, data_dir, s), bgnbd, gamma_gamma, s.clv_horizon_days)


def clv_calibrated(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """The served 180-day value: fallback, purchases x1.1, value x1.7."""
    return served_clv(spark, data_dir, s).select("customer_id", "frequency", "pred_purchases", "pred_aov", "clv")


def clv_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Headline figures of the served lifetime value."""
    return value.clv_summary(served_clv(spark, data_dir, s))


def top_by(df: DataFrame, column: str, n: int = 10, descending: bool = True, key: str = "customer_id") -> DataFrame:
    """The ``n`` rows with the highest (or lowest) ``column``, nulls last, ties by ``key``; with ``rank``."""
    order = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    top = df.orderBy(order, F.asc(key)).limit(n)
    # the window runs over at most n rows after the limit
    return top.withColumn("rank", F.row_number().over(Window.orderBy(order, F.asc(key))).cast("int"))


def top_customers(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, n: int = 10) -> DataFrame:
    """The customers with the highest served lifetime value."""
    return top_by(served_clv(spark, data_dir, s), "clv", n).select("rank", "customer_id", "clv")


def clv_job(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """The served lifetime value end to end: RFM at the cutoff, both fits, calibrated forecast.

    One row per customer with the RFM measures, the calibrated purchases,
    order value and lifetime value, and ``clv_rank`` (1 = highest value,
    ties share a rank, nulls unranked) so the top list is ``clv_rank <= n``.
    Rank positions are global but computed without a single-task sort.
    """
    from patronage.operators.ranking import count_below_and_above

    rfm_table = _rfm(spark, data_dir, s)
    bg = value.fit_bgnbd(rfm_table)
    gg = value.fit_spend_model(rfm_table)
    # materialised, since ranks are joined back on the value itself
    served = stable(value.clv_calibrated(rfm_table, bg, gg, s.clv_horizon_days))
    ranked = count_below_and_above(served, "clv")
    return ranked.select(
        "customer_id",
        "frequency",
        "recency",
        "T",
        "monetary_value",
        "pred_purchases",
        "pred_aov",
        "clv",
        (F.col("n_above") + 1).cast("int").alias("clv_rank"),
    )


def clv_job_summary(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Headline figures of the fitted served value."""
    return value.clv_summary(clv_job(spark, data_dir, s))
