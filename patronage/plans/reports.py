"""Reporting jobs: sales reports, profiles, samples, lookups and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import baskets, cleaning, features, lookup, movement, offers, profile, reports, returns, sampling, segments
from patronage.plans import survival as survival_jobs
from patronage.plans import value as value_jobs
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.sources.tables import invoice_lines, read_table

RFM_MEASURES = ["frequency", "recency", "T", "monetary_value"]
# Tenure histogram edges in days: quarters up to two years, then 900 and 1825.
TENURE_EDGES = (0, 90, 180, 270, 360, 450, 540, 630, 720, 900, 1825)
# First and last month of the sales history.
HISTORY = (dt.date(2019, 1, 1), dt.date(2021, 12, 1))


def top_products(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, n: int = 10) -> DataFrame:
    """Top products by revenue in the last quarter before the cutoff."""
    return reports.top_products(invoice_lines(spark, data_dir), s.quarter_start, s.cutoff, n)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and customers per country."""
    return reports.revenue_by_country(invoice_lines(spark, data_dir))


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and approximate distinct customers per country."""
    return reports.approx_customers_by_country(invoice_lines(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, n: int = 10) -> DataFrame:
    """Top customers by past revenue up to the cutoff."""
    return reports.top_customers_by_revenue(invoice_lines(spark, data_dir), s.cutoff, n)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and customers."""
    return reports.sales_trend(invoice_lines(spark, data_dir), "month")


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, invoices, customers and products of the clean data."""
    return reports.entity_counts(invoice_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Exact profile of the RFM measures."""
    return profile.column_profile(features.rfm(invoice_lines(spark, data_dir), s.cutoff), RFM_MEASURES)


def approx_column_profile(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """RFM profile with sketch quartiles."""
    return profile.column_profile(features.rfm(invoice_lines(spark, data_dir), s.cutoff), RFM_MEASURES, exact=False)


def binned_counts(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Histogram of customer tenure on fixed day edges."""
    cov = features.survival_covariates(invoice_lines(spark, data_dir), s.cutoff, s.inactivity_days, s.home_country)
    return profile.binned_counts(cov, "tenure_days", TENURE_EDGES)


def train_validation_split(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, train_frac: float = 0.8) -> DataFrame:
    """Seeded exact 80/20 split of the default hazard-model rows."""
    cov = features.survival_covariates(invoice_lines(spark, data_dir), s.cutoff, s.inactivity_days, s.home_country)
    return sampling.train_validation_split(features.cox_features(cov), train_frac, s.seed)


def sample_customers(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, n: int = 100) -> DataFrame:
    """A reproducible sample of RFM customers."""
    return sampling.sample_rows(features.rfm(invoice_lines(spark, data_dir), s.cutoff), n, s.seed)


def customer_lookup(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Status of every requested customer reference."""
    cov = features.survival_covariates(invoice_lines(spark, data_dir), s.cutoff, s.inactivity_days, s.home_country)
    return lookup.resolve_requests(read_table(spark, data_dir, "lookup_requests"), cov.select("customer_id", "event"))


def behaviour_segments(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Heavy/light, long/short and market labels of RFM customers."""
    lines = invoice_lines(spark, data_dir)
    return segments.behaviour_segments(features.rfm(lines, s.cutoff), features.primary_country(lines))


def interpurchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the customers' mean gaps between purchases."""
    return features.mean_interpurchase_days(features.interpurchase_interval(invoice_lines(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """How well each month's new customers stay."""
    return reports.cohort_retention(invoice_lines(spark, data_dir), s.cutoff)


def lookup_results(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Lifetime value or churn risk of the customers that each lookup request names, under the report models."""
    cov = survival_jobs.covariates(spark, data_dir, s)
    return lookup.requested_results(
        read_table(spark, data_dir, "lookup_requests"),
        cov.select("customer_id", "event"),
        value_jobs.clv_calibrated(spark, data_dir, s),
        survival_jobs.risk_scores(spark, data_dir, s),
    )


def bundle_candidates(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Product pairs that stand together in at least 1% of all orders."""
    return baskets.bundle_candidates(cleaning.usable_lines(invoice_lines(spark, data_dir), s.cutoff))


def customer_movement(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Who joined, lapsed or came back in each month of the history, and what they bought."""
    return movement.customer_movement(invoice_lines(spark, data_dir), *HISTORY, s.inactivity_days)


def net_order_values(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Value of each order with returned units taken off."""
    return returns.net_order_values(invoice_lines(spark, data_dir), s.cutoff)


def product_offers(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Five products to offer each active customer next."""
    lines = invoice_lines(spark, data_dir)
    active = features.survival_covariates(lines, s.cutoff, s.inactivity_days, s.home_country).where("event = 0")
    return offers.product_offers(cleaning.usable_lines(lines, s.cutoff), active)
