"""Jobs over the cleaned lines and the per-customer feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cleaning, features, orders
from patronage.plans.settings import DEFAULT, AnalysisSettings
from patronage.session import run_folder
from patronage.sources import loads, retail_csv
from patronage.sources.tables import invoice_lines, read_table


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice line with its defect flags, for auditing."""
    return cleaning.quality_flags(invoice_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The clean analytic line table, written by invoice month and customer and read back.

    It becomes the newest load below ``output_root``, by default a new folder in
    the shared checkpoint folder.
    """
    root = output_root or run_folder(spark, "clean-lines")
    loads.write_by_month(cleaning.clean_transactions(invoice_lines(spark, data_dir)), root)
    return retail_csv.read_clean_table(spark, root)


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six analytic columns of every clean line with a customer."""
    return cleaning.scan_transactions(invoice_lines(spark, data_dir))


def observation_window(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Usable modelling lines up to the cutoff."""
    return cleaning.observation_window(invoice_lines(spark, data_dir), s.cutoff)


def invoice_orders(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Orders per customer and invoice up to the cutoff."""
    return orders.invoice_orders(invoice_lines(spark, data_dir), s.cutoff)


def cap_order_values(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, cap_percentile: float = 99.0) -> DataFrame:
    """Orders clipped at the exact 99th percentile of order values."""
    return orders.cap_order_values(orders.invoice_orders(invoice_lines(spark, data_dir), s.cutoff), cap_percentile)


def approx_order_value_cap(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT, cap_percentile: float = 99.0) -> DataFrame:
    """Orders clipped at an approximate 99th percentile (one sketch pass)."""
    return orders.approx_cap_order_values(orders.invoice_orders(invoice_lines(spark, data_dir), s.cutoff), cap_percentile)


def rfm(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """RFM table at the cutoff."""
    return features.rfm(invoice_lines(spark, data_dir), s.cutoff)


def survival_covariates(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Right-censored churn outcome and covariates per customer."""
    cov = features.survival_covariates(invoice_lines(spark, data_dir), s.cutoff, s.inactivity_days, s.home_country)
    return cov.select(*features.SURVIVAL_COLUMNS)


def scoring_features(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Churn-risk covariates of every customer with a usable line."""
    return features.scoring_features(invoice_lines(spark, data_dir), s.cutoff)


def last_purchase(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """RFM plus last purchase date and its age."""
    return features.last_purchase(invoice_lines(spark, data_dir), s.cutoff)


def _covariates(spark: SparkSession, data_dir: str, s: AnalysisSettings) -> DataFrame:
    return features.survival_covariates(invoice_lines(spark, data_dir), s.cutoff, s.inactivity_days, s.home_country)


def customer_counts(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Total, churned and active customers at the cutoff."""
    return features.customer_counts(_covariates(spark, data_dir, s))


def churned_customers(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """All customers churned under the inactivity rule."""
    return features.churned_customers(invoice_lines(spark, data_dir), s.cutoff, s.inactivity_days)


def interpurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap between purchase times per customer."""
    return features.interpurchase_interval(invoice_lines(spark, data_dir))


def primary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent country."""
    return features.primary_country(invoice_lines(spark, data_dir))


def buyer_mix(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """One-time versus repeat buyers of the RFM table."""
    return features.buyer_mix(features.rfm(invoice_lines(spark, data_dir), s.cutoff))


def cox_features(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Default churn-hazard model matrix (n_orders, log_product_diversity)."""
    return features.cox_features(_covariates(spark, data_dir, s))


def candidate_covariates(spark: SparkSession, data_dir: str, s: AnalysisSettings = DEFAULT) -> DataFrame:
    """Model matrices of all candidate covariate sets, long form."""
    return features.candidate_covariates(_covariates(spark, data_dir, s), read_table(spark, data_dir, "covariate_sets"))


