"""Catalogue of runnable jobs by name, for the command line and the tests."""

from __future__ import annotations

from patronage.plans import backtest as _backtest
from patronage.plans import diagnostics as _diagnostics
from patronage.plans import features
from patronage.plans import lifetime as _lifetime
from patronage.plans import reports as _reports
from patronage.plans import sources as _sources
from patronage.plans import survival as _survival
from patronage.plans import value as _value

JOBS = {
    "quality_flags": features.quality_flags,
    "clean_transactions": features.clean_transactions,
    "scan_transactions": features.scan_transactions,
    "observation_window": features.observation_window,
    "invoice_orders": features.invoice_orders,
    "cap_order_values": features.cap_order_values,
    "approx_order_value_cap": features.approx_order_value_cap,
    "rfm": features.rfm,
    "survival_covariates": features.survival_covariates,
    "scoring_features": features.scoring_features,
    "last_purchase": features.last_purchase,
    "customer_counts": features.customer_counts,
    "churned_customers": features.churned_customers,
    "interpurchase_interval": features.interpurchase_interval,
    "primary_country": features.primary_country,
    "buyer_mix": features.buyer_mix,
    "cox_features": features.cox_features,
    "candidate_covariates": features.candidate_covariates,
}

JOBS.update(
    {
        "bgnbd_fit": _value.bgnbd_fit,
        "gamma_gamma_fit": _value.gamma_gamma_fit,
        "probability_alive": _value.probability_alive,
        "expected_purchases": _value.expected_purchases,
        "expected_order_value": _value.expected_order_value,
        "clv": _value.clv,
        "clv_calibrated": _value.clv_calibrated,
        "clv_summary": _value.clv_summary,
        "top_customers": _value.top_customers,
    }
)

JOBS.update(
    {
        "survival_curve_job": _survival.survival_curve_job,
        "cox_fit": _survival.cox_fit,
        "risk_scores": _survival.risk_scores,
        "risk_summary": _survival.risk_summary,
        "cox_survival_curves": _survival.cox_survival_curves,
        "churn_probability": _survival.churn_probability,
        "churn_by_horizon": _survival.churn_by_horizon,
        "churn_summary": _survival.churn_summary,
        "risk_scoring_job": _survival.risk_scoring_job,
        "churn_probability_job": _survival.churn_probability_job,
    }
)

JOBS.update(
    {
        "top_products": _reports.top_products,
        "revenue_by_country": _reports.revenue_by_country,
        "approx_customers_by_country": _reports.approx_customers_by_country,
        "top_customers_by_revenue": _reports.top_customers_by_revenue,
        "sales_trend": _reports.sales_trend,
        "entity_counts": _reports.entity_counts,
        "column_profile": _reports.column_profile,
        "approx_column_profile": _reports.approx_column_profile,
        "binned_counts": _reports.binned_counts,
        "train_validation_split": _reports.train_validation_split,
        "sample_customers": _reports.sample_customers,
        "customer_lookup": _reports.customer_lookup,
        "behaviour_segments": _reports.behaviour_segments,
    }
)

JOBS.update(
    {
        "expected_remaining_lifetime": _lifetime.expected_remaining_lifetime,
        "expected_lifetime_job": _lifetime.expected_lifetime_job,
        "segmentation_job": _lifetime.segmentation_job,
        "retention_priority": _lifetime.retention_priority,
        "retention_budget": _lifetime.retention_budget,
        "retention_targeting_job": _lifetime.retention_targeting_job,
    }
)

JOBS.update(
    {
        "holdout_actuals": _backtest.holdout_actuals,
        "split_rfm": _backtest.split_rfm,
        "split_holdout_actuals": _backtest.split_holdout_actuals,
        "clv_scaled_to_targets": _backtest.clv_scaled_to_targets,
        "clv_holdout_backtest": _backtest.clv_holdout_backtest,
        "rolling_backtest": _backtest.rolling_backtest,
    }
)

JOBS.update(
    {
        "retail_etl": _sources.retail_etl,
        "export_records": _sources.export_records,
        "sql_query": _sources.sql_query,
    }
)

JOBS.update(
    {
        "schoenfeld_residuals": _diagnostics.schoenfeld_residuals,
        "ph_test": _diagnostics.ph_test,
        "concordance_index": _diagnostics.concordance_index,
        "cox_baseline_report": _diagnostics.cox_baseline_report,
        "cox_model_selection": _diagnostics.cox_model_selection,
    }
)

JOBS.update(
    {
        "baseline_hazard": _survival.baseline_hazard,
        "expected_lifetime_summary": _lifetime.expected_lifetime_summary,
        "segmentation_counts": _lifetime.segmentation_counts,
        "retail_load_report": _sources.retail_load_report,
        "interpurchase_summary": _reports.interpurchase_summary,
    }
)

JOBS.update(
    {
        "lifetime_table": _lifetime.lifetime_table,
        "segment_examples": _lifetime.segment_examples,
        "priority_summary": _lifetime.priority_summary,
        "scale_recommendation": _backtest.backtest_scale_summary,
    }
)

JOBS.update({"clv_job": _value.clv_job, "clv_job_summary": _value.clv_job_summary})

JOBS.update(
    {
        "decile_lift": _backtest.decile_lift,
        "segment_calibration": _backtest.segment_calibration,
        "churn_backtest": _backtest.churn_backtest,
        "fitted_churn_summary": _survival.fitted_churn_summary,
        "risk_bucket_sample": _survival.risk_bucket_sample,
        "fitted_priority_summary": _lifetime.fitted_priority_summary,
        "customer_profile": _lifetime.customer_profile,
        "customer_rankings": _lifetime.customer_rankings,
        "lifetime_extremes": _lifetime.lifetime_extremes,
        "cohort_retention": _reports.cohort_retention,
        "bundle_candidates": _reports.bundle_candidates,
        "lookup_results": _reports.lookup_results,
        "customer_movement": _reports.customer_movement,
        "net_order_values": _reports.net_order_values,
        "product_offers": _reports.product_offers,
        "churn_training_panel": _survival.churn_training_panel,
        "retention_by_market": _survival.retention_by_market,
    }
)
