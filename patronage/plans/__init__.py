"""Runnable jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

They wire the operators to the warehouse tables with the standard analysis
settings (``settings.DEFAULT``); pass other settings to rerun at another
cutoff or churn window.
"""
