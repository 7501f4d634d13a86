"""Customer value, churn and retention analytics on Spark.

The library turns a table of retail invoice lines into customer features,
purchase/spend/survival models and the decisions built on them (lifetime
value, churn risk, remaining lifetime, retention priorities and segments).
Every operator is a function of DataFrames; model fits return small frozen
parameter objects whose sums are computed by Spark.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
