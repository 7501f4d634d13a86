"""Per-customer features at a cutoff: RFM, survival covariates and friends.

All features come from one shared shape: usable lines up to the cutoff are
rolled up to orders (customer, invoice), and orders to customers.  Days are
whole elapsed 24-hour periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import as_timestamp, whole_days
from patronage.operators.cleaning import clean_transactions, usable_lines
from patronage.operators.orders import cap_order_values, orders_from_lines
from patronage.session import bounded_broadcast

HOME_COUNTRY = "United Kingdom"


def _customer_orders(lines: DataFrame, cutoff, home_country: str | None = None) -> DataFrame:
    usable = usable_lines(lines, cutoff)
    extra = []
    if home_country is not None:
        extra.append(F.bool_or(F.col("country") == F.lit(home_country)).alias("_home"))
    return orders_from_lines(usable, extra)


def order_summary(orders: DataFrame, with_home: bool = False) -> DataFrame:
    """Per customer: first and last order time, number of orders and total value."""
    aggs = [
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("order_value").alias("total_value"),
    ]
    if with_home:
        aggs.append(F.coalesce(F.bool_or("_home"), F.lit(False)).alias("_home"))
    return orders.groupBy("customer_id").agg(*aggs)


def rfm_from_orders(orders: DataFrame, cutoff) -> DataFrame:
    """RFM table from orders: frequency, recency, T and mean order value (doubles)."""
    cut = as_timestamp(cutoff)
    agg = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(F.col("order_value").cast("double")).alias("mean_value"),
    )
    frequency = (F.col("n_orders") - 1).cast("double")
    return agg.select(
        "customer_id",
        frequency.alias("frequency"),
        whole_days(F.col("first_order"), F.col("last_order")).alias("recency"),
        whole_days(F.col("first_order"), cut).alias("T"),
        F.when(frequency > 0, F.col("mean_value")).alias("monetary_value"),
    ).where(F.col("T") > 0)


def rfm(lines: DataFrame, cutoff, cap_percentile: float = 100.0) -> DataFrame:
    """Per-customer frequency, recency, T and monetary value at the cutoff.

    ``frequency`` counts invoices after the first; ``recency`` is first to
    last order in days; ``T`` is first order to cutoff; ``monetary_value``
    is the mean order value including the first order, null for one-time
    buyers.  Customers whose first order is under a day before the cutoff
    (``T = 0``) are dropped.  ``cap_percentile < 100`` clips order values first.
    """
    orders = orders_from_lines(usable_lines(lines, cutoff))
    if cap_percentile < 100:
        orders = cap_order_values(orders, cap_percentile)
    return rfm_from_orders(orders, cutoff)


def survival_covariates(
    lines: DataFrame, cutoff, inactivity_days: int = 90, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Right-censored churn outcome and behaviour covariates per customer.

    A customer has churned (``event = 1``) after ``inactivity_days`` without
    an order; the churn time is then the last order plus that window,
    otherwise the customer is censored at the cutoff.
    """
    cut = as_timestamp(cutoff)
    w = float(inactivity_days)
    orders = _customer_orders(lines, cutoff, home_country)
    summary = order_summary(orders, with_home=True)
    products = (
        usable_lines(lines, cutoff).groupBy("customer_id").agg(F.count_distinct("stock_code").alias("product_diversity"))
    )
    tenure = whole_days(F.col("first_order"), cut)
    since_last = whole_days(F.col("last_order"), cut)
    event = (since_last >= F.lit(w)).cast("int")
    duration = F.when(event == 1, whole_days(F.col("first_order"), F.col("last_order")) + F.lit(w)).otherwise(tenure)
    n_orders = F.col("n_orders").cast("double")
    out = summary.join(products, "customer_id").select(
        "customer_id",
        duration.alias("duration"),
        event.alias("event"),
        tenure.alias("tenure_days"),
        since_last.alias("recency_from_cutoff"),
        n_orders.alias("n_orders"),
        F.try_divide(n_orders, tenure / F.lit(30.0)).alias("frequency_rate"),
        (F.col("total_value").cast("double") / n_orders).alias("monetary_value"),
        F.col("product_diversity").cast("double").alias("product_diversity"),
        F.col("_home").cast("int").alias("is_uk"),
        F.col("last_order").alias("last_order_date"),
    )
    return out.where((F.col("duration") > 0) & (F.col("tenure_days") > 0))


SURVIVAL_COLUMNS = [
    "customer_id",
    "duration",
    "event",
    "tenure_days",
    "recency_from_cutoff",
    "n_orders",
    "frequency_rate",
    "monetary_value",
    "product_diversity",
    "is_uk",
]


def scoring_features(lines: DataFrame, cutoff, active_only: bool = False, inactivity_days: int = 90) -> DataFrame:
    """Churn-risk covariates per customer without outcome columns or tenure filter.

    ``n_orders``, ``log_monetary_value = ln(1 + revenue / n_orders)`` and
    ``product_diversity``.  With ``active_only`` only customers who have
    ordered within ``inactivity_days`` of the cutoff are kept.
    """
    usable = usable_lines(lines, cutoff)
    agg = usable.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("_orders"),
        F.sum("revenue").alias("_revenue"),
        F.count_distinct("stock_code").alias("_products"),
    )
    n = F.col("_orders").cast("double")
    out = agg.select(
        "customer_id",
        n.alias("n_orders"),
        F.log1p(F.col("_revenue").cast("double") / n).alias("log_monetary_value"),
        F.col("_products").cast("double").alias("product_diversity"),
    )
    if active_only:
        active = survival_covariates(lines, cutoff, inactivity_days).where(F.col("event") == 0).select("customer_id")
        out = out.join(active, "customer_id", "left_semi")
    return out


def last_purchase_dates(lines: DataFrame, cutoff) -> DataFrame:
    """Calendar date of each customer's latest clean line at or before the cutoff.

    Unlike the modelling window this counts clean lines with a missing
    quantity or price too.
    """
    cut = as_timestamp(cutoff)
    clean = clean_transactions(lines).where(F.col("invoice_date") <= cut)
    return clean.groupBy("customer_id").agg(F.to_date(F.max("invoice_date")).alias("last_purchase_date"))


def last_purchase(lines: DataFrame, cutoff) -> DataFrame:
    """RFM plus the last purchase date and its age in calendar days at the cutoff."""
    table = rfm(lines, cutoff)
    cut_date = F.to_date(as_timestamp(cutoff))
    last = last_purchase_dates(lines, cutoff)
    return table.join(last, "customer_id", "left").select(
        "customer_id",
        "frequency",
        "recency",
        "T",
        "monetary_value",
        "last_purchase_date",
        F.datediff(cut_date, F.col("last_purchase_date")).alias("last_purchase_age_days"),
    )


def customer_counts(covariates: DataFrame) -> DataFrame:
    """Total, churned and active customers and the churn rate, as one row."""
    return covariates.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("event") == 1).alias("churned_customers"),
    ).select(
        "total_customers",
        "churned_customers",
        (F.col("total_customers") - F.col("churned_customers")).alias("active_customers"),
        F.try_divide(F.col("churned_customers").cast("double"), F.col("total_customers")).alias("churn_rate"),
    )


def churned_customers(lines: DataFrame, cutoff, inactivity_days: int = 90) -> DataFrame:
    """Every customer with no order for ``inactivity_days`` before the cutoff.

    Customers are those with at least one whole day of tenure.
    """
    cut = as_timestamp(cutoff)
    orders = _customer_orders(lines, cutoff)
    summary = order_summary(orders)
    since_last = whole_days(F.col("last_order"), cut)
    return summary.where(
        (whole_days(F.col("first_order"), cut) > 0) & (since_last >= F.lit(float(inactivity_days)))
    ).select("customer_id", F.col("last_order").alias("last_order_date"), since_last.alias("recency_from_cutoff"))


def interpurchase_interval(lines: DataFrame) -> DataFrame:
    """Mean gap between a customer's distinct purchase times, in fractional days.

    The gaps between sorted times telescope, so the mean is
    ``(last - first) / (n - 1)``; no per-customer sort is needed.
    """
    clean = clean_transactions(lines)
    agg = clean.groupBy("customer_id").agg(
        F.count_distinct("invoice_date").alias("n_purchase_times"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).cast("double")
    return agg.where(F.col("n_purchase_times") >= 2).select(
        "customer_id",
        "n_purchase_times",
        (seconds / F.lit(86400.0) / (F.col("n_purchase_times") - 1)).alias("mean_gap_days"),
    )


def mean_interpurchase_days(intervals: DataFrame) -> DataFrame:
    """Unweighted mean of the customers' mean gaps, as one row."""
    return intervals.agg(F.avg("mean_gap_days").alias("mean_interpurchase_days"), F.count(F.lit(1)).alias("customers"))


def primary_country(lines: DataFrame) -> DataFrame:
    """Each customer's most frequent country over clean lines of all dates.

    Values compare exactly as stored; ties go to the smallest value; a
    customer with only null countries gets ``Unknown``.  Counting runs per
    (customer, country) first, so a customer with many lines is combined
    map-side.
    """
    clean = clean_transactions(lines)
    per = clean.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n_lines"))
    best = per.where(F.col("country").isNotNull()).groupBy("customer_id").agg(
        F.min_by(F.struct(F.col("country"), F.col("n_lines")), F.struct(-F.col("n_lines"), F.col("country"))).alias("_b")
    )
    customers = per.select("customer_id").distinct()
    return customers.join(best, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("_b.country"), F.lit("Unknown")).alias("country"),
        F.coalesce(F.col("_b.n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def buyer_mix(rfm_table: DataFrame) -> DataFrame:
    """Customers, one-time and repeat buyers, and usable monetary values, as one row."""
    return rfm_table.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("frequency") == 0).alias("one_time_buyers"),
        F.count_if(F.col("frequency") > 0).alias("repeat_buyers"),
        F.count("monetary_value").alias("valid_monetary"),
    )


COVARIATE_BUILDERS = {
    "n_orders": lambda: F.col("n_orders"),
    "monetary_value": lambda: F.col("monetary_value"),
    "log_monetary_value": lambda: F.log1p(F.col("monetary_value")),
    "product_diversity": lambda: F.col("product_diversity"),
    "log_product_diversity": lambda: F.log1p(F.col("product_diversity")),
    "tenure_days": lambda: F.col("tenure_days"),
    "recency_from_cutoff": lambda: F.col("recency_from_cutoff"),
    "frequency_rate": lambda: F.col("frequency_rate"),
    "is_uk": lambda: F.col("is_uk").cast("double"),
}

DEFAULT_COX_COVARIATES = ("n_orders", "log_product_diversity")
SERVED_COX_COVARIATES = ("n_orders", "log_monetary_value", "product_diversity")


def covariate_column(name: str):
    """The expression of a named covariate; an unknown name is an error."""
    try:
        return COVARIATE_BUILDERS[name]().cast("double")
    except KeyError:
        raise ValueError(f"unknown covariate {name!r}; known: {sorted(COVARIATE_BUILDERS)}") from None


def cox_features(covariates: DataFrame, names=DEFAULT_COX_COVARIATES) -> DataFrame:
    """Model matrix: customer, duration, event and the named covariates, rows with a missing one dropped."""
    cols = [covariate_column(n).alias(n) for n in names]
    return covariates.select("customer_id", "duration", "event", *cols).dropna(subset=list(names))


def candidate_covariates(covariates: DataFrame, covariate_sets: DataFrame) -> DataFrame:
    """All candidate model matrices in one long table ``(model_id, customer_id, covariate, ...)``.

    The candidate table is a short list of names per model; it is exploded
    and joined to the customers by covariate name through a broadcast of the
    (model, name) pairs, whose size is the candidate list, not the data.
    """
    names = sorted(COVARIATE_BUILDERS)
    long = covariates.select(
        "customer_id",
        "duration",
        "event",
        F.explode(F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[covariate_column(n) for n in names]))).alias(
            "covariate", "value"
        ),
    )
    pairs = covariate_sets.select("model_id", F.explode("covariates").alias("covariate"))
    unknown = pairs.where(~F.col("covariate").isin(names)).limit(1).collect()
    if unknown:
        raise ValueError(f"unknown covariate {unknown[0]['covariate']!r} in candidate sets")
    return long.join(bounded_broadcast(pairs), "covariate").select(
        "model_id", "customer_id", "covariate", "duration", "event", "value"
    )
