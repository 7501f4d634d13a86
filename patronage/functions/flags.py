"""Defect flags of an invoice line.

A missing quantity or price sets no flag (the line stays clean with a
missing revenue); only the cancellation prefix, a missing customer or a
missing date disqualify on their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAGS = ("is_cancelled", "is_missing_customer", "is_return", "is_invalid_price", "is_bad_date")
CANCELLED_PREFIX = "C"  # upper-case only: 'c' invoices are not cancellations


def revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Exact line revenue ``quantity * unit_price`` (decimal), null if either is null."""
    return F.col(quantity).cast("decimal(20,0)") * F.col(unit_price)


def is_cancelled(invoice_no: str = "invoice_no") -> Column:
    return F.coalesce(F.col(invoice_no).startswith(CANCELLED_PREFIX), F.lit(False))


def is_missing_customer(customer_id: str = "customer_id") -> Column:
    return F.col(customer_id).isNull()


def is_return(quantity: str = "quantity") -> Column:
    return F.coalesce(F.col(quantity) <= 0, F.lit(False))


def is_invalid_price(unit_price: str = "unit_price") -> Column:
    return F.coalesce(F.col(unit_price) <= 0, F.lit(False))


def is_bad_date(invoice_date: str = "invoice_date") -> Column:
    return F.col(invoice_date).isNull()


def flag_columns() -> dict[str, Column]:
    """The five defect flags, never null."""
    return {
        "is_cancelled": is_cancelled(),
        "is_missing_customer": is_missing_customer(),
        "is_return": is_return(),
        "is_invalid_price": is_invalid_price(),
        "is_bad_date": is_bad_date(),
    }


def is_clean() -> Column:
    """True when no defect flag holds (null quantity or price allowed)."""
    flags = flag_columns().values()
    bad = None
    for f in flags:
        bad = f if bad is None else (bad | f)
    return ~bad


def is_usable() -> Column:
    """Clean and fully priced: the lines the models learn from.

    Requires a customer, a date, a positive quantity and a positive price,
    so the revenue is positive.
    """
    return (
        ~is_cancelled()
        & F.col("customer_id").isNotNull()
        & F.col("invoice_date").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
    )
