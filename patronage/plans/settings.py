"""Standard analysis settings of the retail warehouse jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisSettings:
    """When and how customers are evaluated.

    ``cutoff`` is a timestamp: the inclusive end of the observed history
    (midnight, so later purchases that day are excluded).  A customer has
    churned after ``inactivity_days`` without an order.  ``home_country``
    marks domestic customers in the survival covariates.
    """

    cutoff: dt.datetime = dt.datetime(2021, 9, 30)
    inactivity_days: int = 90
    home_country: str = "United Kingdom"
    holdout_end: dt.datetime = dt.datetime(2021, 12, 31)
    quarter_start: dt.datetime = dt.datetime(2021, 7, 1)
    clv_horizon_days: int = 180
    churn_horizon_days: int = 90
    seed: int = 42


DEFAULT = AnalysisSettings()
