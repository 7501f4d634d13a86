"""Penalised maximum likelihood with Spark computing the sums.

The model table (already compressed to distinct rows with a weight) stays
partitioned on the executors.  Each Newton step is one pass: every task works out,
with NumPy, its rows' share of the likelihood and of its exact first and second
derivatives at one parameter point, Spark adds the shares, and a few numbers per
problem reach the driver.  A step that does not lower the objective is shortened.

Several independent problems (one per value of a group column, for example one
per backtest split) share each pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import ship_package


class Likelihood(Protocol):
    """A log-likelihood with derivatives."""

    columns: tuple[str, ...]

    def sums(self, params: Sequence[float], weight: np.ndarray, *columns: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Weighted sums over rows of the log-likelihood, its gradient and its Hessian."""


class NotConvergedError(RuntimeError):
    """A fit ended before it reached a minimum."""


@dataclass(frozen=True)
class Fit:
    params: np.ndarray
    objective: float
    steps: int


@dataclass
class _Point:
    """Parameters' logarithms with the objective and its derivatives by them."""

    theta: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def direction(self) -> np.ndarray:
        """The Newton step, with negative curvature turned around."""
        size, axes = np.linalg.eigh(self.hessian)
        size = np.maximum(np.abs(size), 1e-10 * max(1.0, np.abs(size).max()))
        return -(axes @ ((axes.T @ self.gradient) / size))


def _evaluate(table: DataFrame, group: str, weight: str, likelihood: Likelihood, points: dict, totals: dict, penalizer: float) -> dict[object, _Point]:
    """The objective at one point of each group, in one pass over ``table``."""
    ship_package(table.sparkSession)
    params = {g: np.exp(theta) for g, theta in points.items()}

    def shares(batches):
        found = {}
        for batch in batches:
            for g, rows in batch.groupby(group, sort=False):
                if g in params:
                    columns = [rows[c].to_numpy(float) for c in (weight, *likelihood.columns)]
                    value, gradient, hessian = likelihood.sums(params[g], *columns)
                    found[g] = found.get(g, 0.0) + np.concatenate([[value], gradient, hessian.ravel()])
        cells = [(g, i, float(v)) for g, values in found.items() for i, v in enumerate(values)]
        yield pd.DataFrame(cells, columns=["g", "cell", "share"])

    parts = table.mapInPandas(shares, f"g {dict(table.dtypes)[group]}, cell long, share double")
    k = len(next(iter(params.values())))
    sums = {g: np.zeros(1 + k + k * k) for g in params}
    for g, cell, total in parts.groupBy("g", "cell").agg(F.sum("share")).collect():
        sums[g][cell] = -total / totals[g]
    out = {}
    for g, p in params.items():
        gradient = sums[g][1 : 1 + k] + 2 * penalizer * p
        hessian = sums[g][1 + k :].reshape(k, k) + 2 * penalizer * np.eye(k)
        # by the parameters' logarithms
        out[g] = _Point(points[g], sums[g][0] + penalizer * float(p @ p), p * gradient, np.outer(p, p) * hessian + np.diag(p * gradient))
    return out


def minimize_many(
    table: DataFrame, group: str, likelihood: Likelihood, penalizer: float, start: Sequence[float], totals: dict, weight: str = "n", most_steps: int = 200, tolerance: float = 1e-12
) -> dict[object, Fit]:
    """Minimise ``penalizer * |params|² - mean log-likelihood`` over positive parameters, for every group.

    ``totals`` has each group's sum of weights.  A group is done when the next
    Newton step promises a gain below ``tolerance`` of the objective; raises
    ``NotConvergedError`` if one is not after ``most_steps`` passes.
    """
    at = _evaluate(table, group, weight, likelihood, {g: np.log(np.asarray(start, dtype=float)) for g in totals}, totals, penalizer)
    reach = dict.fromkeys(totals, 2.0)  # the largest change of a logarithm in one step
    done: dict[object, Fit] = {}
    for step in range(most_steps):
        trials = {}
        for g, point in at.items():
            if g in done:
                continue
            way = point.direction()
            small = tolerance * (1 + abs(point.value))
            if -(point.gradient @ way) / 2 <= small or reach[g] * np.abs(point.gradient).sum() <= small:
                done[g] = Fit(np.exp(point.theta), float(point.value), step)
            else:
                trials[g] = point.theta + way * min(1.0, reach[g] / np.abs(way).max())
        if not trials:
            return done
        for g, trial in _evaluate(table, group, weight, likelihood, trials, totals, penalizer).items():
            moved = np.abs(trial.theta - at[g].theta).max()
            if trial.value <= at[g].value:
                at[g], reach[g] = trial, max(reach[g], min(4.0, 2 * moved))
            else:
                reach[g] = moved / 4
    raise NotConvergedError(f"no minimum after {most_steps} steps: {sorted(map(str, at.keys() - done.keys()))}")


def minimize(table: DataFrame, likelihood: Likelihood, penalizer: float, start: Sequence[float], total: float, weight: str = "n", **options) -> Fit:
    """Minimise one problem (see ``minimize_many``)."""
    keyed = table.withColumn("_problem", F.lit(0))
    return minimize_many(keyed, "_problem", likelihood, penalizer, start, {0: total}, weight, **options)[0]
