"""A hazard fit that isn't finished, or whose durations aren't days, fails instead of returning a result."""

import random

import pytest

from patronage.operators import survival


@pytest.fixture(scope="module")
def matrix(spark):
    draw = random.Random(9)
    rows = [(float(draw.randint(1, 60)), draw.randrange(2), float(draw.randint(1, 9)), draw.random() * 50, float(draw.randint(1, 20))) for _ in range(300)]
    return spark.createDataFrame(rows, "duration double, event int, n_orders double, monetary_value double, product_diversity double").cache()


def test_an_unfinished_fit_fails(matrix):
    with pytest.raises(RuntimeError, match="still improves after 1 steps"):
        survival.fit_cox(matrix, ("n_orders", "product_diversity"), max_iter=1)
    sets = {1: ("n_orders",), 2: ("n_orders", "product_diversity")}
    assert all(isinstance(found, RuntimeError) for found in survival.fit_cox_many(matrix, sets, max_iter=1).values())
    assert all(isinstance(found, survival.CoxModel) for found in survival.fit_cox_many(matrix, sets).values())


def test_too_many_durations_fail_before_the_first_step(matrix, monkeypatch):
    monkeypatch.setattr(survival, "MAX_DURATIONS", 20)
    monkeypatch.setattr(survival, "_finish_step", None)
    for fit in (lambda: survival.fit_cox(matrix, ("n_orders",)), lambda: survival.fit_cox_many(matrix, {1: ("n_orders",)})):
        with pytest.raises(ValueError, match="distinct durations"):
            fit()
