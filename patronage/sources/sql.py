"""Running a caller's read-only SQL over the registered tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULT_LIMIT = 1000
HARD_LIMIT = 10_000
PREVIEW_ABOVE = 100
PREVIEW_ROWS = 25


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _nodes(plan) -> Iterator:
    """A parsed plan and all plans below it."""
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _has_own_limit(spark: SparkSession, text: str) -> bool:
    """Whether the outermost query of a statement has a ``LIMIT``, as Spark's parser reads it.

    Raises ``ValueError`` for anything but one query.
    """
    if not text.strip():
        raise ValueError("the statement is empty")
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    load = plan.getClass().getClassLoader().loadClass
    writing = [load(f"org.apache.spark.sql.catalyst.plans.logical.{kind}") for kind in ("Command", "ParsedStatement", "InsertIntoDir")]
    if any(kind.isInstance(node) for node in _nodes(plan) for kind in writing):
        raise ValueError("only a single SELECT or WITH query is allowed")
    while plan.getClass().getSimpleName() == "UnresolvedWith":
        plan = plan.child()
    return plan.getClass().getSimpleName() == "GlobalLimit"


def run_query(spark: SparkSession, text: str, limit: int = DEFAULT_LIMIT, max_rows: int = HARD_LIMIT) -> DataFrame:
    """Run one query in Spark SQL with a row limit.

    The statement keeps its own ``LIMIT`` if it has one, and gets ``limit`` if
    not; the result never exceeds ``max_rows``.  Statements that are no query are
    refused before they run, and so are several at once; this is a guard for
    trusted callers, not a sandbox.
    """
    own = _has_own_limit(spark, text)
    return spark.sql(text).limit(int(max_rows) if own else min(int(limit), int(max_rows)))


@dataclass(frozen=True)
class Preview:
    """``rows`` to show of a result of ``total_rows``."""

    rows: list[dict]
    total_rows: int

    @property
    def shortened(self) -> bool:
        return len(self.rows) < self.total_rows


def preview(result: DataFrame, above: int = PREVIEW_ABOVE, shown: int = PREVIEW_ROWS) -> Preview:
    """A limited result for display: its first ``shown`` rows if it has more than ``above``, else all of it."""
    rows = [row.asDict(recursive=True) for row in result.toLocalIterator()]
    return Preview(rows if len(rows) <= above else rows[:shown], len(rows))
