"""Reference SQL of the jobs whose result can be stated in plain SQL.

Each ``sql/NAME.sql`` file states, over the warehouse tables registered as
views under their own names, what job ``NAME`` returns.  The test suite runs
them in an independent engine and compares the results with the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
