"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``<job>.sql`` file beside this module computes what the job of the same
name returns, over views named after the tables.  The test suite runs them in
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def all_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
