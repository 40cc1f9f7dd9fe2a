"""Reference SQL: independent DuckDB statements of what some queries return.

Each ``<query>.sql`` file sits in the ``sql`` folder beside the module that
implements the query and reads the input tables as views named after them.
The test suite runs them and compares with the Spark results.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("fleetlake.operators", "fleetlake.plans", "fleetlake.streaming")


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in SQL_PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        for f in sorted(folder.iterdir(), key=lambda p: p.name):
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out
