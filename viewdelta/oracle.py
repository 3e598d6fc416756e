"""Reference SQL (DuckDB dialect) stating what a query returns, for checking query results.

Each ``<query>.sql`` file sits next to the module implementing the query; the SQL reads the
tables as views named after them.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("viewdelta.plans", "viewdelta.streaming")


def oracle_queries() -> dict[str, str]:
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
