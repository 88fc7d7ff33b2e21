"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file sits beside the operator module that implements
the query and is written for DuckDB over the input tables registered as
views under their own names. Tests run both and compare rows.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("veilkit.operators", "veilkit.sources", "veilkit.plans", "veilkit.streaming")


def reference_sql() -> dict[str, str]:
    """All reference queries, keyed by query name."""
    out: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
