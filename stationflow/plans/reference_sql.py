"""Reference SQL for the queries whose result plain SQL can state.

Each query has a file ``sql/<query>.sql`` holding its final SELECT. Most build
on the shared chain of common table expressions in ``sql/observation_ctes.sql``
(parsing, current observations, rules, signals, star schema), which is
prepended. The SQL runs in DuckDB over the input tables registered as views
under their own names, and tests compare each query's Spark result with it.
"""

from __future__ import annotations

from importlib import resources

SHARED_CTES = "observation_ctes.sql"


def _read(name: str) -> str:
    return resources.files("stationflow.plans").joinpath("sql", name).read_text()


def reference_query(name: str) -> str:
    """Complete SQL text for one query: the shared CTEs followed by its SELECT."""
    body = _read(f"{name}.sql")
    return f"{_read(SHARED_CTES).rstrip()}\n{body}"


def reference_queries() -> dict[str, str]:
    """SQL text for every query that has a reference file."""
    folder = resources.files("stationflow.plans").joinpath("sql")
    names = sorted(
        entry.name[: -len(".sql")]
        for entry in folder.iterdir()
        if entry.name.endswith(".sql") and entry.name != SHARED_CTES
    )
    return {name: reference_query(name) for name in names}
