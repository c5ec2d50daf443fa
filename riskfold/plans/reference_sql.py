"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is plain SQL over the raw tables registered as
views under their own names (DuckDB dialect). The statements join first and
group afterwards, the reverse of the Spark plans, so they check the rollups'
NULL and default rules independently.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("riskfold.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("riskfold.plans").joinpath("sql", f"{name}.sql").read_text()
