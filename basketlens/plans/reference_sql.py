"""Reference SQL (DuckDB dialect) stating what each analysis returns.

Each ``<name>.sql`` file beside this module is an independent, plainly written
definition of one analysis over the same tables (registered as views under
their table names).  The test suite runs them on DuckDB and compares them with
the Spark operators.  The shared steps (time parsing, cleaning, the unit
table) are in ``common_ctes.sql`` and are put in front of every query.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    files = resources.files(__package__)
    return sorted(
        p.name[: -len(".sql")]
        for p in files.iterdir()
        if p.name.endswith(".sql") and p.name != "common_ctes.sql"
    )


def reference_sql(name: str) -> str:
    """The full DuckDB query for analysis ``name``."""
    files = resources.files(__package__)
    common = files.joinpath("common_ctes.sql").read_text()
    body = files.joinpath(f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {common}\nSELECT * FROM (\n{body}\n) AS q"
