"""Reference SQL kept beside the queries as an independent statement of
what each computes. The text is plain SQL over the report tables
registered as views under their table names, used by the test suite to
check the Spark plans against a second engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of the named query."""
    return resources.files("adrlens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every query with reference SQL."""
    folder = resources.files("adrlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
