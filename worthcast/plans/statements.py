"""Loader for the queries in ``sql/``, independent reference implementations that tests compare with job results."""

import re
from importlib import resources

from worthcast.plans.catalog import discover_jobs

_SQL = resources.files(__package__) / "sql"


def sql_statements() -> dict[str, str]:
    """Return the DuckDB reference queries, keyed by job name.

    Each query reads views named after the input tables and produces the job's result under default settings.
    """
    return {
        name: sql_statement(name)
        for name in discover_jobs()
        if (_SQL / f"{name}.sql").is_file()
    }


def sql_statement(name: str) -> str:
    """Build a complete query from a SQL file and its dependencies.

    Files listed on its ``-- uses:`` line become common table expressions (CTEs), optionally aliased with ``as``.
    """
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str | None = None) -> None:
        sql = (_SQL / f"{file_stem}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or file_stem, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
