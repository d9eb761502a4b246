"""Reference DuckDB SQL queries over the raw tables, used to verify job results in tests.

A file in ``sql/`` can declare dependencies on other files in a ``-- uses:`` line.
"""

import re
from importlib import resources

SQL_FOLDER = resources.files(__package__) / "sql"


def statement_names() -> set[str]:
    """Return the names of all SQL statements, covering both jobs and their shared steps."""
    return {file.name.removesuffix(".sql") for file in SQL_FOLDER.iterdir()}


def statement(name: str) -> str:
    """Return the named statement as a single query, with all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
