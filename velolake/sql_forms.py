"""Reference implementations of the jobs in plain DuckDB SQL, written independently to validate the Spark code.

`plans/sql/<job>.sql` and `streaming/sql/<job>.sql` each contain one SELECT over the input tables. A
`-- uses: a, b AS c` directive includes relations from `plans/sql/shared/` as CTEs.
The queries assume the jobs' default arguments and expect DuckDB's time zone to be UTC.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDERS = (files("velolake.plans") / "sql", files("velolake.streaming") / "sql")


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_files(*_SQL_FOLDERS))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the job, with its dependencies included as CTEs."""
    shared_files = _files(_SQL_FOLDERS[0] / "shared")
    ctes = {}

    def load_with_dependencies(file: Traversable) -> str:
        sql = file.read_text(encoding="utf-8")
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in directive.split(", "):
                relation = dependency.split()[0]
                alias = dependency.split()[-1]
                if alias not in ctes:
                    ctes[alias] = load_with_dependencies(shared_files[relation])
        return sql

    query = load_with_dependencies(_files(*_SQL_FOLDERS)[name])
    clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{query})" if ctes else query


def _files(*folders: Traversable) -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
