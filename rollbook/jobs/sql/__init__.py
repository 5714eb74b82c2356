"""Independent reference implementations of the jobs, in DuckDB SQL over the input tables.

``<job>.sql`` defines the output that the tests expect from the job of that name. The files in
``terms/`` define shared common table expressions (CTEs), which queries can reference like tables.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _load_sql_statements(folder: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_term_dependencies(statement: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the CTEs that a statement transitively depends on, in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in ctes:
            dependencies += [*_resolve_term_dependencies(ctes[name], ctes), name]
    return list(dict.fromkeys(dependencies))


def build_job_queries() -> dict[str, str]:
    """Build a self-contained query for each job that has a SQL definition."""
    ctes = _load_sql_statements(files(__name__) / "terms")
    queries = {}
    for job, statement in _load_sql_statements(files(__name__)).items():
        cte_sql = ",\n".join(
            f"{name} AS (\n{ctes[name]})"
            for name in _resolve_term_dependencies(statement, ctes)
        )
        queries[job] = (
            f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement
        )
    return queries
