"""Reference SQL definitions of the queries, in DuckDB's dialect.

They favour clarity over scalability, and the tests validate the Spark queries against them. A file
may start with ``-- uses: a, b`` to depend on the relations defined in ``a.sql`` and ``b.sql``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement over views of the raw tables."""
    return expand_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    relations: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for names in _USES_PATTERN.findall(statement):
            for name in names.split(", "):
                if name not in relations:
                    body = _SQL_FILES[name].read_text(encoding="utf-8")
                    collect_dependencies(body)
                    relations[name] = body

    collect_dependencies(sql)
    if not relations:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
