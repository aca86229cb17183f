"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package has one file per result in its ``sql`` directory. The statements favour clarity over
scale and share no code with the Spark jobs, which are tested against them. A ``-- uses: a, b``
line declares a file's dependencies on other statements, and ``a AS table`` substitutes statement
``a`` for an input table in the statements that follow.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Return the named statement as a query over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        body = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(body):
            for entry in line.split(", "):
                dependency, _, alias = entry.partition(" AS ")
                add_cte(dependency)
                if alias:
                    ctes[alias] = f"SELECT * FROM {dependency}\n"
        ctes[cte_name] = body

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
