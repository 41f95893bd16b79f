"""DuckDB SQL reference implementations of the queries, used to verify results in tests.

The statements favour readability over performance. They reference the input tables by name and
may use the common table expressions (CTEs) in ``shared``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def load_statement(name: str) -> str:
    """Load the named SQL statement and prepend the shared CTEs it depends on."""
    shared_sql = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in sorted((_SQL_DIR / "shared").iterdir(), key=lambda file: file.name)
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in shared_sql and token not in ctes:
                collect_ctes(shared_sql[token])
                ctes[token] = f"{token} AS MATERIALIZED (\n{shared_sql[token]})"

    query = (_SQL_DIR / f"{name}.sql").read_text()
    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )
