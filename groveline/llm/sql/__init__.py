"""DuckDB SQL reference implementations of selected corpus queries, used by the tests."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named SQL statement, which reads from a ``documents`` table."""
    return (files(__name__) / f"{name}.sql").read_text()
