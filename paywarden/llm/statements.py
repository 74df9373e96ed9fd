"""Independent DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

from importlib.resources import files


def statement(query_name: str) -> str:
    """Load the named query's SQL from sql/. The statement expects its input tables to be registered as views."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
