"""The input interface for plans and jobs: a mapping of table names to DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class MissingTableError(KeyError):
    """Raised when a required input or stored table does not exist."""

    def __str__(self) -> str:
        return self.args[0]


def require(tables: Tables, *names: str) -> None:
    """Check that the named tables exist, raising a single error that lists all missing ones."""
    if missing := [name for name in names if name not in tables]:
        raise MissingTableError(f"Not loaded: {', '.join(missing)}")


def get_first_existing_table(tables: Tables, *names: str) -> DataFrame:
    """Return the first of the named tables that exists."""
    for name in names:
        if name in tables:
            return tables[name]
    raise MissingTableError(f"None of these tables is stored: {', '.join(names)}")
