"""Reference DuckDB SQL that defines the expected results of the predefined queries.

The statements are written for clarity, not for scale, and share no code with the Spark jobs. They
read the four tables in a data directory as views and may reference the CTEs in `shared.sql`.
"""

from importlib import resources


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to make `statement` self-contained."""
    return f"{_read('shared')}\nSELECT * FROM (\n{statement}\n)"


def load_expected_sql(name: str) -> str:
    """Load the reference SQL for query `name`, including the shared CTEs."""
    return prepend_shared_ctes(_read(name))


def list_expected_sql_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in resources.files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and name != "shared.sql"
    )


def _read(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
