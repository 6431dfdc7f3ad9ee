"""DuckDB reference queries used to validate job results. They favor readability over scalability."""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }
