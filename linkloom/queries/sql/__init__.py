"""Reference implementations of the queries in DuckDB SQL, over the data folder's tables.

No job runs these statements. They serve as a compact specification, and the tests compare query
results against them. Each file is named after its query and uses the shared definitions in ``_terms.sql``.
"""

from importlib.resources import files


def build_sql_statements() -> dict[str, str]:
    """Build the complete SQL statement for each query that has one, keyed by query name."""
    sql_dir = files(__name__)
    shared_sql = sql_dir.joinpath("_terms.sql").read_text("utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
