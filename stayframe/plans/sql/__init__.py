"""Reference implementations of each job in plain DuckDB SQL over the source tables.

The queries favour readability over performance; the tests compare each job with its reference query.
A `-- uses: a, b` directive includes the named queries as CTEs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

_USES_DIRECTIVE = "-- uses:"


def load_query(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load `<sql_dir>/<name>.sql` as a single query, with its transitive dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = sql_dir / f"{cte_name}.sql"
        sql = (path if path.exists() else SQL_DIR / path.name).read_text(
            encoding="utf-8"
        )
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in (
                    line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
                ):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
