"""Reference SQL implementations of the queries, in DuckDB's dialect.

The ``sql`` directories contain one ``SELECT`` per file over the input tables. They are written to be easy to
verify rather than fast, and share no code with the Spark jobs that are tested against them. A
``-- uses: a, b`` line declares a statement's dependencies on other files. Non-deterministic columns, such as
surrogate keys and run timestamps, are omitted.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql_definition(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies inlined as CTEs."""
    paths = {
        path.stem: path
        for sql_dir in (_SQL_DIR, *extra_dirs)
        for path in sql_dir.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
