"""Reference implementations of the reports and previews in plain DuckDB SQL.

The queries live in ``sql`` directories next to the code. They omit the scalability optimizations of
the Spark plans and assume the example run, so tests can compare the two. A first line such as
``-- uses: active, live_seg`` lists dependencies, which are prepended as CTEs in a ``WITH`` clause.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Return query ``name`` with its dependencies. It reads views named after the source tables."""
    sql_files = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_dirs)
        for path in root.glob("**/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
