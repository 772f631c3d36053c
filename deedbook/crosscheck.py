"""Reference DuckDB SQL for the queries, used to validate results on small datasets.

Each file is named after its query and lives in the `sql` directory next to it. The SQL reads the
input tables as views, and `@name` expands to the shared table expressions in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def load_sql(name: str) -> str:
    sql = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"@(\w+)", lambda match: load_sql(match[1]), sql)
