"""Reference implementations of the jobs in plain DuckDB SQL.

Each `.sql` file is next to the job it describes and is written for clarity, not speed; the tests
compare their results. A `{{name}}` placeholder expands to the query in `name.sql` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load a query and expand its placeholders. It expects views named after the input tables."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
