"""DuckDB reference queries that tests compare with each job's output under default settings.

Each query lives in the ``sql`` directory next to its job's module. A ``${name}`` placeholder expands to the named
query as a parenthesized subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_plain_sql(match[1])})", template
    )
