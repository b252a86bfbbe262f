"""The DuckDB statements that restate the queries in plain SQL.

Each statement is a ``.sql`` file beside the code it describes, and the tests
compare the two. A ``-- uses:`` line names other files that it reads like tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct = [
        used
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for used in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            needed for used in direct for needed in (*_resolve_dependencies(used), used)
        )
    )


def load_sql(name: str) -> str:
    """Return ``name.sql`` as one statement, with the files it uses as common table expressions."""
    parts = ",\n".join(
        f"{part} AS (\n{_load_statements()[part]})"
        for part in (*_resolve_dependencies(name), name)
    )
    return f"WITH {parts}\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Whether there is a ``name.sql``."""
    return name in _load_statements()
