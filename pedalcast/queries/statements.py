"""Reference SQL statements that define the expected query results."""

import re
from importlib.resources import files

_SQL_DIR = files("pedalcast.queries") / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` with includes expanded, to run on views named after the datasets."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
