"""Helpers for formatting column names and literals in SQL expression strings.

A feature table has hundreds of columns. Passing Spark one SQL string per column is much faster
than building the same expression tree node by node from Python.
"""

import re
from datetime import date


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a category level as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"cannot use a {type(value).__name__} as a level")


def format_level_name(level: object) -> str:
    """Format a category level for a column name, e.g. -3 as ``m3``, 2.0 as ``2`` and A as ``a``."""
    if level is None:
        return "null"
    if isinstance(level, float) and level.is_integer():
        level = int(level)
    return re.sub(r"\W", "_", re.sub(r"^-", "m", str(level).lower()))
