"""Render Python values as SQL literals. Settings are interpolated into expressions only through these functions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

Scalar = str | int | date | datetime | None


def literal(value: Scalar) -> str:
    """Render a value as a SQL literal, quoting and escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def id_literal(value: int | None) -> str:
    """Render an id as a bigint literal, or as a typed null if it is None."""
    return f"CAST({literal(value)} AS bigint)"


def is_in(column: str, values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate that tests the column against the given values."""
    return f"{column} IN ({', '.join(map(literal, values))})"
