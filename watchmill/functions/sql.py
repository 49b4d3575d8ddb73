"""Helpers for building SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark expands ${...} even inside string literals.
ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for DataFrame methods that don't accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of aliased select expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def literal(value: str | date | datetime) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        return f"TIMESTAMP_NTZ'{utc.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"'{value.translate(ESCAPES)}'"


def is_one_of(expression: str, values: Iterable[str]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})"
