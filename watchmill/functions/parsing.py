"""Strict parsers for numbers, flags, dates and timestamps. Bad input yields null, never an error.

Spark's casts accept values that are invalid in the sources (``inf``, ``12d``, ``2025-3``), so each
parser validates the format first and relies on the cast only for calendar and range checks.
"""

from collections.abc import Iterable

from watchmill.functions.sql import literal

NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"
FRACTION_PATTERN = r"\.\d{1,6}"
OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return rf"IF({text} RLIKE r'^{pattern}\z', {value}, NULL)"


def to_number(text: str) -> str:
    """Parse a finite double."""
    value = f"try_cast({text} AS DOUBLE)"
    return _if_matches(
        text, NUMBER_PATTERN, f"IF(abs({value}) < double('inf'), {value}, NULL)"
    )


def to_decimal(text: str, within: tuple[int, int] | None = None) -> str:
    """Parse a ``decimal(10,2)``, rounding ties away from zero.

    The result is null on overflow, or if the unrounded value is outside the ``within`` bounds.
    """
    number = f"try_cast({text} AS DOUBLE)"
    # Rounding a value such as 1e-999999999 as a decimal would take gigabytes of memory.
    value = f"try_cast(IF(abs({number}) < 0.001, '0', {text}) AS DECIMAL(10,2))"
    if within:
        value = f"IF({number} BETWEEN {within[0]} AND {within[1]}, {value}, NULL)"
    return _if_matches(text, NUMBER_PATTERN, value)


def to_flag(text: str, true_values: Iterable[str], false_values: Iterable[str]) -> str:
    """Map the given lowercase values to 1 or 0, matching case-insensitively; null otherwise."""
    map_entries = [f"{literal(token)}, 1" for token in true_values]
    map_entries += [f"{literal(token)}, 0" for token in false_values]
    return f"try_element_at(map({', '.join(map_entries)}), lower({text}))"


def to_date(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` date."""
    return _if_matches(text, DATE_PATTERN, f"try_cast({text} AS DATE)")


def to_timestamp(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` timestamp."""
    return _if_matches(
        text, f"{DATE_PATTERN} {TIME_PATTERN}", f"try_cast({text} AS TIMESTAMP_NTZ)"
    )


def to_utc_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp to UTC. Fractional seconds and the zone offset are optional."""
    pattern = (
        f"({DATE_PATTERN}T{TIME_PATTERN}(?:{FRACTION_PATTERN})?)(?:Z|{OFFSET_PATTERN})?"
    )
    local_timestamp = (
        rf"try_cast(regexp_extract({text}, r'^{pattern}\z') AS TIMESTAMP_NTZ)"
    )
    offset = f"""
        IF(endswith({text}, '+00:00') OR substr({text}, -6, 1) NOT IN ('+', '-'), INTERVAL 0 HOURS,
           try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE))
    """
    return f"({local_timestamp} - {offset})"
