"""String cleaning: null handling, whitespace trimming and value standardisation."""

from collections.abc import Iterable, Mapping

from watchmill.functions.sql import is_one_of, literal

# Missing-value tokens that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null. Matching is exact, so ``' NA'`` is preserved."""
    length_check = f"octet_length({text}) <= {max(map(len, MISSING_TOKENS))}"
    return f"IF({length_check} AND {is_one_of(text, MISSING_TOKENS)}, NULL, {text})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace from ``text``.

    Trimming by a character set is slow, so skip strings that start and end with visible ASCII.
    """
    is_trimmed = f"{text} BETWEEN '!' AND '~' AND substr(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def standardise_spelling(
    text: str,
    canonical_values: Iterable[str],
    aliases: Mapping[str, str] | None = None,
    otherwise: str | None = None,
) -> str:
    """Map ``text`` to its canonical value, matching values and aliases case-insensitively.

    Unmatched values become ``otherwise`` if it is provided, and are left unchanged if not.
    """
    lookup = {value: value for value in canonical_values} | dict(aliases or {})
    map_entries = ", ".join(
        f"{literal(old.upper())}, {literal(new)}" for old, new in lookup.items()
    )
    fallback = text if otherwise is None else literal(otherwise)
    return f"coalesce(try_element_at(map({map_entries}), upper({text})), {fallback})"
