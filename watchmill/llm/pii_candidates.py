"""SQL expressions for high-confidence PII matches, high-recall candidates and their features.

Patterns use possessive quantifiers and lookbehinds, so long runs of letters or digits are scanned
in linear time without overflowing the stack.
"""

from watchmill.functions.sql import literal
from watchmill.llm.span_sql import let, matches

# Every pattern below requires one of these characters, so plain prose can skip all other scans.
PREFILTER_PATTERN = r"[0-9@:\[(]"

_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOTTED_QUAD = literal(rf"^{_OCTET}(\.{_OCTET}){{3}}$")
_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_PASSES_LUHN = """aggregate(
    transform(
        split(reverse(digits), ''),
        (d, i) -> IF(i % 2 = 0, ascii(d), ascii(translate(d, '123456789', '246813579'))) - 48),
    0, (a, b) -> a + b) % 10 = 0"""

# Maps each kind to a pattern and a SQL predicate on ``span`` and ``digits`` that validates a match.
HIGH_CONFIDENCE_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", f"span.value RLIKE {_DOTTED_QUAD}"),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"length(digits) BETWEEN 16 AND 19 AND {_PASSES_LUHN}",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"),
}

# High-recall patterns. Their matches may overlap and must be confirmed by the model.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?i)(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[\p{L}0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\p{L}0-9-]++)++",
    ),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
    ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
    ),
    ("phone", r"(?<![\w+])\+?[0-9](?:[ ./-]?[0-9]){6,14}+(?!\w)"),
    ("national_id", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    (
        "account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    (
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?![0-9])",
    ),
    ("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"),
)
PII_KINDS = tuple(
    dict.fromkeys([*HIGH_CONFIDENCE_RULES, *(kind for kind, _ in CANDIDATE_PATTERNS)])
)

# Keywords that suggest a value's kind when they directly precede it.
CONTEXT_KEYWORDS = {
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "national_id": ("ssn", "social security", "tax id", "passport"),
    "account": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": ("born", "dob", "birthday", "date of birth", "geboren", "naissance"),
    "secret": ("token", "key", "api_key", "secret", "password", "bearer"),
    "trade": ("order", "invoice", "isbn", "tracking", "serial", "sku", "total", "part"),
    "software": ("version", "commit", "sha1", "checksum", "build", "timestamp", "uuid"),
}

# Format features: the number of matches of each pattern in a value.
_COUNT_FEATURE_PATTERNS = (
    *(
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        "[g-zG-Z]",
        "[0-9]+",
        "[0-9]{4}",
        " ",
        "[.]",
        "-",
        ":",
        "[(]",
    ),
    *("^[+]", "^0", "^[0-9]{1,2}[ .][0-9]{3}[ .][0-9]{3}", "^(?:[a-z]{2,4}[_-]|AKIA)"),
    r"[.](?:png|jpg|js|[0-9]+)$",
)
# Context features: patterns for the text immediately before and after a value.
_ADJACENT_CONTEXT_PATTERNS = {
    "before": (r"\w$", r"[0-9][ .,:-]$", r"[=:] ?[\"']?$", r"[$€£#/] ?$"),
    "after": (
        r"^\w",
        r"^[.,:-][0-9]",
        r"^ [0-9]",
        r"(?i)^ ?(?:usd|eur|km|kg|ms|bytes)\b",
    ),
}


def find_high_confidence_spans(text: str) -> str:
    """Build SQL for valid ``HIGH_CONFIDENCE_RULES`` matches, without retrying invalid ones shortened."""
    validated_matches = (
        f"filter({matches(text, kind, pattern)}, span -> {let(predicate, digits=_DIGITS)})"
        for kind, (pattern, predicate) in HIGH_CONFIDENCE_RULES.items()
    )
    return f"concat({', '.join(validated_matches)})"


def find_candidate_spans(text: str) -> str:
    return f"concat({', '.join(matches(text, kind, pattern) for kind, pattern in CANDIDATE_PATTERNS)})"


def span_features() -> str:
    """Build SQL for the integer array of format and context features of the candidate ``span``."""
    keyword_patterns = (
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\W+(?:number|no|is|on|at))?\W{{0,5}}$"
        for keywords in CONTEXT_KEYWORDS.values()
    )
    predicates = [
        *(f"span.kind = {literal(kind)}" for kind in PII_KINDS),
        f"length(digits) BETWEEN 13 AND 19 AND {_PASSES_LUHN}",
        *(f"span.before RLIKE {literal(pattern)}" for pattern in keyword_patterns),
        *(
            f"span.{side} RLIKE {literal(pattern)}"
            for side, patterns in _ADJACENT_CONTEXT_PATTERNS.items()
            for pattern in patterns
        ),
    ]
    counts = (
        f"size(regexp_extract_all(span.value, {literal(p)}, 0))"
        for p in _COUNT_FEATURE_PATTERNS
    )
    features = [
        "length(span.value)",
        *counts,
        *(f"int({predicate})" for predicate in predicates),
    ]
    return let(f"array({', '.join(features)})", digits=_DIGITS)
