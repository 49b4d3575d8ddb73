"""Synthetic annotated sentences for training the PII model when no labelled data is available."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.functions.sql import literal
from watchmill.llm.pii_candidates import CONTEXT_KEYWORDS

# Each placeholder in a template is replaced with one random character from its alphabet.
PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
NO_KEYWORD = ("",)
NON_PII_KEYWORDS = CONTEXT_KEYWORDS["trade"] + CONTEXT_KEYWORDS["software"]

EMAIL_TEMPLATES = (
    "~~~~.##@~~~~#.~~~~~.com",
    "é~~ñ~@~~~.org",
    "~~~~ [at] ~~~~ [dot] net",
    "~~(at)~~~~~.de",
)
CARD_TEMPLATES = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
PHONE_TEMPLATES = (
    "+# (###) ###-####",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+## ## #### ####",
)
BARE_NUMBER_TEMPLATES = ("#" * 7, "#" * 10, "#" * 11, "### ####", "0### ######")
NUMERIC_TEMPLATES = ("#" * 9, "## ### ###", "1#.###.###", "19##-20##", "### ### ###")
DATE_TEMPLATES = ("19##-0#-1#", "1#/0#/19##", "2#.0#.20##")
DIGEST_TEMPLATES = ("%" * 32, "%" * 40, "&" * 40, "%" * 64, "*" * 24, "*" * 36)

# Each spec is (PII kind or None for non-PII, value templates, keywords that may precede the value).
EXAMPLE_SPECS = (
    ("email", EMAIL_TEMPLATES, NO_KEYWORD),
    (None, ("~~~~é@2x.png", "~~~~~@#.#.##", "~~~ @ #.##"), NO_KEYWORD),
    (
        "ip",
        (":".join(["%%%%"] * 8), "2001:db8::%%%%", "fe80::%%%:%%%%:%%%%"),
        NO_KEYWORD,
    ),
    (None, ("1#:##:##", "#:##:##", "##:##:##:##"), NO_KEYWORD),
    ("card", CARD_TEMPLATES, NO_KEYWORD),
    ("card", (*CARD_TEMPLATES, "#" * 13, "#" * 15, "#" * 19), CONTEXT_KEYWORDS["card"]),
    (
        None,
        (*CARD_TEMPLATES, "###-###-####", "###-##-####", "^^############"),
        NON_PII_KEYWORDS,
    ),
    (
        None,
        ("978##########", "#" * 14, "#" * 18, "0." + "#" * 16, "#.########"),
        NO_KEYWORD,
    ),
    ("phone", (*PHONE_TEMPLATES, "0# ## ## ## ##", "+#-###-###-####"), NO_KEYWORD),
    ("phone", PHONE_TEMPLATES + BARE_NUMBER_TEMPLATES, CONTEXT_KEYWORDS["phone"]),
    (None, BARE_NUMBER_TEMPLATES + NUMERIC_TEMPLATES, NO_KEYWORD),
    (
        None,
        ("3##.###.4##.###", "#.##.9##.####", "# ## ## ### #", "978-#-###-#####-#"),
        NO_KEYWORD,
    ),
    (None, tuple(" ".join("#" * count) for count in (7, 10, 12, 15, 26)), NO_KEYWORD),
    (None, BARE_NUMBER_TEMPLATES + DATE_TEMPLATES + DIGEST_TEMPLATES, NON_PII_KEYWORDS),
    ("national_id", ("###-##-####",), NO_KEYWORD),
    (
        "national_id",
        ("###-##-####", "### ## ####", "#" * 9),
        CONTEXT_KEYWORDS["national_id"],
    ),
    (
        "account",
        ("^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14),
        NO_KEYWORD + CONTEXT_KEYWORDS["account"],
    ),
    ("birth_date", DATE_TEMPLATES, CONTEXT_KEYWORDS["birth_date"]),
    (None, DATE_TEMPLATES + DIGEST_TEMPLATES, NO_KEYWORD),
    ("secret", DIGEST_TEMPLATES, CONTEXT_KEYWORDS["secret"]),
    ("secret", ("sk-" + "*" * 32, "ghp_" + "*" * 36, "AKIA" + "^^^#" * 4), NO_KEYWORD),
    (
        None,
        ("~~~~~-~~~~~~-~~~~-20##", "%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12),
        NO_KEYWORD,
    ),
)
PREFIX_TEMPLATES = (
    "",
    "~~~ ~~~~~ ",
    "^~~~~, ~~ ",
    "~~~~.\n",
    "^^^^!! ",
    "~~ | ",
    "~~~~~: ",
    "~~ ## ~ ",
)
SEPARATORS = (" ", ": ", ' = "', "=", " number ", " is ")
SUFFIX_TEMPLATES = (
    "",
    " ~~~~ ~~~",
    ". ^~~~",
    '" ~~',
    ", ~~~~~",
    "!! ^^",
    "\n^~~",
    " ###.##.#.## ~~",
)


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans``, with one PII value or hard negative per row."""
    spec_structs = ", ".join(
        f"named_struct('kind', {literal(kind) if kind else 'NULL'}, "
        f"'format', {_random_choice_expr(templates, 'format')}, 'cue', {_random_choice_expr(keywords, 'cue')})"
        for kind, templates, keywords in EXAMPLE_SPECS
    )
    specs = spark.range(num_rows).selectExpr(
        "id", f"array({spec_structs})[int(id % {len(EXAMPLE_SPECS)})] AS c"
    )
    keyword_expr = (
        f"IF(c.cue = '', '', concat(c.cue, {_random_choice_expr(SEPARATORS, 'joint')}))"
    )
    parts = specs.selectExpr(
        "c.kind",
        f"concat({_filled(_random_choice_expr(PREFIX_TEMPLATES, 'opening'), 'opening')}, {keyword_expr}) AS opening",
        f"{_filled('c.format', 'value')} AS value",
        f"{_filled(_random_choice_expr(SUFFIX_TEMPLATES, 'closing'), 'closing')} AS closing",
    )
    span = "named_struct('start', length(opening), 'end', length(opening || value), 'kind', kind)"
    return parts.selectExpr(
        "concat(opening, value, closing) AS text",
        f"IF(kind IS NULL, array(), array({span})) AS spans",
    )


def _random_choice_expr(options: tuple[str, ...], salt: str) -> str:
    index_expr = f"int(pmod(xxhash64(id, {literal(salt)}), {len(options)}))"
    return f"array({', '.join(map(literal, options))})[{index_expr}]"


def _filled(template: str, salt: str) -> str:
    hash_expr = f"xxhash64(id, i, {literal(salt)})"
    when_clauses = " ".join(
        f"WHEN {literal(placeholder)} THEN substring('{chars}', pmod({hash_expr}, {len(chars)}) + 1, 1)"
        for placeholder, chars in PLACEHOLDER_ALPHABETS.items()
    )
    return f"array_join(transform(split({template}, ''), (s, i) -> CASE s {when_clauses} ELSE s END), '')"
