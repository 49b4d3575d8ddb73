"""Synthetic text data for the corpus tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ne su ta ré vi po ñu".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]

# Nulls, empty and whitespace-only text, a duplicate row, and an ID with conflicting texts.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "said twice"),
    (903, "said twice"),
    (904, "an earlier text"),
    (904, "one later text"),
]
# Expected result of applying ``deduplicate_by_id`` to EDGE_CASE_ROWS.
EDGE_CASE_DOCUMENTS = {
    900: None,
    901: "",
    902: " \n\t",
    903: "said twice",
    904: "an earlier text",
}


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    words = rng.choices(VOCABULARY, weights, k=num_words)
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)
