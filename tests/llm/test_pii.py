"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from watchmill.llm import queries
from watchmill.llm.boosting import fit_boosted_trees
from watchmill.llm.pii import fit_pii_model
from watchmill.llm.pii_examples import generate_synthetic_examples
from watchmill.llm.tables import read_table


def find_expected_rule_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        weighted = (
            d * (1 + pos % 2) for pos, d in enumerate(reversed(extract_digits(value)))
        )
        luhn_checksum = sum(sum(divmod(d, 10)) for d in weighted)
        return 16 <= len(extract_digits(value)) <= 19 and luhn_checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_boosted_tree_sql_matches_python_logits(frame):
    features = np.random.default_rng(0).integers(6, size=(300, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 1)
    trees = fit_boosted_trees(features, labels.astype(float))
    assert ((trees.logits(features) > 0) == labels).all()
    features_df = frame("f array<int>", [(row,) for row in features.tolist()])
    logits = [logit for (logit,) in features_df.selectExpr(trees.sql("f")).collect()]
    assert logits == pytest.approx(trees.logits(features))


def test_rule_based_spans_match_reference_regexes(docs_of, model):
    fragments = "a@b.c _x@y.z.de @ . . - + ( ) 😀 é 1.2.3.4 0255 256 4111111111111111 +49 555 7".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=n % 40)) for n in range(500)
    ]
    texts.append(" ".join(texts))
    spans_by_doc = dict(
        model.find(docs_of(enumerate(texts))).select("doc_id", "spans").collect()
    )
    for doc_id, text in enumerate(texts):
        rule_spans = [
            (s.kind, s.start, s.end) for s in spans_by_doc[doc_id] if s.certain
        ]
        assert rule_spans == find_expected_rule_spans(text)


def test_classifies_ambiguous_spans_by_format_and_context(docs_of, model):
    digest = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    redactions = {
        "😀 write to ñandú.7@mail.example.com today": "😀 write to [EMAIL] today",
        "ask jo [at] example [dot] org": "ask [EMAIL]",
        "paid with 9807915762804491 then": "paid with [CARD] then",
        "call 5550104477 or (202) 555-0142.": "call [PHONE] or [PHONE].",
        "+1 (826) 555-4081 190.137.223.204 next": "[PHONE] [IP] next",
        f'token = "{digest}" here': 'token = "[SECRET]" here',
        "born on 1984-03-12, SSN 078-05-1120": "born on [BIRTH_DATE], SSN [NATIONAL_ID]",
        "to DE89 3704 0044 0532 0130 00 from 2001:db8::8a2e": "to [ACCOUNT] from [IP]",
    }
    non_pii_texts = [
        "order 9807915762804491 has shipped",
        f"commit {digest} fixed it",
        "released on 1984-03-12 at 12:30:45, 1990-2020",
        "Licensed under the Apache License, Version 2.0.",
        "pi is 3.14159265 and 12 345 678 people agree",
        generate_text(1, 300),
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    redacted = sorted(model.redact(docs_of(enumerate(expected))).collect())
    assert [row.text for row in redacted] == list(expected.values())


def test_accuracy_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 7000).offset(6000)
    predictions = model.find(held_out_df.withColumnRenamed("spans", "truth"))
    # Rule-based spans are accepted regardless of the model's score, so they don't test its accuracy.
    predictions = predictions.filter("NOT exists(spans, s -> s.certain)").collect()
    assert np.mean([bool(row.spans) == bool(row.truth) for row in predictions]) > 0.97


def test_handles_edge_cases_and_very_long_texts(docs_of, model):
    non_pii_rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 200_000 + " 1"),
        (2, "1" * 200_000),
        (3, "1 " * 100_000),
    ]
    rows = model.redact(docs_of([*non_pii_rows, (4, "é a@b.cd " * 20_000)])).collect()
    expected = [*non_pii_rows, (4, "é [EMAIL] " * 20_000)]
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert model.find(docs_of([(1, None)])).first().spans == []
    assert model.find(docs_of([])).collect() == []


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_pii_model(generate_synthetic_examples(spark, 0))


def test_sample_span_hashes_and_counts_match_reference(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_expected_rule_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
