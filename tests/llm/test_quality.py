import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, VOCABULARY, generate_text
from watchmill.llm import queries
from watchmill.llm.network import best_temperature, fit_network, sigmoid
from watchmill.llm.quality import fit_quality_model
from watchmill.llm.tables import read_table
from watchmill.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_word_vectors

LABEL_SCHEMA = "doc_id long, quality int"


def generate_sample_text(doc_id: int) -> str:
    """Generate synthetic prose, deliberately corrupting every third document."""
    text = generate_text(doc_id, 40 + doc_id % 90)
    if doc_id % 3:
        return text
    return text.replace(" ", "### ") if doc_id % 2 else f"{VOCABULARY[doc_id]} " * 70


def test_words_with_same_context_have_same_vector(docs_of):
    lines = ["the cat sleeps", "the dog sleeps", "seven plus eight", "nine plus ten"]
    vectors = learn_word_vectors(docs_of(enumerate(lines)))
    cat, dog, plus = pool_word_vectors(pa.array(["cat", "dog", "plus"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and cat @ plus < 0.5


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000])
    assert ((network.probabilities(points[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(logits)
    assert best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_held_out_texts_and_scores_edge_cases(docs_of, frame):
    texts = [(n, generate_sample_text(n)) for n in range(400)] + [
        (401, generate_text(1, 50_000))
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    labels += [
        (None, 1),
        (5, None),
        (7, 9),
        (8, 1),
        (903, 1),
        (904, 1),
        (904, 0),
        (5000, 0),
    ]
    docs_df = docs_of(texts + EDGE_CASE_ROWS)
    model = fit_quality_model(docs_df, frame(LABEL_SCHEMA, labels), max_examples=250)
    scored_rows = docs_df.select("doc_id", model.score("text")).collect()
    assert len(scored_rows) == len(texts + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert sum((scores[n] >= 0.3) == (n % 3 > 0) for n in range(300, 400)) >= 98
    assert scores[900] == pytest.approx(scores[901]) == scores[902]


def test_score_defaults_to_one_half_without_labels(docs_of, frame):
    model = fit_quality_model(docs_of([]), frame(LABEL_SCHEMA, []))
    assert docs_of([]).select(model.score("text")).collect() == []
    assert {
        score
        for (score,) in docs_of(EDGE_CASE_ROWS).select(model.score("text")).collect()
    } == {0.5}


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = dict(
        read_table(spark, sample, "labels").select("doc_id", "quality").collect()
    )
    rows = queries.quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.9
