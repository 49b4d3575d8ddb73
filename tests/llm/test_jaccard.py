import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, query_duckdb, collect_rows
from watchmill.llm import jaccard, queries
from watchmill.llm.components import connected_components
from watchmill.llm.jaccard import jaccard_components
from watchmill.llm.shingles import compute_prefix_signatures
from watchmill.llm.workspace import workspace


def brute_force_components(texts: dict) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    )


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(percent):
    rng = random.Random(percent)
    for _ in range(400):
        overlap = rng.randint(1, 150)
        num_unshared = overlap * 100 // percent - overlap
        num_left_only = rng.randint(0, num_unshared)
        tokens = np.array(rng.sample(range(10**9), overlap + num_unshared), np.uint64)
        weights = [rng.random() ** 3 for _ in range(3)]
        counts = np.array(rng.choices([2, 100, 10**5], weights, k=len(tokens)))
        left, right = (
            compute_prefix_signatures(
                tokens[subset], counts[subset], len(tokens[subset]), percent
            )
            for subset in (slice(num_left_only + overlap), slice(num_left_only, None))
        )
        assert any(
            min(left[s], right[s]) >= overlap for s in left.keys() & right.keys()
        )


def test_single_shared_frequent_token_produces_no_shared_signature():
    counts = np.array([100] + [200] * 99)
    left, right = (
        np.array([0, *range(start, start + 99)], np.uint64) for start in (1, 100)
    )
    signatures = [
        compute_prefix_signatures(tokens, counts, 100, 75).keys()
        for tokens in (left, right)
    ]
    assert signatures[0] and not signatures[0] & signatures[1]


@pytest.mark.parametrize("links_per_task", [12, 1000])
def test_path_and_star_graphs_each_form_one_component(spark, frame, links_per_task):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((200, n) for n in range(100, 150)),
        (7, 7),
    ]
    duplicated_edges_df = frame("a long, b long", edges * 2)
    with workspace(spark) as ws:
        roots = connected_components(
            duplicated_edges_df, 2 * len(edges), ws, links_per_task
        ).collect()
    assert len(roots) == len(dict(roots))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
    assert dict(roots) == expected


@pytest.mark.parametrize("first_pivots", [1, jaccard.FIRST_PIVOTS])
def test_components_match_brute_force(docs_of, monkeypatch, first_pivots):
    monkeypatch.setattr(jaccard, "FIRST_PIVOTS", first_pivots)
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    # Variants of an omitted base text: some match directly, some only transitively, some not at all.
    texts = {n: replace_random_words(base_text, n, 1 + n % 5) for n in range(120)}
    texts |= {200: generate_text(3, 100)}
    for n in range(201, 208):
        texts[n] = replace_random_words(texts[n - 1], n, 2)
    texts |= {
        n: generate_text(4, 60) + " " + generate_text(n, n % 25)
        for n in range(300, 350)
    }
    texts |= dict.fromkeys(range(400, 500), generate_text(5, 50)) | {
        500: long_text,
        -5: replace_random_words(long_text, 0, 99),
    }
    texts |= {
        600: "Said\tTWICE",
        601: "É b",
        602: "é b",
        603: "",
        604: "a " * 9,
        605: "a " * 5,
    }
    texts |= {
        606: "a " * 4,
        700: "1 2 3 4 5 6 7 8",
        701: "1 2 3 4 5 6 7",
        702: "1 2 3 4 5 6",
    }
    actual = jaccard_components(docs_of([*texts.items(), *EDGE_CASE_ROWS])).collect()
    assert sorted(map(tuple, actual)) == brute_force_components(
        texts | EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_no_components(docs_of):
    assert jaccard_components(docs_of([])).collect() == []


def test_sample_data_matches_reference_sql(spark, sample):
    expected = query_duckdb(sample, queries.NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(
        collect_rows(queries.near_duplicate_classes(spark, sample)), expected
    )
