import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    generate_text,
    replace_random_words,
)
from watchmill.llm import queries, repeats
from watchmill.llm.arrays import lengths_to_offsets
from watchmill.llm.repeats import remove_repeats
from watchmill.llm.segments import split_into_segments
from watchmill.llm.suffix_sorting import build_suffix_arrays
from watchmill.llm.tables import read_table


def brute_force_remove_repeats(texts: dict, window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(text[start : start + window])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


@given(st.lists(st.lists(st.integers(1, 3), max_size=60), min_size=1, max_size=6))
@trials(deadline=None, database=None, max_examples=300)
def test_suffix_arrays_match_naive_sort(sequences):
    texts = [[*sequence, 0] for sequence in sequences]
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for offset, text in zip(offsets, texts, strict=False)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert build_suffix_arrays(np.concatenate(texts), offsets).tolist() == expected


@pytest.mark.parametrize("group_segments", [3, 1000])
def test_remove_repeats_matches_brute_force(docs_of, group_segments, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_PER_PIECE", 5000)
    base_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    texts = {n: replace_random_words(base_text, n, n % 12) for n in range(60)}
    texts |= {
        n: f"{generate_text(n, n % 30)} {passage} {generate_text(-n, n % 7)}"
        for n in range(100, 180)
    }
    texts |= {
        -3: "ab" * 400,
        200: "a" * 101,
        201: "a" * 100,
        202: "a" * 99,
        203: passage * 3,
    }
    texts |= {
        204: generate_text(3, 20_000) + generate_text(3, 900),
        205: base_text[:60],
        206: base_text[60:120],
    }
    result_df = remove_repeats(
        docs_of([*texts.items(), *EDGE_CASE_ROWS]), group_segments=group_segments
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_remove_repeats(
        texts | EDGE_CASE_DOCUMENTS, 100
    )


@pytest.mark.parametrize("window", [1, 11])
def test_short_windows_on_binary_alphabet_match_brute_force(
    docs_of, window, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(repeats, "BYTES_PER_SORT", 500)
    rng = random.Random(window)
    texts = {n: "".join(rng.choices("a\0", k=rng.randrange(60))) for n in range(50)}
    actual = remove_repeats(
        docs_of(texts.items()), window, group_segments=1000
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_remove_repeats(texts, window)


def test_passage_shared_by_all_documents_does_not_skew_anchors():
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(n, 30)} {passage} {generate_text(n + 5000, 30)}".encode()
        for n in range(1, 2001)
    ]
    batch = pa.record_batch(
        {"doc_id": range(2000), "start": [0] * 2000, "content": texts}
    )

    def get_max_group_size(skew_threshold: int) -> int:
        anchors = split_into_segments(batch, 100, 25, skew_threshold)[
            "anchor"
        ].to_numpy()
        return np.unique(anchors, return_counts=True)[1].max()

    assert get_max_group_size(10**9) > 1000
    assert get_max_group_size(64) <= 64


def test_finds_all_repeats_when_anchors_are_skewed_in_only_some_batches(
    docs_of, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "12"})
    rng = random.Random(0)
    passage = generate_text(0, 12)
    texts = {
        n: " ".join(
            [
                generate_text(rng.randrange(1, 40), 25),
                passage,
                generate_text(rng.randrange(40, 44), 25),
            ]
        )
        for n in rng.sample(range(300), 100)
    }
    texts = {n: generate_text(1000 + n, 40) for n in range(300)} | texts
    actual = remove_repeats(docs_of(texts.items()), group_segments=4).collect()
    assert sorted(map(tuple, actual)) == brute_force_remove_repeats(texts, 100)


def test_empty_input_returns_no_rows(docs_of):
    assert remove_repeats(docs_of([])).collect() == []


def test_sample_data_matches_brute_force(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(texts, 100)
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample).collect()))
        == expected
    )
