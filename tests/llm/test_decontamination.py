import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from watchmill.llm import qgram_filter, queries
from watchmill.llm.decontamination import drop_contaminated, find_leaks
from watchmill.llm.qgram_filter import MatchRule, PassageIndex
from watchmill.llm.tables import read_table

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for col, char in enumerate(text):
            costs.append(
                min(
                    prev_costs[col] + (char != passage_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def add_typos(text: str, rng: random.Random, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "y"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("seed", range(4))
def test_qgram_filter_matches_brute_force_alignment(seed, monkeypatch):
    monkeypatch.setattr(qgram_filter, "HITS_PER_STEP", 300 if seed % 2 else 10**6)
    rng = random.Random(seed)
    rule = MatchRule(30, 7, 15, 4, 12)

    def random_string(num_chars):
        return "".join(rng.choices("abcé", k=num_chars))

    items = [random_string(length) for length in (12, 19, 30, 31, 55)] + ["ab" * 20]
    texts = [
        random_string(rng.randrange(3) * 9)
        + add_typos(item, rng, rng.randrange(8))[rng.randrange(4) :]
        for item in items * 8
    ]
    texts += ["", items[2][:15], items[2][15:]]
    expected, actual = {}, {}
    for item_idx, item in enumerate(items):
        size = min(len(item), rule.passage_chars)
        starts = [*range(0, len(item) - size, rule.stride), len(item) - size]
        for text_idx, text in enumerate(texts):
            edits = min(
                substring_edit_distance(item[start : start + size], text)
                for start in starts
            )
            if edits <= rule.edit_budget(size):
                expected[text_idx, item_idx] = edits
    for text_idx, item_idx, edits, *_ in PassageIndex(items, rule).matches(texts):
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    assert actual == expected and len(expected) > 15


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_detects_exact_and_fuzzy_leaks_and_keeps_clean_rows(
    docs_of, frame, block_chars
):
    first_item = generate_text(1, 40)
    second_item = generate_text(2, 40)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, None),
        (4, ""),
        (None, "said twice"),
    ]
    contaminated_rows = [
        (1, f"😀 {first_item} {generate_text(3, 50)}"),
        (2, generate_text(4, 60_000) + " " + second_item.upper().replace(" ", "!!\n")),
        (3, add_typos(first_item, random.Random(0), 15)),
        (4, f"{generate_text(5, 30)} {second_item[60:160]} {generate_text(6, 30)}"),
    ]
    clean_rows = [(5, generate_text(7, 500)), (6, first_item[:40]), *EDGE_CASE_ROWS]
    docs_df = docs_of(contaminated_rows + clean_rows)
    benchmark_df = frame(BENCHMARK_SCHEMA, items)
    leaks = sorted(find_leaks(docs_df, benchmark_df, block_chars=block_chars).collect())
    assert [leak[:2] for leak in leaks] == [(1, 1), (2, 2), (3, 1), (4, 2)]
    assert (leaks[0].edits, leaks[0].match_start) == (0, 2)
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


def test_empty_input_returns_no_leaks(docs_of, frame):
    assert (
        find_leaks(docs_of(EDGE_CASE_ROWS), frame(BENCHMARK_SCHEMA, [])).collect() == []
    )
    assert (
        find_leaks(
            docs_of([]), frame(BENCHMARK_SCHEMA, [(1, generate_text(1, 30))])
        ).collect()
        == []
    )


def test_reports_all_verbatim_leaks_in_sample_data(spark, sample):
    docs, items = (
        read_table(spark, sample, name).collect() for name in ("documents", "benchmark")
    )
    verbatim_matches = {
        (d.doc_id, i.item_id)
        for d in docs
        for i in items
        if i.text.lower() in d.text.lower()
    }
    assert {
        leak[:2] for leak in queries.benchmark_leaks(spark, sample).collect()
    } == verbatim_matches
