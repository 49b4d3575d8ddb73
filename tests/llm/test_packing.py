import math
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, generate_text
from watchmill.llm import cutting_stock, queries, tokenizing
from watchmill.llm.packing import assemble_sequences, pack_documents
from watchmill.llm.settings import tokenizer_file
from watchmill.llm.tables import read_table

EDGE_CASE_TEXT = (
    "It's  ΟΔΟΣ e\u0301 \u0301x İ\u00a0a\u2003b <|endoftext|>y 12.5% 😀\x1f\x00 \v'S"
)


def encode_texts(texts: dict) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    )
    return {
        key: [*encoding.ids, 2] for key, encoding in zip(texts, encodings, strict=True)
    }


def sequence_lengths(chunks: list, max_tokens: int) -> list[int]:
    """Return sequence lengths, asserting contiguous IDs and offsets and the ``max_tokens`` limit."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = []
    for sequence_chunks in sequences.values():
        *offsets, length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and length <= max_tokens
        lengths.append(length)
    return lengths


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1))
@trials(deadline=None, database=None)
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    widths, demand = np.array(sorted(histogram.items())).T
    plan = cutting_stock.solve(widths, demand, 40)
    assert all(pattern @ widths <= 40 for pattern, _ in plan)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()


def test_column_generation_outperforms_first_fit_decreasing():
    # On this input, first-fit decreasing needs 11 bins for every 9 in the optimal packing.
    widths = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert sum(count for _, count in cutting_stock.solve(widths, demand, 100)) == 900


def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 60)
    encoder = tokenizing.WordEncoder(Path(tokenizer_file()).read_text("utf-8"))
    for seed in range(3):
        texts = ["", generate_text(seed, 80), EDGE_CASE_TEXT, " ", generate_text(0, 10)]
        expected = [
            token_ids[:-1]
            for token_ids in encode_texts(dict(enumerate(texts))).values()
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@pytest.mark.parametrize("by_word", [False, True])
def test_documents_round_trip_through_packed_sequences(docs_of, by_word):
    texts = {n: generate_text(n, 3 * n) for n in range(40)} | {
        50: EDGE_CASE_TEXT,
        51: generate_text(1, 20_000),
    }
    packed_df = pack_documents(
        docs_of([*texts.items(), *EDGE_CASE_ROWS]), tokenizer_file(), 2, 100, by_word
    )
    chunks = packed_df.orderBy("doc_id", "start").collect()
    sequence_lengths(chunks, 100)
    sequences = {}
    for row in assemble_sequences(packed_df, 100, pad_id=7).collect():
        sequences[row.sequence_id] = np.frombuffer(row.ids, "<u4").tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert sequences[row.sequence_id][row.n_tokens :] == [7] * padding
    reconstructed = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert reconstructed == encode_texts(texts | EDGE_CASE_DOCUMENTS)


def test_empty_input_returns_no_chunks(docs_of):
    assert pack_documents(docs_of([]), tokenizer_file(), 2, 100).count() == 0


def test_packs_all_sample_tokens_with_little_padding(spark, sample):
    token_ids = encode_texts(
        dict(read_table(spark, sample, "documents").select("doc_id", "text").collect())
    )
    chunks = queries.packed_pieces(spark, sample).collect()
    for chunk in chunks:
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_tokens),
            len(token_ids[chunk.doc_id]),
        )
    lengths = sequence_lengths(chunks, 4096)
    assert sum(lengths) == sum(map(len, token_ids.values()))
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
