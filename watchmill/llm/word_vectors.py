"""Learn word vectors by random indexing and pool them into document features.

Every word has two fixed, sparse, random index vectors, for left and right context. A word's vector
is the sum of its neighbours' index vectors over the corpus, so words in similar contexts get similar
vectors. Words are hashed to a fixed number of slots, which bounds the table at any corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.llm.arrays import (
    WHITE_SPACE,
    SubstringHashes,
    flatten_texts,
    splitmix64,
    slices_by_size,
    tokens_by_class,
)
from watchmill.llm.tables import collect_as_numpy

SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
DIMENSIONS = 32
POOLED_DIMENSIONS = 2 * DIMENSIONS + 4
# Upweight the few repetition features so the many means and standard deviations don't dominate.
POOLED_WEIGHTS = np.array([0.5] * 2 * DIMENSIONS + [2, 2, 2, 0.5])
TEXT_BYTES_PER_BATCH = 2 << 20

# Alphanumeric runs count as words. So do runs of other symbols, which are a strong quality signal.
BYTE_CLASSES = np.array(
    [1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8
)
BYTE_CLASSES[WHITE_SPACE] = 0


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn one unit vector per word slot from the full corpus. Unused slots are zero.

    Vectors are centred by subtracting the expected sum for average neighbours, leaving only the
    word-specific signal.
    """
    sum_cols = ["neighbours", *(f"d{dimension}" for dimension in range(DIMENSIONS))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SLOTS, 1 + DIMENSIONS), np.int64)
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], TEXT_BYTES_PER_BATCH):
                _add_contexts(sums, *_hash_words_to_slots(batch["text"][row_slice]))
        used_slots = np.flatnonzero(sums[:, 0])
        yield pa.record_batch([used_slots, *sums[used_slots].T], ["slot", *sum_cols])

    schema = ", ".join(f"{name} long" for name in ["slot", *sum_cols])
    partial_sums_df = docs.select("text").mapInArrow(aggregate_partition, schema)
    totals_df = partial_sums_df.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    totals = collect_as_numpy(totals_df, "slot")
    sums = np.zeros((SLOTS, 1 + DIMENSIONS))
    for column, name in enumerate(sum_cols):
        sums[totals["slot"], column] = totals.pop(name)
    neighbour_counts = sums[:, :1]
    context_sums = sums[:, 1:]
    centred = context_sums - neighbour_counts * context_sums.sum(axis=0) / max(
        neighbour_counts.sum(), 1
    )
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return (centred / np.maximum(norms, 1e-9)).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into one feature row. Texts without words get all zeros.

    The features are the mean and standard deviation, the norm of the mean and the word similarity
    at lags 1 and 2 (these three are high for repetitive text), and ``log1p`` of the word count.
    """
    pooled = np.zeros((len(texts), POOLED_DIMENSIONS))
    for row_slice in slices_by_size(texts, TEXT_BYTES_PER_BATCH):
        slots, offsets = _hash_words_to_slots(texts[row_slice])
        for row, start, end in zip(
            pooled[row_slice], offsets[:-1], offsets[1:], strict=True
        ):
            if num_words := end - start:
                word_vectors = vectors.take(slots[start:end], axis=0)
                mean = np.einsum("ij->j", word_vectors) / num_words
                variance = (
                    np.einsum("ij,ij->j", word_vectors, word_vectors) / num_words
                    - mean**2
                )
                similarities = [
                    np.vdot(word_vectors[lag:], word_vectors[:-lag]) / num_words
                    for lag in (1, 2)
                ]
                row[:DIMENSIONS] = mean
                row[DIMENSIONS:-4] = np.sqrt(np.maximum(variance, 0))
                row[-4:] = np.sqrt(mean @ mean), *similarities, np.log1p(num_words)
    return pooled


def _hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word slots and each text's offsets into it."""
    text_bytes, offsets = flatten_texts(texts)
    starts, ends = tokens_by_class(BYTE_CLASSES[text_bytes], offsets)
    slots = splitmix64(SubstringHashes(text_bytes)(starts, ends)) >> (64 - SLOT_BITS)
    return slots.astype(np.int64), np.searchsorted(starts, offsets)


def _add_contexts(sums: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> None:
    """Add each word's neighbour count and neighbour index vectors to its row of ``sums``."""
    has_previous = np.ones(len(slots) + 1, bool)
    has_previous[offsets] = False
    right_indices = np.flatnonzero(has_previous)
    left = slots[right_indices - 1]
    right = slots[right_indices]
    # An index vector is +1 in one dimension and -1 in another; these are their column indices.
    columns = 1 + np.random.default_rng(0).integers(DIMENSIONS, size=(2, 2, SLOTS))
    flat_sums = sums.reshape(-1)
    for words, neighbours, (plus_cols, minus_cols) in zip(
        (left, right), (right, left), columns, strict=True
    ):
        row_offsets = words * sums.shape[1]
        np.add.at(flat_sums, row_offsets, 1)
        np.add.at(flat_sums, row_offsets + plus_cols[neighbours], 1)
        np.add.at(flat_sums, row_offsets + minus_cols[neighbours], -1)
