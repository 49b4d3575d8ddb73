"""Prefix signatures of distinct texts for the Jaccard join, based on exact shingle frequencies.

Exploding to one row per shingle would be many times the size of the corpus. Instead, each chunk of
texts packs its distinct tokens into one row per bucket. Counts are aggregated by bucket, and only
recurring tokens are shuffled back. A token common to most texts thus costs one entry per chunk.

A token is the leading bits of a shingle's hash: the bucket id plus 32 more bits. Token collisions
only add false-positive candidates, which are verified against the full hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchmill.llm.arrays import flatten_texts, find_runs, slices_by_size
from watchmill.llm.shingles import (
    compute_parity_bitmap,
    compute_prefix_signatures,
    iter_shingle_sets,
)
from watchmill.llm.workspace import Workspace

CHUNK_BYTES = 4 << 20
COUNTS_SCHEMA = "bucket long, chunk long, tokens binary, counts binary"
INDEX_SCHEMA = """
    doc_id long, digest binary, size long, unshared long, shingles array<long>,
    parity array<long>, signatures array<long>, reaches array<long>
"""


def build_prefix_index(
    texts: DataFrame, shingle_size: int, threshold_percent: int, workspace: Workspace
) -> DataFrame:
    """Build one ``INDEX_SCHEMA`` row for each row of ``texts`` (doc_id, digest, text).

    ``unshared`` counts the shingles unique to a text, and ``parity`` is a bitmap sketch of the rest.
    A text with too many unique shingles to meet the threshold gets no shingles or signatures.
    """
    schema = "doc_id long, digest binary, text binary, chunk long"
    chunked = workspace.store(
        texts.select("doc_id", "digest", "text").mapInArrow(_assign_chunks, schema)
    )
    bucket_bits = chunked.filter("chunk = doc_id").count().bit_length()
    shift = 32 - bucket_bits

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch["chunk"].to_numpy()
            for start, num_rows in zip(*find_runs(chunk_ids), strict=True):
                shingle_sets = iter_shingle_sets(
                    batch["text"][start : start + num_rows], shingle_size
                )
                yield _count_chunk_tokens(
                    chunk_ids[start], np.concatenate(list(shingle_sets)) >> shift
                )

    def compute_chunk_signatures(chunk: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        return _compute_signatures(
            chunk, corpus_counts, shingle_size, threshold_percent, shift
        )

    chunk_counts = chunked.select("chunk", "text").mapInArrow(
        count_tokens, COUNTS_SCHEMA
    )
    corpus_counts = workspace.store(
        chunk_counts.groupBy("bucket").applyInArrow(
            _count_recurring_tokens, COUNTS_SCHEMA
        )
    )
    cogrouped = chunked.groupBy("chunk").cogroup(corpus_counts.groupBy("chunk"))
    return workspace.store(
        cogrouped.applyInArrow(compute_chunk_signatures, INDEX_SCHEMA)
    )


def _assign_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``chunk`` column: the first doc_id in each slice of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], CHUNK_BYTES):
            chunk = batch[row_slice]
            yield chunk.append_column(
                "chunk", pa.repeat(chunk["doc_id"][0], len(chunk))
            )


def _count_chunk_tokens(chunk_id: int, tokens: np.ndarray) -> pa.RecordBatch:
    tokens = np.sort(tokens)
    run_starts, counts = find_runs(tokens)
    buckets = (tokens[run_starts] >> 32).astype(np.int64)
    bucket_starts = find_runs(buckets)[0]
    offsets = np.append(bucket_starts, len(buckets))
    low_bits = tokens[run_starts].astype(np.uint32)
    counts = counts.astype(np.uint32)
    return _build_counts_batch(
        buckets[bucket_starts],
        np.full(len(bucket_starts), chunk_id),
        low_bits,
        counts,
        offsets,
    )


def _count_recurring_tokens(questions: pa.Table) -> pa.Table:
    """Sum one bucket's counts and return each chunk's recurring tokens with their corpus totals."""
    tokens, offsets = _unpack_binary_column(questions["tokens"], np.uint32)
    counts, _ = _unpack_binary_column(questions["counts"], np.uint32)
    sorted_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    run_starts, run_lengths = find_runs(sorted_keys >> 32)
    totals = np.empty(len(tokens), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], run_starts, dtype=np.int64), run_lengths
    )
    recurring_idx = np.flatnonzero(totals > 1)
    buckets = questions["bucket"].to_numpy()
    chunk_ids = questions["chunk"].to_numpy()
    full_tokens = np.uint64(buckets[0]) << 32 | tokens[recurring_idx]
    batch = _build_counts_batch(
        buckets,
        chunk_ids,
        full_tokens,
        totals[recurring_idx],
        np.searchsorted(recurring_idx, offsets),
    )
    return pa.Table.from_batches([batch])


def _compute_signatures(
    chunk: pa.Table,
    corpus_counts: pa.Table,
    shingle_size: int,
    threshold_percent: int,
    shift: int,
) -> pa.Table:
    recurring, _ = _unpack_binary_column(corpus_counts["tokens"], np.uint64)
    order = np.argsort(recurring)
    counts = _unpack_binary_column(corpus_counts["counts"], np.int64)[0][order]
    recurring = np.append(recurring[order], np.uint64(2**64 - 1))
    sizes = []
    unshared = []
    shingle_sets = []
    parities = []
    signatures = []
    reaches = []
    for shingles in iter_shingle_sets(chunk["text"].combine_chunks(), shingle_size):
        tokens = shingles >> shift
        indices = np.searchsorted(recurring, tokens)
        indices = indices[recurring[indices] == tokens]
        doc_signatures = compute_prefix_signatures(
            recurring[indices], counts[indices], len(tokens), threshold_percent
        )
        sizes.append(len(tokens))
        unshared.append(len(tokens) - len(indices))
        shingle_sets.append(shingles.view(np.int64) if doc_signatures else None)
        parities.append(
            compute_parity_bitmap(recurring[indices]) if doc_signatures else None
        )
        signatures.append(np.fromiter(doc_signatures, np.int64))
        reaches.append(np.fromiter(doc_signatures.values(), np.int64))
    list_type = pa.list_(pa.int64())
    list_columns = [
        pa.array(column, list_type)
        for column in (shingle_sets, parities, signatures, reaches)
    ]
    return pa.table(
        [
            chunk["doc_id"],
            chunk["digest"],
            pa.array(sizes),
            pa.array(unshared),
            *list_columns,
        ],
        [
            "doc_id",
            "digest",
            "size",
            "unshared",
            "shingles",
            "parity",
            "signatures",
            "reaches",
        ],
    )


def _build_counts_batch(
    buckets, chunk_ids, tokens, counts, offsets: np.ndarray
) -> pa.RecordBatch:
    """Pack tokens and counts into a ``COUNTS_SCHEMA`` batch, split into rows at ``offsets``."""
    packed = [
        pa.Array.from_buffers(
            pa.large_binary(),
            len(buckets),
            [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)],
        ).cast(pa.binary())
        for values in (tokens, counts)
    ]
    return pa.record_batch(
        [buckets, chunk_ids, *packed], ["bucket", "chunk", "tokens", "counts"]
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = flatten_texts(column.combine_chunks())
    return content.view(dtype), offsets // np.dtype(dtype).itemsize
