"""Word shingling and token-combination prefix signatures (Wang et al., 2016).

Tokens are ordered by corpus frequency. A rare token is a signature by itself. Frequent tokens would
produce too many candidate pairs, so their signatures combine k tokens from one bucket of their
frequency class. Two sets with no common signature share at most k - 1 prefix tokens per bucket; the
prefix is extended until its tokens beyond that allowance outnumber those a similar set could lack.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from watchmill.llm.arrays import (
    HASH_BASE,
    WHITE_SPACE,
    SubstringHashes,
    flatten_texts,
    find_runs,
    splitmix64,
    slices_by_size,
    tokens_by_class,
)

# Maximum document frequencies for single-token and pair signatures. All other tokens use triples.
CLASS_LIMITS = (32, 4096)
TEXT_BYTES_PER_BATCH = 1 << 18
PARITY_WORDS = 4
SIGNATURE_MASK = (1 << 63) - 1

LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_WORD_BYTE = ~np.isin(np.arange(256), WHITE_SPACE)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    weights = np.cumprod(np.full(shingle_size, HASH_BASE, np.uint64))
    for row_slice in slices_by_size(texts, TEXT_BYTES_PER_BATCH):
        text_bytes, offsets = flatten_texts(texts[row_slice])
        starts, ends = tokens_by_class(IS_WORD_BYTE[text_bytes], offsets)
        hashes = splitmix64(SubstringHashes(LOWERCASE_TABLE[text_bytes])(starts, ends))
        num_shingles = max(len(hashes) - shingle_size + 1, 0)
        shingles = sum(
            hashes[i : i + num_shingles] * weight for i, weight in enumerate(weights)
        )
        for start, end in pairwise(np.searchsorted(starts, offsets).tolist()):
            if end - start >= shingle_size:
                sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
                yield sorted_shingles[find_runs(sorted_shingles)[0]]
            else:
                text_hash = (hashes[start:end] * weights[: end - start]).sum(
                    keepdims=True
                )
                yield text_hash[: end - start]


def compute_parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Return a bitmap in which each token toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount((tokens % num_bits).astype(np.int64), minlength=num_bits)
    return np.packbits(flip_counts % 2).view(np.int64)


def compute_prefix_signatures(
    tokens: np.ndarray, doc_freqs: np.ndarray, set_size: int, threshold_pct: int
) -> dict:
    """Map a set's prefix signatures, rarest first, to their overlap upper bounds.

    The set has ``set_size`` members. ``tokens`` holds those that also occur in other documents, and
    ``doc_freqs`` their document frequencies. Two sets that are at least ``threshold_pct`` percent
    similar share a signature whose bound, in both sets, is at least their actual overlap.
    """
    min_overlap = -(-set_size * threshold_pct // 100)
    if len(tokens) < min_overlap or not set_size:
        return {}
    order = np.lexsort((tokens, doc_freqs))
    sorted_tokens = list(
        zip(splitmix64(tokens[order]).tolist(), doc_freqs[order].tolist(), strict=True)
    )
    # More buckets mean fewer combinations for large sets. A pair matches at the bucket count of its
    # smaller set, so emit signatures for all sizes from the smallest possible match to this set's own.
    scales = range(min_overlap.bit_length() - 1, set_size.bit_length())
    signatures: dict[int, int] = {}
    for num_buckets in sorted(
        {(threshold_pct << scale) // 400 for scale in scales}, reverse=True
    ):
        for signature, max_overlap in _iter_signatures(
            sorted_tokens, num_buckets, min_overlap
        ):
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
    return signatures


def _iter_signatures(
    sorted_tokens: list[tuple], num_buckets: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield each prefix signature and the maximum overlap with a set sharing no earlier signature."""
    max_overlap = len(sorted_tokens)
    buckets = defaultdict(list)
    for token, doc_freq in sorted_tokens:
        if max_overlap < min_overlap:
            return
        num_others = bisect_left(CLASS_LIMITS, doc_freq) if num_buckets else 0
        bucket = buckets[num_others, token % num_buckets] if num_others else []
        for others in combinations(bucket, num_others):
            yield sum(others, token) & SIGNATURE_MASK, max_overlap
        max_overlap -= len(bucket) >= num_others
        bucket.append(token)
