"""NumPy helpers for vectorized text processing on Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Two independent odd multipliers for polynomial hashes.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95
WHITE_SPACE = list(b" \t\n\v\f\r")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    shifts = np.repeat(starts - (lengths.cumsum() - lengths), lengths)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` to bound memory use. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, num_rows in zip(
        *find_runs(lengths_to_offsets(sizes)[:-1] // target_bytes), strict=True
    ):
        yield slice(int(start), int(start + num_rows))


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokens_by_class(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of a non-zero byte class, split at text boundaries."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = is_boundary.nonzero()[0]
    token_indices = classes[boundaries[:-1]].nonzero()[0]
    return boundaries[token_indices], boundaries[token_indices + 1]


class SubstringHashes:
    """Compute the 64-bit polynomial hash of any substring of a byte array in constant time."""

    def __init__(self, content: np.ndarray, base: int = HASH_BASE):
        terms = _powers(base, len(content))
        terms *= content + np.uint16(1)
        self._sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _powers(pow(base, -1, 1 << 64), len(content))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
