"""Minimizer-based text segmentation that co-locates equal byte windows in one small group.

A window's anchor is its minimizer: the short substring with the lowest hash, leftmost on ties. A
segment is the run of windows that share one anchor occurrence. Equal windows have equal anchors at
the same offset, so they fall in segments with the same anchor, and never twice in one segment.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from watchmill.llm.arrays import (
    SECONDARY_HASH_BASE,
    SubstringHashes,
    flatten_texts,
    merge_intervals,
    concat_ranges,
    find_runs,
    splitmix64,
    slices_by_size,
)
from watchmill.llm.suffix_sorting import build_suffix_arrays

SEGMENT_SCHEMA = (
    "anchor long, digest long, weight long, doc_id long, start long, length long"
)
SPAN_SCHEMA = "doc_id long, start long, length long"
TEXT_BYTES_PER_STEP = 1 << 16
END_OF_GROUP, END_OF_SEGMENT, FIRST_BYTE = range(3)
LOW_32_BITS_MASK = 0xFFFFFFFF


def split_into_segments(
    pieces: pa.RecordBatch, window_size: int, anchor_size: int, max_group_size: int
) -> pa.RecordBatch:
    """Split ``pieces`` (doc_id, start, content), each at least one window long, into segments.

    Duplicate segments within the batch are resolved map-side. They are returned merged, with a
    null digest and a pseudorandom anchor, so a common passage is shuffled to its anchor only once.

    Segments at the edges of a common passage differ between texts but share anchors, causing skew.
    If more than ``max_group_size`` distinct segments share an anchor, only one keeps it, and each
    gets the group size as its ``weight``.
    """
    content = pieces["content"]
    row_slices = slices_by_size(content, TEXT_BYTES_PER_STEP)
    parts = [
        _compute_segments(content[row_slice], row_slice.start, window_size, anchor_size)
        for row_slice in row_slices
    ]
    anchors, digests, row, start, length = np.concatenate(parts, axis=1)
    doc_ids, doc_rank = np.unique(pieces["doc_id"].to_numpy(), return_inverse=True)
    positions = doc_rank[row] << 32 | (start + pieces["start"].to_numpy()[row])

    dedup_keys = splitmix64(anchors.view(np.uint64)) ^ digests.view(np.uint64)
    order = np.argsort(dedup_keys)
    run_starts, counts = find_runs(dedup_keys[order])
    is_first = np.empty(len(order), bool)
    is_first[order] = positions[order] == np.repeat(
        np.minimum.reduceat(positions[order], run_starts), counts
    )
    duplicate_starts, duplicate_ends = merge_intervals(
        positions[~is_first], (positions + length)[~is_first]
    )
    positions = np.concatenate([positions[is_first], duplicate_starts])
    anchors = anchors[is_first]
    segment_doc_ids = doc_ids[positions >> 32]
    shuffle_keys = splitmix64(
        splitmix64(positions.view(np.uint64)) ^ segment_doc_ids.view(np.uint64)
    ).view(np.int64)
    weights, anchored_idx = _downsample_hot_anchors(anchors, max_group_size)
    shuffle_keys[anchored_idx] = anchors[anchored_idx]
    return pa.record_batch(
        {
            "anchor": shuffle_keys,
            "digest": pa.concat_arrays(
                [pa.array(digests[is_first]), pa.nulls(len(duplicate_starts), "int64")]
            ),
            "weight": np.concatenate([weights, np.ones_like(duplicate_starts)]),
            "doc_id": segment_doc_ids,
            "start": positions & LOW_32_BITS_MASK,
            "length": np.concatenate(
                [length[is_first], duplicate_ends - duplicate_starts]
            ),
        }
    )


def find_repeated_windows(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the spans of windows that also occur earlier among segments with the same anchor.

    ``segments`` (anchor, doc_id, start, content) must be grouped by anchor, earliest first. Each
    group gets one suffix array, in which equal windows are adjacent.
    """
    content, offsets = flatten_texts(segments["content"])
    symbols = np.insert(
        content.astype(np.int16) + FIRST_BYTE, offsets[1:], END_OF_SEGMENT
    )
    segment_starts = offsets + np.arange(len(offsets))
    group_offsets = np.append(
        segment_starts[find_runs(segments["anchor"].to_numpy())[0]], len(symbols)
    )
    symbols[group_offsets[1:] - 1] = END_OF_GROUP

    is_window_start = np.zeros(len(symbols), bool)
    is_window_start[
        concat_ranges(segment_starts[:-1], np.diff(offsets) - window_size + 1)
    ] = True
    suffixes = build_suffix_arrays(symbols, group_offsets)
    suffixes = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(symbols.astype(np.uint8), window_size)[suffixes]
    run_starts, counts = find_runs(windows.view(f"V{window_size}").ravel())
    duplicate_starts = suffixes[
        suffixes != np.repeat(np.minimum.reduceat(suffixes, run_starts), counts)
    ]

    span_starts, span_ends = merge_intervals(
        duplicate_starts, duplicate_starts + window_size
    )
    row = np.searchsorted(segment_starts, span_starts, "right") - 1
    start = segments["start"].to_numpy()[row] + span_starts - segment_starts[row]
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(row),
            "start": start,
            "length": span_ends - span_starts,
        }
    )


def _downsample_hot_anchors(
    anchors: np.ndarray, max_group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's weight and the indices of the segments that keep their anchor."""
    order = np.argsort(anchors)
    run_starts, counts = find_runs(anchors[order])
    is_hot_anchor = counts > max_group_size
    weights = np.empty(len(order), np.int64)
    weights[order] = np.repeat(np.where(is_hot_anchor, counts, 1), counts)
    return weights, order[concat_ranges(run_starts, np.where(is_hot_anchor, 1, counts))]


def _compute_segments(
    texts: pa.Array, first_row: int, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return a (5, n) array of each segment's anchor, digest, text row, start offset and length."""
    content, offsets = flatten_texts(texts)
    anchors = SubstringHashes(content)(
        slice(len(content) - anchor_size + 1), slice(anchor_size, None)
    )
    minimizers = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    covered = 1
    anchors_per_window = window_size - anchor_size + 1
    while covered < anchors_per_window:
        step = min(covered, anchors_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window_size + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = boundaries[1:] + window_size - 1
    row = np.searchsorted(offsets, starts, "right") - 1
    starts, ends, row = np.stack([starts, ends, row])[:, ends <= offsets[row + 1]]
    digests = SubstringHashes(content, SECONDARY_HASH_BASE)(starts, ends).view(np.int64)
    anchors = anchors[minimizers[starts] & LOW_32_BITS_MASK].view(np.int64)
    return np.stack(
        [anchors, digests, first_row + row, starts - offsets[row], ends - starts]
    )
