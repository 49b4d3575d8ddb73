"""Approximate matching of benchmark passages in a batch of texts, using the q-gram lemma.

If a passage of n characters occurs with at most k edits, at least n + 1 - q(k + 1) of its q-grams
occur unchanged, all within k + 1 adjacent diagonals. Bands of two bins, each bin k diagonals wide,
overlap enough for one band to contain the entire match. Only bands with that many shared q-grams
need to be aligned, so the filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from watchmill.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

SPACE = ord(" ")
HITS_PER_STEP = 2_000_000
ALIGNMENTS_PER_STEP = 20_000


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for detecting benchmark leaks, in characters of normalised text.

    Each item is split into passages of ``passage_chars``, one every ``stride`` characters plus one
    aligned to its end; a shorter item is a single passage. Items under ``min_chars`` never match,
    as they are too generic to be evidence of contamination.
    """

    passage_chars: int = 80
    stride: int = 10
    edit_percent: int = 10
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if not (0 < self.q <= self.min_chars <= self.passage_chars and self.stride > 0):
            raise ValueError(
                "need 0 < q <= min_chars <= passage_chars and a positive stride"
            )

    def edit_budget(self, length):
        """Return a passage's maximum edit distance, capped to leave at least one q-gram intact."""
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)


class NormalisedTexts(NamedTuple):
    """Concatenated, case-folded texts with each non-alphanumeric run collapsed to one space."""

    chars: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    origin_bounds: np.ndarray


def normalise(texts: list[str]) -> NormalisedTexts:
    """Normalise and concatenate texts, ending each with a space to preserve word boundaries."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    fold_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    fold_table[code_points] = SPACE
    for code_point in np.flatnonzero(fold_table):
        if chr(code_point).isalnum():
            fold_table[code_point] = ord(chr(code_point).casefold()[0])
    chars = fold_table[code_points]
    keep_mask = chars != SPACE
    keep_mask[1:] |= chars[:-1] != SPACE
    source_positions = np.flatnonzero(keep_mask)
    source_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(source_positions, source_offsets)
    return NormalisedTexts(
        chars[source_positions], offsets, source_positions, source_offsets
    )


class PassageIndex:
    """A hash index of benchmark q-grams. Collisions can only inflate the hit counts."""

    def __init__(self, items: list[str], rule: MatchRule):
        self._rule = rule
        self._chars, self._bounds, *_ = normalise(items)
        self._lengths = np.maximum(np.diff(self._bounds) - 1, 0)
        self._passage = np.minimum(self._lengths, rule.passage_chars)
        self._budget = rule.edit_budget(self._passage)
        self._needed = self._passage + 1 - rule.q * (self._budget + 1)
        self._bin = max(int(rule.edit_budget(rule.passage_chars)), 1)

        counts = np.where(
            self._lengths >= rule.min_chars, self._lengths - rule.q + 1, 0
        )
        self._bits = min(int(counts.sum()).bit_length() + 5, 24)
        slots = self._slots(self._chars)[concat_ranges(self._bounds[:-1], counts)]
        order = np.argsort(slots, kind="stable")
        self._gram_item = np.repeat(np.arange(len(items)), counts)[order]
        self._gram_place = concat_ranges(np.zeros_like(counts), counts)[order]
        self._first = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._filled = np.diff(self._first) > 0

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield each match's text index, item index, edit distance, and approximate start and end."""
        chars, offsets, source_positions, source_offsets = normalise(texts)
        for candidates in self._candidates(chars):
            for batch_start in range(0, candidates.shape[1], ALIGNMENTS_PER_STEP):
                batch = candidates[:, batch_start : batch_start + ALIGNMENTS_PER_STEP]
                text_idx, item_idx, edits, ends = self._verified(chars, offsets, *batch)
                starts = np.maximum(ends - self._passage[item_idx], offsets[text_idx])
                span = (
                    np.stack([source_positions[starts], source_positions[ends - 1] + 1])
                    - source_offsets[text_idx]
                )
                yield from map(
                    tuple, np.vstack([text_idx, item_idx, edits, span]).T.tolist()
                )

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(chars) - self._rule.q + 1, 0), np.uint32)
        for shift in range(self._rule.q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= 0x9E3779B1
        return hashes >> (32 - self._bits)

    def _candidates(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate bands, looking up q-grams in overlapping batches with bounded hit counts."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._filled[slots])
        slot_starts = self._first[slots[positions]]
        counts = self._first[slots[positions] + 1] - slot_starts
        overlap = self._rule.passage_chars + 2 * self._bin
        for start, length in zip(
            *find_runs(counts.cumsum() // HITS_PER_STEP), strict=True
        ):
            batch = slice(start, start + length + overlap)
            gram_idx = concat_ranges(slot_starts[batch], counts[batch])
            item_idx = self._gram_item[gram_idx]
            item_offset = self._gram_place[gram_idx]
            yield self._dense_bands(
                item_idx,
                item_offset,
                np.repeat(positions[batch], counts[batch]) - item_offset,
            )

    def _dense_bands(
        self, item_idx: np.ndarray, place: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return the item, passage start and lowest diagonal of each band meeting the lemma's bound."""
        min_bin = diagonal.min() // self._bin - 1
        bins_per_item = diagonal.max() // self._bin - min_bin + 2
        key_stride = self._lengths.max() + 1
        hits = np.sort(
            (item_idx * bins_per_item + diagonal // self._bin - min_bin) * key_stride
            + place
        )

        # Cheap prefilter: a bin and its two neighbours must have enough hits across the whole item.
        starts, counts = find_runs(hits // key_stride)
        bins = hits[starts] // key_stride
        nearby_counts = counts.copy()
        adjacent = np.flatnonzero(np.diff(bins) == 1)
        nearby_counts[adjacent] += counts[adjacent + 1]
        nearby_counts[adjacent + 1] += counts[adjacent]
        hits = hits[
            np.repeat(nearby_counts >= self._needed[bins // bins_per_item], counts)
        ]

        # Count each hit in both of the bands that contain its bin.
        hits = np.sort(np.concatenate([hits, hits - key_stride]))
        bands = hits[find_runs(hits // key_stride)[0]] // key_stride
        max_start = (self._lengths - self._passage)[bands // bins_per_item]
        passage_counts = -(-max_start // self._rule.stride) + 1
        start = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts)
            * self._rule.stride
        )
        start = np.minimum(start, np.repeat(max_start, passage_counts))
        band = np.repeat(bands, passage_counts)
        item_idx = band // bins_per_item
        first_key = band * key_stride + start
        last_key = first_key + self._passage[item_idx] - self._rule.q
        shared_counts = np.searchsorted(hits, last_key, "right") - np.searchsorted(
            hits, first_key
        )
        candidates = np.stack(
            [item_idx, start, (band % bins_per_item + min_bin) * self._bin]
        )
        return candidates[:, shared_counts >= self._needed[item_idx]]

    def _verified(self, chars, offsets, item_idx, start, diagonal) -> np.ndarray:
        """Return the text, item, edit distance and end of each candidate within its edit budget."""
        band_width = 2 * self._bin
        region_start = start + diagonal
        # A band may span adjacent texts, so align it against each text separately.
        region_bounds = np.stack(
            [region_start, region_start + self._passage[item_idx] + band_width]
        ).clip(0, len(chars) - 1)
        first_text, last_text = np.searchsorted(offsets, region_bounds, "right") - 1
        text_idx = concat_ranges(first_text, last_text - first_text + 1)
        item_idx, start, region_start = np.repeat(
            [item_idx, start, region_start], last_text - first_text + 1, axis=1
        )

        steps = np.arange(self._rule.passage_chars + band_width)[:, None]
        in_bounds = (region_start + steps >= offsets[text_idx]) & (
            region_start + steps < offsets[text_idx + 1] - 1
        )
        regions = np.where(in_bounds, chars.take(region_start + steps, mode="clip"), 0)
        passages = self._chars.take(
            self._bounds[item_idx] + start + steps[:-band_width], mode="clip"
        )
        edits, end_diagonal = _banded_edit_distances(
            passages, self._passage[item_idx], regions, band_width
        )
        ends = np.minimum(
            region_start + self._passage[item_idx] + end_diagonal,
            offsets[text_idx + 1] - 1,
        )
        return np.stack([text_idx, item_idx, edits, ends])[
            :, edits <= self._budget[item_idx]
        ]


def _banded_edit_distances(
    passages, lengths, regions, band_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per column, the minimum edit distance from a passage to a substring of its region.

    Also returns the diagonal on which the best alignment ends.
    """
    costs = np.zeros((band_width, len(lengths)), np.int32)
    final_costs = costs.copy()
    for row, passage_char in enumerate(passages):
        deletion_costs = costs[1:] + 1
        costs += regions[row : row + band_width] != passage_char
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for diagonal in range(1, band_width):
            np.minimum(costs[diagonal], costs[diagonal - 1] + 1, out=costs[diagonal])
        is_last_row = lengths == row + 1
        final_costs[:, is_last_row] = costs[:, is_last_row]
    return final_costs.min(axis=0), final_costs.argmin(axis=0)
