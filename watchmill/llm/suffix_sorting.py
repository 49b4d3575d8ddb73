"""Batched suffix array construction using Baier's non-recursive grouping algorithm (GSACA).

Phase 1 processes suffix groups in descending order. Each member's previous smaller suffix appends
the member's Lyndon prefix to its own and moves to a group just above its old one, until each group
holds exactly the suffixes with the same longest Lyndon prefix. Phase 2 emits the groups in
ascending order, sorting each by the already ranked suffix that follows the prefix.

Both phases are sequential within a text, so each NumPy step handles the next group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from watchmill.llm.arrays import concat_ranges, find_runs


class _LyndonGroupBatch(NamedTuple):
    """A batch with one finalized group per text.

    Each member consists of repetitions of its Lyndon prefix, then a smaller suffix given in
    ``followers``. ``tiers`` holds sort keys that order the members by text and repetition count.
    """

    slots: np.ndarray
    members: np.ndarray
    tiers: np.ndarray
    followers: np.ndarray


def build_suffix_arrays(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by ``offsets``, as positions in ``symbols``.

    Every text must end with a 0 sentinel and otherwise contain only positive symbols.
    """
    suffix_array = np.empty(len(symbols), np.int64)
    rank = np.empty(len(symbols), np.int64)
    suffix_array[offsets[:-1]], rank[offsets[1:] - 1] = offsets[1:] - 1, offsets[:-1]
    for batch in reversed(list(_iter_lyndon_groups(symbols, offsets))):
        sorted_members = batch.members[
            (batch.tiers * len(symbols) + rank[batch.followers]).argsort()
        ]
        suffix_array[batch.slots], rank[sorted_members] = sorted_members, batch.slots
    return suffix_array


def _iter_lyndon_groups(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_LyndonGroupBatch]:
    groups = _SuffixGroups(symbols, offsets)
    # Doubly linked list of unprocessed suffixes in text order. All are smaller than the current
    # group, so the predecessor of a run of members is their previous smaller suffix.
    prev_link = np.roll(np.arange(len(symbols)), 1)
    next_link = np.arange(1, len(symbols) + 1)
    low, high = offsets[:-1], offsets[1:] - 1
    while (unfinished := high > low).any():
        low, high = low[unfinished], high[unfinished]
        group_starts = groups.head[groups.order[high]]
        sizes = high - group_starts + 1
        slots = concat_ranges(group_starts, sizes)
        members = np.sort(groups.order[slots])
        predecessors = prev_link[members]
        run_offsets = np.concatenate(
            [[True], predecessors[1:] != members[:-1], [True]]
        ).nonzero()[0]
        run_ends = run_offsets[1:] - 1
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        parents = predecessors[run_offsets[:-1]]
        successors = next_link[members[run_ends]]
        next_link[parents], prev_link[successors] = successors, parents
        groups.promote(parents, run_lengths)
        repeats = run_ends.repeat(run_lengths) - np.arange(len(members))
        yield _LyndonGroupBatch(
            slots,
            members,
            group_starts.repeat(sizes) + repeats,
            successors.repeat(run_lengths),
        )
        high = group_starts - 1


class _SuffixGroups:
    """Suffix groups as contiguous ranges of ``order``; ``head`` maps a suffix to its group's start."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        keys = (
            np.repeat(offsets[:-1], np.diff(offsets)) * (int(symbols.max()) + 1)
            + symbols
        )
        self.order = np.argsort(keys, kind="stable")
        self.head, self._slot, self._size = np.empty((3, len(symbols)), np.int64)
        self._form(self.order, keys[self.order], np.arange(len(symbols)))

    def promote(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        """Move ``suffixes`` into new groups just above their old ones, in ascending count order."""
        keys = self.head[suffixes] * len(self.order) + counts
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        heads = self.head[suffixes]
        run_starts, move_counts = find_runs(heads)
        heads = heads[run_starts]
        self._size[heads] -= move_counts
        tails = heads + self._size[heads]
        sources = self._slot[suffixes]
        targets = concat_ranges(tails, move_counts)

        self.order[sources] = -1
        displaced = self.order[targets]
        displaced = displaced[displaced >= 0]
        free_slots = np.sort(sources[sources < tails.repeat(move_counts)])
        self.order[free_slots], self._slot[displaced] = displaced, free_slots
        self.order[targets] = suffixes
        self._form(suffixes, keys, targets)

    def _form(self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        run_starts, sizes = find_runs(keys)
        heads = slots[run_starts]
        self._slot[suffixes] = slots
        self._size[heads] = sizes
        self.head[suffixes] = heads.repeat(sizes)
