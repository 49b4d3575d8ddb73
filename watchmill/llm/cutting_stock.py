"""Cutting-stock solver for a histogram of widths, using Gilmore-Gomory column generation.

A pattern gives the number of items of each width packed into one bin. Runtime depends on the
number of distinct widths, not on the number of items.
"""

import numpy as np

EPSILON = 1e-9
PIVOTS_PER_PRICING = 24
PRICINGS_PER_WIDTH = 4
NEGLIGIBLE_BINS = 0.25


def solve(
    widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that satisfy ``demand`` exactly.

    The LP relaxation is optimized until it is within the relative ``gap`` of its lower bound or
    reaches the pricing iteration limit. The solution is rounded down, then up where the remaining
    demand allows. Any leftover items are packed greedily, widest first.
    """
    if not len(widths):
        return []
    patterns, counts = solve_lp_relaxation(widths, demand, capacity, gap)
    plan, remaining = [], demand.astype(np.int64)

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        in_pattern = pattern > 0
        num_bins = int(
            min(max_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if num_bins:
            plan.append((pattern, num_bins))
            remaining[in_pattern] -= num_bins * pattern[in_pattern]

    floor_counts = np.floor(counts + EPSILON)
    for pattern, num_bins in zip(patterns, floor_counts, strict=True):
        allocate_bins(pattern, num_bins)
    for index in np.argsort(floor_counts - counts, kind="stable"):
        allocate_bins(patterns[index], round(counts[index] - floor_counts[index]))
    while remaining.any():
        allocate_bins(_build_greedy_pattern(widths, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the basis patterns and their fractional bin counts, using revised simplex."""
    patterns = np.eye(len(widths), dtype=np.int64)
    basis_inverse = np.eye(len(widths))
    counts = demand.astype(float)
    remaining = demand.copy()
    # A greedy warm start saves most pivots: use each pattern until one of its widths is exhausted.
    while remaining.any():
        pattern = _build_greedy_pattern(widths, remaining, capacity)
        exhausted = _pivot(basis_inverse, counts, pattern)
        patterns[exhausted], remaining[exhausted] = pattern, 0

    lower_bound = widths @ demand / capacity
    for _ in range(PRICINGS_PER_WIDTH * len(widths)):
        duals = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_problem(widths, duals, capacity)
        # Scaling the duals so that no pattern's value exceeds one bin makes them dual feasible.
        lower_bound = max(
            lower_bound, counts.sum() / max((candidates @ duals).max(), 1)
        )
        if counts.sum() - lower_bound <= max(gap * lower_bound, NEGLIGIBLE_BINS):
            break
        for _ in range(PIVOTS_PER_PRICING):
            values = candidates @ duals
            entering = values.argmax()
            if values[entering] <= 1 + EPSILON:
                break
            leaving = _pivot(basis_inverse, counts, candidates[entering])
            patterns[leaving] = candidates[entering]
            duals -= (values[entering] - 1) * basis_inverse[leaving]
    return patterns, counts


def _solve_pricing_problem(
    widths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each width."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(widths)))
    for size in range(widths.min(), capacity + 1):
        feasible_items = np.flatnonzero(widths <= size)
        values = best_values[size - widths[feasible_items]] + duals[feasible_items]
        best_index = values.argmax()
        if values[best_index] > 0:
            item = feasible_items[best_index]
            best_values[size], best_patterns[size] = (
                values[best_index],
                best_patterns[size - widths[item]],
            )
            best_patterns[size, item] += 1
    return best_patterns[capacity - widths] + np.eye(len(widths))


def _pivot(basis_inverse: np.ndarray, counts: np.ndarray, pattern: np.ndarray) -> int:
    """Pivot ``pattern`` into the basis in place and return the index of the row it replaces."""
    items = np.flatnonzero(pattern)
    direction = basis_inverse[:, items] @ pattern[items]
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving = eligible_rows[(counts[eligible_rows] / direction[eligible_rows]).argmin()]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    step_size = counts[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    np.maximum(counts - step_size * direction, 0, out=counts)
    basis_inverse[leaving], counts[leaving] = pivot_row, step_size
    return leaving


def _build_greedy_pattern(
    widths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(widths), np.int64)
    while (is_feasible := (widths <= capacity) & (remaining > pattern)).any():
        item = (widths * is_feasible).argmax()
        pattern[item] = min(remaining[item], capacity // widths[item])
        capacity -= pattern[item] * widths[item]
    return pattern
