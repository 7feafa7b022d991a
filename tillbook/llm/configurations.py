"""Bin packing over a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP (Gilmore and Gomory,
1961) minimizes the fractional number of sequences needed to cover the count of every length. It is
solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a price, and
each step solves a knapsack for the highest-value configuration, adds some amount of it, and lowers
the prices of its lengths by the fraction of their count covered. Runtime depends on the capacity,
not on the counts.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Configuration = tuple[tuple[int, int], ...]

# Approximate number of pricing iterations, and the maximum price decay per iteration.
_MAX_STEPS = 8000
_PRICE_DECAY = 0.01
_MIN_STEP_SIZE = 0.002
# Longer pieces are harder to place, so they start at a slightly higher price per token.
_INITIAL_POWER = 1.02
_CORE_LENGTHS = 32
_EPSILON = 1e-9


def pack_histogram(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, using every piece exactly once.

    The fractional solution is rounded down. The remaining pieces are packed by the same solver,
    restricted to whole sequences.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan, remaining = Counter(), Counter(histogram)
    for configuration, amount in solve_cover(histogram, capacity).items():
        available = min(remaining[length] // copies for length, copies in configuration)
        if n_sequences := min(int(amount + _EPSILON), available):
            plan[configuration] = n_sequences
            remaining.subtract(
                {length: n_sequences * copies for length, copies in configuration}
            )
    residual_plan = solve_cover(+remaining, capacity, whole_sequences=True)
    return plan + Counter(
        {
            configuration: round(amount)
            for configuration, amount in residual_plan.items()
        }
    )


def solve_cover(
    histogram: Mapping[int, int], capacity: int, whole_sequences: bool = False
) -> Counter[Configuration]:
    """Cover the histogram using multiplicative weights and return each configuration's amount."""
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    counts = np.array([histogram[length] for length in lengths.tolist()], float)
    step_sizes = counts * np.clip(len(lengths) / _MAX_STEPS, _MIN_STEP_SIZE, 1)
    prices = lengths**_INITIAL_POWER
    uncovered = counts.copy()
    amounts = Counter()
    while len(active := np.flatnonzero(uncovered > _EPSILON)):
        limits = np.ceil(uncovered[active] - _EPSILON).astype(np.int64)
        selected, copies = solve_bounded_knapsack(
            lengths[active], prices[active], limits, capacity
        )
        selected = active[selected]
        amount = min(
            max((step_sizes[selected] / copies).min(), 1),
            (uncovered[selected] / copies).min(),
        )
        amount = np.floor(amount) if whole_sequences else amount
        amounts[
            tuple(zip(lengths[selected].tolist(), copies.tolist(), strict=True))
        ] += amount
        uncovered[selected] -= amount * copies
        prices[selected] *= np.exp(
            -_PRICE_DECAY * amount * copies / step_sizes[selected]
        )
    return amounts


def solve_bounded_knapsack(
    lengths: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a bounded knapsack by dynamic programming. Return selected indices and copy counts.

    The DP table covers only the core: the lengths with the highest price per token. One non-core
    piece may fill the remaining capacity. The result is optimal if all lengths are in the core.
    """
    core = np.argpartition(-prices / lengths, min(_CORE_LENGTHS, len(lengths)) - 1)[
        :_CORE_LENGTHS
    ]
    best_values, bundles = np.zeros(capacity + 1), []
    max_copies = np.minimum(limits[core], capacity // lengths[core])
    for item, length, available in np.column_stack(
        [core, lengths[core], max_copies]
    ).tolist():
        copies = 1
        while available:
            size = copies * length
            candidate_values = best_values[:-size] + copies * prices[item]
            bundles.append((item, copies, size, candidate_values > best_values[size:]))
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            available -= copies
            copies = min(2 * copies, available)

    values_with_filler = prices + best_values[capacity - lengths]
    values_with_filler[core] = 0
    item_counts = Counter()
    remaining_capacity = capacity
    if (
        values_with_filler[filler := int(values_with_filler.argmax())]
        > best_values[capacity]
    ):
        item_counts[filler], remaining_capacity = 1, capacity - int(lengths[filler])
    for item, copies, size, is_better in reversed(bundles):
        if remaining_capacity >= size and is_better[remaining_capacity - size]:
            item_counts[item] += copies
            remaining_capacity -= size
    selected, copies = np.array(sorted(item_counts.items())).T
    return selected, copies
