"""Solve bin packing for a histogram of chunk lengths using the configuration linear program (LP).

A *pattern* is a multiset of lengths that fits in one sequence. The LP minimizes the number of sequences, allowing
fractional pattern counts, subject to covering the histogram's demand for each length. Time and memory depend on
the capacity, not on the number of chunks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

# (length, chunk count) pairs, in the order they appear in a sequence.
Pattern = tuple[tuple[int, int], ...]

PHASES = 4
LEARNING_RATE = 0.005

# Long chunks start with a slightly higher price per token because they are harder to pack.
LENGTH_EXPONENT = 1.01

# Rebuild the knapsack table when a pattern's price is below the table's bound by this fraction of the capacity.
PRICING_TOLERANCE = 0.02

# Try rounding the full solution, and the solution without its most wasteful 10% and 33%.
KEPT_SHARES = (1.0, 0.9, 0.67)

_EPSILON = 1e-9


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences to build from each pattern to cover the histogram exactly."""
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    solution = solve_fractional(demand)
    return min(
        (
            round_solution(solution, demand, keep_fraction)
            for keep_fraction in KEPT_SHARES
        ),
        key=Counter.total,
    )


def solve_fractional(demand: np.ndarray) -> Counter[Pattern]:
    """Find a near-optimal LP solution using multiplicative weights. ``demand`` is indexed by length.

    Every length has a price. Each phase covers another fraction of every length's demand, solving a knapsack problem
    to find the highest-priced pattern containing that length. Using a pattern decays the prices of its lengths in
    proportion to the demand covered, so later patterns favour lengths with more unmet demand.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)[::-1].tolist()
    remaining = demand.astype(float)
    prices = np.where(
        demand > 0,
        capacity * (np.arange(capacity + 1) / capacity) ** LENGTH_EXPONENT,
        0.0,
    )
    solution: Counter[Pattern] = Counter()
    for phase in range(1, PHASES + 1):
        dp_table, table_age = knapsack(prices), 0
        for length in lengths:
            while remaining[length] > demand[length] * (1 - phase / PHASES + _EPSILON):
                pattern, price_gap = _find_highest_price_pattern(
                    length, prices, dp_table
                )
                table_age += 1
                if (
                    price_gap > PRICING_TOLERANCE * capacity
                    and table_age > len(lengths) // 64
                ):
                    dp_table, table_age = knapsack(prices), 0
                    pattern, _ = _find_highest_price_pattern(length, prices, dp_table)
                increment = min(
                    min(remaining[size], demand[size] / PHASES) / count
                    for size, count in pattern
                )
                solution[pattern] += increment
                for size, count in pattern:
                    remaining[size] -= increment * count
                    is_covered = remaining[size] <= demand[size] * _EPSILON
                    prices[size] *= (
                        0
                        if is_covered
                        else math.exp(-LEARNING_RATE * increment * count / demand[size])
                    )
    return solution


def knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the highest total price for each capacity from 0 upwards."""
    dp_table = np.zeros(len(prices))
    reversed_prices = prices[:0:-1].copy()
    for capacity in range(1, len(prices)):
        dp_table[capacity] = (reversed_prices[-capacity:] + dp_table[:capacity]).max()
    return dp_table


def round_solution(
    solution: Counter[Pattern], demand: np.ndarray, keep_fraction: float = 1.0
) -> Counter[Pattern]:
    """Round up the counts of the fullest patterns as far as demand allows, then pack remaining chunks by best fit."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    budget = keep_fraction * solution.total()
    for pattern in sorted(solution, key=_count_tokens, reverse=True):
        num_bins = min(
            math.ceil(min(solution[pattern], budget) - _EPSILON),
            *(remaining[size] // n for size, n in pattern),
        )
        budget -= solution[pattern]
        if num_bins > 0:
            bins_by_free_space[capacity - _count_tokens(pattern)].append(
                (pattern, num_bins)
            )
            for size, count in pattern:
                remaining[size] -= num_bins * count

    bins_by_free_space[capacity].append(((), sum(remaining)))
    for size in range(capacity, 0, -1):
        _fill_gaps(bins_by_free_space, size, remaining[size])
    plan: Counter[Pattern] = Counter()
    for free_space in range(capacity):
        for pattern, num_bins in bins_by_free_space[free_space]:
            plan[pattern] += num_bins
    return plan


def _find_highest_price_pattern(
    length: int, prices: np.ndarray, dp_table: np.ndarray
) -> tuple[Pattern, float]:
    """Backtrack through the knapsack table and return a pattern containing ``length`` and its gap to the table's bound.

    Prices only decrease, so a table built from stale prices still gives an upper bound for each choice.
    """
    size_counts = Counter([length])
    free_space = len(prices) - 1 - length
    price_gap = dp_table[free_space]
    while free_space:
        item_prices = prices[free_space:0:-1]
        # Break ties in favour of the longest chunk.
        size = free_space - int(
            np.where(
                item_prices > 0, item_prices + dp_table[:free_space] * (1 - _EPSILON), 0
            ).argmax()
        )
        if not prices[size]:
            break
        size_counts[size] += 1
        free_space = free_space - size
        price_gap = price_gap - prices[size]
    return tuple(sorted(size_counts.items(), reverse=True)), price_gap


def _fill_gaps(
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]], size: int, num_chunks: int
) -> None:
    free_space = size
    while num_chunks:
        if not bins_by_free_space[free_space]:
            free_space += 1
            continue
        pattern, num_bins = bins_by_free_space[free_space].pop()
        count = min(free_space // size, num_chunks)
        num_filled = min(num_bins, num_chunks // count)
        num_chunks -= num_filled * count
        bins_by_free_space[free_space - size * count].append(
            ((*pattern, (size, count)), num_filled)
        )
        if num_filled < num_bins:
            bins_by_free_space[free_space].append((pattern, num_bins - num_filled))


def _count_tokens(pattern: Pattern) -> int:
    return sum(size * count for size, count in pattern)
