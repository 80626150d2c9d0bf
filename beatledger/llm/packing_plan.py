"""Plan sequence packing from a histogram of chunk lengths, as a cutting-stock problem.

A *configuration* is a multiset of lengths that fits in one sequence. The LP relaxation minimizes
the number of sequences, allowing fractional configurations, subject to covering the demand for
every length (Gilmore and Gomory, 1961). It is solved with multiplicative weights: each length has a
price that decays as its demand is covered, and a knapsack solver finds the highest-priced
configuration. The solution is then rounded, and the remaining chunks are placed with best-fit
decreasing.

Running time and plan size depend on the capacity, not on the number of chunks.
"""

from collections import Counter
from itertools import product
from typing import NamedTuple

import numpy as np

Configuration = tuple[tuple[int, int], ...]


class PricingSchedule(NamedTuple):
    """Parameters for the multiplicative-weights price updates.

    Prices start at ``length ** premium``, which saves short chunks for the last gaps. Each step
    covers at most the fraction ``step`` of any demand, and fully covering a demand divides its
    price by ``exp(rate)``. Only the last of the ``covers`` passes is used; the earlier ones let the
    prices converge. Prices only decrease, so a knapsack table remains an upper bound and is reused
    for ``steps_per_table`` steps.
    """

    premium: float
    step: float
    rate: float
    covers: int
    steps_per_table: int


# The first schedule keeps prices close to the lengths, for corpora that can fill every sequence
# exactly. The second lets prices diverge, for corpora where some lengths have no complement.
SCHEDULES = (
    PricingSchedule(1.002, 1 / 2, 0.001, 1, 8),
    PricingSchedule(1.1, 1 / 8, 0.05, 2, 64),
)
_ROUNDING_FRACTIONS = (1, 0.95, 0.9, 0.8, 0.6, 0.3)


class SequenceLayout(NamedTuple):
    """A count of sequences that share the same ordered ``(length, copies)`` contents."""

    sequences: int
    contents: Configuration


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the best unbounded-knapsack value for each capacity, given prices indexed by length."""
    dp_table = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        dp_table[capacity] = (prices[capacity:0:-1] + dp_table[:capacity]).max()
    return dp_table


def _backtrack_configuration(
    prices: np.ndarray, dp_table: np.ndarray, demand: np.ndarray
) -> Configuration:
    """Backtrack through a knapsack table to build a configuration that does not exceed demand."""
    masked_prices = np.where(prices > 0, prices, -np.inf)
    remaining, chosen = len(prices) - 1, Counter()
    while remaining:
        gains = masked_prices[remaining:0:-1] + dp_table[:remaining]
        next_remaining = int(gains.argmax())
        if gains[next_remaining] < 0:
            break
        length = remaining - next_remaining
        remaining = next_remaining
        chosen[length] += 1
        if chosen[length] == demand[length]:
            masked_prices[length] = -np.inf
    return tuple(sorted(chosen.items(), reverse=True))


def solve_relaxation(demand: np.ndarray, schedule: PricingSchedule) -> Counter:
    """Return fractional configuration counts that cover ``demand``, indexed by length from 0."""
    prices = np.where(demand > 0, np.arange(len(demand)) ** schedule.premium, 0.0)
    for _ in range(schedule.covers):
        amounts, uncovered, steps = Counter(), demand.astype(float), 0
        active_prices = prices.copy()
        while active_prices.any():
            if steps % schedule.steps_per_table == 0:
                dp_table = solve_knapsack(active_prices)
            steps += 1
            configuration = _backtrack_configuration(active_prices, dp_table, demand)
            amount = min(
                min(schedule.step * demand[n], uncovered[n]) / k
                for n, k in configuration
            )
            amounts[configuration] += amount
            for length, copies in configuration:
                uncovered[length] -= amount * copies
                prices[length] *= np.exp(
                    -schedule.rate * amount * copies / demand[length]
                )
                active_prices[length] = prices[length] * (
                    uncovered[length] > 1e-9 * demand[length]
                )
    return amounts


def _best_fit_decreasing(
    layouts: list[SequenceLayout], demand: np.ndarray
) -> list[SequenceLayout]:
    """Place chunks in bulk, longest first, into the smallest gaps that fit or into new sequences."""
    capacity = len(demand) - 1
    by_gap: list[list[SequenceLayout]] = [[] for _ in demand]
    for layout in layouts:
        by_gap[capacity - sum(n * k for n, k in layout.contents)].append(layout)
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining, gap = int(demand[length]), length
        while remaining:
            while gap < capacity and not by_gap[gap]:
                gap += 1
            n_sequences, contents = (
                by_gap[gap].pop() if gap < capacity else (remaining, ())
            )
            copies = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // copies)
            by_gap[gap - copies * length].append(
                SequenceLayout(n_filled, (*contents, (length, copies)))
            )
            if contents and n_filled < n_sequences:
                by_gap[gap].append(SequenceLayout(n_sequences - n_filled, contents))
            remaining -= n_filled * copies
    return [layout for layouts in by_gap for layout in layouts]


def _round_solution(
    amounts: Counter, demand: np.ndarray, fraction: float, max_slack: int
) -> list[SequenceLayout]:
    """Scale the LP solution by ``fraction``, round it and place the remaining chunks by best fit.

    Configurations with more than ``max_slack`` unused tokens are skipped.
    """
    remaining, layouts = demand.copy(), []
    for configuration, amount in amounts.most_common():
        n_sequences = min(
            round(fraction * amount),
            *(int(remaining[n]) // k for n, k in configuration)
        )
        if (
            n_sequences
            and sum(n * k for n, k in configuration) + max_slack >= len(demand) - 1
        ):
            layouts.append(SequenceLayout(n_sequences, configuration))
            for length, copies in configuration:
                remaining[length] -= n_sequences * copies
    return _best_fit_decreasing(layouts, remaining)


def plan_sequences(demand: np.ndarray) -> list[SequenceLayout]:
    """Return layouts that exactly satisfy ``demand``, whose last index is the capacity.

    Rounding the full LP solution can leave only hard-to-pack lengths. Smaller fractions of it are
    also tried, with and without its underfilled configurations. The plan with the fewest sequences
    is returned, preferring larger fractions on ties.
    """
    capacity = len(demand) - 1
    lower_bound = -(-int(demand @ np.arange(len(demand))) // capacity)
    best_plan, min_sequences = [], None
    for schedule in SCHEDULES:
        amounts = solve_relaxation(demand, schedule)
        for fraction, max_slack in product(_ROUNDING_FRACTIONS, (capacity, 0)):
            plan = _round_solution(amounts, demand, fraction, max_slack)
            n_sequences = sum(layout.sequences for layout in plan)
            if n_sequences == lower_bound:
                return plan
            if min_sequences is None or n_sequences < min_sequences:
                best_plan, min_sequences = plan, n_sequences
    return best_plan
