"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one sequence. The LP minimizes the number of
sequences subject to covering the demand for every length (Gilmore and Gomory, 1961).
It is solved approximately by multiplicative weights (Young, FOCS 2001): each length has a price that
decays exponentially as its demand is covered, and the highest-priced configuration is added next.
Runtime depends on the capacity and the number of steps, but not on the number of pieces.
"""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np

# (length, number of copies) pairs.
Configuration = tuple[tuple[int, int], ...]

# Initial prices are slightly superlinear in length, which saves short pieces for filling gaps.
_LONG_PIECE_BIAS = 1.02
# Prices only decrease, so a knapsack table remains an upper bound and can be reused for several iterations.
_CHOICES_PER_TABLE = (4, 256)


def count_tokens(config: Configuration) -> int:
    """Return the total number of tokens in a configuration."""
    return sum(length * copies for length, copies in config)


def _build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table holding the maximum total price for each capacity."""
    table = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        table[capacity] = max(
            0.0, (prices[1 : capacity + 1] + table[capacity - 1 :: -1]).max()
        )
    return table


def _find_best_configuration(
    prices: np.ndarray, knapsack_table: np.ndarray, unmet_demand: np.ndarray
) -> Configuration:
    """Backtrack through a knapsack table using the current prices, capping copies at the unmet demand."""
    prices, free_space, copies_by_length = prices.copy(), len(prices) - 1, Counter()
    while free_space:
        length = (
            int(
                (
                    prices[1 : free_space + 1] + knapsack_table[free_space - 1 :: -1]
                ).argmax()
            )
            + 1
        )
        if prices[length] == -np.inf:
            break
        copies_by_length[length] += 1
        free_space -= length
        if copies_by_length[length] + 1 > unmet_demand[length]:
            prices[length] = -np.inf
    return tuple(sorted(copies_by_length.items(), reverse=True))


def solve_lp_relaxation(
    demand: np.ndarray, steps: int = 16, decay: float = 0.02
) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration for packing `demand[length]` pieces of each length.

    Each iteration covers at most `1 / steps` of a length's demand, or one sequence if that is larger.
    A length's price decays by a factor of `exp(-decay)` as it reaches full coverage, after which it is excluded.
    """
    lengths = np.arange(len(demand), dtype=np.float64)
    unmet_demand = demand.astype(np.float64)
    solution = defaultdict(float)
    prices = np.where(demand > 0, lengths**_LONG_PIECE_BIAS, -np.inf)
    while (prices > 0).any():
        knapsack_table = _build_knapsack_table(prices)
        for _ in range(np.clip((prices > 0).sum() // 16, *_CHOICES_PER_TABLE)):
            if not (
                config := _find_best_configuration(prices, knapsack_table, unmet_demand)
            ):
                break
            max_step = max(
                1.0, min(demand[length] / copies for length, copies in config) / steps
            )
            increment = min(
                max_step, *(unmet_demand[length] / copies for length, copies in config)
            )
            solution[config] += increment
            for length, copies in config:
                unmet_demand[length] -= increment * copies
                prices[length] *= math.exp(-decay * increment * copies / demand[length])
                if unmet_demand[length] < 1:
                    prices[length] = -np.inf
    return solution


def _pack_best_fit(plan: Counter, unmet_demand: np.ndarray) -> Counter:
    """Pack the remaining pieces by best-fit decreasing: longest first, each into the fullest sequence it fits."""
    capacity = len(unmet_demand) - 1
    by_free_space = defaultdict(list)
    for config, count in plan.items():
        by_free_space[capacity - count_tokens(config)].append((config, count))
    by_free_space[capacity].append(((), int(unmet_demand.sum())))
    free_spaces = sorted(by_free_space)
    for length in map(int, np.flatnonzero(unmet_demand)[::-1]):
        n_pieces = int(unmet_demand[length])
        while n_pieces:
            space = free_spaces[index := bisect.bisect_left(free_spaces, length)]
            config, count = by_free_space[space].pop()
            copies = min(space // length, n_pieces)
            n_extended = min(count, n_pieces // copies)
            n_pieces -= n_extended * copies
            if n_extended < count:
                by_free_space[space].append((config, count - n_extended))
            elif not by_free_space[space]:
                del free_spaces[index]
            if not by_free_space[remaining_space := space - copies * length]:
                bisect.insort(free_spaces, remaining_space)
            by_free_space[remaining_space].append(
                ((*config, (length, copies)), n_extended)
            )
    final_plan = Counter()
    for config, count in (
        entry
        for space in free_spaces
        if space < capacity
        for entry in by_free_space[space]
    ):
        final_plan[config] += count
    return final_plan


def _round_solution(
    solution: dict[Configuration, float], demand: np.ndarray, max_waste: int
) -> Counter:
    """Round counts down, round up fractions above 0.5 while demand remains, and pack the rest by best fit."""
    plan, unmet_demand = Counter(), demand.copy()
    eligible = {
        config: amount
        for config, amount in solution.items()
        if len(demand) - 1 - count_tokens(config) <= max_waste
    }
    floor_counts = [(config, int(amount)) for config, amount in eligible.items()]
    round_ups = [(config, 1) for config, amount in eligible.items() if amount % 1 > 0.5]
    for configuration, target_count in floor_counts + round_ups:
        if count := min(
            target_count,
            *(int(unmet_demand[length]) // copies for length, copies in configuration),
        ):
            plan[configuration] += count
            for length, copies in configuration:
                unmet_demand[length] -= count * copies
    return _pack_best_fit(plan, unmet_demand)


def plan_sequences(demand: np.ndarray) -> list[tuple[Configuration, int]]:
    """Return configurations and integer counts that pack exactly `demand[length]` pieces of each length.

    The capacity is the last index of `demand`. The solver's final configurations are often underfilled, so the
    solution is rounded with progressively tighter waste limits and the plan with the fewest sequences is returned.
    """
    capacity = len(demand) - 1
    solution = solve_lp_relaxation(demand)
    plans = (
        _round_solution(solution, demand, waste)
        for waste in (capacity, capacity // 64, capacity // 512, 0)
    )
    return sorted(min(plans, key=Counter.total).items(), reverse=True)
