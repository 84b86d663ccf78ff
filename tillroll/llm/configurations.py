"""The configuration linear program (LP) for bin packing, over a histogram of lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of
configurations, in fractional amounts, needed to cover the demand for every length (Gilmore and
Gomory, 1961). Its size depends only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# (length, copies) pairs, in the order they appear in a sequence.
Configuration = tuple[tuple[int, int], ...]

PRICING_STEPS = 4096
PRICING_GAP = 0.01
INITIAL_CORE_LENGTHS = 24
# (learning rate, premium) pairs. A low rate favours full sequences; higher rates adapt the prices when
# some waste is unavoidable. A premium reserves scarce short pieces for sequences that contain long ones.
SOLVER_ATTEMPTS = ((0.002, 0.0), (0.002, 0.01), (0.05, 0.0), (0.4, 0.0))
# Rounding slightly less than the whole solution leaves enough short pieces to pack the remainder well.
ROUNDED_SHARES = (1.0, 0.97, 0.9)
TOLERANCE = 1e-4


class _Knapsack:
    """Dynamic programming solver for the bounded knapsack. ``best`` holds the maximum total price per capacity."""

    def __init__(self, capacity: int):
        self.best = np.zeros(capacity + 1)
        self._bundles: list[tuple[int, int, np.ndarray]] = []

    def add(self, length: int, price: float, count: int) -> None:
        """Allow up to ``count`` pieces of a length, using binary splitting into bundles of 1, 2, 4 and so on."""
        remaining = min(count, (len(self.best) - 1) // length)
        copies = 1
        while copies := min(copies, remaining):
            without_bundle = self.best[length * copies :]
            with_bundle = self.best[: -length * copies] + price * copies
            self._bundles.append((length, copies, with_bundle > without_bundle))
            np.maximum(without_bundle, with_bundle, out=without_bundle)
            remaining, copies = remaining - copies, 2 * copies

    def contents(self, free_space: int) -> Counter[int]:
        """Backtrack to find the number of copies of each length in the solution for ``best[free_space]``."""
        selected = Counter()
        for length, copies, is_taken in reversed(self._bundles):
            if free_space >= length * copies and is_taken[free_space - length * copies]:
                selected[length] += copies
                free_space -= length * copies
        return selected


def _price_bound(
    core_best: np.ndarray,
    non_core_prices: np.ndarray,
    price_per_token: float,
    min_length: int,
) -> float:
    """Return an upper bound on the price of a configuration with two or more non-core pieces.

    All but one of those pieces are relaxed to fractional pieces priced at ``price_per_token`` that
    take at least ``min_length`` tokens. ``core_best`` holds the core's best price for each capacity.
    """
    relaxed_prices = price_per_token * np.arange(len(core_best))
    bounds = (
        np.maximum.accumulate(core_best - relaxed_prices)[:-min_length]
        + relaxed_prices[min_length:]
    )
    return np.max(
        non_core_prices[:-min_length] + bounds[::-1],
        where=non_core_prices[:-min_length] > 0,
        initial=0,
    )


def find_best_configuration(
    prices: np.ndarray, counts: np.ndarray, gap: float = PRICING_GAP
) -> Configuration:
    """Find a configuration whose total price is within the relative optimality ``gap`` of the maximum.

    Both arrays are indexed by length, up to the capacity. The knapsack is solved for a core of the
    repeatable lengths with the best price per token, and combined with one piece of any other
    length. The core doubles until an upper bound shows that non-core lengths can't exceed the gap.
    """
    capacity = len(prices) - 1
    non_core = np.flatnonzero(prices[: capacity // 2 + 1])
    non_core = non_core[np.argsort(-prices[non_core] / non_core)]
    knapsack = _Knapsack(capacity)
    non_core_prices = prices.copy()
    core_size = 0
    while True:
        new_lengths, non_core = np.split(
            non_core, [max(core_size, INITIAL_CORE_LENGTHS)]
        )
        for length in new_lengths.tolist():
            knapsack.add(length, prices[length], int(counts[length]))
        non_core_prices[new_lengths], core_size = 0, core_size + len(new_lengths)
        totals = non_core_prices + knapsack.best[::-1]
        extra_length = int(np.argmax(totals))
        if not len(non_core):
            break
        price_per_token = prices[non_core[0]] / non_core[0]
        if _price_bound(
            knapsack.best, non_core_prices, price_per_token, non_core.min()
        ) <= totals[extra_length] * (1 + gap):
            break
    selected = knapsack.contents(capacity - extra_length) + Counter(
        {extra_length: 1} if non_core_prices[extra_length] else {}
    )
    return tuple(sorted(selected.items(), reverse=True))


def solve_fractional_cover(
    histogram: Mapping[int, int], capacity: int, rate: float, premium: float = 0.0
) -> dict[Configuration, float]:
    """Solve the LP by multiplicative weights and return the amount of each configuration.

    Each price starts at the length itself, raised by the fraction ``premium`` if it exceeds half the capacity.
    Each step adds the highest-priced configuration until a fixed fraction of the demand for one of its
    lengths is covered, then decays the prices by the coverage gained. Fully covered lengths get a price
    of zero. Prices are only as accurate as the learning ``rate``, so pricing needs no tighter gap.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    uncovered = (counts > 0).astype(float)
    # A small jitter breaks ties in price per token, so the core gets a mix of short and long lengths.
    prices = (
        np.arange(capacity + 1)
        * uncovered
        * (1 + 1e-7 * np.random.default_rng(0).random(capacity + 1))
    )
    prices[capacity // 2 + 1 :] *= 1 + premium
    step = min(max(len(histogram) / PRICING_STEPS, 1 / 256), 1 / 3)
    amounts: dict[Configuration, float] = defaultdict(float)
    while prices.any():
        configuration = find_best_configuration(prices, counts, max(rate, PRICING_GAP))
        lengths, copies = np.array(configuration).T
        coverage = copies / counts[lengths]
        amount = float(np.min(np.minimum(uncovered[lengths], step) / coverage))
        amounts[configuration] += amount
        uncovered[lengths] -= amount * coverage
        prices[lengths] *= np.exp(-rate * amount * coverage / step) * (
            uncovered[lengths] > 1e-12
        )
    return amounts


def _count_tokens(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)


def _pack_remaining_pieces(
    plan: Mapping[Configuration, int], residual_demand: Mapping[int, int], capacity: int
):
    """Pack the remaining pieces using best-fit decreasing. Identical sequences are filled in bulk."""
    by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    for configuration, num_sequences in [
        ((), sum(residual_demand.values())),
        *plan.items(),
    ]:
        by_free_space[capacity - _count_tokens(configuration)].append(
            (configuration, num_sequences)
        )
    free_spaces = sorted(by_free_space)
    for length, remaining in sorted(residual_demand.items(), reverse=True):
        while remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            configuration, num_sequences = by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            remaining -= num_filled * copies
            if num_filled < num_sequences:
                by_free_space[free_space].append(
                    (configuration, num_sequences - num_filled)
                )
            if not by_free_space[free_space]:
                free_spaces.remove(free_space)
            if not by_free_space[free_space - length * copies]:
                insort(free_spaces, free_space - length * copies)
            by_free_space[free_space - length * copies].append(
                ((*configuration, (length, copies)), num_filled)
            )
    return [
        entry for entries in by_free_space.values() for entry in entries if entry[0]
    ]


def round_solution(
    amounts: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    fraction: float,
) -> list[tuple[Configuration, int]]:
    """Build an integer plan that covers the histogram exactly from the first ``fraction`` of an LP solution.

    Amounts are rounded down, then up by largest remainder as long as enough pieces remain.
    """
    offsets = np.cumsum([0, *amounts.values()])
    selected = [
        entry
        for entry, offset in zip(amounts.items(), offsets)
        if offset < fraction * offsets[-1]
    ]
    rounded = [(configuration, int(amount)) for configuration, amount in selected]
    by_remainder = sorted(selected, key=lambda entry: -(entry[1] % 1))
    rounded += [
        (configuration, 1)
        for configuration, _ in by_remainder[
            : round(sum(entry[1] % 1 for entry in selected))
        ]
    ]
    residual_demand, plan = dict(histogram), Counter()
    for configuration, num_sequences in rounded:
        if num_feasible := min(
            num_sequences,
            *(residual_demand[length] // copies for length, copies in configuration),
        ):
            plan[configuration] += num_feasible
            for length, copies in configuration:
                residual_demand[length] -= num_feasible * copies
    return _pack_remaining_pieces(plan, residual_demand, capacity)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Return the smallest packing found for the histogram, as (configuration, sequence count) pairs.

    Tries each of ``SOLVER_ATTEMPTS``, stopping early once a plan is within ``TOLERANCE`` of a lower bound.
    """

    def count_sequences(plan: list[tuple[Configuration, int]]) -> int:
        return sum(num_sequences for _, num_sequences in plan)

    volume_bound = -(-_count_tokens(tuple(histogram.items())) // capacity)
    lower_bound = max(
        volume_bound,
        sum(count for length, count in histogram.items() if 2 * length > capacity),
    )
    plans = []
    for rate, premium in SOLVER_ATTEMPTS:
        amounts = solve_fractional_cover(histogram, capacity, rate, premium)
        plans += [
            round_solution(amounts, histogram, capacity, fraction)
            for fraction in ROUNDED_SHARES
        ]
        if min(map(count_sequences, plans)) <= lower_bound * (1 + TOLERANCE):
            break
    return min(plans, key=count_sequences)
