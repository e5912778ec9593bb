"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP chooses how often to
use each one so that demand is covered with the fewest sequences (Gilmore and Gomory, 1961). Its
size depends only on the capacity, so the cost is independent of the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import chain, compress

import numpy as np

# (length, item count) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]

# Per pricing round, how strongly a configuration's usage responds to its weight. Starting low keeps
# many configurations active until the weights have converged.
_SHARPNESS_SCHEDULE = np.geomspace(20, 1000, 16)
_UPDATES_PER_PRICING = 30

# Candidate lengths sampled per slot of a new configuration, in addition to the knapsack's choice.
_NUM_CANDIDATES = 12

# Shares of a length's demand: a configuration is added at the first and pruned below the second.
_ENTRY_SHARE, _LEAST_SHARE = 0.05, 0.005


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs exactly the items in ``demand``.

    ``demand[n]`` is the number of items of length ``n``, and the last index is the capacity. The LP
    solution is rounded down or to the nearest integer, whichever yields fewer sequences, and the
    remaining items are packed with best-fit decreasing.
    """
    usage = solve_lp_relaxation(demand)
    return min(
        (_round_solution(usage, demand, round_fn) for round_fn in (math.floor, round)),
        key=Counter.total,
    )


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration usage that approximately covers ``demand``.

    Uses multiplicative weights: each length has a weight that increases while its supply is below
    demand, and a configuration's usage increases while its total weight exceeds the cost of one
    sequence. New configurations are generated by solving a knapsack problem over the weights.
    """
    if not demand.any():
        return {}
    weights = np.arange(len(demand)) / (len(demand) - 1) * (demand > 0)
    usage = {
        configuration: float(n)
        for configuration, n in best_fit_decreasing(demand).items()
    }
    counts = demand.tolist()
    rng = np.random.default_rng(0)
    for sharpness in _SHARPNESS_SCHEDULE:
        for configuration in _price_configurations(weights, demand, sharpness, rng):
            max_usage = min(counts[length] / n for length, n in configuration)
            usage.setdefault(configuration, _ENTRY_SHARE * max_usage)
        usage, weights = _update_weights(usage, weights, demand, sharpness)
    return usage


def solve_knapsack(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per capacity, the maximum total weight and one length in that solution (0 if none)."""
    best = np.zeros(len(weights))
    choice = np.zeros(len(weights), np.int64)
    masked_weights = np.where(weights > 0, weights, -np.inf)
    for capacity in range(int(np.argmax(weights > 0)), len(weights)):
        totals = masked_weights[capacity:0:-1] + best[:capacity]
        remainder = totals.argmax()
        best[capacity], choice[capacity] = totals[remainder], capacity - remainder
    return best, choice


def best_fit_decreasing(
    demand: np.ndarray, initial_plan: Counter[Configuration] | None = None
) -> Counter[Configuration]:
    """Add ``demand`` to ``initial_plan``, longest item first, each to the fullest sequence it fits.

    Identical sequences are processed as a group, so the cost does not grow with the counts.
    """
    capacity = len(demand) - 1
    by_free_space = [Counter() for _ in range(capacity + 1)]
    for configuration, copies in (initial_plan or {}).items():
        by_free_space[capacity - sum(length * n for length, n in configuration)][
            configuration
        ] = copies
    by_free_space[capacity][()] = int(demand.sum())
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining, space = int(demand[length]), length
        while remaining:
            while not by_free_space[space]:
                space += 1
            configuration, available = by_free_space[space].popitem()
            per_seq = min(space // length, remaining)
            copies = min(available, remaining // per_seq)
            if copies < available:
                by_free_space[space][configuration] = available - copies
            by_free_space[space - per_seq * length][
                _add_to_configuration(configuration, length, per_seq)
            ] += copies
            remaining -= per_seq * copies
    return Counter(
        dict(chain.from_iterable(bucket.items() for bucket in by_free_space[:capacity]))
    )


def _round_solution(
    usage: dict[Configuration, float],
    demand: np.ndarray,
    round_fn: Callable[[float], int],
) -> Counter[Configuration]:
    plan, remaining = Counter(), demand.tolist()
    for configuration, amount in sorted(usage.items(), key=lambda item: -item[1]):
        if copies := min(
            round_fn(amount), *(remaining[length] // n for length, n in configuration)
        ):
            plan[configuration] = copies
            for length, n in configuration:
                remaining[length] -= copies * n
    return best_fit_decreasing(np.array(remaining), plan)


def _add_to_configuration(
    configuration: Configuration, length: int, n: int
) -> Configuration:
    counts = dict(configuration)
    counts[length] = counts.get(length, 0) + n
    return tuple(sorted(counts.items(), reverse=True))


def _price_configurations(
    weights: np.ndarray, demand: np.ndarray, sharpness: float, rng: np.random.Generator
) -> list[Configuration]:
    """For each length, use the knapsack table to build a near-optimal configuration containing it.

    The optimal configurations would all share the same few lengths, so near ties are broken randomly.
    """
    best, choice = solve_knapsack(weights)
    cumulative_demand = np.cumsum(demand)
    seed_lengths = np.flatnonzero(demand)
    configurations = [Counter([length]) for length in seed_lengths.tolist()]
    free_space = len(demand) - 1 - seed_lengths
    while len(active := np.flatnonzero(choice[free_space])):
        space = free_space[active, None]
        samples = rng.integers(
            cumulative_demand[space], size=(len(space), _NUM_CANDIDATES)
        )
        candidates = np.hstack(
            [choice[space], np.searchsorted(cumulative_demand, samples, side="right")]
        )
        scores = sharpness * (
            weights[candidates] + best[space - candidates]
        ) + rng.gumbel(size=candidates.shape)
        selected = candidates[np.arange(len(space)), scores.argmax(axis=1)]
        free_space[active] -= selected
        for index, length in zip(active.tolist(), selected.tolist()):
            configurations[index][length] += 1
    return [tuple(sorted(lengths.items(), reverse=True)) for lengths in configurations]


def _update_weights(
    usage: dict[Configuration, float],
    weights: np.ndarray,
    demand: np.ndarray,
    sharpness: float,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Shift usage towards higher-weight configurations, adjusting weights so supply meets demand."""
    config_ids = np.repeat(np.arange(len(usage)), list(map(len, usage)))
    lengths, counts = np.array(list(chain.from_iterable(usage))).T.copy()
    initial_amounts = np.array(list(usage.values()))
    for _ in range(_UPDATES_PER_PRICING):
        gain = sharpness * (np.bincount(config_ids, counts * weights[lengths]) - 1)
        amounts = initial_amounts * np.exp(np.clip(gain, -200, 200))
        supply = np.bincount(lengths, counts * amounts[config_ids], len(demand))
        demand_ratio = np.divide(
            demand, supply, out=np.ones(len(demand)), where=supply > 0
        )
        weights = weights * demand_ratio ** (1 / sharpness)
    supply_share = np.bincount(
        config_ids, counts * amounts[config_ids] / supply[lengths]
    )
    return (
        dict(compress(zip(usage, amounts.tolist()), supply_share >= _LEAST_SHARE)),
        weights,
    )
