"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin. Genes represent whole bins rather than items,
so offspring inherit well-filled bins intact.
"""

from bisect import bisect_left, insort

import numpy as np

_DISPLACED = -1
_WELL_FILLED_RATIO = 0.995
_MAX_INJECTED_BINS = 8
_LOOSE_BINS_DISSOLVED = 48
_OTHER_BINS_DISSOLVED = 16
_INITIAL_POPULATION_NOISE = 0.01


class Island:
    """Evolves packings of items with the given `lengths` into bins of a fixed `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        volume_bound = -(-self._lengths.sum() // capacity)
        self._fewest_bins = max(
            volume_bound, np.count_nonzero(2 * self._lengths > capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and the negated mean squared fill ratio.

        The second value breaks ties in favour of concentrating free space in fewer bins.
        """
        fill_ratios = self._fills(packing) / self._capacity
        return len(fill_ratios), -float(np.mean(fill_ratios**2))

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population with best-fit decreasing.

        The first packing uses the exact sort order, and the rest perturb it with a little noise.
        """
        noise_levels = [0, *[_INITIAL_POPULATION_NOISE] * (population_size - 1)]
        return [
            self._best_fit(np.full(len(self._lengths), _DISPLACED), noise)
            for noise in noise_levels
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return up to `population_size` packings, best first.

        Stops after `num_offspring` iterations, or once the bin count reaches its lower bound.
        """
        # Deduplicate by cost so that copies of one packing cannot dominate the population.
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_offspring):
            best_costs = sorted(population)[:population_size]
            if best_costs[0][0] <= self._fewest_bins:
                break
            population = {cost: population[cost] for cost in best_costs}
            tournament_winners = self._random.integers(
                len(best_costs), size=(2, 2)
            ).min(axis=1)
            receiver, donor = (
                population[best_costs[winner]] for winner in sorted(tournament_winners)
            )
            child = self.mutate(self.cross(receiver, donor))
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled `donor` bins whose items are in emptier `receiver` bins.

        Receiver bins that contain the injected items are removed, and their remaining items are
        reinserted with best fit.
        """
        donor_loads = self._fills(donor)[donor]
        receiver_loads = self._fills(receiver)[receiver]
        gains = np.bincount(
            donor,
            (donor_loads - receiver_loads)
            * (donor_loads >= _WELL_FILLED_RATIO * self._capacity),
        )
        num_bins = self._random.integers(1, _MAX_INJECTED_BINS, endpoint=True)
        is_injected = np.isin(donor, self._draw(np.maximum(gains, 0), num_bins))
        child = np.where(np.isin(receiver, receiver[is_injected]), _DISPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a random sample of underfilled bins, plus a few bins sampled uniformly.

        New bins are filled exactly where possible. Remaining items are placed with best fit.
        """
        free_space = self._capacity - self._fills(packing)
        underfilled_bins = self._draw(free_space, _LOOSE_BINS_DISSOLVED)
        random_bins = self._draw(np.ones(len(free_space)), _OTHER_BINS_DISSOLVED)
        child = np.where(
            np.isin(packing, [*underfilled_bins, *random_bins]), _DISPLACED, packing
        )
        unassigned = self._random.permutation(np.flatnonzero(child == _DISPLACED))
        pool = dict(
            zip(unassigned.tolist(), self._lengths[unassigned].tolist(), strict=True)
        )
        for new_bin, item in enumerate(
            sorted(pool, key=pool.get, reverse=True), len(free_space)
        ):
            if item in pool:
                subset = _find_subset_sum(self._capacity - pool.pop(item), pool)
                if subset is not None:
                    child[[item, *subset]] = new_bin
                    for packed_item in subset:
                        del pool[packed_item]
        return self._best_fit(child)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _DISPLACED, self._lengths)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Sample up to `count` bins without replacement, in proportion to their `weights`."""
        bins = np.flatnonzero(weights)
        return bins[np.argsort(self._random.exponential(1 / weights[bins]))[:count]]

    def _best_fit(self, packing: np.ndarray, noise: float = 0) -> np.ndarray:
        """Place unassigned items with best-fit decreasing, then renumber the bins consecutively."""
        loads = self._fills(packing)
        underfilled_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        free_space = (self._capacity - loads[underfilled_bins]).tolist()
        open_bins = sorted(zip(free_space, underfilled_bins.tolist(), strict=True))
        items = np.flatnonzero(packing == _DISPLACED)
        noisy_lengths = self._lengths[items] * self._random.normal(1, noise, len(items))
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        assignments = []
        for new_bin, length in enumerate(self._lengths[items].tolist(), len(loads)):
            idx = bisect_left(open_bins, (length,))
            available, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self._capacity, new_bin)
            )
            assignments.append(bin_id)
            if available > length:
                insort(open_bins, (available - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def _find_subset_sum(target: int, item_lengths: dict[int, int]) -> list[int] | None:
    """Return items whose lengths sum to `target`, or `None`. Reachable sums are stored in a bitset."""
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for item, length in item_lengths.items():
        if reachable >> target:
            break
        if length <= target:
            history.append((item, length, reachable))
            reachable |= reachable << length & mask
    if not reachable >> target:
        return None
    subset = []
    for item, length, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            subset.append(item)
            target -= length
    return subset
