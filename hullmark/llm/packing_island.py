"""One island of the grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin id, numbered consecutively from 0. Items are sorted by descending length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
INJECTED_BINS = 6
MUTATED_BINS = 4
ORDER_NOISE = 0.15


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng

    def fills(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, as a nearly empty bin is easiest to eliminate."""
        loads = self.fills(packing)
        return loads.size, -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the Martello and Toth (1990) lower bound on the number of bins.

        For each threshold, items at least that long cannot share a bin with one longer than ``capacity - threshold``.
        """
        ascending = self.lengths[::-1]
        prefix_sums = np.concatenate([[0], np.cumsum(ascending)])
        thresholds = np.append(ascending[2 * ascending <= self.capacity], 0)
        lo = np.searchsorted(ascending, thresholds)
        hi = np.searchsorted(ascending, self.capacity - thresholds, "right")
        bounds = (
            ascending.size - hi - (prefix_sums[lo] - prefix_sums[hi]) // self.capacity
        )
        return max(int(bounds.max()), int((2 * ascending > self.capacity).sum()))

    def best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing, with the item order randomly perturbed by ``noise``."""
        loads = self.fills(packing)
        items = np.flatnonzero(packing == UNPLACED)
        items = items[
            np.argsort(
                -self.lengths[items] * self.random.lognormal(0, noise, items.size),
                kind="stable",
            )
        ]
        usable_bins = np.flatnonzero(
            (loads > 0) & (loads + self.lengths[items].min() <= self.capacity)
        )
        open_bins = sorted(
            zip((self.capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        bin_ids, n_bins = [], loads.size
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            bin_ids.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        packing = packing.copy()
        packing[items] = bin_ids
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def cross(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins into ``parent`` and reinsert displaced items by best fit.

        A donor bin is well filled if its load exceeds the average load of its items' bins in the parent. Parent bins
        that contain an injected item are removed. As a mutation, a few underfilled bins are also removed.
        """
        parent_loads = self.fills(parent)
        donor_loads = self.fills(donor)
        is_fuller = donor_loads > np.bincount(
            donor, parent_loads[parent]
        ) / np.bincount(donor)
        injected = self._draw(
            is_fuller / (1 + self.capacity - donor_loads), INJECTED_BINS
        )[donor]
        removed = self._draw(self.capacity - parent_loads + 0.1, MUTATED_BINS)
        removed[parent[injected]] = True
        child = np.where(
            injected,
            donor + parent_loads.size,
            np.where(removed[parent], UNPLACED, parent),
        )
        return (
            self.best_fit(child, self.random.uniform(0, ORDER_NOISE))
            if UNPLACED in child
            else parent
        )

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of 1 to ``max_bins`` bins sampled by weight. Zero-weight bins are never selected."""
        keys = weights / self.random.exponential(size=weights.size)
        count = min(self.random.integers(1, max_bins + 1), keys.size)
        return (keys >= np.partition(keys, -count)[-count]) & (keys > 0)

    def evolve(
        self, packings: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Return the top ``size`` packings, best first, after ``n_children`` offspring or once one is provably optimal.

        An empty population is seeded with best-fit decreasing and randomly perturbed variants of it, so the result
        is never worse than best-fit decreasing.
        """
        empty_packing = np.full(self.lengths.size, UNPLACED)
        lower_bound = self.fewest_bins()
        initial_packings = sorted(packings, key=np.ndarray.tobytes) or [
            self.best_fit(empty_packing, 0)
        ]
        population = {self.cost(packing): packing for packing in initial_packings}
        for iteration in range(n_children):
            best_costs = sorted(population)[:size]
            if best_costs[0][0] <= lower_bound:
                break
            if not packings and iteration < size - 1:
                child = self.best_fit(empty_packing, ORDER_NOISE)
            else:
                rank_a, rank_b, donor_rank = self.random.integers(
                    len(best_costs), size=3
                )
                child = self.cross(
                    population[best_costs[min(rank_a, rank_b)]],
                    population[best_costs[donor_rank]],
                )
            population = {cost: population[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [population[cost] for cost in sorted(population)[:size]]
