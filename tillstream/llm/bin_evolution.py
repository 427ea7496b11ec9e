"""A grouping genetic algorithm that solves one bounded bin-packing problem on a single island.

The genes are bins (Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996). A
child inherits whole well-filled bins from one parent, plus the other parent's bins that share no
items with them. Displaced items first replace smaller items where that improves bin utilization,
and the rest are assigned by best fit.

A packing is an array mapping each item to its bin index. Bin indices are contiguous from 0.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
# Sorted lists encode each (size, index) pair as one integer key, with the index in these low bits.
_NUMBER_BITS = 32
_NUMBER_MASK = 2**_NUMBER_BITS - 1


class Island:
    """Evolves packings of items with the given `sizes` into bins of the given `capacity`."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        volume_lower_bound = -(-sizes.sum() // capacity)
        self._fewest_bins = max(
            volume_lower_bound, np.count_nonzero(2 * sizes > capacity), 1
        )

    def evolve(
        self, packings: list[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Breed up to `num_offspring` children of `packings`; return the `size` fittest, best first.

        Parents compete with their offspring. An undersized population is first padded to `size`.
        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        population = list(packings)
        while len(population) < size:
            population.append(self.best_fit_decreasing(noise=0.1 * len(population)))
        population.sort(key=self.cost)
        for _ in range(num_offspring):
            if self.cost(population[0])[0] <= self._fewest_bins:
                break
            receiver = population[self._random.integers(len(population), size=2).min()]
            donor = population[self._random.integers(len(population))]
            insort(population, self.crossover(receiver, donor), key=self.cost)
            del population[size:]
        return population[:size]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then uneven loads that nearly empty a bin."""
        loads = self._loads(packing) / self._capacity
        return len(loads), -float(np.square(loads).sum())

    def best_fit_decreasing(self, noise: float = 0) -> np.ndarray:
        """Assign all items by best fit, largest first after scaling each by up to `1 + noise`."""
        noisy_sizes = self._sizes * (1 + noise * self._random.random(len(self._sizes)))
        return self._best_fit(
            np.full(len(noisy_sizes), _UNASSIGNED),
            np.argsort(-noisy_sizes, kind="stable"),
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fuller bins, and mutate by emptying the least-loaded bins."""
        loads = self._loads(donor)
        is_selected = (loads >= np.median(loads)) & (
            self._random.random(len(loads)) < 0.03
        )
        is_selected[loads.argmax()] = True
        is_injected = is_selected[donor]

        loads = self._loads(receiver)
        is_emptied = np.zeros(len(loads), bool)
        is_emptied[receiver[is_injected]] = True
        is_emptied[
            np.argsort(loads)[: 2 + self._random.integers(1 + len(loads) // 20)]
        ] = True
        child = np.where(is_emptied[receiver], _UNASSIGNED, receiver)
        child[is_injected] = len(loads) + donor[is_injected]
        is_assigned = child != _UNASSIGNED
        child[is_assigned] = (np.cumsum(np.bincount(child[is_assigned]) > 0) - 1)[
            child[is_assigned]
        ]
        return self._best_fit(child, self._trade_up(child))

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self._sizes)[1:].astype(np.int64)

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap assigned items for unassigned ones where that increases a bin's load.

        Updates `packing` in place and returns the items left unassigned, largest first.
        """
        free_space = self._capacity - self._loads(packing)
        item_keys = self._sizes << _NUMBER_BITS | np.arange(len(packing))
        unassigned = sorted(item_keys[packing == _UNASSIGNED].tolist())
        items = self._random.permutation(
            np.flatnonzero((packing != _UNASSIGNED) & (free_space[packing] > 0))
        )
        free_space = free_space.tolist()
        random_values = self._random.random(len(items)).tolist()
        for item_key, bin_index, random_value in zip(
            item_keys[items].tolist(), packing[items].tolist(), random_values
        ):
            size = item_key >> _NUMBER_BITS
            replacement_size, indices = _choose_best_fit(
                unassigned, size + free_space[bin_index], random_value
            )
            if replacement_size > size:
                for index in indices:
                    packing[unassigned.pop(index) & _NUMBER_MASK] = bin_index
                packing[item_key & _NUMBER_MASK] = _UNASSIGNED
                free_space[bin_index] -= replacement_size - size
                insort(unassigned, item_key)
        return np.array(unassigned[::-1], np.int64) & _NUMBER_MASK

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        free_space = self._capacity - self._loads(packing)
        open_bins = sorted(
            (free_space << _NUMBER_BITS | np.arange(len(free_space)))[
                free_space > 0
            ].tolist()
        )
        num_bins, assignments = len(free_space), []
        for size_key in (self._sizes[items] << _NUMBER_BITS).tolist():
            index = bisect_left(open_bins, size_key)
            if index < len(open_bins):
                bin_key = open_bins.pop(index)
            else:
                bin_key = self._capacity << _NUMBER_BITS | num_bins
                num_bins = num_bins + 1
            assignments.append(bin_key & _NUMBER_MASK)
            insort(open_bins, bin_key - size_key)
        packing[items] = assignments
        return packing


def _choose_best_fit(
    unassigned: list[int], capacity: int, random_value: float
) -> tuple[int, list[int]]:
    """Choose the largest item that fits, or a randomly sampled pair if its total size is larger.

    Returns the total size and the indices into `unassigned` in descending order.
    """

    def find_largest_fit(size: int) -> int:
        return bisect_left(unassigned, size + 1 << _NUMBER_BITS) - 1

    candidates = [[index] if (index := find_largest_fit(capacity)) >= 0 else []]
    if num_small_items := find_largest_fit(capacity // 2) + 1:
        smaller = int(random_value * num_small_items)
        if (
            larger := find_largest_fit(capacity - (unassigned[smaller] >> _NUMBER_BITS))
        ) > smaller:
            candidates.append([larger, smaller])
    return max(
        (sum(unassigned[i] >> _NUMBER_BITS for i in indices), indices)
        for indices in candidates
    )
