"""p-stable LSH tables (Datar et al., 2004) with multi-probe querying (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from reelwise.kernels.arrays import normalize_rows

MAX_PROBES = 256
# Slot width as a multiple of the 75th-percentile distance between true neighbours.
SLOT_WIDTH = 3.0


def perturbation_order(functions: int, num_probes: int) -> np.ndarray:
    """Return the slot boundaries crossed by each of the first `num_probes` probes, likeliest first.

    Boundaries are numbered by distance from the query, so boundaries j and 2 * functions - 1 - j
    are the two sides of one slot. A probe's success probability falls with the sum of squared
    distances to the boundaries it crosses; a heap yields boundary sets by that sum's expectation.
    """
    rank = np.arange(1, functions + 1)
    near_costs = rank * (rank + 1) / (4 * (functions + 1) * (functions + 2))
    expected_costs = [*near_costs, *(1 - rank / (functions + 1) + near_costs)[::-1]]
    perturbations = [()]
    heap = [(cost, (0,)) for cost in expected_costs[:1]]
    while heap and len(perturbations) < num_probes:
        cost, boundaries = heapq.heappop(heap)
        if not any(
            len(expected_costs) - 1 - boundary in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(expected_costs):
            expanded_cost = cost + expected_costs[next_boundary]
            heapq.heappush(heap, (expanded_cost, (*boundaries, next_boundary)))
            heapq.heappush(
                heap,
                (
                    expanded_cost - expected_costs[boundaries[-1]],
                    (*boundaries[:-1], next_boundary),
                ),
            )
    crossings = np.zeros((len(expected_costs), len(perturbations)), np.int64)
    for probe, boundaries in enumerate(perturbations):
        crossings[list(boundaries), probe] = 1
    return crossings


def lift_stored(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map stored vectors onto a unit sphere with one extra dimension (Neyshabur and Srebro, 2015).

    This reduces maximum inner product search to nearest-neighbour search for a lifted query.
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([normalize_rows(vectors), np.zeros(len(vectors))])


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantize Gaussian projections into slots; a bucket is one slot of each.

    `projections` is in units of slot width, with shape (tables, dimensions, functions). A bucket's
    key is the dot product of its slot numbers and random `multipliers`, so an adjacent bucket's key
    differs by one multiplier.
    """

    projections: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    crossings: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, functions: int, width: float, seed: int
    ) -> Self:
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, dimensions, functions)) / width,
            rng.random((tables, functions)),
            rng.integers(-(2**63), 2**63, (tables, functions)),
            perturbation_order(functions, MAX_PROBES),
        )

    @classmethod
    def single_bucket(cls, dimensions: int) -> Self:
        """Build a table with no hash functions, which gives an exact brute-force search."""
        return cls.draw(dimensions, tables=1, functions=0, width=1.0, seed=0)

    @classmethod
    def tune(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        tables: int,
        max_functions: int,
        target_recall: float,
        seed: int,
    ) -> Self:
        """Return the most selective tables, with the fewest probes, that reach `target_recall` on
        the ground-truth pairs given as aligned rows of the lifted `queries` and `neighbours`.
        """
        dimensions = queries.shape[1]
        p75_distance = np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.75)
        unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
        for functions in range(max_functions, 0, -1):
            candidate = cls.draw(
                dimensions,
                tables,
                functions,
                SLOT_WIDTH * max(p75_distance, 1e-3),
                seed,
            )
            hits = np.zeros((len(queries), candidate.probes), bool)
            for table in range(tables):
                neighbour_keys = candidate.keys(neighbours, table)[:, None]
                hits |= (
                    candidate.probe_keys(unique_queries, table)[inverse]
                    == neighbour_keys
                )
            meets_recall = (
                np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= target_recall
            )
            if meets_recall.any():
                return replace(
                    candidate,
                    crossings=candidate.crossings[:, : meets_recall.argmax() + 1],
                )
        return cls.single_bucket(dimensions)

    @property
    def tables(self) -> int:
        return len(self.projections)

    @property
    def probes(self) -> int:
        return self.crossings.shape[1]

    def keys(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return each point's bucket key in the given table."""
        return (
            np.floor(self._positions(points, table)).astype(np.int64)
            @ self.multipliers[table]
        )

    def probe_keys(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return a row of bucket keys to probe per point, starting with the point's own bucket."""
        lower_distances = self._positions(points, table) % 1
        boundary_order = np.argsort(
            np.hstack([lower_distances, 1 - lower_distances]), axis=1
        )
        key_deltas = np.concatenate([-self.multipliers[table], self.multipliers[table]])
        return (
            self.keys(points, table)[:, None]
            + key_deltas[boundary_order] @ self.crossings
        )

    def _positions(self, points: np.ndarray, table: int) -> np.ndarray:
        return points @ self.projections[table] + self.offsets[table]
