"""Locality-sensitive hashing of unit vectors on the E8 lattice, the densest sphere packing in eight dimensions.

E8 consists of the points whose coordinates are all integers or all half-integers and have an even sum. Its Voronoi
cells are more spherical than grid cells, so nearby vectors collide more often. Decoding follows Conway and Sloane (1982).
"""

from itertools import combinations, product

import numpy as np

_RANK = 8
_ROWS_PER_STEP = 512
# Quantizing to this grid makes projection arithmetic exact, so a vector's cells never depend on its batch.
_GRID_STEP = 2.0**-18


def root_vectors() -> np.ndarray:
    """Return the 240 shortest lattice vectors, which are the offsets from a cell to its face-adjacent neighbours."""
    axes = np.eye(_RANK)
    signs = list(product((1, -1), repeat=2))
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(_RANK), 2)
        for a, b in signs
    ]
    return np.array(
        integer_roots
        + [point for point in product((0.5, -0.5), repeat=_RANK) if sum(point) % 2 == 0]
    )


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    max_error_indices = np.arange(len(points)), np.abs(errors).argmax(axis=1)
    rounded[max_error_indices] += np.copysign(
        rounded.sum(axis=1) % 2, errors[max_error_indices]
    )
    return rounded


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point for each row of eight coordinates."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    prefer_integer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(prefer_integer[:, None], integer_points, half_integer_points)


def _snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID_STEP) * _GRID_STEP


def _pop_smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest values in each row, overwriting those values in place.

    For a small `count`, repeated scans are faster than partitioning the row.
    """
    indices = np.empty((len(values), count), np.intp)
    for i in range(count):
        indices[:, i] = values.argmin(axis=1)
        values[np.arange(len(values)), indices[:, i]] = np.inf
    return indices


class LatticeTables:
    """LSH tables for fixed-dimension vectors. Each applies a random projection onto `blocks` copies of the lattice."""

    def __init__(
        self, dimensions: int, tables: int, blocks: int, scale: float, seed: int
    ):
        rng = np.random.default_rng([seed, dimensions])
        self._roots = root_vectors()
        self._projections = _snap_to_grid(
            rng.normal(0, scale, (tables, dimensions, blocks * _RANK))
        )
        self._shifts = _snap_to_grid(rng.uniform(0, 2, (tables, blocks * _RANK)))
        # A key is a random linear function of the doubled coordinates, so each neighbour's key is at a fixed offset.
        self._factors = rng.integers(-(2**63), 2**63, (tables, blocks, _RANK))
        self._origins = rng.integers(-(2**63), 2**63, tables)
        self._steps = (self._factors @ (2 * self._roots.T).astype(np.int64)).reshape(
            tables, -1
        )

    def cells(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return each vector's 64-bit cell key, followed by the keys of the `probes` nearest neighbouring cells."""
        keys = np.empty((len(unit_vectors), 1 + probes), np.int64)
        for start in range(0, len(unit_vectors), _ROWS_PER_STEP):
            batch = _snap_to_grid(unit_vectors[start : start + _ROWS_PER_STEP])
            projected = (
                batch @ self._projections[table] + self._shifts[table]
            ).reshape(-1, _RANK)
            points = nearest_points(projected)
            doubled_coords = (2 * points).astype(np.int64).reshape(len(batch), -1)
            cell_keys = (
                doubled_coords @ self._factors[table].reshape(-1, 1)
                + self._origins[table]
            )
            distance_scores = ((points - projected) @ self._roots.T).reshape(
                len(batch), -1
            )
            probe_indices = _pop_smallest_indices(distance_scores, probes)
            keys[start : start + len(batch)] = np.hstack(
                [cell_keys, cell_keys + self._steps[table, probe_indices]]
            )
        return keys
