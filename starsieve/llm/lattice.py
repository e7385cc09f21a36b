"""Locality-sensitive hashing of unit vectors onto the E8 lattice.

E8 is the densest lattice in eight dimensions. Its cells are nearly spherical, so two nearby points
collide more often than they would with cubic cells of the same volume.
"""

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np

# The 240 shortest vectors of E8. Each points to a cell that shares a face with the origin's cell.
NEIGHBOUR_OFFSETS = np.array(
    [
        step
        for step in itertools.product((-1, 0, 1), repeat=8)
        if np.count_nonzero(step) == 2
    ]
    + [step for step in itertools.product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)

# Target number of false-positive collisions per vector, regardless of dataset size.
FALSE_COLLISION_BUDGET = 0.5

# Each extra block also separates some close pairs; scale the table count by this to compensate.
TABLES_PER_BLOCK = 1.3

# Beyond this many blocks, computing the keys costs more than the comparisons it saves.
MAX_BLOCKS = 10


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    nearest = np.rint(points)
    error = points - nearest
    is_worst = np.arange(8) == np.abs(error).argmax(-1, keepdims=True)
    return nearest + is_worst * (nearest.sum(-1, keepdims=True) % 2) * np.where(
        error < 0, -1, 1
    )


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: the all-integer or all-half-integer points with an even sum."""
    integer = _nearest_with_even_sum(points)
    half = _nearest_with_even_sum(points - 0.5) + 0.5
    error_diff = ((points - half) ** 2 - (points - integer) ** 2).sum(-1, keepdims=True)
    return np.where(error_diff >= 0, integer, half)


def _estimate_collision_curve() -> tuple[np.ndarray, np.ndarray]:
    """Estimate collision probability versus the standard deviation of coordinate differences."""
    rng = np.random.default_rng(0)
    stddevs = np.linspace(0, 1, 21)
    points = rng.uniform(0, 2, (8192, 8))
    noise = rng.standard_normal((8192, 8))
    perturbed = nearest_lattice_points(points + stddevs[:, None, None] * noise)
    return stddevs, (perturbed == nearest_lattice_points(points)).all(2).mean(1)


@dataclass(frozen=True)
class LatticeHash:
    """LSH tables whose cells are keyed by ``blocks`` lattice points of independent random projections.

    ``width`` is the cell size relative to the maximum distance that counts as a match, so recall
    is the same for every cosine threshold. The defaults find over 99% of the pairs exactly at the
    threshold, and more above it. At a cosine of 0.98, two unrelated vectors collide in a given cell
    with probability about 10^-7. One more block makes that 300 times rarer, with 98% recall.
    """

    tables: int = 12
    blocks: int = 3
    probes: int = 2
    width: float = 10.0
    seed: int = 42

    def suited_to(self, distances: np.ndarray, counts: np.ndarray) -> "LatticeHash":
        """Tune the hash for a vector with ``counts`` neighbours at ``distances``, given in radii.

        Blocks are added until the expected false collisions fit `FALSE_COLLISION_BUDGET`. The last
        block overshoots, so the remaining budget is used to widen the cells and improve recall.
        """
        curve = _estimate_collision_curve()

        def exceeds_budget(lsh: LatticeHash) -> bool:
            probabilities = np.interp(distances / lsh.width, *curve) ** lsh.blocks
            return (
                lsh.tables * (1 + lsh.probes) * (counts @ probabilities)
                > FALSE_COLLISION_BUDGET
            )

        tuned = self
        while exceeds_budget(tuned) and tuned.blocks < MAX_BLOCKS:
            tables = math.ceil(tuned.tables * TABLES_PER_BLOCK)
            tuned = replace(tuned, blocks=tuned.blocks + 1, tables=tables)
        while tuned != self and not exceeds_budget(
            wider := replace(tuned, width=1.01 * tuned.width)
        ):
            tuned = wider
        return tuned

    def cells(self, unit_vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return cell keys per vector and table: its own cell, then the nearest cells to probe."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        hash_coeffs = rng.integers(-(2**63), 2**63, shape)
        shifts = rng.uniform(0, 2, shape)
        projections = rng.standard_normal((unit_vectors.shape[1], shifts.size))

        points = (unit_vectors @ projections).reshape(-1, *shape) / (
            self.width * radius
        ) + shifts
        centres = nearest_lattice_points(points)
        keys = [((2 * centres).astype(np.int64) * hash_coeffs).sum((2, 3))]

        # The key is linear in the lattice point, so each neighbour offset adds a fixed delta.
        deltas = (hash_coeffs @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T).reshape(
            self.tables, -1
        )
        scores = ((points - centres).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T).reshape(
            -1, *deltas.shape
        )
        for _ in range(self.probes):
            nearest_face = scores.argmax(2)
            keys.append(keys[0] + deltas[np.arange(self.tables), nearest_face])
            np.put_along_axis(scores, nearest_face[..., None], -np.inf, 2)
        return np.stack(keys, axis=2)
