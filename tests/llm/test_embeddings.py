import math

import numpy as np
import pytest
from starsieve.llm import queries
from starsieve.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_lattice_points
from starsieve.sources.tables import create_small_table
from tests.llm.support import (
    find_connected_components,
    collect_tuples,
    with_conflicting_columns,
)


def make_embeddings(spark, rows, element_type: str = "float"):
    df = create_small_table(
        spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    return with_conflicting_columns(df.repartition(3, "vec_id"))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = find_connected_components(
        range(len(vectors)), zip(*adjacency.nonzero())
    )
    return [
        (i, int(adjacency[i].sum()) - 1, min(components[i]), min(components[i]) == i)
        for i in components
    ]


def to_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_lattice_points(points)
    assert len(NEIGHBOUR_OFFSETS) == 240
    assert (nearest.sum(1) % 2 == 0).all() and (nearest % 1 == nearest[:, :1] % 1).all()
    assert (nearest % 0.5 == 0).all() and (
        (points - nearest) @ NEIGHBOUR_OFFSETS.T
    ).max() <= 1


@pytest.mark.parametrize("cosine, dimensions", [(0.98, 64), (0.9, 300), (0.999, 16)])
def test_pairs_at_threshold_collide_and_multi_probe_improves_recall(cosine, dimensions):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((1000, dimensions)))
    radius = math.sqrt(2 - 2 * cosine)
    probed_cells = LatticeHash().cells(vectors, radius)
    collisions = (
        probed_cells
        == LatticeHash().cells(make_vectors_at_cosine(vectors, cosine, rng), radius)[
            :, :, :1
        ]
    )
    assert collisions.any((1, 2)).mean() > 0.99 > collisions[:, :, 0].any(1).mean()


def test_comparisons_scale_linearly_for_anisotropic_vectors():
    rng = np.random.default_rng(4)
    vectors = make_vectors_at_cosine(
        normalize_rows(np.ones((16_000, 256))), math.sqrt(0.7), rng
    )
    distances = np.linalg.norm(vectors[:500] - vectors[500:1000], axis=1) / 0.2

    def count_comparisons(n: int) -> int:
        hasher = LatticeHash().suited_to(distances, np.full(500, n / 500))
        cells = np.vstack(
            [hasher.cells(batch, 0.2) for batch in np.split(vectors[:n], n // 100)]
        )
        duplicate_cells = hasher.cells(
            make_vectors_at_cosine(vectors[:500], 0.98, rng), 0.2
        )[:, :, :1]
        assert (cells[:500] == duplicate_cells).any((1, 2)).mean() > 0.97
        primary_cells = np.sort(cells[:, :, 0], axis=None)
        collision_counts = np.searchsorted(
            primary_cells, cells, "right"
        ) - np.searchsorted(primary_cells, cells)
        return collision_counts.sum() - len(primary_cells)

    assert count_comparisons(16_000) < 5 * count_comparisons(4000) < 5 * 4000
