"""Test the grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import add_conflicting_columns, label_connected_components
from tests.support import bag, make_df
from ticketlens.llm import grid_join
from ticketlens.llm.grid_join import near_duplicate_vectors


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_near_duplicates(matrix: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    labels = label_connected_components(
        len(matrix), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (vec_id, adjacency[vec_id].sum(), min_id, min_id == vec_id)
        for vec_id, min_id in enumerate(map(labels.index, labels))
    ]


@pytest.mark.parametrize(("dimensions", "block_rows"), [(6, 25), (48, 600)])
def test_link_counts_and_components_match_brute_force(
    spark, many_partitions, dimensions, block_rows
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(600, dimensions))
    near_threshold = base_vectors[:150] + 0.33 * rng.normal(size=(150, dimensions))
    dense_cluster = base_vectors[0] + 0.2 * rng.normal(size=(200, dimensions))
    matrix = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                near_threshold,
                dense_cluster,
                [base_vectors[1]] * 250,
                3 * base_vectors[:5],
            ]
        )
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result = near_duplicate_vectors(
        vectors_df, block_bytes=8 * dimensions * block_rows, sample_rows=100
    )
    assert bag(result) == bag(brute_force_near_duplicates(matrix))


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_multi_interval_block_join_finds_all_pairs_at_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    bases = np.linalg.qr(rng.normal(size=(700, dimensions, 2))).Q
    cosines = 0.95 + rng.choice([-1e-10, 1e-10], (700, 1))
    matrix = np.concatenate(
        [
            bases[..., 0],
            cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1],
        ]
    )
    matrix, indices = matrix[np.argsort(matrix[:, 0])], np.arange(1400)
    table = pa.table(
        {
            "node": indices,
            "position": indices,
            "block": indices // 800,
            "copies": [1] * 1400,
            "embedding": list(matrix),
        }
    )
    grid = grid_join._Grid.fitted(table["embedding"], dimensions, 0.95, 12)
    link_counts = np.zeros(1400, int)
    for block_pair in ((0, 0), (0, 1), (1, 1)):
        result = grid.join_blocks(
            tuple(map(pa.scalar, block_pair)),
            table.filter(np.isin(indices // 800, block_pair)),
        )
        link_counts[result["node"]] += result["links"].to_numpy()
    assert link_counts.tolist() == [
        n_links for _, n_links, _, _ in brute_force_near_duplicates(matrix)
    ]


def test_low_dimensional_sketches_prune_uniformly_distributed_vectors():
    matrix = np.random.default_rng(0).normal(size=(2000, 64))
    grid = grid_join._Grid.fitted(pa.array(list(matrix)), 64, 0.95, 12)
    sketches = grid.outlines(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    assert sketches.shape[1] < 32
    assert np.triu(sketches @ sketches.T >= grid.least_bound, 1).sum() < 10


def test_skips_distant_intervals():
    grid = grid_join._Grid(np.eye(1), np.eye(1), 0.95)
    points = np.linspace(-1, 1, 8192)[:, None]
    interval_pairs = list(grid.close_intervals(points, slice(0, 8192), slice(0, 8192)))
    assert len(interval_pairs) < 0.4 * 32 * 33 / 2
    assert sum(left == right for left, right in interval_pairs) == 32


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(30, [-1.0, 0.0]), (30, [-1.0, 0.0]), (None, [-2.0, -0.0]), (None, None)]
    rows += [
        (40, [1.0, 0, 0, 0, 0]),
        (41, [19.0, 6, 1, 1, 1]),
        (42, [19.0, -6.001, -1, -1, -1]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 42, None)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    assert bag(near_duplicate_vectors(make_vectors_df(spark, rows))) == bag(expected)
