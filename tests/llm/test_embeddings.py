from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from creditflow.llm.embeddings import ClusteringConfig, find_near_duplicate_vectors
from creditflow.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import connected_components, read_parquet_rows, make_df

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def brute_force_clusters(rows):
    ids = [row[0] for row in rows]
    labels = np.array([row[2] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float32).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = connected_components(
        ids, ((ids[src], ids[dst]) for src, dst in np.argwhere(adjacency))
    )
    return sorted(
        (node, int(degree), roots[node], roots[node] == node)
        for node, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_recall_of_near_threshold_pairs_across_many_cells(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(1500, 64))
    vectors = np.concatenate(
        (base_vectors, base_vectors + rng.normal(size=base_vectors.shape) * 0.19)
    )
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    result = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA),
        cells=ClusteringConfig(cell_size=30, sample_size=1000),
    )
    actual_degrees = np.array(
        [row.n_links for row in result.orderBy("vec_id").collect()]
    )
    expected_degrees = np.array(
        [degree for _, degree, _, _ in brute_force_clusters(rows)]
    )
    assert expected_degrees.sum() > 1000 and (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.995 * expected_degrees.sum()


def test_skewed_cell_is_compared_in_blocks_without_duplicate_edges(spark):
    rng = np.random.default_rng(5)
    centroid = rng.normal(size=16)
    cluster = centroid + rng.normal(size=(200, 16)) * 0.13
    vectors = np.concatenate(
        (
            cluster,
            np.tile(cluster[0], (40, 1)),
            rng.normal(size=(160, 16)),
            cluster[:5] * 1e30,
        )
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), vec_id % 7 == 0)
        for vec_id, vector in zip(ids, vectors)
    ]
    rows = [(vec_id, vector, int(label)) for vec_id, vector, label in rows]
    result = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA),
        cells=ClusteringConfig(cell_size=60, block_size=40),
    )
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(rows)


def test_dense_cluster_exceeding_cell_size_keeps_all_edges(spark):
    rng = np.random.default_rng(6)
    cluster = rng.normal(size=64) + rng.normal(size=(400, 64)) * 0.1
    vectors = np.concatenate((cluster, rng.normal(size=(800, 64))))
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    result = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), cells=ClusteringConfig(cell_size=10)
    )
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    "cells",
    [
        ClusteringConfig(cell_size=10, sample_size=240),
        ClusteringConfig(cell_size=5, sample_size=128),
    ],
)
def test_hierarchical_clustering_preserves_similar_pairs_and_dense_clusters(
    spark, cells
):
    rng = np.random.default_rng(7)
    base_vectors = rng.normal(size=(1000, 64))
    cluster = rng.normal(size=64) + rng.normal(size=(300, 64)) * 0.05
    vectors = np.concatenate(
        (
            cluster,
            base_vectors,
            base_vectors + rng.normal(size=base_vectors.shape) * 0.19,
        )
    )
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    assert len(rows) > cells.cell_size * cells.branching
    result = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), cells=cells
    )
    actual_degrees = np.array(
        [row.n_links for row in result.orderBy("vec_id").collect()]
    )
    expected_degrees = np.array(
        [degree for _, degree, _, _ in brute_force_clusters(rows)]
    )
    assert (actual_degrees <= expected_degrees).all() and (
        actual_degrees[:300] == 299
    ).all()
    assert actual_degrees[300:].sum() >= 0.98 * expected_degrees[300:].sum() > 1000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    matching_rows = [(30, [1.0, 2.0], 1), (31, [2.0, 4.0], 1), (31, [2.0, 4.0], 1)]
    result = find_near_duplicate_vectors(
        make_df(spark, rows + matching_rows, EMBEDDINGS_SCHEMA)
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
    ]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_report_matches_brute_force_on_sample_vectors(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_parquet_rows(sample_dir, "embeddings")]
    assert sorted(
        map(tuple, near_duplicate_embeddings(spark, sample_dir).collect())
    ) == brute_force_clusters(rows)
