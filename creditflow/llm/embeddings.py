"""Group near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity within each cell.

Based on Abbas et al., "SemDeDup" (2023). Exact duplicates are collapsed into one weighted vector. Each vector is
assigned to several of its nearest cells so that pairs spanning a cell boundary are still found, and each pair is
counted only in its first shared cell. Cells form a tree whose depth is logarithmic in the table size, which keeps
cell size constant as the table grows. Cells of any size are split into blocks, and each task multiplies a pair of
blocks (a tile). Instead of emitting all pairs, it emits each vector's degree and one edge that preserves connectivity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from creditflow.llm.arrays import RaggedArray, batch_by_weight, find_runs
from creditflow.llm.tasks import replicate_to_tiles, map_groups, materialize_result
from creditflow.operators.graphs import find_component_roots
from creditflow.operators.joins import join_lookup
from creditflow.storage import materialize

_DOT_PRODUCTS_PER_BATCH = 2**22
_SAMPLES_PER_CENTROID = 8
# Sampling is hash-based, so a much smaller sample size could produce an empty sample.
_MIN_SAMPLE_SIZE = 128
_DIGEST_FIELD_DDL = "digest struct<col1: long, col2: long>"


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustering vectors into cells.

    The target is one centroid per ``cell_size`` distinct vectors. Each fit runs ``iterations`` passes over at most
    ``sample_size`` vectors and produces at most ``branching`` centroids; cells are subdivided until there are enough.
    Every vector, sampled or not, is assigned to its ``probes`` nearest cells. ``block_size`` is the target number of
    vectors per block.
    """

    cell_size: int = 1000
    sample_size: int = 32_768
    iterations: int = 10
    probes: int = 4
    block_size: int = 1024

    def __post_init__(self) -> None:
        if self.sample_size < _MIN_SAMPLE_SIZE:
            raise ValueError(f"sample_size must be at least {_MIN_SAMPLE_SIZE}")

    @property
    def branching(self) -> int:
        return self.sample_size // _SAMPLES_PER_CENTROID

    def fit(
        self, sample: np.ndarray, num_vectors: float, threshold: float
    ) -> np.ndarray:
        """Fit centroids for ``num_vectors`` vectors from a randomly ordered ``sample`` of them."""
        num_centroids = min(math.ceil(num_vectors / self.cell_size), self.branching)
        return fit_centroids(sample, num_centroids, self.iterations, threshold)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    cells: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``.

    Two rows are linked if they share a cell, have the same non-null ``label``, and the double-precision cosine
    similarity of their ``embedding`` values is at least ``threshold``. A row is never linked if its id is null or its
    vector is null, empty, all zeros, or contains a null or non-finite element. Vectors of different lengths are never
    linked to each other. Rows with the same id form a single node and are linked as usual. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return materialize_result(
        vectors.sparkSession,
        "vector-groups",
        lambda: _compute_components(vectors, threshold, cells),
    )


def fit_centroids(
    sample: np.ndarray, num_centroids: int, iterations: int, threshold: float
) -> np.ndarray:
    """Run spherical k-means on unit vectors, initialized with the first ``num_centroids`` of them.

    A dense cluster of near-duplicates attracts many centroids, whose cell boundaries would cut most of its edges.
    A centroid is therefore dropped if its cosine similarity to an earlier retained one is at least ``threshold``.
    """
    centroids = sample[:num_centroids].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def _compute_components(
    vectors: DataFrame, threshold: float, cells: ClusteringConfig
) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        is_finite
        & exists("embedding", lambda value: value != 0)
        & isnotnull("label")
        & isnotnull("vec_id")
    )
    digest = when(
        is_valid,
        struct(*(xxhash64(lit(seed), "label", "embedding") for seed in (1, 2))),
    )
    hashed_vectors = vectors.select(
        col("vec_id").cast("long"), "label", "embedding", digest.alias("digest")
    )
    distinct_vectors = materialize(
        hashed_vectors.filter(isnotnull("digest"))
        .groupBy("digest", xxhash64("label", size("embedding")).alias("space"))
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    edges = materialize(
        _compare_within_cells(
            _assign_cells(distinct_vectors, threshold, cells),
            threshold,
            cells.block_size,
        ),
        "vector-links",
    )
    degrees = edges.groupBy("digest").agg(F.sum("links").alias("links"))
    roots = find_component_roots(
        edges.select(col("node").alias("a"), col("linked").alias("b"))
    )

    components_by_digest = join_lookup(
        join_lookup(distinct_vectors, degrees, ["digest"]), roots, ["node"]
    ).select(
        "digest",
        (zeroifnull("links") + col("copies") - 1).alias("links"),
        coalesce("root", "node").alias("component"),
    )
    component = coalesce("component", "vec_id")
    return join_lookup(hashed_vectors, components_by_digest, ["digest"]).select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_cells(
    distinct_vectors: DataFrame, threshold: float, cells: ClusteringConfig
) -> DataFrame:
    """Add a ``cells`` column with the ids of each vector's nearest cells, sorted by id."""
    num_vectors, max_dim = distinct_vectors.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    if not num_vectors:
        return distinct_vectors.withColumn("cells", array().cast("array<long>"))
    sampled_vectors = distinct_vectors.filter(
        pmod(xxhash64("digest"), lit(num_vectors)) < cells.sample_size
    )
    sample = _to_unit_vectors(
        sampled_vectors.orderBy("digest")
        .limit(cells.sample_size)
        .toArrow()["embedding"],
        max_dim,
    )
    centroids = cells.fit(sample, num_vectors, threshold)

    @arrow_udf("array<long>")
    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        nearest = np.sort(
            _find_nearest_centroids(
                _to_unit_vectors(embeddings, max_dim), centroids, cells.probes
            )
        )
        return RaggedArray.from_lengths(
            nearest.ravel(), np.full(len(nearest), nearest.shape[1])
        ).to_lists()

    assigned = materialize(
        distinct_vectors.withColumn("cells", find_nearest_cells("embedding")),
        "assigned-vectors",
    )
    capacity = cells.cell_size * cells.branching
    while capacity < num_vectors:
        assigned = materialize(
            _subdivide_cells(assigned, threshold, cells, max_dim), "assigned-vectors"
        )
        capacity *= cells.branching
    return assigned


def _subdivide_cells(
    assigned: DataFrame, threshold: float, cells: ClusteringConfig, max_dim: int
) -> DataFrame:
    """Fit centroids within every cell and reassign each vector to the nearest children across its current cells.

    Each cell's members are hash-partitioned into buckets of about ``sample_size`` rows. The first bucket is the
    training sample, and the centroids are replicated to every bucket, so neither task size nor broadcast size
    grows with the table.
    """

    def fit_cell(rows: pa.Table) -> pa.Table:
        sample = _to_unit_vectors(
            rows.sort_by("order")["embedding"][: cells.sample_size], max_dim
        )
        centroids = cells.fit(
            sample, rows["members"][0].as_py() / cells.probes, threshold
        )
        return rows.select(["cell", "members"])[:1].append_column(
            "centroids", [[centroids.tobytes()]]
        )

    def score_child_cells(rows: pa.Table, cell_centroids: pa.Table) -> pa.Table:
        centroids = np.frombuffer(
            cell_centroids["centroids"][0].as_py(), np.float32
        ).reshape(-1, max_dim)
        vectors = _to_unit_vectors(rows["embedding"], max_dim)
        nearest = _find_nearest_centroids(vectors, centroids, cells.probes)
        similarities = np.column_stack(
            [
                (vectors * centroids[child_cells]).sum(axis=1)
                for child_cells in nearest.T
            ]
        )
        digests = rows["digest"].take(np.repeat(np.arange(len(rows)), nearest.shape[1]))
        child_cells = cell_centroids["cell"][0].as_py() * cells.branching + nearest
        return pa.table(
            {
                "digest": digests,
                "cell": child_cells.ravel(),
                "cosine": similarities.ravel(),
            }
        )

    members = assigned.select("digest", "embedding", explode("cells").alias("cell"))
    cell_sizes = members.groupBy("cell").agg(count("*").alias("members"))
    row_hash = xxhash64("digest", "cell")
    num_buckets = ceil(col("members") / cells.sample_size)
    bucketed = join_lookup(members, materialize(cell_sizes, "cell-sizes"), ["cell"])
    bucketed = bucketed.withColumns(
        {"order": row_hash, "part": pmod(row_hash, num_buckets)}
    )

    samples = bucketed.filter(col("part") == 0).groupBy("cell")
    cell_centroids = materialize(
        samples.applyInArrow(fit_cell, "cell long, members long, centroids binary"),
        "centroids",
    )
    replicated_centroids = cell_centroids.withColumn(
        "part", explode(sequence(lit(0), num_buckets - 1))
    )
    cogrouped = bucketed.groupBy("cell", "part").cogroup(
        replicated_centroids.groupBy("cell", "part")
    )
    child_scores = cogrouped.applyInArrow(
        score_child_cells, f"{_DIGEST_FIELD_DDL}, cell long, cosine float"
    )
    ranked_cells = sort_array(collect_list(struct("cosine", "cell")), asc=False)["cell"]
    new_assignments = child_scores.groupBy("digest").agg(
        sort_array(F.slice(ranked_cells, 1, cells.probes)).alias("cells")
    )
    return assigned.drop("cells").join(new_assignments, "digest")


def _compare_within_cells(
    assigned: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Compare vectors within each cell and return one row per tile and linked vector.

    Each row has the vector's ``digest`` and ``node``, its degree within the tile (``links``), and the smallest node
    in its connected component within the tile (``linked``).
    """
    members = assigned.withColumn("cell", explode("cells"))
    block_counts = members.groupBy("space", "cell").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    members = join_lookup(
        members,
        materialize(block_counts.filter(col("blocks") > 1), "large-cells"),
        ["space", "cell"],
    )
    num_blocks = coalesce("blocks", lit(1))
    tiles = replicate_to_tiles(
        members.withColumn("block", pmod(xxhash64("digest", "cell"), num_blocks)),
        num_blocks,
    )
    tile_keys = ["space", "cell", "low", "high"]

    def find_edges(rows: pa.Table) -> pa.Table:
        bounds = zip(*find_runs(*(rows[key].to_numpy() for key in tile_keys)))
        return pa.concat_tables(
            [_find_tile_edges(rows[start:end], threshold) for start, end in bounds]
        ).combine_chunks()

    def estimate_embedding_bytes(rows: pa.Table) -> np.ndarray:
        return 8 * pc.list_value_length(rows["embedding"]).to_numpy().astype(np.int64)

    schema = f"{_DIGEST_FIELD_DDL}, node long, links long, linked long"
    return map_groups(
        tiles.drop("blocks"), tile_keys, find_edges, schema, estimate_embedding_bytes
    )


def _find_tile_edges(rows: pa.Table, threshold: float) -> pa.Table:
    cell, low, high = (rows[name][0].as_py() for name in ("cell", "low", "high"))
    block_ids = rows["block"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    matrix = _to_scaled_matrix(rows["embedding"], len(rows["embedding"][0]))
    norms = np.linalg.norm(matrix, axis=1)
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    is_similar = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    left_indices, right_indices = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    src = left[left_indices]
    dst = right[right_indices]

    assigned_cells = pc.list_flatten(rows["cells"]).to_numpy().reshape(len(rows), -1)
    for probe_cells in assigned_cells.T:
        shares_earlier_cell = (probe_cells[src] < cell) & (
            probe_cells[src, None] == assigned_cells[dst]
        ).any(axis=1)
        src = src[~shares_earlier_cell]
        dst = dst[~shares_earlier_cell]

    degrees = np.bincount(src, copy_counts[dst], len(rows)) + np.bincount(
        dst, copy_counts[src], len(rows)
    )
    nodes = rows["node"].to_numpy()
    components = _label_components(len(rows), src, dst)
    min_nodes = np.full(len(rows), nodes.max())
    np.minimum.at(min_nodes, components, nodes)
    columns = {
        "digest": rows["digest"],
        "node": nodes,
        "links": degrees.astype(np.int64),
        "linked": min_nodes[components],
    }
    return pa.table(columns).filter(degrees > 0)


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded to ``dim`` columns.

    Rows are scaled by powers of two, which preserves cosine similarities exactly.
    """
    matrix = np.zeros((len(embeddings), dim))
    value_mask = np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(embeddings).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, dim)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's top ``k`` centroids by cosine similarity, in no particular order."""
    k = min(k, len(centroids))
    batches = batch_by_weight(
        np.full(len(vectors), len(centroids)), _DOT_PRODUCTS_PER_BATCH
    )
    return np.concatenate(
        [
            np.argpartition(vectors[batch] @ centroids.T, -k)[:, -k:].copy()
            for batch in batches
        ]
    )
