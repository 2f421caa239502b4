"""Embedding near-duplicate detection using spherical k-means cells and blocked cosine similarity.

This follows SemDeDup (Abbas et al., 2023), but assigns each vector to several of its nearest cells to find
pairs that cross a cell boundary. Identical vectors are deduplicated before comparison. Vectors within half
the threshold angle of a centroid are guaranteed to match each other, so they form a clique whose pairs are
counted without being compared. This avoids quadratic cost on large clusters of near duplicates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    exists,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cinemetry.functions.names import quoted_col
from cinemetry.llm.linking import (
    find_group_representatives,
    pairs_from_mask,
    precedence_key,
    spanning_links,
    iter_tile_blocks,
    build_comparison_tiles,
)
from cinemetry.llm.tasks import (
    map_batches,
    apply_batch_udf,
    struct_array,
    sum_over_batches,
)
from cinemetry.llm.words import counts_to_offsets
from cinemetry.operators.joins import lookup_join
from cinemetry.sources.scratch import MaterializedRows, materialize, stash

# Size limit for the broadcast centroids. Cells that end up oversized as a result are split into tiles.
_MAX_CENTROID_BYTES = 64 << 20
_MAX_SCORES_PER_BATCH = 1 << 21
_SAMPLE_PAIRS = 2000
_ROUNDING_MARGIN = 1e-9
# Minimum seed separation as a multiple of the threshold angle, so a dense cluster is not split across many cells.
_SEED_DISTANCE = 1.5


@dataclass(frozen=True)
class CellIndex:
    """Assigns vectors to cells. This determines the candidate pairs, never whether a pair matches.

    ``cells`` defaults to twice the square root of the vector count. Centroids are fitted in ``passes``
    iterations over a sample of about ``sample_per_cell`` vectors per cell. Each vector is assigned to enough
    of its nearest cells to reach the target ``recall`` on synthetic pairs that lie exactly on the threshold;
    recall is higher for more similar pairs. ``part_size`` bounds the number of vectors on each side of a
    task's matrix product.
    """

    recall: float = 0.995
    cells: int | None = None
    passes: int = 4
    sample_per_cell: int = 64
    part_size: int = 2048
    seed: int = 0

    def fit(self, nodes: MaterializedRows, min_cosine: float) -> tuple[np.ndarray, int]:
        """Fit on the distinct vectors of the most common dimension; return unit centroids and the probe count."""
        dimension_counts = nodes.rows.groupBy(F.size("vector").alias("length")).count()
        dimension, count = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        n_cells = max(
            1,
            min(
                self.cells or 2 * math.isqrt(count),
                _MAX_CENTROID_BYTES // (8 * dimension),
            ),
        )
        vectors = nodes.rows.where(F.size("vector") == dimension).select("vector")

        def hash_sample(size: int, salt: str) -> DataFrame:
            return vectors.where(
                pmod(xxhash64(lit(f"{salt} {self.seed}"), "vector"), lit(count)) < size
            )

        def collect_sample(size: int, salt: str) -> np.ndarray:
            sampled = (
                hash_sample(size + size // 8 + 32, salt)
                .orderBy(F.hash("vector"), "vector")
                .limit(size)
            )
            return _to_unit_vectors(
                sampled.toArrow()["vector"].combine_chunks(), dimension
            )

        if not count:
            return np.eye(1), 1
        angle = math.acos(min_cosine)
        sample = materialize(hash_sample(n_cells * self.sample_per_cell, "fit"))
        centroids = _deduplicate_seeds(
            collect_sample(n_cells, "seeds"),
            math.cos(min(_SEED_DISTANCE * angle, math.pi)),
        )
        for _ in range(self.passes):
            centroids = _update_centroids(centroids, sample)
        return centroids, self._probes(
            centroids, collect_sample(_SAMPLE_PAIRS, "trial"), angle
        )

    def _probes(self, centroids: np.ndarray, sample: np.ndarray, angle: float) -> int:
        """Estimate how many cells to probe to reach the target recall on synthetic pairs ``angle`` apart."""
        queries = np.resize(sample, (_SAMPLE_PAIRS, sample.shape[1]))
        noise = np.random.default_rng(self.seed).normal(size=queries.shape)
        orthogonal = _l2_normalize(
            noise - (noise * queries).sum(axis=1, keepdims=True) * queries
        )
        neighbors, n_probes = (
            math.cos(angle) * queries + math.sin(angle) * orthogonal,
            2,
        )
        while n_probes < len(centroids):
            cells = np.sort(
                np.hstack(
                    [
                        _find_nearest_centroids(side, centroids, n_probes)
                        for side in (queries, neighbors)
                    ]
                )
            )
            if (np.diff(cells) == 0).any(axis=1).mean() >= self.recall:
                break
            n_probes += 1 + n_probes // 8
        return n_probes

    def place(self, nodes: MaterializedRows, min_cosine: float) -> DataFrame:
        """Return each vector with the sorted ids of its assigned ``cells`` and its ``clique``, if any."""
        centroids, n_probes = self.fit(nodes, min_cosine)
        centroids_bc = nodes.rows.sparkSession.sparkContext.broadcast(centroids)
        dimension = centroids.shape[1]
        clique_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN

        def assign_cells(vectors: pa.Array) -> pa.Array:
            unit_vectors = _to_unit_vectors(vectors, dimension)
            cells = np.sort(
                _find_nearest_centroids(unit_vectors, centroids_bc.value, n_probes)
            )
            cosines = np.array(
                [
                    (unit_vectors * centroids_bc.value[cell_ids]).sum(axis=1)
                    for cell_ids in cells.T
                ]
            )
            in_clique = (cosines.max(axis=0) >= clique_cosine) & (
                vectors.value_lengths().to_numpy() == dimension
            )
            return struct_array(
                cells=pa.ListArray.from_arrays(
                    np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
                ),
                clique=pa.array(
                    cells[np.arange(len(cells)), cosines.argmax(axis=0)],
                    mask=~in_clique,
                ),
            )

        assignment = apply_batch_udf(
            assign_cells, "cells array<long>, clique long", col("vector")
        )
        return materialize(
            nodes.rows.withColumn("located", assignment).select(
                "node", "copies", "vector", "located.*"
            )
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    index: CellIndex = CellIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors that share a cell and whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (true if that id is its own).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are
    vectors of different dimensions. Duplicate rows link to each other, and all rows with a component's
    smallest id are kept. A row with a null id is kept only if every id in its component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    vector = quoted_col(vector_col)
    digest = struct(
        *[xxhash64(lit(half), vector).alias(half) for half in ("low", "high")]
    )
    rows = vectors.select(
        precedence_key(quoted_col(id_col)).alias("own"),
        when(_is_valid_vector(vector), digest).alias("digest"),
        vector.alias("vector"),
    )
    nodes = stash(
        rows.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            F.min("own").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    assignments = index.place(nodes, min_cosine)
    links = materialize(
        _find_similarity_links(assignments, min_cosine, index.part_size).unionByName(
            _find_clique_links(assignments)
        )
    )
    digest_groups = (
        nodes.rows.join(find_group_representatives(nodes.rows, links), "node")
        .join(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .select(
            "digest",
            "leader",
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )
    )
    representative = coalesce("leader", "own")
    return lookup_join(rows.drop("vector"), digest_groups, ["digest"], "left").select(
        col("own.id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        representative["id"].alias("component_id"),
        (representative == col("own")).alias("kept"),
    )


def _find_similarity_links(
    assignments: DataFrame, min_cosine: float, part_size: int
) -> DataFrame:
    """Return (``node``, ``linked``) edges with ``partners``, a partial count of matches outside the node's clique."""
    members = assignments.select(
        "*", posexplode("cells").alias("place", "centroid")
    ).select(
        struct("centroid", F.size("vector").alias("length")).alias("cell"),
        F.slice("cells", 1, col("place")).alias("earlier_cells"),
        "node",
        "copies",
        "vector",
        "clique",
    )
    tiles = build_comparison_tiles(members, part_size, "clique")
    return map_batches(
        tiles,
        lambda batch: _link_tiles(batch, min_cosine),
        "node long, linked long, partners long",
    )


def _find_clique_links(assignments: DataFrame) -> DataFrame:
    """Return (``node``, ``linked``) edges with ``partners``, the count of matches within the node's clique."""
    members = assignments.where(col("clique").isNotNull()).select(
        "clique", "node", "copies"
    )
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("linked"), F.sum("copies").alias("size")
    )
    joined = lookup_join(members, cliques, ["clique"]).withColumn(
        "partners", col("size") - col("copies")
    )
    return joined.select("node", "linked", "partners")


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is nonzero, finite and null-free. Spark orders NaN above infinity, so NaN fails too."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~exists(vector, isnull)


def _to_unit_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Truncate or zero-pad ``vectors`` to ``dimension`` and return them as L2-normalized matrix rows."""
    lengths = vectors.value_lengths().to_numpy()
    positions = np.arange(dimension)
    values = vectors.flatten().cast(pa.float64()).to_numpy()
    if (lengths == dimension).all():
        return _l2_normalize(values.reshape(-1, dimension))
    gathered = values.take(
        counts_to_offsets(lengths)[:-1, None] + positions, mode="clip"
    )
    return _l2_normalize(np.where(positions < lengths[:, None], gathered, 0.0))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(centroids))
    nearest = np.empty((len(unit_vectors), k), np.int64)
    for start in range(0, len(unit_vectors), batch_size):
        cosines = unit_vectors[start : start + batch_size] @ centroids.T
        nearest[start : start + batch_size] = np.argpartition(cosines, -k)[:, -k:]
    return nearest


def _deduplicate_seeds(seeds: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop seeds whose cosine similarity to any earlier seed exceeds ``max_cosine``."""
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(seeds))
    keep_masks = []
    for start in range(0, len(seeds), batch_size):
        is_near = (
            seeds[start : start + batch_size] @ seeds[: start + batch_size].T
            > max_cosine
        )
        keep_masks.append(~np.tril(is_near, start - 1).any(axis=1))
    return seeds[np.concatenate(keep_masks)]


def _update_centroids(centroids: np.ndarray, sample: DataFrame) -> np.ndarray:
    """Run one spherical k-means iteration. Centroids of empty clusters are left unchanged."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_centroid(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = _to_unit_vectors(batch["vector"], centroids_bc.value.shape[1])
        sums = np.zeros_like(centroids_bc.value)
        np.add.at(
            sums,
            _find_nearest_centroids(unit_vectors, centroids_bc.value, 1)[:, 0],
            unit_vectors,
        )
        return sums.ravel()

    sums = sum_over_batches(sample, sum_by_centroid, centroids.size).reshape(
        centroids.shape
    )
    centroids_bc.unpersist()
    return np.where(sums.any(axis=1, keepdims=True), _l2_normalize(sums), centroids)


def _link_tiles(batch: pa.RecordBatch, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Yield each linked node with its smallest connected node and its count of matching rows, per block."""
    members = batch["members"].flatten()
    nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
    vectors = members.field("vector")
    earlier_cells = _to_padded_matrix(members.field("earlier_cells"))
    # Give each vector without a clique a unique negative clique id.
    cliques = pc.coalesce(members.field("clique"), pa.array(-1 - nodes)).to_numpy()
    for left, right in iter_tile_blocks(batch):
        dimension = len(vectors[left.start])
        cosines = (
            _to_unit_vectors(vectors[left], dimension)
            @ _to_unit_vectors(vectors[right], dimension).T
        )
        src, dst = pairs_from_mask(
            (cosines >= min_cosine) & (cliques[left, None] != cliques[right]),
            left,
            right,
        )
        # Count a pair that shares several cells only in the first of them.
        for cells in earlier_cells:
            is_new = (cells[src] < 0) | (cells[src] != earlier_cells[:, dst]).all(
                axis=0
            )
            src, dst = src[is_new], dst[is_new]
        if len(src):
            linked_nodes, roots = spanning_links(nodes[src], nodes[dst])
            endpoints = np.searchsorted(linked_nodes, nodes[np.concatenate([src, dst])])
            match_counts = np.bincount(
                endpoints, copies[np.concatenate([dst, src])]
            ).astype(np.int64)
            yield pa.record_batch(
                [linked_nodes, roots, match_counts], ["node", "linked", "partners"]
            )


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Return ``lists`` as the columns of a matrix, padded with -1."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=0)), -1)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix.T
