"""An approximate k-nearest-neighbour graph by cosine similarity, built with NN-descent (Dong, Charikar and Li 2011).

Every node starts with random neighbours. Each iteration compares a node's neighbours pairwise (the local join),
and every node keeps its top-scoring candidates. Node ids are contiguous from 0. Vectors are stored in the
``unit`` column in single precision, scaled only by a power of two so that float inputs lose no precision.
Scores are doubles, since single precision cannot distinguish the similarities of near-duplicates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number

from flightlake.scratch import stage
from flightlake.sources.filesystem import Location

UNIT_VECTOR_DTYPE = np.float32

# Number of nodes whose neighbourhoods a task holds in memory at a time.
NODES_PER_BLOCK = 2048
_NODES_PER_BATCH = 128
_MAX_PENDING_CANDIDATES = 1_000_000
_UNSCORED = -2.0


def normalize_vectors(packed_vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary vectors into a float64 matrix with L2-normalized rows."""
    matrix = (
        np.frombuffer(b"".join(packed_vectors.to_pylist()), UNIT_VECTOR_DTYPE)
        .reshape(len(packed_vectors), -1)
        .astype(np.float64)
    )
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _best(edges: DataFrame, degree: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("score"), "other"))
    return edges.withColumn("rank", rank).filter(col("rank") <= degree)


def build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Return each node's forward neighbours and its ``degree`` nearest reverse neighbours."""
    reverse_edges = _best(
        edges.selectExpr("other AS node", "node AS other", "score", "fresh"), degree
    )
    return edges.unionByName(reverse_edges).select("node", "other", "fresh")


def _select_top_candidates(
    candidates: list[tuple[np.ndarray, np.ndarray]], degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate scored pairs, packed as ``node << 32 | other``, and keep the top ``degree`` per node."""
    pairs, scores = map(np.concatenate, zip(*candidates, strict=True))
    pairs, first_indices = np.unique(pairs, return_index=True)
    scores, nodes = scores[first_indices], pairs >> 32
    rank = np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
    top_indices = np.lexsort((-scores, nodes))[rank < degree]
    return pairs[top_indices], scores[top_indices]


def _score_neighbour_pairs(
    members: pa.Table, degree: int, local_top_k: int | None
) -> pa.Table:
    """Score the pairs within each neighbourhood and return candidates that exceed a node's lowest edge score.

    A pair is a candidate only if at least one member is ``fresh``, since the other pairs were compared earlier.
    """
    ids, first_indices, inverse_indices = np.unique(
        members["other"].to_numpy(), return_index=True, return_inverse=True
    )
    unit_vectors = normalize_vectors(members["unit"].take(first_indices))
    min_scores = members["worst"].to_numpy()[first_indices]
    order = np.argsort(members["node"].to_numpy())
    _, starts, sizes = np.unique(
        members["node"].to_numpy()[order], return_index=True, return_counts=True
    )
    positions = np.arange(sizes.max())
    valid_mask = positions < sizes[:, None]
    row_indices = order[starts[:, None] + positions * valid_mask]
    member_indices = inverse_indices[row_indices]
    fresh_mask = members["fresh"].to_numpy()[row_indices]

    candidates = []
    for start in range(0, len(member_indices), _NODES_PER_BATCH):
        batch_members, is_fresh, is_valid = (
            array[start : start + _NODES_PER_BATCH]
            for array in (member_indices, fresh_mask, valid_mask)
        )
        batch_vectors = unit_vectors[batch_members]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()
        candidate_mask = (is_fresh[:, :, None] | is_fresh[:, None]) & (
            is_valid[:, :, None] & is_valid[:, None]
        )
        candidate_mask &= (batch_members[:, :, None] != batch_members[:, None]) & (
            scores > min_scores[batch_members][:, :, None]
        )
        if local_top_k and local_top_k < len(positions):
            partitioned_scores = np.partition(
                np.where(candidate_mask, scores, _UNSCORED), -local_top_k, axis=2
            )
            candidate_mask &= scores >= partitioned_scores[:, :, -local_top_k, None]
        group, left, right = np.nonzero(candidate_mask)
        candidates.append(
            (
                batch_members[group, left] << 32 | batch_members[group, right],
                scores[group, left, right],
            )
        )
        if sum(len(pairs) for pairs, _ in candidates[1:]) > _MAX_PENDING_CANDIDATES:
            candidates = [_select_top_candidates(candidates, degree)]
    pairs, scores = _select_top_candidates(candidates, degree)
    return pa.table(
        {"node": ids[pairs >> 32], "other": ids[pairs & 0xFFFFFFFF], "score": scores}
    )


def _init_random_edges(nodes: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    """For each node, sample one neighbour from each of ``degree`` equal-sized ranges of the other nodes."""
    range_size = (num_nodes - 1) // max(degree, 1)
    ranks = nodes.select(
        "node",
        explode(lit(list(range(1, degree + 1))).cast("array<int>")).alias("rank"),
    )
    neighbour_expr = f"(node + 1 + (rank - 1) * {range_size}L + pmod(xxhash64(node, rank), {range_size})) % {num_nodes} AS other"
    return ranks.selectExpr(
        "node", neighbour_expr, f"double({_UNSCORED}) AS score", "true AS fresh", "rank"
    )


def _refine_edges(
    edges: DataFrame,
    vectors: DataFrame,
    num_nodes: int,
    degree: int,
    local_top_k: int | None,
) -> DataFrame:
    """Run one iteration: join neighbourhoods to their vectors, score pairs, and merge candidates into the edges."""
    self_edges = vectors.selectExpr("other AS node", "other", "false AS fresh")
    members = (
        build_neighbourhoods(edges, degree)
        .unionByName(self_edges)
        .join(vectors, "other")
    )
    blocks = members.withColumn(
        "block", col("node") % math.ceil(num_nodes / NODES_PER_BLOCK)
    ).groupBy("block")
    schema = "node long, other long, score double"
    candidates = blocks.applyInArrow(
        lambda block: _score_neighbour_pairs(block, degree, local_top_k), schema
    )
    combined = (
        candidates.selectExpr("*", "true AS fresh")
        .union(edges.selectExpr(*candidates.columns, "false"))
        .repartition("node")
    )
    deduplicated = combined.groupBy("node", "other").agg(
        F.max("score").alias("score"), F.min("fresh").alias("fresh")
    )
    return _best(deduplicated, degree)


def run_nn_descent(
    nodes: DataFrame,
    num_nodes: int,
    degree: int,
    convergence_threshold: float,
    work_dir: Location,
) -> DataFrame:
    """Return edges (``node``, ``other``, ``score``) to each node's ``degree`` approximate nearest neighbours.

    Iterates until the fraction of new edges is at most ``convergence_threshold``. Termination is guaranteed
    because an edge can only be replaced by a better one. A neighbourhood has at most ``2 * degree + 1``
    members, even for a hub node. The result is staged in ``work_dir``.
    """
    degree = min(degree, max(num_nodes - 1, 0))
    edges = stage(_init_random_edges(nodes, num_nodes, degree), work_dir)
    # Any pair outscores a random edge, so the first iteration keeps only a member's top two per neighbourhood.
    local_top_k = 2
    while edges.filter("fresh").count() > convergence_threshold * num_nodes * degree:
        min_scores = edges.filter(col("rank") == degree).selectExpr(
            "node", "score AS worst"
        )
        vectors = stage(
            nodes.join(min_scores, "node").selectExpr("node AS other", "unit", "worst"),
            work_dir,
        )
        edges = stage(
            _refine_edges(edges, vectors, num_nodes, degree, local_top_k), work_dir
        )
        local_top_k = None
    return edges
