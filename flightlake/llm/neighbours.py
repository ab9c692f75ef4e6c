"""Approximate nearest neighbours by cosine similarity, using greedy beam search over a `neighbour_graph` index."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DoubleType

from flightlake.llm import neighbour_graph
from flightlake.operators.numbering import with_running_total
from flightlake.operators.sizing import estimate_size
from flightlake.scratch import checkpoint, new_scratch_folder, stage, work_folder
from flightlake.sources.filesystem import Location

_ENTRY_POINTS = 8


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct (id, vector) pairs with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.select("vec_id", "embedding")
        .filter(isnotnull("vec_id") & is_finite & is_nonzero)
        .distinct()
    )


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad each vector to ``width`` and scale it by the power of two that brings its largest magnitude below 1."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_prefix(vector: Column, width: int) -> Column:
    @arrow_udf("binary")
    def scale_and_serialize(vectors: pa.Array) -> pa.Array:
        matrix = _to_scaled_matrix(vectors, width).astype(
            neighbour_graph.UNIT_VECTOR_DTYPE
        )
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    return scale_and_serialize(F.slice(vector, 1, width))


def _prefix_cosine_similarity(
    query_vector: Column, vector: Column, width: int
) -> Column:
    """Compute the double-precision cosine similarity of the first ``width`` components with a vectorized UDF."""

    @arrow_udf(DoubleType())
    def compute_similarity(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        left = _to_scaled_matrix(left_vectors, width)
        right = _to_scaled_matrix(right_vectors, width)
        norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        return pa.array(
            np.einsum("ij,ij->i", left, right)
            / np.maximum(norm_products, np.finfo(float).tiny)
        )

    return compute_similarity(F.slice(query_vector, 1, width), vector)


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two arrays in double precision, treating the shorter as zero-padded."""

    def dot(x: Column, y: Column) -> Column:
        products = zip_with(
            x, y, lambda a, b: coalesce(a.cast("double") * b.cast("double"), lit(0.0))
        )
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    return dot(left, right) / (sqrt(dot(left, left)) * sqrt(dot(right, right)))


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized index: ``members`` (all rows), ``nodes`` (distinct vectors) and ``links`` (adjacency lists)."""

    members: DataFrame
    nodes: DataFrame
    links: DataFrame
    size: int
    width: int

    @classmethod
    def build(
        cls, vectors: DataFrame, degree: int = 32, convergence_threshold: float = 0.15
    ) -> "NeighbourIndex":
        """Index rows of ``vec_id`` and ``embedding``. See `neighbour_graph.run_nn_descent` for the parameters.

        Identical vectors share one node, so duplicates add no cost to the graph. A row is skipped if its id
        is null, or if its vector is null, empty, zero, or has a null or non-finite component. Rows are
        deduplicated, and shorter vectors are zero-padded. Other columns are ignored, and empty input
        produces an index that returns no results.
        """
        index_dir = new_scratch_folder(vectors.sparkSession, "neighbours")
        members = stage(_filter_valid_vectors(vectors), index_dir)
        width = members.agg(F.max(F.size("embedding"))).first()[0] or 1
        distinct_vectors = members.groupBy("embedding").agg(
            F.min("vec_id").alias("first_id")
        )
        numbered_vectors = with_running_total(
            distinct_vectors, ["first_id", "embedding"], lit(1), "count"
        )
        scaled_vector = _normalize_prefix(col("embedding"), width).alias("unit")
        nodes = stage(
            numbered_vectors.select(
                expr("count - 1 AS node"), "embedding", scaled_vector
            ),
            index_dir,
        )
        num_nodes = nodes.count()
        with work_folder(vectors.sparkSession) as work_dir:
            edges = neighbour_graph.run_nn_descent(
                nodes, num_nodes, degree, convergence_threshold, work_dir
            )
            neighbourhoods = neighbour_graph.build_neighbourhoods(
                edges, degree
            ).groupBy("node")
            links = stage(
                neighbourhoods.agg(collect_set("other").alias("others")), index_dir
            )
        return cls(members, nodes, links, num_nodes, width)

    def search(
        self, queries: DataFrame, k: int = 5, beam_width: int = 160
    ) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each query, excluding members with the same ``vec_id``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact `cosine_similarity` as ``score``. Ties
        are broken by ascending id. Queries follow the same input rules as `build` and need not be in the index.
        A larger ``beam_width`` improves recall.
        """
        with work_folder(queries.sparkSession) as work_dir:
            keyed_queries = _filter_valid_vectors(queries).withColumn(
                "query", monotonically_increasing_id()
            )
            staged_queries = stage(keyed_queries, work_dir)
            beam = self._walk(staged_queries, max(beam_width, k + 1), work_dir)
            # Among duplicates of a vector, only the smallest ids can rank in the top k.
            duplicate_rank = row_number().over(
                Window.partitionBy("embedding").orderBy("vec_id")
            )
            eligible_members = self.members.withColumn("turn", duplicate_rank).filter(
                col("turn") <= k + 1
            )
            ranked_candidates = (
                beam.select("query", "node")
                .join(self.nodes.join(eligible_members, "embedding"), "node")
                .join(
                    staged_queries.selectExpr(
                        "query", "vec_id AS query_id", "embedding AS asked_for"
                    ),
                    "query",
                )
                .filter("vec_id != query_id")
                .withColumn(
                    "score", cosine_similarity(col("asked_for"), col("embedding"))
                )
                .withColumn(
                    "rank",
                    row_number().over(
                        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
                    ),
                )
            )
            return checkpoint(
                ranked_candidates.filter(col("rank") <= k).select(
                    "query_id", "rank", "vec_id", "score"
                )
            )

    def _walk(
        self, queries: DataFrame, beam_width: int, work_dir: Location
    ) -> DataFrame:
        """Run beam search until no neighbour improves the beam, and return the top ``beam_width`` nodes per query.

        All queries run in one batch. Each starts from its exact-match node, if any, and a few random entry points.
        """
        num_nodes = max(self.size, 1)
        hashes = array(
            *(xxhash64("vec_id", lit(seed)) for seed in range(_ENTRY_POINTS))
        )
        entry_points = queries.select(
            "query",
            explode(transform(hashes, lambda h: pmod(h, num_nodes))).alias("node"),
        )
        candidates = (
            queries.join(self.nodes, "embedding")
            .select("query", "node")
            .unionByName(entry_points)
            .distinct()
        )
        query_vectors = estimate_size(
            queries.selectExpr("query", "embedding AS wanted")
        ).join_side()
        score = _prefix_cosine_similarity(col("wanted"), col("embedding"), self.width)
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "node")
        )
        beam = None
        while beam is None or not beam.filter("new").isEmpty():
            pairs = candidates.join(
                self.nodes.select("node", "embedding"), "node"
            ).join(query_vectors, "query")
            scored = pairs.select(
                "query", "node", score.alias("score"), expr("true AS new")
            )
            if beam is not None:
                scored = scored.unionByName(beam.withColumn("new", lit(False)))
            beam = stage(
                scored.withColumn("rank", rank)
                .filter(col("rank") <= beam_width)
                .drop("rank"),
                work_dir,
            )
            frontier_neighbours = (
                beam.filter("new").join(self.links, "node").select("query", "others")
            )
            combined = frontier_neighbours.unionByName(
                beam.select("query", "node"), allowMissingColumns=True
            ).repartition("query")
            next_nodes = array_except(
                flatten(collect_list("others")), collect_list("node")
            )
            candidates = (
                combined.groupBy("query")
                .agg(next_nodes.alias("nodes"))
                .selectExpr("query", "explode(nodes) AS node")
            )
        return beam
