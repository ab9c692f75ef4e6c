"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, xxhash64

from flightlake.operators.sizing import estimate_size
from flightlake.scratch import checkpoint, stage, work_folder


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in an edge list with numeric endpoints ``a`` and ``b``.

    A component is labelled with one of its node ids. Each iteration draws a new random order and maps every
    node to the minimum among itself and its neighbours. This removes a fraction of the nodes regardless of
    topology, so even a long chain takes O(log n) iterations. The neighbours of high-degree nodes are
    partially aggregated before the shuffle.
    """
    with work_folder(input_edges_df.sparkSession) as scratch_dir:
        edges_df = stage(input_edges_df.select("a", "b"), scratch_dir)
        labels_df = (
            edges_df.selectExpr("explode(array(a, b)) AS node")
            .distinct()
            .withColumn("component", col("node"))
        )
        iteration = 0
        while not edges_df.isEmpty():
            iteration += 1
            adjacency_df = edges_df.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
            )
            representatives_df = adjacency_df.groupBy("node").agg(
                min_by("near", xxhash64(lit(iteration), "near")).alias("first")
            )
            mapping_df = estimate_size(
                stage(representatives_df, scratch_dir)
            ).join_side()
            contracted_df = (
                edges_df.join(mapping_df.toDF("a", "x"), "a")
                .join(mapping_df.toDF("b", "y"), "b")
                .filter("x != y")
            )
            edges_df = stage(
                contracted_df.selectExpr(
                    "least(x, y) AS a", "greatest(x, y) AS b"
                ).distinct(),
                scratch_dir,
            )
            mapped_labels_df = labels_df.join(
                mapping_df.toDF("component", "first"), "component", "left"
            )
            labels_df = mapped_labels_df.selectExpr(
                "node", "coalesce(first, component) AS component"
            )
        return checkpoint(labels_df)
