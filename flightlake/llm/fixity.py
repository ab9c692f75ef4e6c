"""Verify the integrity of WARC archive replicas with Merkle trees.

Each file has one tree. Leaves hash the record bytes and each parent hashes its children in order, so every
node covers one byte range. Each level is a table with one row per node: ``file``, ``number``, ``offset``,
``length``, ``found`` (the number of bytes read) and ``digest``. A site can hash its own replica and store the
levels; two sites then need to compare only the roots and the subtrees that differ.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from flightlake.llm import warc
from flightlake.llm.rows import unwrap_rows, wrap_rows
from flightlake.operators.sizing import estimate_size, union_all
from flightlake.scratch import checkpoint, stage, work_folder
from flightlake.sources.filesystem import Location

_LOCATION_COLUMNS = ["file", "number", "offset", "length"]


@dataclass(frozen=True)
class MerkleTrees:
    """The materialized levels of an archive's Merkle trees, from the leaves up to one root per file."""

    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def build(
        cls, leaves: DataFrame, staging_dir: Location, fan_out: int
    ) -> "MerkleTrees":
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2.")
        levels = [stage(leaves, staging_dir)]
        max_node_number = levels[0].agg(F.max("number")).first()[0]
        while max_node_number:
            children = sort_array(
                collect_list(struct("offset", F.hex("digest").alias("digest")))
            )
            parents = (
                levels[-1]
                .groupBy("file", expr(f"number DIV {fan_out} AS number"))
                .agg(
                    F.min("offset").alias("offset"),
                    F.sum("length").alias("length"),
                    F.sum("found").alias("found"),
                    unhex(sha2(concat_ws(" ", children["digest"]), 256)).alias(
                        "digest"
                    ),
                )
            )
            levels.append(stage(parents, staging_dir))
            max_node_number //= fan_out
        return cls(levels, fan_out)

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]

    def leaves_unlike(self, other: "MerkleTrees") -> DataFrame:
        """Return the leaves that differ from those in ``other``, comparing only the children of mismatched nodes."""
        with work_folder(self.roots.sparkSession) as work_dir:
            mismatched_parents = None
            for level, other_level in zip(
                reversed(self.levels), reversed(other.levels), strict=True
            ):
                if mismatched_parents is not None:
                    level, other_level = (
                        self._children(nodes, mismatched_parents)
                        for nodes in (level, other_level)
                    )
                mismatches = estimate_size(
                    stage(
                        level.join(
                            other_level, ["file", "number", "digest"], "left_anti"
                        ),
                        work_dir,
                    )
                )
                if not mismatches.row_count:
                    break
                mismatched_parents = mismatches.join_side().selectExpr(
                    "file", "number AS parent"
                )
            return checkpoint(mismatches.rows)

    def _children(self, nodes: DataFrame, parents: DataFrame) -> DataFrame:
        nodes_with_parent = nodes.withColumn(
            "parent", expr(f"number DIV {self.fan_out}")
        )
        return nodes_with_parent.join(parents, ["file", "parent"], "left_semi").drop(
            "parent"
        )


def build_expected_leaves(index: DataFrame) -> DataFrame:
    """Build the leaves of an intact replica, adding a zero-length sentinel leaf to mark the end of each file."""
    file_ends = index.groupBy("file").agg(
        expr("max(number) + 1 AS number"), expr("max(offset + length) AS offset")
    )
    eof_leaves = file_ends.selectExpr(
        "*", "0L AS length", "unhex(sha2('', 256)) AS digest"
    )
    return (
        index.select(*_LOCATION_COLUMNS, "digest")
        .unionByName(eof_leaves)
        .withColumn("found", col("length"))
    )


def hash_replica_leaves(expected: DataFrame, replica_dir: str) -> DataFrame:
    """Compute the leaves of the replica in ``replica_dir`` by hashing the byte ranges of the ``expected`` leaves."""
    replica_uri = Location(expected.sparkSession, str(replica_dir)).absolute().uri

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Read one byte at the end-of-file sentinel to detect trailing data. An intact file has none.
            read_lengths = pa.array(
                [max(length, 1) for length in batch["length"].to_pylist()], pa.int64()
            )
            ranges = warc.read_ranges(
                replica_uri,
                batch.select(["file", "offset"]).append_column("length", read_lengths),
            )
            bytes_read, digests = zip(
                *((len(data), hashlib.sha256(data).digest()) for data in ranges),
                strict=True,
            )
            yield batch.append_column("found", pa.array(bytes_read)).append_column(
                "digest", pa.array(digests)
            )

    schema = (
        "file string, number long, offset long, length long, found long, digest binary"
    )
    return warc.partition_by_file_range(expected.select(_LOCATION_COLUMNS)).mapInArrow(
        hash_batches, schema
    )


def audit_replicas(
    index: DataFrame, replicas: Mapping[str, str], fan_out: int = 32
) -> DataFrame:
    """Verify each named replica of an archive against the digests recorded in its ``index``.

    Returns every index row once per ``replica``, with a ``status``: ``intact``, ``altered``, ``truncated``
    if the file ends inside the record, or ``missing`` if the file ends before the record or is absent. Bytes after
    a file's last record add a row with status ``trailing`` and only ``file``, ``number`` and ``offset``. Inserted
    or deleted bytes shift all later records in the file, so those records also fail verification.

    Every byte of every replica is hashed once. Identical records are distinguished by location, and duplicate
    index rows get the same status. A row with a null location column or digest is ``unverifiable``. Other columns
    pass through, output columns overwrite columns of the same name, and an empty index returns no rows.
    """
    if not replicas:
        raise ValueError("Name at least one replica.")
    is_verifiable = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*_LOCATION_COLUMNS, "digest"])
    )
    problem_expr = """CASE WHEN length = 0 THEN 'trailing' WHEN found = 0 THEN 'missing'
                      WHEN found < length THEN 'truncated' ELSE 'altered' END AS problem"""
    findings = []
    with work_folder(index.sparkSession) as work_dir:
        expected = MerkleTrees.build(
            build_expected_leaves(index.filter(is_verifiable)).distinct(),
            work_dir,
            fan_out,
        )
        for name, replica_dir in replicas.items():
            actual = MerkleTrees.build(
                hash_replica_leaves(expected.levels[0], replica_dir), work_dir, fan_out
            )
            mismatches = actual.leaves_unlike(expected).selectExpr(
                "file", "number", "offset", problem_expr
            )
            findings.append(mismatches.withColumn("replica", lit(name)))
    join_keys = {name: col(name) for name in ("file", "number", "offset")}
    replica_rows = wrap_rows(index, **join_keys, complete=is_verifiable).withColumn(
        "replica", explode(lit(list(replicas)))
    )
    status = when(~col("complete"), "unverifiable").otherwise(
        coalesce("problem", lit("intact"))
    )
    return unwrap_rows(
        replica_rows.join(union_all(findings), ["replica", *join_keys], "full"),
        *join_keys,
        "replica",
        status=status,
    )
