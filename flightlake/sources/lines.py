"""Sources of numbered text lines, backed by either a table or files in storage.

Both sources are read in two passes. ``indexed`` gathers the statistics for one summary row per file. ``lines``
then returns each line as ``file_name``, ``line_no`` and ``line``, joined with the caller's per-file metadata.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from flightlake.functions import csv_text
from flightlake.operators.sizing import SizedDataFrame, union_all
from flightlake.schemas import BIGINT, STRING, struct
from flightlake.scratch import checkpoint, new_scratch_folder
from flightlake.session import with_default_settings
from flightlake.sources.copies import copy_files
from flightlake.sources.literals import create_local_df

# Maximum number of 128 MB splits per batch of scanned files. This limits a batch's split index to a few tens
# of megabytes, so it can always be broadcast and the join never shuffles the text.
SPLITS_PER_BATCH = 100_000
_SPLIT_BYTES = 128 << 20

_UNSPLITTABLE_EXTENSIONS = (".gz", ".zst", ".lz4", ".snappy", ".deflate")
_LINE_TEXT = csv_text.strip_carriage_return("line")


@dataclass(frozen=True)
class TableLines:
    """A line source backed by a DataFrame with ``file_name``, ``line_no`` and ``line`` columns."""

    rows: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def names(self) -> DataFrame:
        return self.rows.select("file_name").distinct()

    def named(self, file_name: str) -> "TableLines":
        return TableLines(self.rows.filter(col("file_name") == file_name))

    def without(self, files: DataFrame) -> "TableLines":
        return TableLines(self.rows.join(files, "file_name", "left_anti"))

    def indexed(self, is_regular: str = "false") -> "TableLines":
        """Return this source unchanged. Its rows are already numbered, so ``is_regular`` is not evaluated."""
        return self

    def summary(self) -> DataFrame:
        """Return one summary row per file.

        The columns are ``first_line_no``, ``filled`` (non-empty line count), ``top`` (first non-empty line)
        and ``irregular`` (count of later lines that fail ``is_regular``, always null for this source).
        """
        is_non_empty = (
            f"text != '' AND (line_no > 1 OR text != '{csv_text.BYTE_ORDER_MARK}')"
        )
        return (
            self.rows.withColumn("text", F.expr(_LINE_TEXT))
            .groupBy("file_name")
            .agg(
                F.expr("min(line_no) AS first_line_no"),
                F.expr(f"count_if({is_non_empty}) AS filled"),
                F.expr("bigint(NULL) AS irregular"),
                F.expr(f"min(if({is_non_empty}, struct(line_no, text), NULL)) AS top"),
            )
        )

    def lines(self, files: SizedDataFrame, file_filter: str = "true") -> DataFrame:
        return self.rows.join(files.join_side().filter(file_filter), "file_name")


class FilePart(NamedTuple):
    """A physical file that holds all or part of the logical file ``file_name``."""

    file_name: str
    uri: str
    size: int

    @property
    def is_hidden(self) -> bool:
        """Whether the base name starts with ``_`` or ``.``. Spark does not read such files."""
        return self.uri.rpartition("/")[2].startswith(("_", "."))


@dataclass(frozen=True)
class StoredLines:
    """A line source backed by plain or compressed text files. LF is the only line separator."""

    spark: SparkSession
    pieces: tuple[FilePart, ...]

    def names(self) -> DataFrame:
        return create_local_df(
            self.spark,
            sorted({part[:1] for part in self.pieces}),
            struct(file_name=STRING),
        )

    def named(self, *file_names: str) -> "StoredLines":
        selected_names = set(file_names)
        return replace(
            self,
            pieces=tuple(
                part for part in self.pieces if part.file_name in selected_names
            ),
        )

    def without(self, files: DataFrame) -> "StoredLines":
        """Exclude ``files`` so they are never scanned."""
        return self.named(
            *self.names()
            .join(files, "file_name", "left_anti")
            .toArrow()["file_name"]
            .to_pylist()
        )

    def indexed(self, is_regular: str = "false") -> "LineIndex":
        """Scan the files once, counting each split's lines and those whose ``text`` fails ``is_regular``."""
        return LineIndex(
            self,
            is_regular,
            [_Lot.indexed(self.spark, parts, is_regular) for parts in self._lots()],
        )

    def _lots(self) -> Iterator[list[FilePart]]:
        """Batch the file parts, keeping compressed files separate. Always yields at least one batch, even if empty."""
        batch, split_count = [], 0
        for part in sorted(
            self.pieces,
            key=lambda part: (part.file_name.endswith(_UNSPLITTABLE_EXTENSIONS), part),
        ):
            split_count += 1 + part.size // _SPLIT_BYTES
            if batch and part.file_name != batch[-1].file_name:
                if split_count > SPLITS_PER_BATCH or _is_compressed(
                    [part]
                ) != _is_compressed(batch):
                    yield batch
                    batch = []
                    split_count = 1 + part.size // _SPLIT_BYTES
            batch.append(part)
        yield batch


def _is_compressed(batch: list[FilePart]) -> bool:
    return bool(batch) and batch[0].file_name.endswith(_UNSPLITTABLE_EXTENSIONS)


def _resolve_readable_uris(spark: SparkSession, parts: list[FilePart]) -> list[str]:
    hidden_uris = [part.uri for part in parts if part.is_hidden]
    copied_uris = (
        copy_files(hidden_uris, new_scratch_folder(spark, "hidden"))
        if hidden_uris
        else {}
    )
    return [copied_uris.get(part.uri, part.uri) for part in parts]


def scan_text(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read each line with its file path, split offset and ``position``.

    ``position`` holds the task's partition ID in the upper bits and the row index in the lower 33 bits.
    """
    if not uris:
        return create_local_df(
            spark, [], struct(path=STRING, split=BIGINT, position=BIGINT, line=STRING)
        )
    escaped_uris = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", uri) for uri in uris]
    text_df = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(
        escaped_uris
    )
    metadata_columns = (
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
    )
    return text_df.selectExpr(
        *metadata_columns, "monotonically_increasing_id() AS position", "value AS line"
    )


class _Lot(NamedTuple):
    """A batch of scanned files and its split index: each split's file, position range and line offset (``before``)."""

    scanned: DataFrame
    splits: DataFrame
    is_compressed: bool

    @classmethod
    def indexed(
        cls, spark: SparkSession, parts: list[FilePart], is_regular: str
    ) -> "_Lot":
        manifest = [
            (uri, parts[rank].file_name, rank)
            for rank, uri in enumerate(_resolve_readable_uris(spark, parts))
        ]
        scanned_df = scan_text(spark, [uri for uri, _, _ in manifest])
        is_bom = f"text = '{csv_text.BYTE_ORDER_MARK}'"
        split_stats_df = (
            scanned_df.withColumn("text", F.expr(_LINE_TEXT))
            .groupBy("path", "split")
            .agg(
                # collect_set makes Spark use object hash aggregation. The text aggregate would otherwise force a sort.
                F.expr("collect_set(position >> 33)[0] AS task"),
                F.expr("min(position) AS start"),
                F.expr("count(*) AS size"),
                F.expr("count_if(text != '') AS filled"),
                F.expr(f"count_if(text != '' AND NOT ({is_regular})) AS irregular"),
                F.expr(f"min(position) FILTER (WHERE {is_bom}) AS first_mark"),
                F.expr(
                    f"min(struct(position, text)) FILTER (WHERE text != '' AND NOT {is_bom}) AS top"
                ),
            )
            .withColumn(
                "uri",
                F.expr(
                    "url_decode(replace(regexp_replace(path, '^file:/+', 'file:/'), '+', '%2B'))"
                ),
            )
        )
        prior_splits = (
            Window.partitionBy("file_name")
            .orderBy("rank", "split")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        manifest_df = broadcast(
            create_local_df(
                spark, manifest, struct(uri=STRING, file_name=STRING, rank=BIGINT)
            )
        )
        splits_df = (
            split_stats_df.join(manifest_df, "uri", "left")
            .withColumn(
                "file_name",
                F.expr(
                    "coalesce(file_name, raise_error(concat('Not a listed file: ', uri)))"
                ),
            )
            .withColumn("before", coalesce(F.sum("size").over(prior_splits), lit(0)))
        )
        return cls(
            scanned_df,
            checkpoint(splits_df.drop("uri", "path", "rank")),
            _is_compressed(parts),
        )

    def lines(self, files: DataFrame) -> DataFrame:
        split_ranges_df = self.splits.selectExpr(
            "file_name", "task", "split AS at", "start", "size", "before"
        )
        split_lookup_df = split_ranges_df.join(
            files.withColumn("wanted", lit(True)), "file_name", "left"
        )
        in_split = "position >> 33 = task AND split = at AND position - start BETWEEN 0 AND size - 1"
        # Guard every column with an error that references the scanned line. Otherwise Catalyst would
        # convert the left join to an inner join and silently drop unmatched lines.
        error_expr = "raise_error(concat('The delivered files changed while they were being read, near byte ', split))"
        exprs = {name: name for name in ("wanted", *files.columns)} | {
            "line_no": "before + position - start + 1"
        }
        numbered_df = (
            self.scanned.join(broadcast(split_lookup_df), F.expr(in_split), "left")
            .selectExpr(
                *(
                    f"if(start IS NULL, {error_expr}, {expr}) AS {name}"
                    for name, expr in exprs.items()
                ),
                "line",
            )
            .filter("wanted")
            .drop("wanted")
        )
        # A compressed file is decompressed by a single task, so rebalance to parallelize parsing.
        return numbered_df.hint("rebalance") if self.is_compressed else numbered_df


@dataclass(frozen=True)
class LineIndex:
    """Stored files indexed with per-split line counts. See `TableLines` for the methods."""

    source: StoredLines
    is_regular: str
    lots: list[_Lot]

    def summary(self) -> DataFrame:
        # A line containing only a byte order mark (BOM) counts as non-empty unless it is the file's first line.
        leading_bom_count = "count_if(before = 0 AND first_mark = start)"
        first_line_candidates = (
            "if(top IS NULL, NULL, struct(before + top.position - start + 1 AS line_no, top.text))",
            f"""if(before + first_mark > start,
                   struct(before + first_mark - start + 1 AS line_no, '{csv_text.BYTE_ORDER_MARK}' AS text), NULL)""",
        )
        return (
            union_all([self.source.names(), *(batch.splits for batch in self.lots)])
            .groupBy("file_name")
            .agg(
                F.expr("1L AS first_line_no"),
                F.expr(f"nvl(sum(filled), 0) - {leading_bom_count} AS filled"),
                F.expr(f"sum(irregular) - {leading_bom_count} AS irregular"),
                F.expr(f"min(least({', '.join(first_line_candidates)})) AS top"),
            )
            .withColumn("text", col("top.text"))
            .withColumn(
                "irregular", F.expr(f"irregular - int(NOT ({self.is_regular}))")
            )
            .drop("text")
        )

    def lines(self, files: SizedDataFrame, file_filter: str = "true") -> DataFrame:
        """Return the numbered lines. Fails if the file splits differ from the first pass; see `fixed_file_splits`."""
        return union_all(
            batch.lines(files.rows.filter(file_filter)) for batch in self.lots
        )


def fixed_file_splits(spark: SparkSession):
    """Return a context manager that keeps file splits stable across scans.

    By default, splits depend on the core count, which changes as executors are added or removed.
    """
    return with_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
    )


Lines = DataFrame | TableLines | StoredLines


def as_line_source(lines: Lines) -> TableLines | StoredLines:
    return TableLines(lines) if isinstance(lines, DataFrame) else lines
