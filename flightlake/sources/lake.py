"""A data lake of external Parquet tables under one storage root, registered in the session's catalog."""

import re
import threading
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from flightlake import schemas
from flightlake.errors import LakeError, MissingInputError
from flightlake.operators.sizing import measure, union_all
from flightlake.scratch import new_scratch_folder, work_folder
from flightlake.session import sharing_default
from flightlake.sources.filesystem import Location
from flightlake.sources.literals import create_local_df

DEFAULT_NAMESPACE = "flights"
MONTH_PARTITION_COLUMNS = ("year", "month")
# A task that writes to more partitions than this falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 32


def _validate_identifiers(*names: str) -> None:
    """Validate names used as both folders and SQL identifiers, to prevent path traversal and SQL injection."""
    for name in names:
        if not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise LakeError(
                f"{name!r} is not a name of lower-case letters, digits and underscores."
            )


@dataclass(frozen=True)
class Table:
    """A lake table definition. Partition columns are low-cardinality integers, such as months."""

    layer: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def __post_init__(self):
        _validate_identifiers(self.layer, self.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with null."""
        source_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"cast({source_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )


def build_partition_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a filter on the distinct partition values in ``df``, with one literal predicate per partition."""
    if not columns:
        return lit(True)
    predicates = [
        " AND ".join(
            f"{name} IS NULL" if row[name] is None else f"{name} = {row[name]:d}"
            for name in columns
        )
        for row in df.select(*columns).distinct().collect()
    ]
    return expr(" OR ".join(predicates) or "false")


def write_partitioned(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write Parquet partitioned by ``columns``, using concurrent output file writers.

    By default, each task would first sort all its rows, which takes many times their stored size in memory or spill.
    """
    with sharing_default(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK
    ):
        df.write.mode(mode).options(**options).partitionBy(*columns).parquet(folder)


class Lake:
    """Manages tables stored at ``<root>/<namespace>/<layer>/<table>`` and named ``<namespace>_<layer>.<table>``.

    With ``by_day``, tables declared with `MONTH_PARTITION_COLUMNS` are created with daily partitions, so a
    correction rewrites only one day. Use it when each day has enough data to avoid small files. Later sessions
    detect this layout automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        by_day: bool = False,
    ):
        _validate_identifiers(namespace)
        self.spark = spark
        self.namespace = namespace
        self.by_day = by_day
        self.root = Location(spark, str(root)).absolute() / namespace
        self._creating_database = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with a unique path and namespace in the shared checkpoint folder."""
        return cls(
            spark,
            new_scratch_folder(spark, "lake").uri,
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def name(self, table: Table) -> str:
        return f"`{self.database(table.layer)}`.`{table.name}`"

    def location(self, table: Table) -> Location:
        return self.root / table.layer / table.name

    def _next_version(self, table: Table) -> Location:
        return self.root / "incoming" / f"{table.layer}.{table.name}"

    def _readable(self, table: Table) -> Location | None:
        """Return the folder to read, if any, preferring a complete version left by an interrupted `replace`."""
        return next(
            (
                folder
                for folder in (self._next_version(table), self.location(table))
                if folder.exists()
            ),
            None,
        )

    def exists(self, table: Table) -> bool:
        return self._readable(table) is not None

    def read(self, table: Table) -> DataFrame:
        """Read the table by path, so jobs in separate sessions need no metastore."""
        if not (folder := self._readable(table)):
            raise MissingInputError(
                f"Table {table.name} has not been loaded: {self.location(table).uri}"
            )
        df = self.spark.read.schema(table.schema).parquet(folder.uri)
        return df.selectExpr(*(f"`{name}`" for name in table.schema.names))

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.exists(table)
            else create_local_df(self.spark, [], table.schema)
        )

    def partition_columns(self, table: Table, anew: bool = False) -> tuple[str, ...]:
        """Return the stored table's partition columns or, if ``anew`` is set, those a full rewrite would use."""
        if table.partition_by != MONTH_PARTITION_COLUMNS:
            return table.partition_by
        folder, depth = self._readable(table) or self.location(table), 0
        while partition_dirs := [name for name in folder.folder_names() if "=" in name]:
            folder, depth = folder / partition_dirs[0], depth + 1
        return (
            schemas.DAY_KEYS
            if depth == len(schemas.DAY_KEYS) or self.by_day and (anew or not depth)
            else MONTH_PARTITION_COLUMNS
        )

    def partitions_of(self, table: Table, df: DataFrame) -> Column:
        """Build a filter for the table partitions that the rows of ``df`` belong to."""
        return build_partition_filter(df, self.partition_columns(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may read from it. A failed write leaves the old data intact.

        The new version is written to a staging folder and then swapped in. The previous version is archived under
        ``<root>/<namespace>/history`` and can be restored until the lake's owner deletes it.
        """
        self._finish_replacement(table)
        with work_folder(self.spark, self.root / "incoming") as staging_folder:
            write_partitioned(
                table.conform(df),
                staging_folder.uri,
                self.partition_columns(table, anew=True),
            )
            staging_folder.move_to(self._next_version(table))
        self._finish_replacement(table)
        self.register(table)

    def _finish_replacement(self, table: Table) -> None:
        current = self.location(table)
        pending = self._next_version(table)
        if pending.exists():
            if current.exists():
                version = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
                current.move_to(
                    self.root / "history" / table.layer / table.name / version
                )
            pending.move_to(current)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark commits the new files only after all tasks succeed, so ``df`` may read from this table.
        """
        if not table.partition_by:
            raise ValueError(f"Table {table.name} has no partitions.")
        self._write(table, df, "overwrite", partitionOverwriteMode="dynamic")

    def upsert(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` by ``key``, rewriting only the affected partitions."""
        updates = measure(df)
        if updates.row_count:
            existing_df = self.read_or_empty(table).filter(
                self.partitions_of(table, updates.rows)
            )
            merged_df = existing_df.join(
                updates.join_side(), list(key), "left_anti"
            ).unionByName(updates.rows)
            self.replace_partitions(
                table, merged_df.hint("rebalance", *self.partition_columns(table))
            )

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, "append")

    def _write(self, table: Table, df: DataFrame, mode: str, **options: str) -> None:
        folder = self._readable(table) or self.location(table)
        write_partitioned(
            table.conform(df),
            folder.uri,
            self.partition_columns(table),
            mode,
            **options,
        )
        self._finish_replacement(table)
        self.register(table)

    def register(self, table: Table, folder: str | None = None) -> None:
        """Register the table in the catalog with its declared schema and all its partitions.

        ``folder`` points to existing Parquet files outside the lake's own layout. Data files are never
        modified: any existing catalog entry must be an external table, so dropping it keeps its files.
        """
        location = (
            self.location(table)
            if folder is None
            else Location(self.spark, str(folder)).absolute()
        )
        name = self.name(table)
        catalog = self.spark.catalog
        self._create_database(table.layer)
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise LakeError(
                    f"{name} exists and is not an external table, so it is left alone."
                )
            self.spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema
        )
        partition_columns = (
            self.partition_columns(table) if folder is None else table.partition_by
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        path = location.uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} LOCATION '{path}'"
        )
        if partition_columns:
            catalog.recoverPartitions(name)

    def register_layer(self, layer: str, declared_tables: Iterable[Table]) -> None:
        """Register a layer's stored tables that are missing from the catalog, as in a new session with no metastore.

        For tables not in ``declared_tables``, the schema is inferred from the files.
        """
        self._create_database(layer)
        tables_by_name = {
            table.name: table for table in declared_tables if table.layer == layer
        }
        for name in (self.root / layer).folder_names():
            if not self.spark.catalog.tableExists(f"`{self.database(layer)}`.`{name}`"):
                folder = self.root / layer / name
                self.register(
                    tables_by_name.get(name)
                    or Table(layer, name, self.spark.read.parquet(folder.uri).schema)
                )

    def _create_database(self, layer: str) -> None:
        with self._creating_database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")

    def sql(
        self, statement: str, layer: str, parameters: dict | None = None
    ) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against the database of ``layer``."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database(layer))
        try:
            return self.spark.sql(statement, args=parameters)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def row_counts(self, layer: str) -> DataFrame:
        """Return the name (``tabla``) and row count (``filas``) of each registered table in a layer."""
        database = self.database(layer)
        catalog_entries = self.spark.sql(f"SHOW TABLES IN `{database}`").collect()
        count_dfs = [
            self.spark.table(f"`{database}`.`{entry.tableName}`").select(
                lit(entry.tableName.lower()).alias("tabla"), expr("count(*) AS filas")
            )
            for entry in catalog_entries
            if not entry.isTemporary
        ]
        empty_df = create_local_df(
            self.spark, [], schemas.struct(tabla=schemas.STRING, filas=schemas.BIGINT)
        )
        return union_all([empty_df, *count_dfs]).orderBy("tabla")
