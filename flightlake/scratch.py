"""Scratch storage in the cluster's shared checkpoint folder, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flightlake.errors import LakeError
from flightlake.sources.filesystem import Location

_temporary_folder: ContextVar[Location | None] = ContextVar(
    "temporary_scratch", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder. Only local mode falls back to a temp folder if none is configured."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise LakeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="flightlake-")
        )
    return Location(spark, context.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in shared scratch storage."""
    return (
        _temporary_folder.get() or get_checkpoint_folder(spark)
    ) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(
    spark: SparkSession, inside: Location | None = None
) -> Iterator[Location]:
    """Yield a unique staging folder, under the checkpoint folder by default, and delete it on exit."""
    folder = (inside or get_checkpoint_folder(spark)) / f"work-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, path = folder.resolve()
        fs.delete(path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[Location]:
    """Yield a `work_folder` and redirect `checkpoint` and `new_scratch_folder` to it for cleanup on exit."""
    with work_folder(spark) as work:
        token = _temporary_folder.set(work)
        try:
            yield work
        finally:
            _temporary_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage."""
    if work := _temporary_folder.get():
        return stage(rows, work)
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, work: Location) -> DataFrame:
    """Write ``rows`` as Parquet into a `work_folder` and read them back.

    Unlike a checkpoint, the staged copy supports column pruning, which benefits wide tables.
    """
    path = work / f"stage-{uuid.uuid4().hex}"
    rows.write.parquet(path.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(path.uri)
