"""Distributed file copying with Spark tasks."""

import logging
import shutil
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.functions import udf

from flightlake.schemas import STRING, struct
from flightlake.sources.filesystem import Location
from flightlake.sources.literals import create_local_df

_BUFFER_BYTES = 8 << 20

_log = logging.getLogger(__name__)


def copy_files(uris: list[str], folder: Location) -> dict[str, str]:
    """Copy each file into ``folder`` with a unique name prefix and return a mapping of source to target URIs.

    Executors access the files through ``pyarrow.fs``. If that fails, for example because the storage needs the
    session's Hadoop configuration, log a warning and fall back to copying on the driver.
    """
    spark, root = folder.spark, folder.absolute().uri

    def make_target_uri(uri: str) -> str:
        """Return a unique URI per attempt, so a task retry cannot corrupt a completed copy."""
        return f"{root}/{uuid.uuid4().hex}{uri.rpartition('/')[2]}"

    def resolve(uri: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
        )

    @udf("struct<copy: string, error: string>", useArrow=False)
    def copy_file(uri: str) -> tuple[str | None, str | None]:
        target_uri = make_target_uri(uri)
        try:
            (source_fs, source_path), (target_fs, target_path) = resolve(uri), resolve(
                target_uri
            )
            target_fs.create_dir(target_path.rpartition("/")[0])
            with (
                source_fs.open_input_stream(source_path, compression=None) as source,
                target_fs.open_output_stream(target_path, compression=None) as target,
            ):
                shutil.copyfileobj(source, target, _BUFFER_BYTES)
        except (OSError, pa.ArrowException) as error:
            return None, str(error)
        return target_uri, None

    num_tasks = max(min(len(uris), 4 * spark.sparkContext.defaultParallelism), 1)
    files_df = create_local_df(
        spark, [(uri,) for uri in uris], struct(uri=STRING)
    ).repartitionByRange(num_tasks, "uri")
    target_uris = {}
    for uri, (target_uri, error) in files_df.select(
        "uri", copy_file.asNondeterministic()("uri")
    ).collect():
        if target_uri is None:
            _log.warning(
                "No task could copy %s, so it is copied through the session: %s",
                uri,
                error,
            )
            target_uri = make_target_uri(uri)
            Location(spark, uri).copy_to(Location(spark, target_uri))
        target_uris[uri] = target_uri
    return target_uris
