"""Shared streaming helpers: file sources with explicit schemas, checkpoints, triggers and state store settings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flightlake.scratch import temporary_scratch
from flightlake.session import with_default_settings, overriding
from flightlake.sources.lake import Lake

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if max_files_per_trigger is None
        else reader.option("maxFilesPerTrigger", max_files_per_trigger)
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern using the given schema."""
    return (
        create_file_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .parquet(str(path))
    )


def create_checkpointed_writer(
    df: DataFrame, lake: Lake, job_name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under the lake root, so any later session can resume the query.

    With a trigger ``interval``, such as "1 minute", the query keeps running. Without one, it uses
    the ``availableNow`` trigger to process the available data and stop, which suits scheduled runs.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    checkpoint_dir = lake.root / "checkpoints" / job_name
    return df.writeStream.option("checkpointLocation", checkpoint_dir.uri).trigger(
        **trigger
    )


def start_foreach_batch(
    writer: DataStreamWriter, process_batch: Callable[[DataFrame], object]
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, then deletes any data the call checkpointed."""

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df)

    return writer.foreachBatch(run_batch).start()


def small_state_settings(spark: SparkSession):
    """Context manager for starting a query with a few thousand state keys. More partitions would only add files."""
    return overriding(spark, {"spark.sql.shuffle.partitions": 4})


def large_state_settings(spark: SparkSession):
    """Context manager for starting a query whose state exceeds the heap. Uses RocksDB unless a state store is set."""
    return with_default_settings(spark, _ROCKSDB_SETTINGS)
