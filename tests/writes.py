"""Test helper for detecting partitioned writes whose tasks must sort all their rows."""

from pathlib import Path

from pyspark.sql import DataFrameWriter, SparkSession


def track_write_sorts(spark: SparkSession, monkeypatch) -> list[bool]:
    """Return a list that records, for each partitioned write, whether the concurrent writer limit may force a sort."""
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        original_parquet(writer, path)
        if partitions := {
            file.parent
            for file in Path(path.removeprefix("file:")).glob("*=*/**/*.parquet")
        }:
            sort_flags.append(max_writers <= len(partitions))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return sort_flags
