"""Readers for Parquet datasets stored as ``<name>.parquet`` in a common folder."""

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas

SCHEMAS = {
    "flights": schemas.FLIGHTS,
    "airlines": schemas.AIRLINES,
    "airports": schemas.AIRPORTS,
    "flight_reports": schemas.REPORTS,
    "flight_lines": schemas.LINES,
    "lookup_lines": schemas.LOOKUP_LINES,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream, using a glob pattern because the file source rejects a single-file path."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        dataset_path(data_dir, f"{{{name}}}")
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "flights")


def read_star_schema(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the fact table and its two dimension tables: flights, airlines, airports."""
    return tuple(
        read_dataset(spark, data_dir, name)
        for name in ("flights", "airlines", "airports")
    )
