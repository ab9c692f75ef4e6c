"""Graph queries on the route network."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import network
from flightlake.sources.datasets import read_flights


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by centrality in each year's route network."""
    return network.airport_hub_rank(read_flights(spark, data_dir))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path length, in legs, between airport pairs within each airline's network."""
    return network.fewest_legs(read_flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest possible arrival at each airport from the main hub, per day."""
    return network.earliest_arrivals(read_flights(spark, data_dir))
