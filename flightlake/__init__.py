"""A flight-operations data lake on Spark: ingest, validate, enrich, analyse and forecast."""

__version__ = "0.1.0"
