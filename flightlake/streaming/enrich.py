"""Streaming enrichment of reports with airline and airport names."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightlake import tables
from flightlake.operators.corrections import is_accepted
from flightlake.operators.enrich import enrich_flights
from flightlake.sources.lake import Lake
from flightlake.streaming.runs import large_state_settings, create_checkpointed_writer


def enrich_reports(
    lake: Lake,
    reports: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and enrich accepted reports, then append them to the gold enriched reports table.

    The state store holds only report IDs and never expires them, because a duplicate can arrive at any time.
    The file sink's metadata log prevents a replayed batch from producing duplicates.
    """
    table = tables.ENRICHED_REPORTS
    required_columns = [
        name for name in reports.columns if name in ("airline", *table.schema.names)
    ]
    deduplicated_df = (
        reports.filter(is_accepted())
        .select(*required_columns)
        .dropDuplicates(["report_id"])
    )
    enriched_df = enrich_flights(
        deduplicated_df, airlines, airports, keep=["report_id"]
    )
    with large_state_settings(reports.sparkSession):
        query = create_checkpointed_writer(
            enriched_df, lake, "named_reports", every
        ).start(lake.location(table).uri, format="parquet")
    lake.register(table)
    return query
