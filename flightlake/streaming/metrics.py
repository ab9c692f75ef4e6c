"""Streaming updates to the silver metrics tables. There is no watermark, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from flightlake import tables
from flightlake.functions import measures
from flightlake.operators.metrics import daily_metrics
from flightlake.plans.incremental import correct_lake
from flightlake.schemas import DAY_KEYS
from flightlake.sources.lake import Lake
from flightlake.streaming.runs import (
    start_foreach_batch,
    large_state_settings,
    create_checkpointed_writer,
    small_state_settings,
)


def maintain_daily_metrics(
    lake: Lake, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily metrics of all streamed flights into ``streamed_daily``. The state is one row per day.

    These flights are not written to bronze, so the daily table built from bronze is unaffected.
    """
    writer = create_checkpointed_writer(
        daily_metrics(flights), lake, "streamed_daily", every
    ).outputMode("update")
    with small_state_settings(flights.sparkSession):
        return start_foreach_batch(
            writer, partial(lake.upsert, tables.STREAMED_DAILY, key=DAY_KEYS)
        )


def maintain_monthly_metrics(
    lake: Lake, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the airline-month table and the rest of the lake as newer reports supersede older ones.

    Streaming aggregations do not support retractions, so the latest reports are stored in bronze
    flights and each batch recomputes the affected months from there.
    """
    return start_foreach_batch(
        create_checkpointed_writer(reports, lake, "monthly_metrics", every),
        partial(correct_lake, lake),
    )


def airport_windows(
    reports: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
    late_threshold: str = "60 minutes",
) -> DataFrame:
    """Aggregate deduplicated reports by origin and sliding window on ``issued_at``. Supports batch and streaming."""
    time_window = window("issued_at", window_duration, slide_duration)
    is_late = expr(f"received_at > issued_at + INTERVAL {late_threshold}")
    return (
        reports.filter(col("origin_airport").isNotNull())
        .select(
            "report_id",
            "origin_airport",
            "issued_at",
            "received_at",
            "departure_delay",
            "cancelled",
        )
        .dropDuplicates(["report_id"])
        .groupBy("origin_airport", time_window)
        .agg(
            measures.row_count().alias("reports"),
            measures.delayed_count().alias("delayed"),
            measures.cancelled_count().alias("cancellations"),
            measures.mean_delay("departure_delay").alias("avg_departure_delay"),
            count_if(is_late).alias("late_reports"),
        )
        .selectExpr(
            "origin_airport",
            "window.start AS window_start",
            "* EXCEPT (origin_airport, window)",
        )
    )


def maintain_airport_windows(
    lake: Lake, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the `airport_windows` results into the lake. Each batch rewrites only the months with updated windows."""

    def upsert_batch(batch_df: DataFrame) -> None:
        updates_df = batch_df.withColumn(
            "window_month", expr("year(window_start) * 100 + month(window_start)")
        )
        lake.upsert(
            tables.AIRPORT_WINDOWS, updates_df, ["origin_airport", "window_start"]
        )

    writer = create_checkpointed_writer(
        airport_windows(reports), lake, "airport_windows", every
    )
    with large_state_settings(reports.sparkSession):
        return start_foreach_batch(writer.outputMode("update"), upsert_batch)
