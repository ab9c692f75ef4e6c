import pytest
from pyspark.sql.functions import collect_set, count, input_file_name

from flightlake import schemas, tables
from flightlake.operators import sizing
from flightlake.operators.metrics import airport_metrics, daily_metrics, monthly_metrics
from flightlake.plans import incremental
from flightlake.streaming.ingest import ingest_flight_files
from tests.samples import NAN, bag, make_flight, make_df, report

STORED_FLIGHTS = [
    make_flight(),
    make_flight(),
    make_flight(flight_number=2),
    make_flight(flight_number=2),
    make_flight(day=9),
    make_flight(month=8),
]

REJECTED_REPORT = report(5, issued=99, cancelled=None)

BATCHES = [
    [
        report(1, issued=10, arrival_delay=10),
        REJECTED_REPORT,
        report(6, month=3, arrival_delay=NAN),
    ],
    [report(2, issued=30, arrival_delay=20), REJECTED_REPORT],
    [
        report(3, issued=30, arrival_delay=30),
        report(3, issued=30, arrival_delay=30),
        report(4, issued=20),
    ],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2)])
def test_merge_is_idempotent_and_order_independent(spark, lake, order):
    lake.replace(tables.FLIGHTS, make_df(spark, STORED_FLIGHTS))
    for batch_index in order:
        incremental.merge_reports(
            lake, make_df(spark, BATCHES[batch_index], schemas.REPORTS)
        )

    assert bag(
        lake.read(tables.FLIGHTS),
        "month",
        "day",
        "flight_number",
        "arrival_delay",
        "report_id",
    ) == {
        (1, 1, 1, 30, 3): 1,
        (1, 1, 2, 0, None): 2,
        (1, 9, 1, 0, None): 1,
        (3, 1, 1, None, 6): 1,
        (8, 1, 1, 0, None): 1,
    }
    assert bag(lake.read(tables.REJECTED_REPORTS), "report_id") == {5: 1}


@pytest.mark.parametrize(
    ("limit", "least_in_place"), [(1 << 20, 400), (2_000, 380), (320, 1)]
)
def test_merge_does_not_shuffle_unmatched_flights(
    spark, lake, settings, limit, least_in_place
):
    settings(
        {
            sizing.BROADCAST_LIMIT_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.files.minPartitionNum": "8"})
    for day in (1, 2):
        lake.append(
            tables.FLIGHTS,
            make_df(
                spark, [make_flight(day=day, flight_number=n) for n in range(500)]
            ).coalesce(1),
        )
    reports = [
        report(1_000 * day + n, day=day, flight_number=n)
        for day in (1, 2)
        for n in range(400, 510)
    ]
    incremental.merge_reports(lake, make_df(spark, reports, schemas.REPORTS))

    merged_df = lake.read(tables.FLIGHTS)
    expected = {
        (day, n, 1_000 * day + n if n >= 400 else None): 1
        for day in (1, 2)
        for n in range(510)
    }
    assert bag(merged_df, "day", "flight_number", "report_id") == expected
    file_stats_df = merged_df.groupBy(input_file_name()).agg(
        collect_set("day"), count("report_id"), count("*")
    )
    unshuffled_counts = {
        days[0]: row_count
        for _, days, report_count, row_count in file_stats_df.collect()
        if len(days) == 1 and not report_count
    }
    assert (
        file_stats_df.count() == 3
        and set(unshuffled_counts) == {1, 2}
        and min(unshuffled_counts.values()) >= least_in_place
    )
