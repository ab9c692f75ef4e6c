"""Test the scans and shuffles in physical query plans, which matter as much as the results at scale."""

import re

import pytest

from flightlake.operators import sizing
from flightlake.operators.enrich import enrich_flights
from flightlake.queries import deliveries, forecasts, operations, quality, questions
from flightlake.sources.datasets import read_star_schema
from tests.compare import assert_same_rows, run_duckdb


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_gold_uses_broadcast_joins_without_shuffle(spark, data_dir, explain):
    plan = explain(enrich_flights(*read_star_schema(spark, data_dir)))
    assert (count_nodes(plan, "BroadcastHashJoin"), count_nodes(plan, "Exchange")) == (
        3,
        0,
    )


def test_top_routes_prunes_columns_and_avoids_global_sort(spark, data_dir, explain):
    plan = explain(questions.top_routes(spark, data_dir))
    assert (
        "ReadSchema: struct<origin_airport:string,destination_airport:string>" in plan
    )
    assert (count_nodes(plan, "TakeOrderedAndProject"), count_nodes(plan, "Sort")) == (
        1,
        0,
    )


def test_predicates_are_pushed_down_to_scan(spark, data_dir, explain):
    plan = explain(questions.first_departures(spark, data_dir))
    for predicate in (
        "EqualTo(year,2015)",
        "EqualTo(month,1)",
        "EqualTo(day,1)",
        "EqualTo(origin_airport,LAX)",
    ):
        assert predicate in plan
    assert "GreaterThanOrEqual(year,2015)" in explain(
        forecasts.monthly_series(spark, data_dir)
    )


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, data_dir, explain):
    plan_tree = explain(quality.repeated_flight_keys(spark, data_dir)).partition(
        "\n\n"
    )[0]
    assert " Exchange" not in plan_tree[plan_tree.index("BroadcastHashJoin LeftSemi") :]


def test_first_departures_are_limited_before_shuffle(spark, data_dir, explain):
    assert (
        count_nodes(
            explain(questions.first_departures_everywhere(spark, data_dir)),
            "WindowGroupLimit",
        )
        == 2
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (operations.worst_arrivals_by_route_month, 0),
        (operations.delay_cause_shares, 1),
        (forecasts.forecast_model_ranking, 1),
        (operations.knock_on_delay_chains, 2),
        (operations.weather_spells, 2),
        (quality.repeated_flight_keys, 2),
        (quality.flights_column_profile, 2),
        (operations.route_performance, 3),
    ],
)
def test_flights_are_scanned_once(spark, data_dir, explain, query, shuffles):
    plan = explain(query(spark, data_dir))
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (questions.worst_arrivals, questions.WORST_ARRIVALS_SQL),
        (
            operations.worst_arrivals_by_route_month,
            operations.WORST_ARRIVALS_BY_ROUTE_MONTH_SQL,
        ),
        (deliveries.flight_file_audit, deliveries.FLIGHT_FILE_AUDIT_SQL),
    ],
    ids=["worst_arrivals", "by_route_month", "file_audit"],
)
def test_joins_over_broadcast_limit_fall_back_to_shuffle_with_same_result(
    spark, odd_dir, explain, settings, query, sql
):
    settings(
        {
            sizing.BROADCAST_LIMIT_SETTING: "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    result_df = query(spark, odd_dir)
    assert "Broadcast" not in explain(result_df)
    assert_same_rows(result_df, run_duckdb(sql, odd_dir))
