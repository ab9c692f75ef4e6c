"""The standard report: run all eight analytical queries on the same flights and write the results as tables."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from flightlake.concurrency import run_concurrently
from flightlake.operators import questions
from flightlake.operators.sizing import union_all
from flightlake.sources.lake import Lake, Table

RESULTS_LAYER = "results"


class Question(NamedTuple):
    """A report query. ``control_column`` is summed into a control total that consumers can use to verify the table.

    ``from_sums``, if set, computes the same result from the silver monthly aggregates.
    """

    answer: Callable[[DataFrame], DataFrame]
    control_column: str
    from_sums: Callable[[DataFrame], DataFrame] | None = None


QUESTIONS = {
    "top_routes": Question(questions.top_routes, "numero_vuelos_por_ruta"),
    "cancellation_rates": Question(questions.cancellation_rates, "avg_cancellations"),
    "cancellation_reasons": Question(
        questions.cancellation_reasons, "count_cancellation_number"
    ),
    "monthly_delays": Question(
        questions.monthly_delays,
        "sum_departure_delay",
        questions.monthly_delays_from_sums,
    ),
    "weather_airports": Question(questions.weather_airports, "sum_weather_delay"),
    "worst_arrivals": Question(questions.worst_arrivals, "arrival_delay"),
    "monthly_change": Question(
        questions.monthly_change, "total_vuelos", questions.monthly_change_from_totals
    ),
    "first_departures": Question(questions.first_departures, "scheduled_departure"),
}


def publish_result(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table in the results layer and return the stored table."""
    table = Table(RESULTS_LAYER, name, rows.schema)
    lake.replace(table, rows)
    return lake.read(table)


def publish_report(
    lake: Lake,
    flights: DataFrame,
    month_sums: DataFrame | None = None,
    report_questions: Mapping[str, Question] = QUESTIONS,
) -> DataFrame:
    """Write each result to a table named after its question, and return the row counts and control totals.

    If ``month_sums`` is provided for these flights, the monthly queries read those aggregates instead.
    """

    def publish_and_summarize(name: str, question: Question) -> DataFrame:
        result = (
            question.from_sums(month_sums)
            if question.from_sums and month_sums is not None
            else question.answer(flights)
        )
        return publish_result(lake, name, result).selectExpr(
            f"'{name}' AS question",
            "count(*) AS row_count",
            f"nvl(sum(double({question.control_column})), 0) AS control_total",
        )

    return union_all(
        run_concurrently(
            lake.spark,
            *(
                partial(publish_and_summarize, *entry)
                for entry in report_questions.items()
            ),
        )
    )
