"""Check that every query with a SQL equivalent matches DuckDB on the provided and edge-case datasets."""

import importlib
import pkgutil

import pytest

from flightlake import queries
from flightlake.queries import corrections, questions
from tests.compare import assert_same_rows, run_duckdb


def _queries_with_sql() -> dict:
    sql_by_query = {
        questions.monthly_change_from_silver: questions.MONTHLY_CHANGE_SQL,
        corrections.stream_airport_windows: corrections.AIRPORT_WINDOWS_SQL,
    }
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                sql_by_query[query] = members[f"{name.upper()}_SQL"]
    return sql_by_query


SQL_BY_QUERY = _queries_with_sql()


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_duckdb(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
