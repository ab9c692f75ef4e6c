"""Compare Spark and DuckDB results by column names, types and values, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightlake.sources.datasets import SCHEMAS, dataset_path


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-double columns first, so that floating-point error cannot change the row order."""
    sort_columns = sorted(
        table.column_names,
        key=lambda name: table.schema.field(name).type == pa.float64(),
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.type == pa.float64():
            assert pc.is_null(left).equals(pc.is_null(right)), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), f"values differ in {name}"
