import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from flightlake import schemas
from flightlake.operators.numbering import (
    with_row_numbers_in_file_order,
    with_row_numbers,
    with_running_total,
)
from tests.samples import bag, make_df


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(5)
    line_counts = {"b": 600, "B": 1, "a": 40, "\U0001f6eb": 25, "Ａ": 25}
    rows = [
        {"file_name": name, "line_no": line_no}
        for name, count in line_counts.items()
        for line_no in rng.sample(range(900), count)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("limit", [None, 0, 45, 10_000])
def test_row_numbers_follow_file_and_line_order_across_blocks(spark, lines, limit):
    numbered_df = with_row_numbers_in_file_order(
        make_df(spark, lines, schemas.LINES), "id", limit, lines_per_block=16
    )
    sorted_lines = sorted((row["file_name"], row["line_no"]) for row in lines)[:limit]
    assert bag(numbered_df, "id", "file_name", "line_no") == {
        (n, *line): 1 for n, line in enumerate(sorted_lines, 1)
    }


def test_running_total_accumulates_across_range_partitions(spark):
    totals_df = with_running_total(
        spark.range(500).repartition(5), ["id"], col("id") - 100, "total"
    )
    assert [row.total for row in sorted(totals_df.collect())] == list(
        accumulate(range(-100, 400))
    )


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_rows_are_numbered_without_gaps(spark, size):
    numbered_df = with_row_numbers(spark.range(size).repartition(7), "number")
    assert bag(numbered_df, "number") == dict.fromkeys(range(1, size + 1), 1)
    assert bag(numbered_df, "id") == dict.fromkeys(range(size), 1)
