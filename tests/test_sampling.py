import math
from collections import Counter

from flightlake.operators.enrich import enrich_flights
from flightlake.operators.sampling import (
    select_candidate_rows,
    exact_sample,
    exact_samples,
)
from flightlake.queries.layers import gold_random_sample
from flightlake.sources.datasets import read_star_schema
from tests.samples import bag


def test_gold_samples_have_exact_size_and_preserve_distribution(spark, data_dir):
    gold = enrich_flights(*read_star_schema(spark, data_dir))
    population = bag(gold)
    samples = gold_random_sample(spark, data_dir)
    small_sample = bag(samples.filter("sample_size = 1000").drop("sample_size"))

    assert bag(samples.filter("sample_size = 500000").drop("sample_size")) == population
    assert small_sample.total() == 1000
    assert small_sample <= population
    for column_index in map(gold.columns.index, ("month", "airline_name")):
        sample_counts = Counter(row[column_index] for row in small_sample.elements())
        for value, count in Counter(
            row[column_index] for row in population.elements()
        ).items():
            expected = 1000 * count / population.total()
            assert abs(sample_counts[value] - expected) <= 5 + 5 * math.sqrt(expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id % 700 AS value")
    sample = bag(exact_sample(df, 200, seed=1))
    assert sample == bag(exact_sample(df.repartition(3), 200, seed=1))
    assert sample != bag(exact_sample(df, 200, seed=2))


def test_duplicates_in_skewed_data_are_sampled_individually(spark):
    df = spark.range(600_000).selectExpr("if(id < 200000, -1, id) AS value")
    sample = bag(exact_sample(df, 900))
    assert sample.total() == 900
    assert 230 < sample[-1] < 370


def test_most_rows_are_filtered_out_before_shuffle(spark, capsys):
    df = spark.range(400_000).selectExpr("if(id < 3000, -1, id) AS value")
    candidates = select_candidate_rows(df, cutoff=0.0001, seed=0)
    candidates.explain()
    assert " Exchange " not in capsys.readouterr().out
    assert candidates.filter("value = -1").count() == 3_000
    assert candidates.count() < 32_000


def test_rows_differing_only_in_null_position_remain_distinct(spark):
    df = spark.range(100).selectExpr(
        "if(id < 50, 1, NULL) AS a", "if(id < 50, NULL, 1) AS b"
    )
    assert sorted(bag(exact_sample(df, 99)).values()) == [49, 50]


def test_overestimated_row_count_still_yields_exact_sample_size(spark):
    assert exact_samples(spark.range(500), [100], row_total=4000)[100].count() == 100


def test_smaller_samples_are_subsets_of_larger_samples(spark):
    df = spark.range(300).selectExpr("id % 40 AS value")
    empty, small, large, full = map(bag, exact_samples(df, [0, 30, 200, 300]).values())
    assert [sample.total() for sample in (empty, small, large, full)] == [
        0,
        30,
        200,
        300,
    ]
    assert small <= large <= full
    assert small == bag(exact_sample(df, 30))
