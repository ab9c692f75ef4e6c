import random
from collections import Counter

import pytest

from flightlake.llm import mixing, queries
from tests.llm.made_up import (
    make_df,
    make_edge_case_documents,
    split_words,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def collect_targets(mixture: mixing.Mixture) -> dict:
    return dict(mixture.report().select("source", "target").distinct().collect())


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # B (weight 5) is capped at 20 words. With a 1,800-word budget, a (2) and null (5) are capped too, but not b (1).
    sizes = {"B": 10, "a": 200, "b": 290, None: 500}
    docs = make_df(
        spark,
        [(size, "word " * size, source) for source, size in sizes.items()],
        SCHEMA,
    )
    assert collect_targets(queries.build_standard_mixture(docs)) == pytest.approx(
        {"B": 20, "a": 370, "b": 185, None: 925}
    )
    larger_mixture = mixing.sample_mixture(docs, (5, 2, 1), volume=1.8, max_epochs=2)
    assert collect_targets(larger_mixture) == pytest.approx(
        {"B": 20, "a": 400, "b": 380, None: 1_000}
    )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 90), rng.choice("aaabcde"))
        for doc_id in range(3_000)
    ]
    weights = make_df(
        spark,
        [("a", 1.0), ("b", 3.0), ("c", 0.1), ("d", 30.0)],
        "source string, weight double",
    )
    baseline, repartitioned = (
        mixing.sample_mixture(make_df(spark, rows, SCHEMA).repartition(n), weights)
        for n in (1, 7)
    )
    report = baseline.report().toPandas()
    assert sorted(map(tuple, report.values)) == sorted(repartitioned.report().collect())
    assert (
        (report["copies"] - report["target"] / report["source_size"]).abs() < 1
    ).all()
    by_source = report.assign(taken=report["size"] * report["copies"]).groupby("source")
    assert ((by_source["taken"].sum() - by_source["target"].max()).abs() < 90).all()
    assert by_source["target"].max().sum() == pytest.approx(report["size"].sum())
    assert by_source["copies"].max()[["d", "e"]].tolist() == [4, 0]


def test_edge_case_row_counts_match_reported_copies(spark):
    rows = [
        (*row, ["a", None, ""][i % 3])
        for i, row in enumerate(make_edge_case_documents())
    ]
    rows += [(77, "the same row", "repeats")] * 41 + [(78, None, "wordless")]
    docs = with_clashing_columns(make_df(spark, rows, SCHEMA))
    mixture = mixing.sample_mixture(docs, [1], volume=1.2, max_epochs=1.5)
    report = mixture.report().collect()
    sampled_docs = mixture.documents()
    input_counts = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    assert Counter(row[:3] for row in report) == input_counts
    assert (
        sampled_docs.columns == docs.columns and sampled_docs.subtract(docs).isEmpty()
    )
    sampled_counts = Counter((row.doc_id, row.source) for row in sampled_docs.collect())
    assert sampled_counts == Counter(
        row[:2] for row in report for _ in range(row.copies)
    )
    assert (
        sampled_counts[77, "repeats"] in (61, 62)
        and sampled_counts[78, "wordless"] == 0
    )


def test_heavily_duplicated_row_is_reported_once_per_occurrence(spark):
    docs = spark.range(150_000).selectExpr(
        "7L AS doc_id", "'the same row' AS text", "'a' AS source"
    )
    by_copies = queries.build_standard_mixture(docs).report().groupBy("copies").count()
    assert dict(by_copies.collect()) == {1: 75_000, 2: 75_000}


def test_empty_input_returns_empty_mixture(spark):
    mixture = queries.build_standard_mixture(make_df(spark, [], SCHEMA))
    assert mixture.report().collect() == mixture.documents().collect() == []
