from collections import Counter

import corpus_pipeline
from flightlake.scratch import new_scratch_folder, stage
from tests.llm.made_up import (
    make_clean_prose,
    make_df,
    make_edge_case_documents,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows: list[tuple]):
    return make_df(
        spark,
        [(id_, text, None, "web", text and len(text) or None) for id_, text in rows],
        DOCUMENTS_SCHEMA,
    )


def test_each_stage_processes_previous_stage_output(spark):
    shared_text = make_clean_prose(0, 80)
    unique_text = make_clean_prose(1, 61)
    rows = [
        (100, f"{make_clean_prose(2, 90)}\n{shared_text}"),
        (101, f"{shared_text}\n{unique_text}"),
    ]
    rows += [(102, shared_text), (None, make_clean_prose(3, 70))]
    rows += [
        (103, make_clean_prose(4, 9_000)),
        (103, make_clean_prose(4, 9_000)),
        (104, make_clean_prose(4, 9_000).upper()),
    ]
    docs = with_clashing_columns(documents(spark, make_edge_case_documents() + rows))
    results = []
    input_dtypes = docs.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(
            transform(spark, docs, "unused"), new_scratch_folder(spark, "test")
        )
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, packed = (
        Counter(row.doc_id for row in rows) for rows in results
    )

    assert filtered == Counter([100, 101, 102, None, 103, 103, 104])
    assert deduplicated == Counter([100, 101, 102, None, 103])
    assert trimmed == Counter([100, 101, None, 103])
    assert [(row.text, row.n_chars) for row in results[2] if row.doc_id == 101] == [
        (unique_text, len(unique_text))
    ]
    assert set(mixed) == set(trimmed) and sorted(mixed.values()) == [1, 1, 2, 2]
    assert (
        Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed
        and packed[103] > mixed[103]
    )


def test_passage_deduplication_preserves_null_and_blank_texts(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, " ")])
    assert (
        sorted(corpus_pipeline.cut_repeated_passages(spark, docs, "unused").collect())
        == docs.collect()
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
