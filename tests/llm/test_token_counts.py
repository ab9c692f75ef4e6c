import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from flightlake.llm import queries, token_counts
from tests.llm.made_up import make_df, make_edge_case_documents, with_clashing_columns


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.mark.parametrize("common_tokens", [0, 40, 500_000])
def test_token_counts_match_sentencepiece(spark, model_path, common_tokens):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "▁",
        "the",
        "ing",
        ";",
        "é",
        "漢",
        "🦩",
        "7",
    ]
    random_texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(500)]
    rows = [
        *make_edge_case_documents(),
        *enumerate(random_texts),
        *[(1, "x" * 20_000)] * 2,
    ]
    tokenizer = SentencePieceProcessor(model_file=model_path)
    expected = Counter(
        (id_, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for id_, text in rows
    )
    counts_df = token_counts.count_tokens(
        with_clashing_columns(make_df(spark, rows)), model_path, common_tokens
    )
    assert Counter(map(tuple, counts_df.collect())) == expected


def test_vocabulary_has_one_row_per_pre_token(spark, model_path):
    vocabulary_df = token_counts.build_pre_token_vocabulary(
        make_df(spark, [(1, "the the\nthe"), (2, "the  the")]), model_path
    )
    assert sorted(vocabulary_df.collect()) == [
        (b"\n", 1, 1),
        (b"  the", 1, 2),
        (b" the", 3, 1),
        (b"the", 1, 1),
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    assert token_counts.count_tokens(make_df(spark, []), model_path).collect() == []
