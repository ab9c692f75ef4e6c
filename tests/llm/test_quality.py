import random
from collections import Counter

from flightlake.llm import quality, queries
from tests.llm.made_up import (
    make_clean_prose,
    make_df,
    make_edge_case_documents,
    get_physical_plan,
    make_prose,
    split_words,
    with_clashing_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "é\n", "\n", "#\r\n"], k=size))
        for size in range(120)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(repetitive_texts),
        (0, "again and " * 30_000),
    ]
    assessed_rows = quality.assess_quality(
        with_clashing_columns(make_df(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in assessed_rows) == Counter(rows)
    for row in assessed_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_counts(row.text)
        assert (row["a.b"], row.verdict, row.kept) == (
            "extra",
            "extra",
            not row.failed_rules,
        )


def test_each_rule_rejects_matching_low_quality_text(spark):
    lines = [make_clean_prose(seed, 12) for seed in range(10)]
    words = " ".join(lines).split()
    # Synthetic texts that each violate exactly one rule.
    failing_text_by_rule = {
        "too_short": make_clean_prose(0, 49),
        "repeated_phrases": " ".join(lines[:3] * 2),
        "word_length": " ".join(word if word == "the" else word * 4 for word in words),
        "symbols": " ".join(word if word == "the" else f"{word}#" for word in words),
        "letterless_words": " ".join(
            f"{word} {pos:04}" for pos, word in enumerate(words)
        ),
        "few_stop_words": make_prose(0, 80, "xyz"),
        "repeated_lines": "\n".join([" ".join(words), *["menu"] * 4]),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    docs_df = make_df(
        spark,
        [*failing_text_by_rule.items(), (None, "\n".join(lines))],
        "rule string, text string",
    )
    failed_rules = dict(
        quality.assess_quality(docs_df).select("rule", "failed_rules").collect()
    )
    assert failed_rules == {None: []} | {
        rule.name: [rule.name] for rule in quality.RULES
    }
    assert quality.drop_low_quality(docs_df).collect() == [(None, "\n".join(lines))]


def test_rule_thresholds_are_inclusive(spark):
    half_repeated = " ".join(
        [make_clean_prose(1, 15), make_clean_prose(2, 30), make_clean_prose(1, 15)]
    )
    docs_df = make_df(
        spark, [(1, make_clean_prose(0, 50)), (2, half_repeated), (3, None), (4, "")]
    )
    assert [row.doc_id for row in quality.drop_low_quality(docs_df).collect()] == [1, 2]


def test_custom_rules_replace_defaults(spark):
    docs_df = make_df(spark, [(1, "och att det"), (2, "och xx yy zz"), (3, None)])
    rules = [quality.QualityRule("stop_words", "n_stop_words", "n_words", low=0.5)]
    assert [
        row.doc_id
        for row in quality.drop_low_quality(docs_df, rules, {"och", "att"}).collect()
    ] == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(make_df(spark, [])).collect() == []


def test_plan_splits_words_once_without_python_udf_or_shuffle(spark, data_dir, capsys):
    filtered_df = quality.drop_low_quality(queries.read_table(spark, data_dir))
    for df in (queries.quality_verdicts(spark, data_dir), filtered_df):
        plan = get_physical_plan(df, capsys).partition("FileScan")[0]
        assert "Exchange" not in plan and "Python" not in plan
        assert plan.count("split(") == 1
