"""Rule-based quality filtering: a table of thresholds, compiled into one Spark expression per text."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from flightlake.llm.rows import unwrap_rows, wrap_rows
from flightlake.llm.text import WHITESPACE_CHARS, WORD_PATTERN, words

# The most common function words in English, German, Spanish and French, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    """.split())


class QualityRule(NamedTuple):
    """A text passes if the metric ``measure``, or its ratio to the metric ``per``, is within the inclusive bounds."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def fails(self, metrics: Column) -> Column:
        # Scale the bounds instead of dividing the metric, so that 0/0 is defined and passes.
        value = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)
        too_low = lit(False) if self.low is None else value < denominator * self.low
        too_high = lit(False) if self.high is None else value > denominator * self.high
        return too_low | too_high


BASE_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", low=3, high=10),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("letterless_words", "n_letterless_words", "n_words", high=0.3),
    QualityRule("few_stop_words", "n_stop_words", "n_words", low=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the optimizer inlines the expression into a filter."""
    return transform(array(value), body)[0]


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: key(item).isin(
                *(key(get(sorted_items, index + offset)) for offset in (-1, 1))
            ),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and start position are packed into a long and sorted to find the few candidates cheaply.
    Only those are then compared as text.
    """

    def trigram_positions(start: Column) -> list[Column]:
        return [start, start + 1, start + 2]

    def trigram_tokens(start: Column) -> list[Column]:
        return [tokens[position] for position in trigram_positions(start)]

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_tokens(start)).alias("phrase"), start.alias("start")
        )

    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0)))
    packed_trigrams = transform(
        start_tokens,
        lambda _, start: shiftleft(F.hash(*trigram_tokens(start)).cast("long"), 32)
        + start,
    )
    candidates = _filter_duplicate_items(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_items(
        transform(candidates, decode_trigram), lambda item: item["phrase"]
    )
    return size(
        array_distinct(
            flatten(
                transform(
                    duplicates, lambda item: array(*trigram_positions(item["start"]))
                )
            )
        )
    )


def _compute_text_metrics(text: Column, stop_words: Collection[str]) -> Column:
    def count(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_metrics(parsed: Column) -> Column:
        tokens, lines = parsed["tokens"], parsed["lines"]
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_letterless_words": regexp_count(
                text,
                lit(
                    rf"(?<![^{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"
                ),
            ),
            "n_stop_words": count(
                tokens, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count(lines, lambda line: line.rlike(r"^\s*[-*•]\s")),
            "n_ellipsis_lines": count(
                lines, lambda line: right(line, lit(8)).rlike(r"(\.\.\.|…)\s*$")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        struct(words(text).alias("tokens"), lines.alias("lines")), build_metrics
    )


def assess_text(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's metrics, the names of its ``failed_rules``, and ``kept`` (true if none failed)."""

    def apply_rules(metrics: Column) -> Column:
        names = array(*(when(rule.fails(metrics), rule.name) for rule in rules)).cast(
            "array<string>"
        )
        failed = array_compact(names)
        return metrics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return _let(_compute_text_metrics(coalesce(text, lit("")), stop_words), apply_rules)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the fields of `assess_text` to every row, in one projection with no shuffle and no Python UDFs.

    Lines are split on line feeds and count only if they contain a word. A null or empty text scores 0 on every
    metric, so it is too short. A text of n words takes O(n log n) however repetitive it is. Bounds are inclusive.
    Duplicate rows get the same result, output columns overwrite existing columns of the same name, and empty
    input gives empty output. Languages other than the four in `STOP_WORDS` need their own stop word list.
    """
    assessed = wrap_rows(docs, verdict=assess_text(col("text"), rules, stop_words))
    return unwrap_rows(
        assessed,
        **{
            name: col("verdict")[name]
            for name in assessed.schema["verdict"].dataType.names
        },
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. See `assess_quality` for details."""
    return docs.filter(assess_text(col("text"), rules, stop_words)["kept"])
