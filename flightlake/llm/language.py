"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984, escape method C).

Each language has a static byte-level context tree trained on all of its labelled texts. A text is
classified as the language whose tree would encode it in the fewest bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    try_divide,
    when,
)

from flightlake.llm.rows import unwrap_rows, wrap_rows
from flightlake.llm.text import CHUNK_BYTES, iter_chunks, to_utf8_bytes
from flightlake.scratch import stage, work_folder

UNDETERMINED = "und"


def _ngram_mask(order: int) -> int:
    """Return the bit mask for a packed n-gram: a symbol in the lowest byte, its ``order`` preceding bytes above it."""
    return (1 << 8 * (order + 1)) - 1


def _iter_ngram_blocks(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram at every byte of ``texts`` in bounded-size blocks. Texts are left-padded with line feeds.

    Each block includes the indices of the texts it overlaps and their start offsets within the block.
    """
    views = [
        np.ndarray(len(text), ">u8", b"\n" * 7 + text + b"\n", strides=1)
        for text in texts
    ]
    bounds = np.cumsum([0, *map(len, texts)])
    for block_start in range(0, bounds[-1], CHUNK_BYTES):
        block_bounds = np.clip(bounds, block_start, block_start + CHUNK_BYTES)
        rows = np.flatnonzero(np.diff(block_bounds))
        parts = [
            views[row][
                block_bounds[row] - bounds[row] : block_bounds[row + 1] - bounds[row]
            ]
            for row in rows
        ]
        ngrams = np.concatenate(parts, dtype=np.uint64).view(np.int64)
        ngrams &= _ngram_mask(order)
        yield ngrams, rows, block_bounds[rows] - block_start


def _search_sorted(
    ordered: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return indices, ordered[indices] == keys


class _Depth:
    """One level of a context tree: all contexts of a given order and the symbols observed after each."""

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        lower_level: "_Depth | None",
    ):
        self.order = order
        self.grams = ngrams
        self.counts = counts
        self.contexts, starts, self.kinds = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts)
        # PPM exclusion: a context's symbols are excluded after an escape, so sum their counts at the next lower order.
        lower_counts = (
            lower_level.counts[
                _search_sorted(lower_level.grams, ngrams & _ngram_mask(order - 1))[0]
            ]
            if lower_level
            else 0 * counts
        )
        self.ruled_out = np.add.reduceat(lower_counts, starts)


class ContextTree:
    """Static n-gram counts for one language, built from a table of ``order``, ``gram`` and ``n``."""

    def __init__(self, counts: pa.Table):
        self.depths: list[_Depth] = []
        for order in range(pc.max(counts["order"]).as_py() + 1):
            level = counts.filter(pc.field("order") == order).sort_by("gram")
            lower_level = self.depths[-1] if order else None
            self.depths.append(
                _Depth(
                    order, level["gram"].to_numpy(), level["n"].to_numpy(), lower_level
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's symbol, including escapes to the longest context with it."""
        bits = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for level in reversed(self.depths):
            keys = ngrams[pending] & _ngram_mask(level.order)
            context_indices, context_found = _search_sorted(level.contexts, keys >> 8)
            symbol_indices, symbol_found = _search_sorted(level.grams, keys)
            weight = np.where(
                symbol_found, level.counts[symbol_indices], level.kinds[context_indices]
            )
            total = (
                level.totals[context_indices]
                + level.kinds[context_indices]
                - excluded_counts
            )
            bits[pending[context_found]] += np.log2(
                total[context_found] / weight[context_found]
            )
            pending = pending[~symbol_found]
            excluded_counts = np.where(
                context_found, level.ruled_out[context_indices], 0
            )[~symbol_found]
        bits[pending] += np.log2(max(256 - len(self.depths[0].grams), 1))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, rows, starts in _iter_ngram_blocks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            for column, tree in enumerate(self.trees.values()):
                bits[rows, column] += np.add.reduceat(
                    tree.code_lengths(unique_ngrams).take(indices), starts
                )
        return bits


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                for ngrams, _, _ in _iter_ngram_blocks(
                    to_utf8_bytes(chunk["text"]), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )


def _prune_counts(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language to its share of ``max_nodes`` entries, redistributing the unused quota of small languages."""
    sizes = sorted(size for _, size in counts.groupBy("lang").count().collect())
    while sizes and sizes[0] * len(sizes) <= max_nodes:
        max_nodes -= sizes.pop(0)
    if not sizes:
        return counts
    # This ordering ranks each entry after its lower-order entries, which escapes depend on.
    priority_window = Window.partitionBy("lang").orderBy(
        least("order", lit(2)), desc("n"), "order", "gram"
    )
    ranked = counts.withColumn("rank", row_number().over(priority_window))
    return ranked.filter(
        (col("rank") <= max_nodes // len(sizes)) | (col("order") == 0)
    ).drop("rank")


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int | None = None
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in rows with non-null ``text`` and ``lang``.

    Spark aggregates the counts and the trees keep them all, so the model grows with the number of distinct contexts.
    Set ``max_nodes`` to trade accuracy for size. Each language then gets an equal quota, filled first with its
    one-byte contexts and then with its most frequent entries. Unigrams are always kept.
    A symbol whose entry was pruned is encoded by escaping to a shorter context.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "A context and its symbol must fit a signed 64-bit number, so order is 0 to 6."
        )
    labelled_docs = docs.select("lang", "text").dropna()
    max_order_counts = labelled_docs.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, n long"
    )
    suffixes = array(
        *(col("gram").bitwiseAND(_ngram_mask(length)) for length in range(order + 1))
    )
    counts = (
        max_order_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", posexplode(suffixes).alias("order", "gram"), "n")
        .groupBy("lang", "order", "gram")
        .agg(F.sum("n").alias("n"))
    )
    with work_folder(docs.sparkSession) as work_dir:
        nodes = (
            counts
            if max_nodes is None
            else _prune_counts(stage(counts, work_dir), max_nodes)
        ).toArrow()
    languages = sorted(nodes["lang"].unique().to_pylist())
    return LanguageModel(
        order,
        {
            lang: ContextTree(nodes.filter(pc.field("lang") == lang))
            for lang in languages
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and its ``bits_per_byte``.

    Only the text column is used, and it is scored in full, in bounded-size blocks. Text that is null or has no
    letters gets `UNDETERMINED`, score 0 and null bits, as does every text if the model is empty. Ties go to
    the language that sorts first. Duplicate rows get the same prediction, output columns overwrite columns
    of the same name, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "struct<lang: string, score: double, bits: double>"

    @arrow_udf(schema)
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        bits = np.concatenate(
            [
                broadcast_model.value.code_lengths(to_utf8_bytes(chunk["text"]))
                for chunk in chunks
            ]
        )
        min_bits = bits.min(axis=1)
        languages = pa.array(broadcast_model.value.trees.keys(), pa.string()).take(
            bits.argmin(axis=1)
        )
        scores = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores), pa.array(min_bits)], ["lang", "score", "bits"]
        )

    text = col("text")
    prediction = predict_language(text) if model.trees else lit(None).cast(schema)
    return unwrap_rows(
        wrap_rows(
            docs, guess=when(text.rlike(r"\p{L}"), prediction), size=octet_length(text)
        ),
        lang_pred=coalesce("guess.lang", lit(UNDETERMINED)),
        score=coalesce("guess.score", lit(0.0)),
        bits_per_byte=try_divide("guess.bits", "size"),
    )
