"""Exact SentencePiece token counts, with each distinct pre-token of the corpus tokenized once.

A *pre-token* is a line feed, or a run of spaces plus the text up to the next space or line feed. In a supported
model no piece crosses a pre-token boundary, so a text's token count is the sum over its pre-tokens.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    length,
    monotonically_increasing_id,
)
from sentencepiece import SentencePieceProcessor

from flightlake.llm.frequent import filter_most_frequent
from flightlake.llm.text import iter_chunks, to_utf8_bytes
from flightlake.scratch import checkpoint, stage, work_folder

# SentencePiece encodes spaces as this character, and treats it as a space in the input.
_SPACE_MARKER = "▁"
_CHUNK_BYTES = 3 << 20
_COMMON_TOKEN_BYTES = 64


def split_pre_tokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens in order and the count per text. Texts get a leading space, as they do in the model."""
    prefixed = [
        b" " + text.replace(_SPACE_MARKER.encode(), b" ") if text else b""
        for text in texts
    ]
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    text_offsets = np.cumsum([0, *map(len, prefixed)])
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    tokens = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return tokens, np.diff(np.searchsorted(offsets, text_offsets))


def _count_pieces(model: SentencePieceProcessor, tokens: list[bytes]) -> np.ndarray:
    # Prepend a line feed so each pre-token is encoded as it would be mid-text, without an added leading space.
    encoded = model.encode([b"\n", *(b"\n" + token for token in tokens)], num_threads=1)
    return np.fromiter(map(len, encoded[1:]), np.int64) - len(encoded[0])


@lru_cache(maxsize=1)
def _load_model(path: str) -> SentencePieceProcessor:
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size()))
    probe = "  Two   spaces,\ta tab, \u0001 \r\n\n and ﬁve\n▁marks. ".encode()
    total_pieces = _count_pieces(model, split_pre_tokens([probe])[0].to_pylist()).sum()
    boundary_pattern = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}|\n")
    if any(map(boundary_pattern.search, pieces)) or total_pieces != len(
        model.encode(probe)
    ):
        raise ValueError(
            f"{path} merges or rewrites white space, so its counts are not sums over pre-tokens."
        )
    return model


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        tokens, _ = split_pre_tokens(to_utf8_bytes(chunk["text"]))
        yield pa.record_batch(tokens.value_counts().flatten(), ["token", "n"])


def _count_pre_tokens(
    common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, sum the piece counts of common pre-tokens and list the rare ones with their frequencies."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        texts = to_utf8_bytes(chunk["text"])
        tokens, tokens_per_text = split_pre_tokens(texts)
        encoded = tokens.dictionary_encode()
        common_indices = pc.index_in(encoded.dictionary, common.value["token"])
        piece_counts = (
            common.value["pieces"].take(common_indices).fill_null(-1).to_numpy()
        )
        token_doc_indices = np.repeat(np.arange(len(texts)), tokens_per_text)
        pairs, frequencies = np.unique(
            token_doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        doc_indices = pairs >> 32
        token_codes = pairs & 0xFFFFFFFF
        is_rare = piece_counts[token_codes] < 0
        common_totals = np.bincount(
            doc_indices,
            np.where(is_rare, 0, frequencies * piece_counts[token_codes]),
            len(texts),
        ).astype(np.int64)
        rare_entries = pa.StructArray.from_arrays(
            [encoded.dictionary.take(token_codes[is_rare]), frequencies[is_rare]],
            ["token", "n"],
        )
        offsets = np.searchsorted(
            doc_indices[is_rare], np.arange(len(texts) + 1)
        ).astype(np.int32)
        columns = [
            chunk["doc_id"],
            pa.array(map(len, texts)),
            common_totals,
            pa.ListArray.from_arrays(offsets, rare_entries),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "counted", "rare"])


def build_pre_token_vocabulary(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each distinct pre-token's bytes (``token``), corpus frequency (``n``) and piece count (``pieces``)."""

    @arrow_udf("long")
    def count_pieces_udf(tokens: pa.Array) -> pa.Array:
        return pa.array(_count_pieces(_load_model(model_path), tokens.to_pylist()))

    partial_counts = docs.select("text").mapInArrow(_tally, "token binary, n long")
    return (
        partial_counts.groupBy("token")
        .agg(F.sum("n").alias("n"))
        .withColumn("pieces", count_pieces_udf("token"))
    )


def count_tokens(
    docs: DataFrame, model_path: str, common_tokens: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, excluding BOS/EOS tokens and without storing token ids.

    Each document's pre-token frequencies are joined to the output of `build_pre_token_vocabulary` in two parts.
    Up to ``common_tokens`` short, frequent entries are broadcast, which keeps the hot keys and most rows out
    of the shuffle. The rest use a shuffle join. The result does not depend on this split.

    ``model_path`` must be readable by every executor and point to a SentencePiece model that preserves whitespace.
    Null and empty texts count as 0, and long texts are not truncated. Rows with null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    with work_folder(spark) as work_dir:
        vocabulary = stage(build_pre_token_vocabulary(texts, model_path), work_dir)
        common_vocabulary = filter_most_frequent(
            vocabulary.filter(length("token") <= _COMMON_TOKEN_BYTES), common_tokens
        )
        common_broadcast = spark.sparkContext.broadcast(
            common_vocabulary.select("token", "pieces").toArrow().combine_chunks()
        )
        schema = "doc_id long, n_bytes long, counted long, rare array<struct<token: binary, n: long>>"
        frequencies = texts.mapInArrow(
            partial(_count_pre_tokens, common_broadcast), schema
        )
        # Stage the rows so the generated id that distinguishes duplicates is stable across task retries.
        numbered = stage(
            frequencies.withColumn("number", monotonically_increasing_id()), work_dir
        )
        rare_totals = (
            numbered.select("number", inline("rare"))
            .join(vocabulary.drop("n"), "token")
            .groupBy("number")
            .agg(F.sum(col("n") * col("pieces")).alias("rest"))
        )
        totals = numbered.join(rare_totals, "number", "left")
        return checkpoint(
            totals.selectExpr(
                "doc_id", "n_bytes", "counted + coalesce(rest, 0) AS n_tokens"
            )
        )
