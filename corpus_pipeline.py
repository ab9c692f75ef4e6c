"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate documents and passages, mix, pack.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from flightlake.llm import passages, quality, queries, simhash
from flightlake.llm.rows import unwrap_rows
from flightlake.llm.text import WORD_PATTERN
from flightlake.scratch import new_scratch_folder, stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in its first document, and drop documents that lose all their words.

    ``n_chars`` is recomputed for shortened texts. Documents without repeated passages are unchanged.
    """
    row_without_text = struct("*").withField("text", lit(None).cast("string"))
    cleaned_df = passages.remove_repeated_passages(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    is_unchanged = col("removed_words") == 0
    length_columns = {
        "n_chars": when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    }
    retained_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return unwrap_rows(
        retained_df, "text", **(length_columns if "n_chars" in docs.columns else {})
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its mixture target."""
    return queries.build_standard_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its chunks with their ids and packed positions."""
    return queries.build_standard_packing(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on ``documents`` in ``sf_dir``, staging intermediate results as Parquet in the checkpoint folder."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir)
    for _, transform in STAGES[:-1]:
        docs = stage(transform(spark, docs, sf_dir), scratch_dir)
    return STAGES[-1][1](spark, docs, sf_dir)
