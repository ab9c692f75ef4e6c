"""Corpus operators with production settings, each applied to a full table in a dataset directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
    split,
    substring_index,
)

from flightlake.llm import (
    language,
    mixing,
    packing,
    passages,
    quality,
    simhash,
    token_counts,
    urls,
)
from flightlake.llm.neighbours import NeighbourIndex
from flightlake.sources.datasets import dataset_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)
# Top-level domains that select trusted seed hosts, and hostname keywords that select blocked seed hosts.
TRUSTED_DOMAINS = ("edu", "gov", "org")
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_standard_mixture(docs: DataFrame) -> mixing.Mixture:
    """Sample 150% of the corpus with source weights cycling through 5, 2 and 1, using each document at most twice."""
    return mixing.sample_mixture(docs, weights=(5, 2, 1), volume=1.5, max_epochs=2)


def build_standard_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces with their token ids and a checksum for data loaders to verify."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        docs, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def apply_standard_url_rules(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Classify pages by `URL_RULES`, falling back to host reputation from ``links`` and the seeds defined above."""
    crawled_hosts = pages.select(urls.url_host(col("url")).alias("host"))
    hosts = crawled_hosts.unionByName(links.selectExpr("target AS host")).distinct()
    trusted = hosts.filter(substring_index("host", ".", -1).isin(*TRUSTED_DOMAINS))
    blocked = hosts.filter(
        arrays_overlap(split("host", "[.-]"), lit(list(BLOCKED_HOST_WORDS)))
    )
    classified = urls.classify_urls(
        pages, urls.compute_host_reputation(links, trusted, blocked), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `build_standard_mixture` samples per document, with its source's size and target."""
    report = build_standard_mixture(read_table(spark, data_dir)).report()
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% marked ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_standard_packing(read_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it fails a base rule, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = quality.assess_quality(read_table(spark, data_dir))
    return assessed.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages each document shares with earlier documents, and its text with them removed."""
    cleaned = passages.remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "removed_words",
        size("passages").alias("n_passages"),
        "passages",
        "text",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)
