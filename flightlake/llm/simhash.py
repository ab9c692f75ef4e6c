"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) and one-wildcard signatures."""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    struct,
    transform,
    when,
)
from xxhash import xxh64_intdigest

from flightlake.llm.components import connected_components
from flightlake.llm.rows import (
    KEY_COLUMNS,
    deduplicate_by_key,
    wrap_with_key,
    unwrap_rows,
)
from flightlake.llm.text import SMALL_BATCH_CONF, to_utf8_bytes
from flightlake.operators.sizing import estimate_size, union_all
from flightlake.scratch import checkpoint, stage, work_folder
from flightlake.session import with_default_settings

HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text_bytes, shingle_words)
                for text_bytes in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return simhash(text)


def _build_segment_masks(max_distance: int) -> list[int]:
    """Build masks for enough segments that a pair within ``max_distance`` has a segment differing by at most one bit."""
    num_segments = max_distance // 2 + 1
    masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _single_bit_masks(mask: Column) -> Column:
    all_bits = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(64))
    )
    return F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) != 0)


def _assign_buckets(signatures: DataFrame, fixed_mask: Column) -> DataFrame:
    """Bucket signatures by the fingerprint bits that ``fixed_mask`` selects."""
    masked = signatures.select("fingerprint", "wildcard", fixed_mask.alias("fixed"))
    return masked.withColumn(
        "bucket", expr("xxhash64(wildcard, fixed, fingerprint & fixed)")
    )


def _generate_signatures(segments: DataFrame) -> DataFrame:
    """Generate one signature per segment bit, with that bit as the wildcard."""
    variants = segments.withColumn(
        "wildcard", explode(_single_bit_masks(col("segment")))
    )
    return _assign_buckets(variants, expr("segment ^ wildcard"))


def _split_buckets(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets by dividing their free bits into enough bands that similar fingerprints match on at least one."""
    num_bands = max_distance + 1

    def add_band_to_mask(band: Column) -> Column:
        band_bits = F.filter("open", lambda _, index: index % num_bands == band)
        return aggregate(band_bits, "fixed", lambda mask, bit: mask.bitwiseOR(bit))

    masks = transform(lit(list(range(num_bands))), add_band_to_mask)
    return _assign_buckets(
        signatures.withColumn("open", _single_bit_masks(bitwise_not("fixed"))),
        explode(masks),
    )


def _verify_candidate_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return same-bucket pairs within ``max_distance``, emitting each only for its first shared signature."""
    diff_bits = expr("a ^ b")
    shared_wildcards = []
    for segment in _build_segment_masks(max_distance):
        segment_diff = diff_bits.bitwiseAND(segment)
        shared_wildcards.append(
            when(segment_diff == 0, segment & -segment).when(
                bit_count(segment_diff) == 1, segment_diff
            )
        )
    # Force a sort-merge join: Spark estimates size before the explode and would broadcast 64 times more than expected.
    left = signatures.selectExpr("bucket", "fingerprint AS a", "wildcard").hint("merge")
    pairs = left.join(
        signatures.selectExpr("bucket", "fingerprint AS b"), "bucket"
    ).filter("a < b")
    is_match = (bit_count(diff_bits) <= max_distance) & (
        col("wildcard") == coalesce(*shared_wildcards)
    )
    return pairs.filter(is_match).select("a", "b")


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = 512
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Such a pair differs by at most one bit in some segment, so it shares the signature with that bit as the
    wildcard. A bucket that may exceed ``bucket_limit`` fingerprints is split on additional bits until it is
    small enough to self-join. Splitting does not lose any pairs.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15.")
    with work_folder(fingerprints.sparkSession) as work_dir:
        distinct = stage(fingerprints.select("fingerprint").distinct(), work_dir)
        # This narrow table has few files, so repartition it before each row is exploded into 64.
        repartitioned = distinct.repartition(
            int(work_dir.spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
        )
        segments = repartitioned.withColumn(
            "segment",
            explode(lit(_build_segment_masks(max_distance)).cast("array<long>")),
        )
        signatures = _generate_signatures(segments)
        # A signature matches two segment values, so value counts are enough to detect oversized buckets.
        value_counts = segments.groupBy(
            "segment", expr("fingerprint & segment AS fingerprint")
        ).count()
        oversized = (
            _generate_signatures(value_counts.filter(col("count") * 2 > bucket_limit))
            .select("bucket")
            .distinct()
        )
        pair_dfs = []
        while (buckets := estimate_size(stage(oversized, work_dir))).row_count:
            pair_dfs.append(
                _verify_candidate_pairs(
                    signatures.join(buckets.join_side(), "bucket", "left_anti"),
                    max_distance,
                )
            )
            signatures = stage(
                _split_buckets(
                    signatures.join(buckets.join_side(), "bucket", "left_semi"),
                    max_distance,
                ),
                work_dir,
            )
            bucket_sizes = (
                signatures.filter(bit_count(bitwise_not("fixed")) > max_distance)
                .groupBy("bucket")
                .count()
            )
            oversized = bucket_sizes.filter(col("count") > bucket_limit).select(
                "bucket"
            )
        return checkpoint(
            union_all(
                [*pair_dfs, _verify_candidate_pairs(signatures, max_distance)]
            ).distinct()
        )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``fingerprint``, with the key and id of its cluster's ``first`` document."""
    with work_folder(docs.sparkSession) as work_dir:
        simhash = fingerprint(col("row.text"), shingle_words).alias("fingerprint")
        with with_default_settings(docs.sparkSession, SMALL_BATCH_CONF):
            fingerprints = stage(
                wrap_with_key(docs, "text").select(*KEY_COLUMNS, "row.doc_id", simhash),
                work_dir,
            )
        components = estimate_size(
            connected_components(find_similar_fingerprints(fingerprints, max_distance))
        ).join_side()
        labelled = fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = stage(
            labelled.withColumn("component", coalesce("component", "fingerprint")),
            work_dir,
        )
        representatives = members.groupBy("component").agg(
            F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first")
        )
        # Staging the aggregate forces a new shuffle, which lets Spark apply skew join handling to large clusters.
        return checkpoint(members.join(stage(representatives, work_dir), "component"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, `fingerprint` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Fingerprints are
    deduplicated before the search, so exact duplicates generate no candidate pairs.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows share a cluster. Null ids are ignored when choosing ``component_id``, which is null only if
    all ids in the cluster are null. Other columns are ignored, and empty input produces empty output.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance)
    return clusters.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the original row with the smallest id in each `find_near_duplicates` cluster, breaking ties by hash."""
    clusters = _cluster_documents(docs, shingle_words, max_distance)
    representative_keys = (
        clusters.filter("id = first.id AND digest = first.digest")
        .select(KEY_COLUMNS)
        .distinct()
    )
    return unwrap_rows(
        deduplicate_by_key(wrap_with_key(docs, "text")).join(
            representative_keys, KEY_COLUMNS, "left_semi"
        )
    )
