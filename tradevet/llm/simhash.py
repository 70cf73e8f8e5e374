"""Near-duplicate detection with 64-bit SimHash fingerprints.

Each fingerprint is split into blocks. Two fingerprints within Hamming distance ``d`` differ in at
most ``d`` blocks, so joining on combinations of blocks yields candidate pairs, whose distance is
then verified (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
Identical fingerprints are deduplicated before any join.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradevet.llm.batches import iter_word_chunks
from tradevet.llm.corpus import (
    DOCUMENT_KEY,
    ensure_materialized,
    document_key,
    with_document_key,
    checkpoint,
    text_or_empty,
    use_small_batches,
)
from tradevet.operators.graphs import connected_components
from tradevet.operators.joins import lookup

BITS = 64
SEED = 42
# At a distance of 2, three of five blocks give 38-bit join keys: sparse for 10^11 fingerprints.
MATCHING_BLOCKS = 3


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` counts
    as one shingle, and a null text or one without words has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_compute_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return simhash(text_or_empty(text).cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for _, words in iter_word_chunks(text.lower(), shingle_words - 1):
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts share the fingerprint 0. Duplicate
    rows are preserved, sharing an id does not link documents, and a component with only null ids
    has a null ``component_id``. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    return lookup(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select("doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, from each group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, ties are broken by a hash of the text,
    and the choice among rows with the same id and text is arbitrary.
    """
    documents = ensure_materialized(documents)
    representatives = _find_group_representatives(
        _fingerprint_documents(documents, shingle_words), max_distance
    ).select("leader.*")
    distinct = with_document_key(documents).dropDuplicates(DOCUMENT_KEY)
    deduplicated = distinct.join(
        representatives.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "semi"
    )
    return deduplicated.select("document.*")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    use_small_batches(documents.sparkSession)
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return checkpoint(documents.select("doc_id", *document_key(), fingerprint_col))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, its group's document with the smallest key."""
    first_document = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct = checkpoint(fingerprints.groupBy("fingerprint").agg(first_document))
    components = connected_components(hamming_links(distinct, max_distance))
    linked = checkpoint(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = lookup(linked, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return distinct.join(representative_lookup, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 64
) -> DataFrame:
    """Build ``(node, other)`` edges connecting distinct fingerprints within ``max_distance`` bits.

    Every edge is within that Hamming distance, and every pair within it is connected directly or
    through one intermediate fingerprint. Buckets larger than ``max_bucket_size`` skip pairwise
    comparison: their members are linked through midpoints, at a cost linear in the bucket size.
    """
    fingerprint_col = F.col("fingerprint")
    block_keys = F.array(
        *[fingerprint_col.bitwiseAND(mask) for mask in _block_masks(max_distance)]
    )
    bucketed = fingerprints.select(
        fingerprint_col, F.posexplode(block_keys).alias("choice", "blocks")
    )
    bucket_key = ["choice", "blocks"]
    candidate_buckets = bucketed.groupBy(*bucket_key).count().filter(F.col("count") > 1)
    candidates = checkpoint(lookup(bucketed, candidate_buckets, bucket_key, "inner"))
    is_small_bucket = F.col("count") <= max_bucket_size

    left, right = (
        candidates.filter(is_small_bucket).select(
            *bucket_key, fingerprint_col.alias(side)
        )
        for side in ("node", "other")
    )
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    verified_pairs = left.join(right, bucket_key).filter(
        (F.col("node") < F.col("other")) & (distance <= max_distance)
    )
    skewed_candidates = (
        candidates.filter(~is_small_bucket).select(fingerprint_col).distinct()
    )
    return verified_pairs.select("node", "other").union(
        _meet_in_the_middle_links(skewed_candidates, max_distance)
    )


def _meet_in_the_middle_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that reach the same midpoint by each flipping up to half the allowed bits.

    The number of fingerprints per midpoint is bounded by the number of flip masks (65 at a distance
    of 2), and each of them is linked to a single hub fingerprint.
    """
    hub_radius = max_distance // 2
    max_flips = (max_distance + 1) // 2
    flip_masks = [
        _bit_mask(bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(BITS), count)
    ]
    exploded = fingerprints.select(
        F.col("fingerprint").alias("node"),
        F.explode(F.lit(np.array(flip_masks))).alias("flip"),
    )
    midpoint_window = Window.partitionBy(F.col("node").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= hub_radius, F.col("node"))).over(
        midpoint_window
    )
    return exploded.select("node", hub.alias("other")).filter(
        F.col("node") != F.col("other")
    )


def _block_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + MATCHING_BLOCKS
    return [
        _bit_mask(
            tuple(
                bit
                for bit in range(BITS)
                if bit * num_blocks // BITS in selected_blocks
            )
        )
        for selected_blocks in combinations(range(num_blocks), MATCHING_BLOCKS)
    ]


def _bit_mask(bits: tuple[int, ...]) -> int:
    """Return a signed long with the given bits set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))
