"""Bloom filter pruning to avoid shuffling rows that have no duplicate or join match.

Most trades are booked once and never updated. Only their key hashes are shuffled; duplicate or
lookup keys go into a broadcast Bloom filter of bounded size. False positives only pass extra rows
to the exact step downstream, so the filter never changes a result.

The input is scanned several times, so it should be file-backed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import null_to_false
from tradevet.operators.joins import (
    fits_broadcast_threshold,
    is_broadcastable,
    join_on,
    union_all,
)
from tradevet.sources.scratch import materialise

# A block has eight 64-bit words, and a key sets one bit in each. Beyond 33 million keys the
# filter is capped at 32 MiB and its false positive rate increases.
KEYS_PER_BLOCK = 64
MAX_BLOCKS = 2**19

_ALL_PARTITIONS = 2**24
_BLOOM_BIT_EXPRS = {
    f"_word{word}": f"shiftleft(1L, CAST(shiftright(_key_hash, {6 * word}) & 63 AS INT))"
    for word in range(8)
}


def _key_hash(keys: Sequence[Column | str]) -> Column:
    return F.xxhash64(*keys).alias("_key_hash")


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[Column | str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches using a Bloom filter of ``hashes``."""
    num_blocks = min(hashes.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block_id = F.pmod(F.xxhash64("_key_hash"), F.lit(num_blocks))
    words = [
        F.expr(f"bit_or({bit}) AS {word}") for word, bit in _BLOOM_BIT_EXPRS.items()
    ]
    # Repartition first, as each task would otherwise shuffle its own copy of nearly every block.
    blocks = materialise(
        hashes.repartition(block_id).groupBy(block_id.alias("_block")).agg(*words)
    )
    hashed = df.select("*", _key_hash(keys))
    joined = hashed.join(F.broadcast(blocks), block_id == F.col("_block"), "left")
    may_match = null_to_false(
        F.expr(
            " AND ".join(
                f"({word} & {bit}) != 0" for word, bit in _BLOOM_BIT_EXPRS.items()
            )
        )
    )
    temp_cols = ("_key_hash", *blocks.columns)
    # This coalesce merges no partitions but adds a codegen boundary between the filter and the
    # downstream parsing, which can be too long to compile as one method.
    unmatched, candidates = (
        joined.filter(condition).drop(*temp_cols).coalesce(_ALL_PARTITIONS)
        for condition in (~may_match, may_match)
    )
    return unmatched, candidates


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[Column | str], *other_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into definitely unique rows and possible duplicates. Null keys are treated as equal.

    ``other_keys`` hold additional key occurrences and must contain only the key columns, with
    matching types. Small inputs are not worth splitting and are returned whole as possible duplicates.
    """
    if fits_broadcast_threshold(df):
        return df.limit(0), df
    other_hashes = [
        other_df.select(_key_hash(other_df.columns)) for other_df in other_keys
    ]
    counts = (
        union_all([df.select(_key_hash(keys)), *other_hashes])
        .groupBy("_key_hash")
        .count()
    )
    return _split_by_bloom_filter(
        df, keys, materialise(counts.filter(F.col("count") > 1).drop("count"))
    )


def split_possible_matches(
    df: DataFrame, keys: Sequence[Column | str], lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches. Null keys are treated as equal.

    ``lookup_keys`` must contain only the key columns, with matching types. Small inputs are
    returned whole as possible matches.
    """
    if fits_broadcast_threshold(df):
        return df.limit(0), df
    return _split_by_bloom_filter(
        df, keys, lookup_keys.select(_key_hash(lookup_keys.columns))
    )


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe semi join, shuffling only the rows that may have a match."""
    _, candidates, lookup_keys = _prefilter_join(df, lookup_df, keys)
    return join_on(candidates, lookup_keys, keys, "semi", null_safe=True)


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe anti join, shuffling only the rows that may have a match."""
    unmatched, candidates, lookup_keys = _prefilter_join(df, lookup_df, keys)
    return unmatched.unionByName(
        join_on(candidates, lookup_keys, keys, "anti", null_safe=True)
    )


def _prefilter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the definite non-matches, the possible matches and the lookup keys with a join hint."""
    lookup_keys = lookup_df.select(*keys)
    if is_broadcastable(lookup_keys):
        return df.limit(0), df, F.broadcast(lookup_keys)
    cast_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    return *_split_by_bloom_filter(
        df, keys, lookup_keys.select(_key_hash(cast_keys))
    ), lookup_keys.hint("merge")
