"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Learned rotations map each vector's direction to a binary code (Gong and Lazebnik, "Iterative
Quantization", 2011). Codes are split into substrings, each with its own hash table. Any code within
a Hamming radius of the query code is close to it in at least one substring, so probing nearby
buckets in every table finds them all (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing", 2012). The candidates are then reranked by exact inner product.

Spark partitions the vectors into shards and the queries into blocks, both of bounded size, and
cogroups every block with every shard. Vectors that are null, all zero, missing an id or contain a
null or non-finite component are dropped. Duplicate ids keep their smallest vector, and shorter
vectors are zero-padded. Columns other than ``vec_id`` and ``embedding`` are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.llm.batches import to_flat_bytes, lengths_to_offsets, concat_ranges
from tradevet.llm.corpus import checkpoint
from tradevet.operators.ordering import top_per_key

CODE_BITS = 128
SUBSTRING_BITS = 16
SUBSTRINGS = CODE_BITS // SUBSTRING_BITS
ROTATION_STEPS = 20
# Probing is cheapest with about one row per hash bucket.
SHARD_ROWS = 1 << SUBSTRING_BITS
# Fraction of the sample's true neighbours that must fall within the search radius.
COVERAGE = 0.98

# Takes (shard rows, shard vectors, query vectors, top-n) and yields candidate indices per query.
CandidateGenerator = Callable[
    [pa.Table, np.ndarray, np.ndarray, int], Iterator[np.ndarray]
]


@dataclass(frozen=True, eq=False)
class BinaryEncoder:
    """Encodes vectors as binary codes and converts angles to Hamming search radii.

    The codes of two vectors differ in about ``angle / pi`` of their bits. ``margin`` is the number
    of standard deviations added to that expected distance to get the radius.
    """

    projection: np.ndarray
    margin: float = 1.5

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bit-packed codes, one row of bytes per vector."""
        dim = min(vectors.shape[1], len(self.projection))
        return np.packbits(vectors[:, :dim] @ self.projection[:dim] > 0, axis=1)

    def radius(self, cosine: float) -> int:
        """Return the Hamming radius covering nearly all vectors with at least this cosine."""
        mean, std = _hamming_distance_stats(np.array(cosine))
        return min(math.ceil(mean + self.margin * std), CODE_BITS)


@dataclass(frozen=True)
class Index:
    """The checkpointed valid vectors with their ``code`` column, and the encoder used."""

    rows: DataFrame
    coder: BinaryEncoder


def build_index(embeddings: DataFrame, sample_rows: int = 10_000) -> Index:
    """Fit the rotations on at most ``sample_rows`` vectors, then encode every valid vector."""
    valid_df = checkpoint(_filter_valid_embeddings(embeddings))
    dim = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = (
        valid_df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    )
    encoder = _fit_encoder(_l2_normalize(_to_matrix(sample["embedding"], dim)))

    @F.arrow_udf("binary")
    def encode_udf(batch: pa.Array) -> pa.Array:
        return pa.array(map(bytes, encoder.encode(_to_matrix(batch, dim))), pa.binary())

    return Index(
        checkpoint(valid_df.withColumn("code", encode_udf("embedding"))), encoder
    )


def search(
    index: Index, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return the approximate top ``k`` matches for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. A query never matches
    its own id, and ties go to the smaller id. Each query expands its radius until a vector better
    than its k-th match is unlikely to lie outside it, so search is fast on clustered vectors and
    slow on uniformly distributed ones, at about the same recall.
    """
    encoder = index.coder

    def probe_shard(
        shard: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray, top_n: int
    ):
        codes = to_flat_bytes(shard["code"].combine_chunks())[0].reshape(len(shard), -1)
        tables = SubstringTables(codes)
        norms = np.linalg.norm(vectors, axis=1)
        norm_bounds = np.array([norms.min(), norms.max()])
        for query, query_code in zip(query_vectors, encoder.encode(query_vectors)):
            scores = np.full(len(shard), -np.inf)
            top_scores = np.full(top_n, -np.inf)
            score_bounds = np.linalg.norm(query) * norm_bounds

            def update_radius(indices: np.ndarray) -> int:
                scores[indices] = vectors.take(indices, axis=0) @ query
                top_scores[:] = np.partition(
                    np.r_[top_scores, scores[indices]], -top_n
                )[-top_n:]
                return encoder.radius(np.min(top_scores[0] / score_bounds))

            indices = tables.within(query_code, update_radius)
            # The tolerance keeps rows that tie with the lowest top score but were rounded down.
            yield indices[scores[indices] >= top_scores[0] - 1e-9 * score_bounds.max()]

    return _search_top_k(index.rows, queries, k, probe_shard, shard_rows)


def exact_search(
    embeddings: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return the exact top ``k`` matches by brute force, with the schema of :func:`search`."""

    def scan_shard(
        shard: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray, top_n: int
    ):
        return repeat(np.arange(len(shard)), len(query_vectors))

    return _search_top_k(
        checkpoint(_filter_valid_embeddings(embeddings)),
        queries,
        k,
        scan_shard,
        shard_rows,
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact matches found in ``approx_df``, or 1 if there are none."""
    keys = ["query_id", "vec_id"]
    hits = exact_df.select(*keys).join(
        approx_df.select(*keys, F.lit(1).alias("hit")), keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


class SubstringTables:
    """Hash tables for one shard, one per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        self._words = codes.view(np.uint64).T.copy()
        self._first_key = np.arange(SUBSTRINGS) << SUBSTRING_BITS
        keys = (codes.view(np.uint16) + self._first_key).ravel()
        self._rows = (np.argsort(keys) // SUBSTRINGS).astype(np.int32)
        sizes = np.bincount(keys, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._is_filled = sizes > 0
        self._starts = lengths_to_offsets(sizes).astype(np.int32)
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._flips = [
            np.flatnonzero(popcounts == bits) for bits in range(SUBSTRING_BITS + 1)
        ]

    def within(
        self, code: np.ndarray, update_radius: Callable[[np.ndarray], int]
    ) -> np.ndarray:
        """Return the indices of all rows within an adaptive Hamming radius of ``code``.

        ``update_radius`` receives each row once, as it enters the radius, and returns the target
        radius. Probing one more table one bit further extends the fully searched radius by one,
        because any code not yet found exceeds the probed distance in every substring.
        """
        keys = code.view(np.uint16) + self._first_key
        words = code.view(np.uint64)[:, None]
        is_seen = np.zeros(self._words.shape[1], bool)
        distances = np.full(len(is_seen), CODE_BITS + 1, np.int16)
        radius = -1
        target_radius = update_radius(np.empty(0, np.int64))
        while radius < target_radius:
            n_flips, first_table = divmod(radius + 1, SUBSTRINGS)
            probe_keys = keys[first_table:][: target_radius - radius]
            is_seen[
                self._look_up((probe_keys[:, None] ^ self._flips[n_flips]).ravel())
            ] = True
            new_rows = np.flatnonzero(is_seen & (distances > CODE_BITS))
            distances[new_rows] = sum(
                np.bitwise_count(self._words.take(new_rows, axis=1) ^ words)
            )
            hits = np.flatnonzero(
                (distances > radius) & (distances <= radius + len(probe_keys))
            )
            radius = radius + len(probe_keys)
            target_radius = update_radius(hits)
        return np.flatnonzero(distances <= radius)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        hit_keys = keys.compress(self._is_filled.take(keys))
        starts = self._starts.take(hit_keys)
        return self._rows.take(
            concat_ranges(starts, self._starts[1:].take(hit_keys) - starts)
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .filter(is_finite & F.exists(vector, lambda value: value != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _search_top_k(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    candidate_fn: CandidateGenerator,
    shard_rows: int,
) -> DataFrame:
    """Rank candidates for each (shard, query block) pair and merge them into a global top k."""
    queries = checkpoint(_filter_valid_embeddings(queries))
    n_shards = max(math.ceil(df.count() / shard_rows), 1)
    # The index is replicated per block, so blocks are shard-sized unless that leaves cores idle.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(max(queries.count() / shard_rows, n_cores / n_shards))

    def bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def fan_out(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def rank_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _rank_in_shard(shard, block, k, candidate_fn)

    group_keys = ["shard", "block"]
    shards = df.select(
        "*", bucket(n_shards).alias("shard"), fan_out(n_blocks).alias("block")
    )
    blocks = queries.select(
        "*", fan_out(n_shards).alias("shard"), bucket(n_blocks).alias("block")
    )
    cogrouped = shards.groupBy(*group_keys).cogroup(blocks.groupBy(*group_keys))
    matches = cogrouped.applyInArrow(
        rank_cogroup, "query_id long, vec_id long, score double"
    )
    ranked_df = top_per_key(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _rank_in_shard(
    shard: pa.Table, block: pa.Table, k: int, candidate_fn: CandidateGenerator
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        lengths = (pc.list_value_length(table["embedding"]) for table in (shard, block))
        dim = max(pc.max(table_lengths).as_py() for table_lengths in lengths)
        vectors = _to_matrix(shard["embedding"], dim)
        queries = _to_matrix(block["embedding"], dim)
        ids = shard["vec_id"].to_numpy()
        # Request k + 1 candidates, since one of them may be the query itself.
        candidates = candidate_fn(shard, vectors, queries, k + 1)
        for query_id, query, indices in zip(
            block["vec_id"].to_numpy(), queries, candidates
        ):
            indices = indices[ids[indices] != query_id]
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors[indices], query)
            top_k = np.lexsort((ids[indices], -scores))[:k]
            matches.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
            )
    columns = map(np.concatenate, zip(*matches))
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_encoder(unit_vectors: np.ndarray) -> BinaryEncoder:
    """Fit enough rotations to fill ``CODE_BITS``, each on its own random subsample."""
    rng = np.random.default_rng(0)
    dim = unit_vectors.shape[1]
    rotations = []
    for first_bit in range(0, CODE_BITS, dim):
        subsample = unit_vectors[rng.random(len(unit_vectors)) < 0.5]
        shape = (dim, min(dim, CODE_BITS - first_bit))
        rotation = np.linalg.qr(rng.standard_normal(shape))[0]
        for _ in range(ROTATION_STEPS if len(subsample) > dim else 0):
            signs = np.sign(subsample @ rotation)
            u, _, vt = np.linalg.svd(subsample.T @ signs, full_matrices=False)
            rotation = u @ vt
        rotations.append(rotation)
    encoder = BinaryEncoder(np.hstack(rotations))
    return BinaryEncoder(
        encoder.projection,
        max(encoder.margin, _calibrate_margin(encoder, unit_vectors)),
    )


def _calibrate_margin(
    encoder: BinaryEncoder, unit_vectors: np.ndarray, n_queries: int = 200, k: int = 20
) -> float:
    """Return the margin at which the k-th neighbour's radius covers ``COVERAGE`` of the top k."""
    if len(unit_vectors) <= k:
        return 0.0
    cosines = unit_vectors[:n_queries] @ unit_vectors.T
    nearest = np.argpartition(-cosines, k, axis=1)[:, : k + 1]
    mean, std = _hamming_distance_stats(
        np.take_along_axis(cosines, nearest[:, -1:], axis=1)
    )
    codes = encoder.encode(unit_vectors)
    distances = np.bitwise_count(codes[nearest] ^ codes[:n_queries, None]).sum(axis=2)
    return float(np.quantile((distances - mean) / std, COVERAGE))


def _hamming_distance_stats(cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of the Hamming distance under random hyperplanes."""
    flip_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
    return CODE_BITS * flip_prob, np.sqrt(CODE_BITS * flip_prob * (1 - flip_prob) + 1)
