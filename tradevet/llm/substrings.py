"""Exact substring deduplication using super-k-mer partitioning.

Every window of words has a minimiser: the smallest hash among its word n-grams. Equal windows have
equal minimisers, so they are partitioned into the same bucket. Consecutive windows usually share a
minimiser and are shuffled as one string, a super-k-mer, so each word is shuffled about three times
instead of once per window. Each bucket then sorts its windows by their words. Hashes only determine
partitioning; duplicates are always confirmed by exact comparison (Deorowicz et al., "KMC 2", 2015).

Inside a task, strings are held as *phrases*: Arrow batches of a document key, the word offsets
``start`` and ``end``, and the ``words``, each followed by one space.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradevet.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    with_memory_cleanup,
    lengths_to_offsets,
    concat_ranges,
    iter_word_chunks,
)
from tradevet.llm.corpus import (
    DOCUMENT_KEY,
    ensure_materialized,
    document_key,
    with_document_key,
    checkpoint,
    use_small_batches,
)
from tradevet.operators.joins import lookup

MINIMISER_WORDS = 5
# Bytes of text that a task processes per chunk. Its windows take about forty times as much memory.
LOAD_BYTES = 2 << 20
# A bucket typically receives about three times ``bucket_bytes``, and is skewed above this multiple.
SKEW_THRESHOLD = 10
# Skewed buckets are identified by their id modulo this, capping the list sent to tasks at 32 MB.
# Colliding buckets are redistributed too, which shuffles more words but does not affect the result.
MAX_MARKS = 1 << 22

_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 20, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove the words of every window that duplicates one starting earlier in the corpus.

    A window is ``window`` consecutive words, split on ASCII whitespace and compared exactly.
    Earlier means in a document with a smaller id, or at a lower offset in the same one. The
    remaining ``text`` keeps its original spacing, ``removed`` lists the removed spans as word
    offsets from ``start`` to ``end`` (exclusive), and ``n_removed`` counts their words. These
    replace columns of the same names; all other columns pass through. One bucket is created for
    every ``bucket_bytes`` of text.

    No rows are dropped. Null, empty and short texts are unchanged. Rows with the same id and text
    count as one document and get the same result. Null ids sort last, and different texts with the
    same id are ordered by their hash.
    """
    use_small_batches(documents.sparkSession)
    documents = ensure_materialized(documents)
    duplicate_spans = checkpoint(
        _find_duplicate_spans(documents, window, bucket_bytes)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts,
        "text binary, removed array<struct<start: long, end: long>>",
    )
    affected_text = F.when(
        F.col("spans").isNotNull(), F.col("document.text").cast("binary")
    )
    n_removed = F.aggregate(
        "cut.removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    document = (
        F.col("document")
        .withField(
            "text", F.coalesce(F.col("cut.text").cast("string"), "document.text")
        )
        .withField("removed", F.col("cut.removed"))
        .withField("n_removed", n_removed)
    )
    return (
        lookup(with_document_key(documents), duplicate_spans, DOCUMENT_KEY)
        .withColumn("cut", remove_spans_udf(affected_text, "spans"))
        .select(document.alias("document"))
        .select("document.*")
    )


def _find_duplicate_spans(
    documents: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Find word spans, possibly overlapping, that together cover all duplicate windows."""
    texts = documents.filter(F.col("text").isNotNull()).select(
        *document_key(), F.col("text").cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    partitioner = _SuperKmerPartitioner(
        window, buckets=math.ceil(total_bytes / bucket_bytes), marks=MAX_MARKS
    )
    skewed_buckets = (
        texts.mapInArrow(partitioner.weigh, "bucket long, bytes long")
        .groupBy("bucket")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > SKEW_THRESHOLD * bucket_bytes)
        .select((F.col("bucket") % partitioner.marks).alias("mark"))
        .distinct()
        .toArrow()
    )
    partitioner = replace(partitioner, crowded=skewed_buckets["mark"].to_numpy())

    def find_duplicates(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(parcels, window)

    payloads = texts.mapInArrow(
        partitioner.ship, "bucket long, places binary, words binary"
    )
    return payloads.groupBy("bucket").applyInArrow(
        find_duplicates, "doc_key long, text_hash long, start long, end long"
    )


@dataclass(frozen=True, eq=False)
class _SuperKmerPartitioner:
    """Splits texts into super-k-mers and assigns each to a bucket.

    Skew is mitigated in two ways. A super-k-mer repeated within a chunk is a known duplicate, so
    only its span is shuffled, to an arbitrary bucket. Windows of buckets that are still skewed
    (``crowded``) are partitioned individually by a hash of all their words, which still co-locates
    equal windows.
    """

    window: int
    buckets: int
    marks: int = MAX_MARKS
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def weigh(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the uncompressed byte size of the words that :meth:`ship` would emit per bucket."""
        for phrases in self._super_kmers(batches):
            buckets, starts = np.unique(phrases["bucket"].to_numpy(), return_index=True)
            sizes = np.add.reduceat(
                pc.binary_length(phrases["words"]).to_numpy(), starts
            )
            yield pa.record_batch({"bucket": buckets, "bytes": sizes})

    def ship(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize each chunk of text into one compressed shuffle payload per bucket."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for phrases in self._super_kmers(batches):
            data, offsets = to_flat_bytes(phrases["words"])
            metadata = np.column_stack([_places(phrases), np.diff(offsets)])
            buckets, starts = np.unique(phrases["bucket"].to_numpy(), return_index=True)
            bounds = list(zip(starts, [*starts[1:], len(phrases)]))
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "places": [
                        compress(metadata[start:end].tobytes()) for start, end in bounds
                    ],
                    "words": [
                        compress(data[offsets[start] : offsets[end]])
                        for start, end in bounds
                    ],
                }
            )

    @with_memory_cleanup
    def _super_kmers(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk, hashes in _iter_hashed_chunks(batches, self.window):
            phrase_idx, first_word, start = _window_offsets(chunk, self.window)
            partition_keys = self._routes(hashes, first_word)
            run_starts = np.flatnonzero(
                _run_start_mask(partition_keys) | _run_start_mask(phrase_idx)
            )
            lengths = np.diff(run_starts, append=len(partition_keys)) + self.window - 1
            spans = _build_spans(
                chunk, phrase_idx[run_starts], start[run_starts], lengths
            )
            words = _extract_substrings(chunk, first_word[run_starts], lengths)
            first_idx, duplicate_idx = _split_first_and_duplicates(spans, words)
            placeholders = pa.repeat(pa.scalar(b"", words.type), len(duplicate_idx))
            phrases = _to_phrase_batch(
                spans[np.r_[first_idx, duplicate_idx]],
                pa.concat_arrays([words.take(first_idx), placeholders]),
            )
            salt_keys = spans[duplicate_idx].sum(axis=1).view(np.uint64)
            buckets = self._bucket(
                np.r_[partition_keys[run_starts[first_idx]], salt_keys]
            )
            yield phrases.append_column("bucket", pa.array(buckets)).take(
                np.argsort(buckets)
            )

    def _routes(self, hashes: np.ndarray, first_word: np.ndarray) -> np.ndarray:
        """Return each window's partition key: its minimiser, or its full hash for skewed buckets."""
        width = min(MINIMISER_WORDS, self.window)
        ngram_hashes = _rolling_reduce(_mix, hashes, width)
        partition_keys = _rolling_reduce(
            np.minimum, ngram_hashes, self.window - width + 1
        )[first_word]
        is_skewed = np.isin(self._bucket(partition_keys) % self.marks, self.crowded)
        if is_skewed.any():
            partition_keys[is_skewed] = _rolling_reduce(_mix, hashes, self.window)[
                first_word[is_skewed]
            ]
        return partition_keys

    def _bucket(self, partition_keys: np.ndarray) -> np.ndarray:
        return (partition_keys % np.uint64(self.buckets)).astype(np.int64)


def _iter_hashed_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield phrases and word hashes in ``LOAD_BYTES`` chunks, skipping texts shorter than a window."""
    spans, texts, hashes, num_bytes = [], [], [], 0

    def build_chunk() -> tuple[pa.RecordBatch, np.ndarray]:
        phrases = _to_phrase_batch(np.array(spans), pa.array(texts, pa.large_binary()))
        return phrases, np.concatenate(hashes)

    for batch in batches:
        for doc_key, text_hash, text in zip(*batch.columns):
            for start, words in iter_word_chunks(text.as_py(), window - 1):
                if len(words) < window:
                    continue
                spans.append(
                    (doc_key.as_py(), text_hash.as_py(), start, start + len(words))
                )
                texts.append(b" ".join(words) + b" ")
                hashes.append(
                    np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
                )
                num_bytes += len(texts[-1])
                if num_bytes >= LOAD_BYTES:
                    yield build_chunk()
                    spans, texts, hashes, num_bytes = [], [], [], 0
    if spans:
        yield build_chunk()


@with_memory_cleanup
def _find_bucket_duplicates(
    parcels: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a bucket's payloads, keeping one copy of each string in memory."""
    spans = np.empty((0, len(_SPAN_COLUMNS)), np.int64)
    words = pa.array([], pa.large_binary())
    for new_spans, new_words in _unpack_chunks(parcels):
        is_known_duplicate = pc.binary_length(new_words).to_numpy() == 0
        spans = np.concatenate([spans, new_spans[~is_known_duplicate]])
        words = pa.concat_arrays([words, new_words.filter(~is_known_duplicate)])
        first_idx, duplicate_idx = _split_first_and_duplicates(spans, words)
        yield _to_span_batch(
            np.concatenate([new_spans[is_known_duplicate], spans[duplicate_idx]])
        )
        spans = spans[first_idx]
        words = words.take(first_idx)
    if len(spans):
        yield _to_span_batch(
            _find_duplicate_windows(_to_phrase_batch(spans, words), window)
        )


def _unpack_chunks(
    parcels: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Decompress shuffle payloads into spans and words, in chunks that fit a typical bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    metadata, data = bytearray(), bytearray()

    def build_chunk() -> tuple[np.ndarray, pa.Array]:
        rows = np.frombuffer(metadata, np.int64).reshape(-1, len(_SPAN_COLUMNS) + 1)
        return rows[:, :-1], from_flat_bytes(data, lengths_to_offsets(rows[:, -1]))

    for batch in parcels:
        for compressed_metadata, compressed_words in zip(
            batch["places"], batch["words"]
        ):
            metadata += decompress(compressed_metadata.as_py())
            data += decompress(compressed_words.as_py())
            if len(metadata) + len(data) >= 6 * LOAD_BYTES:
                yield build_chunk()
                metadata, data = bytearray(), bytearray()
    if metadata:
        yield build_chunk()


def _find_duplicate_windows(phrases: pa.RecordBatch, window: int) -> np.ndarray:
    """Return the spans of windows that equal an earlier one. ``phrases`` must be in corpus order."""
    word_ids = _split_words(phrases).dictionary_encode().indices.to_numpy()
    phrase_idx, first_word, start = _window_offsets(phrases, window)
    # A window with a unique hash cannot be a duplicate, so it need not be sorted by its words.
    hashes = _rolling_reduce(_mix, word_ids.astype(np.uint64), window)[first_word]
    _, hash_idx, hash_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    candidate_idx = np.flatnonzero(hash_counts[hash_idx] > 1)
    candidate_windows = sliding_window_view(word_ids, window)[first_word[candidate_idx]]
    _, first_idx = np.unique(
        candidate_windows.view(f"V{window * word_ids.itemsize}").ravel(),
        return_index=True,
    )
    duplicate_idx = np.delete(candidate_idx, first_idx)

    is_adjacent = ~_run_start_mask(
        duplicate_idx - np.arange(len(duplicate_idx))
    ) & ~_run_start_mask(phrase_idx[duplicate_idx])
    run_starts = np.flatnonzero(~is_adjacent)
    lengths = np.diff(run_starts, append=len(duplicate_idx)) + window - 1
    return _build_spans(
        phrases,
        phrase_idx[duplicate_idx[run_starts]],
        start[duplicate_idx[run_starts]],
        lengths,
    )


def _split_first_and_duplicates(
    places: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each string's first occurrence, in corpus order, and of duplicates.

    A row that repeats the first occurrence's span in ``places`` is excluded from both.
    """
    order = np.lexsort(places.T[::-1])
    string_ids = words.dictionary_encode().indices.to_numpy()[order]
    _, first_idx = np.unique(string_ids, return_index=True)
    is_duplicate = (places[order] != places[order[first_idx[string_ids]]]).any(axis=1)
    return order[np.sort(first_idx)], order[is_duplicate]


def _window_offsets(
    phrases: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's phrase index, word offset in the batch, and word offset in its text."""
    starts = phrases["start"].to_numpy()
    lengths = phrases["end"].to_numpy() - starts
    window_counts = lengths - window + 1
    phrase_idx = np.repeat(np.arange(len(phrases)), window_counts)
    return (
        phrase_idx,
        concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts),
        concat_ranges(starts, window_counts),
    )


def _split_words(phrases: pa.RecordBatch) -> pa.Array:
    """Split all phrases into one flat array of words."""
    data, _ = to_flat_bytes(phrases["words"])
    return from_flat_bytes(data, np.r_[0, np.flatnonzero(data == ord(" ")) + 1])


def _extract_substrings(
    phrases: pa.RecordBatch, first_word: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = to_flat_bytes(_split_words(phrases))
    byte_slices = map(
        slice, offsets[first_word].tolist(), offsets[first_word + lengths].tolist()
    )
    return pa.array(map(data.tobytes().__getitem__, byte_slices), pa.large_binary())


def _build_spans(
    phrases: pa.RecordBatch,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    key_columns = (phrases[name].to_numpy()[phrase_idx] for name in DOCUMENT_KEY)
    return np.column_stack([*key_columns, start, start + lengths])


def _places(phrases: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([phrases[name].to_numpy() for name in _SPAN_COLUMNS])


def _to_span_batch(places: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(_SPAN_COLUMNS, places.T)))


def _to_phrase_batch(places: np.ndarray, words: pa.Array) -> pa.RecordBatch:
    return _to_span_batch(places).append_column("words", words)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever the value changes."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def _rolling_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text without its sorted spans, plus the merged spans. Null spans give a null text."""
    merged_spans = [_merge_spans(text_spans.as_py() or []) for text_spans in spans]
    cleaned_texts = (
        _remove_spans(text.as_py(), text_spans) if text_spans else None
        for text, text_spans in zip(texts, merged_spans)
    )
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(merged_spans, pa.list_(span_type)),
        ],
        ["text", "removed"],
    )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from the text."""
    data = np.frombuffer(text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.r_[
        np.flatnonzero(~is_space & np.r_[True, is_space[:-1]]), len(text)
    ]
    bounds = [0, *word_starts[np.ravel(spans)], len(text)]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return cleaned_text.rstrip() if bounds[-2] == len(text) else cleaned_text
