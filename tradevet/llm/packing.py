"""Pack document chunks into fixed-length sequences using non-negative least squares (NNLS).

Every combination of up to three chunk lengths that fills a window is enumerated, and NNLS finds the
repeat counts that best match the chunk length histogram. The counts are rounded, and the remaining
chunks are packed with best-fit decreasing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Some length distributions cannot be packed well, such as many texts of
just over half a window. The least full sequences are then concatenated and split at window
boundaries.

The packing plan uses only the histogram, so its size depends on the window and not on the corpus.
Spark then ranks the chunks by length and joins each to its slot.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.errors import InvalidFeedError
from tradevet.llm.batches import lengths_to_offsets
from tradevet.llm.corpus import checkpoint
from tradevet.llm.tokens import ID_TYPE
from tradevet.operators.ordering import with_global_row_number
from tradevet.session import temporary_defaults

DEPTH = 3
# For NNLS, lengths are rounded up into this many bins, which gives 22,102 combinations.
LENGTH_CLASSES = 512

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_position",
    "stride",
]
# Token ids rarely repeat in runs, so they only compress well with an entropy-coding codec.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def pack(chunks: DataFrame, window: int = 2048, max_padding: float = 0.01) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``, as returned by
    :func:`~.tokens.tokenize_into_chunks`. All columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten.

    Padding stays below ``max_padding`` of all tokens plus two windows. Chunks are split in two only
    if packing them whole would exceed that fraction. Each part gets its own ``start``, ``length``
    and token ids.

    Chunks of equal length are placed in ``doc_id``, ``start`` order, and duplicate rows are kept.
    Raises ``InvalidFeedError`` if a length is null or not between 1 and ``window``.
    """
    spark = chunks.sparkSession
    row_id = F.monotonically_increasing_id().alias("row")
    with temporary_defaults(spark, _COMPRESSION_SETTINGS):
        df = checkpoint(chunks.select(F.struct("*").alias("piece"), row_id))
    lengths = df.select("piece.length", "piece.doc_id", "piece.start", "row")
    histogram = _length_histogram(lengths, window)
    # The plan has at most a few layouts per length, regardless of the number of chunks.
    slots = spark.createDataFrame(
        _build_slot_table(plan_layouts(histogram), histogram, max_padding)
    )

    rank_in_slot = F.col("rank") - F.col("first_rank")
    position = (
        F.col("first_position")
        + _integer_divide(rank_in_slot, F.col("copies")) * F.col("stride")
        + rank_in_slot % F.col("copies") * F.col("length")
    )
    positions = (
        with_global_row_number(lengths, lengths.columns, "rank", after=-1)
        .join(F.broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select("row", position.alias("position"))
    )
    return _split_at_sequence_boundaries(
        df.join(positions, "row"), window, has_ids="ids" in chunks.columns
    )


def _split_at_sequence_boundaries(
    df: DataFrame, window: int, has_ids: bool
) -> DataFrame:
    """Split each ``piece`` into one row per sequence it overlaps, given its global ``position``."""
    position = F.col("position")
    sequence_id = F.col("sequence_id")
    end = position + F.col("piece.length")
    seq_ids = F.sequence(
        _integer_divide(position, F.lit(window)),
        _integer_divide(end - 1, F.lit(window)),
    )
    part_start = F.greatest(position, sequence_id * window)
    n_skipped = part_start - position
    length = F.least(end, (sequence_id + 1) * window) - part_start
    part = (
        F.col("piece")
        .withField("start", F.col("piece.start") + n_skipped)
        .withField("length", length)
        .withField("sequence_id", sequence_id)
        .withField("offset", part_start % window)
    )
    if has_ids:
        byte_offset, n_bytes = (
            (n * ID_TYPE.itemsize).cast("int") for n in (n_skipped, length)
        )
        part = part.withField("ids", F.substring("piece.ids", byte_offset + 1, n_bytes))
    exploded_df = df.withColumn("sequence_id", F.explode(seq_ids))
    return exploded_df.select(part.alias("piece")).select("piece.*")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def build_sequences(packed_df: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Build one training row per sequence, with ``ids`` padded to the window and sorted ``pieces``.

    The offsets in ``pieces`` let an attention mask block attention across documents.
    """
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _length_histogram(chunks: DataFrame, window: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for value, count in chunks.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise InvalidFeedError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}"
        )
    return histogram


@dataclass(frozen=True, order=True)
class Layout:
    """``count`` sequences, each with the same ``(length, copies)`` runs and ``room`` free tokens."""

    room: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, copies: int, count: int) -> "Layout":
        """Return a layout of ``count`` sequences with a ``(length, copies)`` run appended."""
        return Layout(
            self.room - length * copies, (*self.runs, (length, copies)), count
        )


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Plan layouts with ``histogram[length]`` slots per length. The last index is the window."""
    remaining = histogram.copy()
    layouts = list(_least_squares_layouts(remaining))
    return _best_fit_decreasing(layouts, remaining)


def _least_squares_layouts(remaining: np.ndarray) -> Iterator[Layout]:
    """Yield layouts from the rounded NNLS solution, decrementing ``remaining`` in place."""
    window = len(remaining) - 1
    bin_width = math.ceil(window / LENGTH_CLASSES)
    n_bins = window // bin_width
    # Bin 0 is an empty placeholder, so combinations with fewer chunks have the same shape.
    combinations = np.array(
        [
            (n_bins - sum(rest), *rest)
            for rest in combinations_with_replacement(
                range(n_bins // 2, -1, -1), DEPTH - 1
            )
            if n_bins - sum(rest) >= rest[0]
        ]
    )
    target = np.r_[
        0, remaining[1 : n_bins * bin_width + 1].reshape(n_bins, bin_width).sum(axis=1)
    ]
    repeats = np.rint(solve_repeat_counts(combinations, target)).astype(np.int64)

    def find_max_length(bin_id: int) -> int:
        lengths = range(bin_id * bin_width, (bin_id - 1) * bin_width, -1)
        return next((length for length in lengths if remaining[length]), 0)

    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        while repeats[index]:
            lengths = [
                find_max_length(bin_id) for bin_id in combinations[index] if bin_id
            ]
            count = min(
                repeats[index], *(remaining[n] // lengths.count(n) for n in lengths)
            )
            if not count:
                break
            np.subtract.at(remaining, lengths, count)
            repeats[index] -= count
            yield Layout(
                window - sum(lengths), tuple((n, 1) for n in lengths), int(count)
            )


def solve_repeat_counts(combinations: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve for the non-negative combination counts that best fit the ``target`` histogram.

    Uses the Lawson-Hanson active-set method. The solution has no more non-zero counts than there
    are bins, which keeps the rounding error small. Bin 0 is ignored.
    """
    bin_mask = np.arange(len(target)) > 0
    tolerance = 1e-7 * max(target.max(), 1)
    active, x, inverse_gram = np.empty(0, np.int64), np.empty(0), np.empty((0, 0))

    def build_histogram(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = np.repeat(counts, combinations.shape[1])
        return bin_mask * np.bincount(
            combinations[indices].ravel(), weights, len(target)
        )

    def negative_gradient(indices: np.ndarray | slice) -> np.ndarray:
        residual = target - build_histogram(active, x)
        return sum(residual[bin_ids] for bin_ids in combinations[indices].T)

    for _ in range(10 * len(target)):
        dual = negative_gradient(slice(None))
        entering = np.argmax(dual, keepdims=True)
        column = build_histogram(entering, np.ones(1))
        gram_column = column[combinations[active]].sum(axis=1)
        direction = np.r_[inverse_gram @ gram_column, -1]
        schur_comp = column @ column - gram_column @ direction[:-1]
        if dual[entering] <= tolerance or schur_comp < 1e-7:
            break
        inverse_gram = np.pad(inverse_gram, (0, 1)) + np.outer(
            direction, direction / schur_comp
        )
        active, x = np.r_[active, entering], np.r_[x, 0]
        while ((x_new := x + inverse_gram @ negative_gradient(active)) < 0).any():
            steps = np.divide(
                x, x - x_new, out=np.full(len(x), np.inf), where=x_new < 0
            )
            leaving = np.argmin(steps)
            mask = np.arange(len(x)) != leaving
            pivot = inverse_gram[leaving]
            inverse_gram = (inverse_gram - np.outer(pivot, pivot / pivot[leaving]))[
                mask
            ][:, mask]
            x = np.maximum(x + steps[leaving] * (x_new - x), 0)
            active, x = active[mask], x[mask]
        x = x_new
    return np.bincount(active, x, len(combinations))


def _best_fit_decreasing(layouts: list[Layout], remaining: np.ndarray) -> list[Layout]:
    """Pack the remaining chunks, longest first, into the fullest sequences that can fit them."""
    layouts = sorted([*layouts, Layout(len(remaining) - 1, (), int(remaining.sum()))])
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_chunks = int(remaining[length])
        while n_chunks:
            best_fit = layouts.pop(
                bisect_left(layouts, length, key=lambda layout: layout.room)
            )
            copies = min(best_fit.room // length, n_chunks)
            count = min(best_fit.count, n_chunks // copies)
            insort(layouts, best_fit.extended(length, copies, count))
            if count < best_fit.count:
                insort(
                    layouts,
                    Layout(best_fit.room, best_fit.runs, best_fit.count - count),
                )
            n_chunks -= copies * count
    return [layout for layout in layouts if layout.runs]


def _compute_strides(
    layouts: list[Layout], window: int, max_padding: float
) -> list[int]:
    """Return each layout's stride between sequence starts. Layouts must be sorted by ``room``.

    The stride is a full window until the padding budget is used up, then the unpadded length.
    """
    unpadded_lengths = [window - layout.room for layout in layouts]
    n_tokens = sum(
        length * layout.count for length, layout in zip(unpadded_lengths, layouts)
    )
    cumulative_padding = list(
        accumulate(layout.room * layout.count for layout in layouts)
    )
    # Removing less than one window of padding would not reduce the sequence count.
    n_padded = bisect_right(cumulative_padding, max(window - 1, max_padding * n_tokens))
    return [window] * n_padded + unpadded_lengths[n_padded:]


def _build_slot_table(
    layouts: list[Layout], histogram: np.ndarray, max_padding: float
) -> pa.Table:
    """Map each layout run to its range of chunk ranks (ordered by length) and token positions."""
    next_rank = lengths_to_offsets(histogram).tolist()
    slots, layout_start = [], 0
    for layout, stride in zip(
        layouts, _compute_strides(layouts, len(histogram) - 1, max_padding)
    ):
        position = layout_start
        for length, copies in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * layout.count
            slots.append(
                (length, first_rank, next_rank[length], copies, position, stride)
            )
            position += length * copies
        layout_start += stride * layout.count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
