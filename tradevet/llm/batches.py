"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

import re
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

_SPACE = re.compile(rb"\s")


def with_memory_cleanup(produce: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a generator so Arrow and NumPy share one allocator, and release unused memory on exit.

    Python workers are reused, and would otherwise retain the peak memory of both allocators.
    """

    @wraps(produce)
    def wrapper(*args: object) -> Iterator:
        original_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        original_pool.release_unused()
        pa.set_memory_pool(system_pool)
        try:
            yield from produce(*args)
        finally:
            # PyArrow only releases memory from the current default pool.
            system_pool.release_unused()
            pa.set_memory_pool(original_pool)

    return wrapper


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte array, with their start offsets and final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = to_flat_bytes(texts)
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def iter_word_chunks(
    text: bytes, overlap: int = 0
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield a text's words in chunks of about ``RUN_BYTES``, each with the index of its first word.

    Words are split on ASCII whitespace. Each chunk repeats the last ``overlap`` words of the
    previous one, so every n-gram of ``overlap + 1`` words falls in exactly one chunk. A text with
    at most ``overlap`` words yields a single chunk, or none if it has no words.
    """
    start_index = 0
    position = 0
    words = []
    is_first_chunk = True
    while position < len(text):
        space_match = _SPACE.search(text, position + RUN_BYTES)
        end = space_match.end() if space_match else len(text)
        words = words + text[position:end].split()
        position = end
        if len(words) > overlap:
            yield start_index, words
            consumed = len(words) - overlap
            start_index = start_index + consumed
            words = words[consumed:]
            is_first_chunk = False
    if is_first_chunk and words:
        yield 0, words
