"""Tokenize documents and split the token ids into chunks that fit a context window."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradevet.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    with_memory_cleanup,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from tradevet.llm.corpus import text_or_empty, use_small_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 2 << 20

# The byte-level BPE pre-tokenization regex, and the characters that it treats as whitespace.
_BYTE_LEVEL_SPLIT = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_WHITE_SPACE = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
]
_IS_WHITE_SPACE_END_BYTE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)
# Regex backtracking overflows tiktoken's stack on whitespace runs far longer than this.
_MAX_FAST_PATH_LENGTH = 100_000


def tokenize_into_chunks(
    documents: DataFrame,
    end_id: int,
    window: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``window`` tokens.

    A chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). ``tokenizer_file`` is a ``tokenizers``
    file that the driver can read, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    The tokenizer adds no special tokens.

    A null or empty text yields only ``end_id``. Invalid UTF-8 is replaced with U+FFFD. Every row is
    encoded, including those with a null or duplicate id, and other columns are ignored.
    """
    use_small_batches(documents.sparkSession)
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(path).read_text("utf-8")
    )

    @with_memory_cleanup
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][batch_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    window,
                )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        encode, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, window: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // window)
    doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
    lengths = np.minimum(token_counts[doc_idx] - starts, window)
    packed_ids = from_flat_bytes(
        ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_idx],
            "ids": packed_ids.cast(pa.binary()),
        }
    )


class _Encoder:
    """Produces the same token ids as ``tokenizers``, several times faster for byte-level BPE.

    Byte-level BPE tokens never cross the boundary between a word and the following space. Texts are
    split at those boundaries and each distinct word is encoded once, using tiktoken with the same
    vocabulary as a fast path where possible. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _byte_level_ranks(config)
        if self._ranks:
            self._quick = tiktoken.Encoding(
                "corpus",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int64)
            self._token_bytes[list(self._ranks.values())] = [
                len(token) for token in self._ranks
            ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the texts' offsets into them."""
        if not self._ranks:
            data, offsets = to_flat_bytes(self._encode_each(texts))
            return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITE_SPACE_END_BYTE[
            data[:-1]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        data, offsets = to_flat_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            data.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(words)
        is_batchable = (
            (data[offsets[:-1]] == ord(" "))
            & ~_IS_WHITE_SPACE_END_BYTE[data[offsets[1:] - 1]]
            & (np.diff(offsets) <= _MAX_FAST_PATH_LENGTH)
        )
        for token in self._added:
            is_batchable &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )
        encoded = [
            self._encode_each(words.filter(~is_batchable)),
            self._encode_joined(words.filter(is_batchable)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_batchable, kind="stable"))
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode batchable words in one call, since concatenation preserves their token boundaries."""
        data, offsets = to_flat_bytes(words)
        ids = np.array(self._quick.encode_ordinary(data.tobytes().decode()), ID_TYPE)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_flat_bytes(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        def encode(text: str) -> bytes:
            has_added_token = any(token in text for token in self._added)
            if (
                self._ranks
                and len(text) <= _MAX_FAST_PATH_LENGTH
                and not has_added_token
            ):
                ids = self._quick.encode_ordinary(text)
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, ID_TYPE).tobytes()

        return pa.array(
            map(encode, texts.cast(pa.large_string()).to_pylist()), pa.large_binary()
        )


def _byte_level_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for a standard byte-level BPE with merges in id order, else return {}."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_standard_bpe:
        return {}
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if (np.diff([vocabulary[token] for token in merged_tokens]) <= 0).any():
        return {}
    # Byte-level vocabularies map printable bytes to themselves and the others to U+0100 and up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    unicode_to_byte = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 256)
    )
    tokens = [*map(chr, unicode_to_byte), *merged_tokens]
    return {
        token.translate(unicode_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
