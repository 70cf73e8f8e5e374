"""Test token chunks against the reference tokenizer and check that sequence packing is lossless."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import to_multiset, make_df
from tests.llm.corpora import make_corpus, random_text
from tradevet.errors import InvalidFeedError
from tradevet.llm import tokens
from tradevet.llm.packing import (
    pack,
    plan_layouts,
    solve_repeat_counts,
    build_sequences,
)
from tradevet.llm.tokens import DEFAULT_VOCABULARY, ID_TYPE, tokenize_into_chunks

PIECES_SCHEMA = "doc_id LONG, length LONG"
FRAGMENTS = [*" \n\t\x1c\x85\xa0 　\x00'.1à字😀", "  ", "'s", "word", "<|endoftext|>"]


def get_vocabulary_path(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_vocabulary_path()))


@pytest.fixture(scope="module")
def encoder():
    return tokens._Encoder(get_vocabulary_path().read_text("utf-8"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_fast_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_documents_round_trip_through_packed_sequences(cluster_like, tokenizer):
    rng = random.Random(1)
    rows = [(i, random_text(i, rng.randrange(60))) for i in range(200)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, random_text(1, 9000)),
        (-4, "a" + " " * 110_000),
    ]
    packed_df = pack(
        tokenize_into_chunks(make_corpus(cluster_like, rows), end_id=1, window=128),
        window=128,
    )

    chunks_by_doc = defaultdict(dict)
    sequences = build_sequences(packed_df, pad_id=0, window=128).collect()
    for row in sequences:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        offset = 0
        for chunk in row.pieces:
            assert chunk.offset == offset
            chunks_by_doc[chunk.doc_id][chunk.start] = ids[
                offset : (offset := offset + chunk.length)
            ]
        assert ids[offset:] == [0] * (128 - offset)
    for doc_id, text in rows:
        doc_tokens = [
            token_id
            for _, chunk_tokens in sorted(chunks_by_doc[doc_id].items())
            for token_id in chunk_tokens
        ]
        assert doc_tokens == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_other_tokenizer_type_encodes_full_text(spark):
    path = str(get_vocabulary_path("word_bpe_49k.json"))
    text = "Hello  WORLD"
    (chunk,) = tokenize_into_chunks(
        make_corpus(spark, [(1, text)]), 7, tokenizer_file=path
    ).collect()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(chunk.ids, ID_TYPE).tolist() == [*expected, 7]


def test_packs_duplicate_chunks_and_preserves_extra_columns(spark):
    packed_df = pack(
        make_corpus(spark, [(1, 4)] * 5, PIECES_SCHEMA).withColumn("start", F.lit(0)),
        window=8,
    )
    positions = [(0, 0), (0, 4), (1, 0), (1, 4), (2, 0)]
    assert to_multiset(packed_df, "sequence_id", "offset", "row") == to_multiset(
        [(*p, "theirs") for p in positions]
    )


@pytest.mark.parametrize(
    ("max_padding", "n_sequences", "n_cuts"), [(0.01, 22, 21), (1.0, 40, 0)]
)
def test_splits_chunks_only_to_satisfy_max_padding(
    spark, max_padding, n_sequences, n_cuts
):
    ids = np.arange(40 * 1100, dtype=ID_TYPE).reshape(40, 1100)
    rows = [
        (doc_id, 1100, 2048, token_ids.tobytes())
        for doc_id, token_ids in enumerate(ids)
    ]
    chunks_df = make_df(spark, rows, f"{PIECES_SCHEMA}, start LONG, ids BINARY")
    packed_chunks = (
        pack(chunks_df, max_padding=max_padding)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    seq_lengths = Counter()
    tokens_by_doc = defaultdict(list)
    for chunk in packed_chunks:
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        assert chunk.start == 2048 + len(tokens_by_doc[chunk.doc_id])
        assert len(chunk.ids) == chunk.length * ID_TYPE.itemsize
        seq_lengths[chunk.sequence_id] += chunk.length
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    assert [tokens_by_doc[doc_id] for doc_id in range(40)] == ids.tolist()
    assert (
        list(seq_lengths) == list(range(n_sequences))
        and max(seq_lengths.values()) <= 2048
    )
    assert len(packed_chunks) == 40 + n_cuts


def test_splitting_leaves_well_filled_sequences_intact(spark):
    rows = [(1, 10, 0), (2, 9, 0), *[(doc_id, 6, 0) for doc_id in (3, 4, 5)]]
    packed_df = pack(make_df(spark, rows, f"{PIECES_SCHEMA}, start LONG"), window=10)
    unsplit_chunks = [
        (1, 10, 0, 0, 0),
        (2, 9, 0, 1, 0),
        (3, 6, 0, 2, 0),
        (5, 6, 0, 3, 2),
    ]
    assert to_multiset(packed_df) == to_multiset(
        [*unsplit_chunks, (4, 4, 0, 2, 6), (4, 2, 4, 3, 0)]
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert pack(tokenize_into_chunks(make_corpus(spark, []), end_id=1)).isEmpty()
    with pytest.raises(InvalidFeedError, match="3 pieces"):
        pack(
            make_df(
                spark,
                [(1, 9, 0), (2, 0, 0), (3, None, 0)],
                f"{PIECES_SCHEMA}, start LONG",
            ),
            window=8,
        )


def test_least_squares_finds_packing_missed_by_best_fit():
    histogram = np.bincount([3] * 200 + [4] * 100, minlength=11)
    assert [(layout.room, layout.count) for layout in plan_layouts(histogram)] == [
        (0, 100)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_are_optimal(seed):
    triples = np.array(
        [c for c in combinations_with_replacement(range(25), 3) if sum(c) == 24]
    )
    matrix = np.array([np.bincount(triple, minlength=25)[1:] for triple in triples]).T
    target_counts = np.random.default_rng(seed).integers(0, 10**9, 24)
    repeat_counts = solve_repeat_counts(triples, np.r_[0, target_counts])
    neg_gradient = (
        matrix.T @ (target_counts - matrix @ repeat_counts) / target_counts.max()
    )
    assert (
        repeat_counts.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeat_counts > 0]).max() < 1e-6
    )


@pytest.mark.parametrize(("window", "pieces"), [(1, 5), (777, 300), (2048, 10**11)])
def test_plan_has_one_slot_per_chunk_and_low_padding(window, pieces):
    weights = np.exp(-np.arange(window) / (0.4 * window))
    histogram = np.r_[
        0, np.random.default_rng(0).multinomial(pieces, weights / weights.sum())
    ]
    layouts = plan_layouts(histogram)
    slot_counts = Counter()
    for layout in layouts:
        assert layout.room == window - sum(length * n for length, n in layout.runs) >= 0
        for length, n_slots in layout.runs:
            slot_counts[length] += n_slots * layout.count
    assert [slot_counts[length] for length in range(window + 1)] == histogram.tolist()
    padding, counts = zip(*[(layout.room, layout.count) for layout in layouts])
    assert (
        np.average(padding, weights=counts) < 0.02 * window
        and len(layouts) <= 4 * window
    )
