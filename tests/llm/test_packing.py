"""Tests for sequence packing, checked against naive greedy packing and direct tokenizer output."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from meterhouse.llm import packing
from meterhouse.session import create_small_dataframe
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    generate_long_text,
    prose,
)

END, PAD = 1, 2**32 - 1


@pytest.fixture(scope="module")
def word_bpe(vocabularies):
    return str(vocabularies / "word_bpe_49k.json")


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def expected_pieces(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for start in range(0, len(ids), capacity):
            piece = tuple(ids[start : start + capacity])
            pieces[doc_id, start, len(piece), len(ids), piece] += 1
    return pieces


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None, database=None)
def test_plan_matches_worst_fit_decreasing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= 20:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)

    filled, placed = defaultdict(int), Counter()
    for (
        length,
        rank,
        first_sequence,
        n_sequences,
        repeats,
        offset,
    ) in packing.plan_packs(Counter(lengths), 20):
        assert rank == placed[length]
        placed[length] += n_sequences * repeats
        for sequence in range(first_sequence, first_sequence + n_sequences):
            assert filled[sequence] == offset
            filled[sequence] += repeats * length
    assert placed == Counter(lengths)
    assert sorted(filled[sequence] for sequence in range(len(filled))) == sorted(packs)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9, 10**10) for length in range(1, 2049)}
    assert len(packing.plan_packs(histogram, 2048)) < 20_000


@pytest.mark.parametrize("length", [0, 21, None])
def test_plan_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 20"):
        packing.plan_packs({length: 1}, 20)


@pytest.mark.parametrize(
    ("file", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_piece_token_ids_match_tokenizer(spark, vocabularies, file, by_word):
    rng = random.Random(1)
    parts = [*"aSΣİé\u0301\xa0\x85 \n12.,'<=_-", "'s", "'LL", "\u0338", "<|ENDOFTEXT|>"]
    rows = [(n, "".join(rng.choices(parts, k=20))) for n in range(300)]
    rows += [
        (301, "a<|endoftext|>B"),
        (302, generate_long_text(count=3000)),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    path = str(vocabularies / file)
    pieces = packing.tokenize_into_pieces(docs, path, END, 64, by_word).collect()
    actual = Counter(
        (*piece[:4], tuple(unpack_token_ids(piece.ids))) for piece in pieces
    )
    assert actual == expected_pieces(path, rows, 64)


def test_text_longer_than_chunk_is_not_truncated(spark, word_bpe):
    docs = documents(spark, [(1, "hello world " * 200_000)])
    pieces = packing.tokenize_into_pieces(docs, word_bpe, END, by_word=True)
    assert collect_multiset(pieces, "length", "doc_tokens") == {
        (2048, 400_001): 195,
        (641, 400_001): 1,
    }


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark, vocabularies):
    with pytest.raises(ValueError, match="white space"):
        path = str(vocabularies / "byte_bpe_50k.json")
        packing.tokenize_into_pieces(documents(spark, []), path, END, by_word=True)


def test_sequences_preserve_all_pieces_with_low_padding(spark, word_bpe):
    rng = random.Random(2)
    rows = [(n, prose(rng, rng.randint(1, 3))) for n in range(300)] + EDGE_CASE_ROWS
    rows += [(1000 + n, "many copies tie in length") for n in range(150)]
    pieces = packing.tokenize_into_pieces(
        documents(spark, rows), word_bpe, END, 96, by_word=True
    )
    sequences = packing.assemble_sequences(
        packing.pack_pieces(pieces, 96), PAD, 96
    ).collect()

    actual = Counter()
    for sequence in sequences:
        ids, filled = unpack_token_ids(sequence.ids), 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == filled
            filled += length
            actual[doc_id, start, tuple(ids[offset:filled])] += 1
        assert (filled, ids[filled:]) == (sequence.n_tokens, [PAD] * (96 - filled))
    expected = expected_pieces(word_bpe, rows, 96).elements()
    assert actual == Counter(
        (doc_id, start, ids) for doc_id, start, _, _, ids in expected
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * 96 * len(sequences)


def test_packing_preserves_columns_that_conflict_with_internal_names(spark):
    pieces = create_small_dataframe(
        spark, [(None, 0, 3)] * 2, "doc_id bigint, start bigint, length bigint"
    )
    conflicting_columns = dict.fromkeys(
        ["rank", "place", "stripe", "offset"], lit("mine")
    )
    packed = packing.pack_pieces(pieces.withColumns(conflicting_columns), 8)
    assert set(collect_multiset(packed, "rank", "place", "stripe", "offset")) == {
        ("mine", "mine", "mine", 0),
        ("mine", "mine", "mine", 3),
    }


def test_empty_input_returns_no_sequences(spark, word_bpe):
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, []), word_bpe, END)
    ).isEmpty()
