"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import bpe
from meterhouse.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    add_conflicting_columns,
    documents,
    prose,
    to_multiset,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return bpe.Vocabulary.from_file(str(vocabularies / "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(vocabularies):
    lines = map(
        bytes.split, (vocabularies / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def encode_texts(vocabulary, texts):
    ids = bpe.make_encoder(vocabulary)(pa.array(texts, pa.string()))["ids"]
    return [np.frombuffer(buffer, "<u4").tolist() for buffer in ids.to_pylist()]


def test_rank_queue_pops_in_order_across_all_levels():
    ranks = np.random.default_rng(1).integers(0, 310_000, 3000)
    queue = bpe.RankQueue(300_000)
    assert len(queue.levels) == 4
    for batch in np.array_split(np.arange(3000), 2):
        queue.push(ranks[batch], batch)
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, pos) for pos in sorted(positions)]
    assert popped == sorted(
        (rank, pos) for pos, rank in enumerate(ranks) if rank < 300_000
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("aab ", max_size=40), min_size=1, max_size=4),
)
@settings(deadline=None, database=None, max_examples=300)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {token.encode(): 256 + 3 * i for i, token in enumerate(tokens)}
    assert encode_texts(bpe.Vocabulary(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_unicode_tokenization_matches_tiktoken(vocabulary, expected_ids):
    rng = random.Random(2)
    alphabet = [
        *map(chr, range(0x250)),
        *"\u2003\u2028\u3000\ufeff日本語٣½😀",
        "'s",
        "'LL",
        *" " * 90,
    ]
    texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(100)] + [
        "<|endoftext|>"
    ]
    assert encode_texts(vocabulary, texts) == list(map(expected_ids, texts))


def test_encodes_very_long_pre_tokens(vocabulary, expected_ids):
    letters = "".join(random.Random(3).choices("etaoinshr", k=30_000))
    texts = [letters, "a" * 30_001, "=" * 20_000, " " * 9000 + "x", "0123" * 5000]
    assert encode_texts(vocabulary, texts) == list(map(expected_ids, texts))
    assert Counter(*encode_texts(vocabulary, ["a" * 1_000_000])) == {
        expected_ids("aaaa")[0]: 250_000
    }


@pytest.mark.parametrize("in_one_pass", [True, False])
def test_round_trip_preserves_edge_case_rows(
    spark, vocabulary, expected_ids, in_one_pass
):
    rows = [*EDGE_CASE_ROWS, (1, prose(random.Random(4)) * 1000)]
    docs_df = add_conflicting_columns(documents(spark, rows, partitions=2))
    if in_one_pass:
        result = bpe.round_trip(docs_df, vocabulary).collect()
    else:
        result = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    for row in result:
        ids = expected_ids(row.text or "")
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert row.decoded == (row.text or "").encode()
    assert_preserves_columns(docs_df, result, "ids")


def test_invalid_token_ids_decode_to_null(spark):
    known, unknown = (
        np.array(ids, "<u4").tobytes() for ids in ([104, 105], [104, 2**32 - 1])
    )
    ids_df = create_small_dataframe(
        spark, zip([known, b"", unknown, known[:-1], None]), "ids binary"
    )
    decoded = bpe.decode(ids_df, bpe.Vocabulary(BYTE_RANKS)).collect()
    assert to_multiset(decoded, "decoded") == {(b"hi",): 1, (b"",): 1, (None,): 3}


def test_invalid_utf8_becomes_replacement_character(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS string) AS text")
    decoded = (
        bpe.round_trip(docs_df, bpe.Vocabulary(BYTE_RANKS))
        .select("decoded")
        .first()
        .decoded
    )
    assert decoded == "a\N{REPLACEMENT CHARACTER}".encode()


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.round_trip(documents(spark, []), bpe.Vocabulary(BYTE_RANKS)).collect() == []
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
