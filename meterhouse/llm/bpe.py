"""Byte-level BPE encoding and decoding using a table of merge ranks.

Each task splits its texts into pre-tokens and encodes each distinct pre-token once. The pre-tokens
share a single linked list, and a :class:`RankQueue` returns all positions with the lowest merge
rank as a batch. Merges never rescan a pre-token, so even very long ones take near-linear time.
Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import base64
from collections.abc import Callable, Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from meterhouse.llm.support.arrays import (
    binary_array,
    sizes_to_bounds,
    concat_binary,
    flatten_bytes,
    run_bounds,
)
from meterhouse.llm.support.tasks import (
    Columns,
    BoundedCache,
    iter_chunk_slices,
    with_text_columns,
)

# Pre-tokenisation pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
# Large chunks amortise the fixed cost of a pass over the ranks across more pre-tokens.
MERGE_CHUNK_BYTES = 8 << 20
SPLIT_CHUNK_BYTES = 256 << 10
NO_TOKEN = -1


class RankQueue:
    """Bucket priority queue of linked-list positions, keyed by merge rank.

    A hierarchical bitmap tracks non-empty buckets. Each level has one bit per 64-bit word of the
    level below, set if that word is non-zero, so one find-first-set per level locates the lowest
    queued rank.
    """

    def __init__(self, rank_count: int):
        self.rank_count = rank_count
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * -(-rank_count // 64)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * -(-len(self.levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ranks >= ``rank_count``."""
        valid_indices = np.flatnonzero(ranks < self.rank_count)
        valid_indices = valid_indices[np.argsort(ranks[valid_indices])]
        ranks = ranks[valid_indices]
        positions = positions[valid_indices]
        runs = run_bounds(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist())
        ):
            if rank not in self.buckets:
                self._open(rank)
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self.levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self.buckets[rank] = []
        for level in self.levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit


class Vocabulary:
    """BPE tokens and their pre-tokenisation pattern. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary must have every single byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.size = max(by_rank) + 1
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.pairs = pd.Index(self._pair_keys(left, right))
        self.merged = np.append(merged, np.int32(self.size))

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``size`` if the pair cannot be merged."""
        return self.merged[self.pairs.get_indexer(self._pair_keys(left, right))]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 1) + right


class _TokenList:
    """Doubly linked list of the tokens in a batch of pre-tokens, indexed by first-byte position.

    ``NO_TOKEN`` sentinels separate the pre-tokens so that merges never cross their boundaries.
    """

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array):
        data, bounds = flatten_bytes(pre_tokens)
        self.vocabulary = vocabulary
        self.gaps = bounds + np.arange(len(bounds))
        self.token = np.insert(vocabulary.byte_ids[data], bounds, NO_TOKEN)

        # A pre-token in the vocabulary becomes a single token, even if merges would not produce it.
        vocab_ids = pc.index_in(pre_tokens.cast(pa.binary()), vocabulary.tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False) & (
            np.diff(bounds) > 0
        )
        self.token[:-1][np.repeat(in_vocab, np.diff(self.gaps))] = NO_TOKEN
        self.token[self.gaps[:-1][in_vocab] + 1] = vocab_ids.filter(in_vocab).to_numpy()

        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pair_rank = vocabulary.pair_ranks(self.token, np.roll(self.token, -1))
        self.queue = RankQueue(vocabulary.size)
        self.queue.push(self.pair_rank, positions)

    def merge_all(self) -> pa.Array:
        """Apply merges until none remain and return the token ids of each pre-token."""
        while self.queue:
            rank, positions = self.queue.pop()
            valid_positions = positions[self.pair_rank[positions] == rank]
            if len(valid_positions):
                self._merge(rank, np.sort(valid_positions))
        occupied = np.flatnonzero(self.token != NO_TOKEN)
        return binary_array(
            self.token[occupied].astype(ID_TYPE), np.searchsorted(occupied, self.gaps)
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at ``positions`` in bulk, matching sequential left-to-right merging."""
        left = self._without_overlaps(positions)
        right = self.after[left]
        prev_pos = self.before[left]
        next_pos = self.after[right]
        prev_ids = self.token[prev_pos]
        adjacent = np.flatnonzero(next_pos[:-1] == left[1:])
        prev_pos[adjacent + 1], prev_ids[adjacent + 1] = left[adjacent], rank

        new_ids = np.full(len(left), rank, np.int32)
        new_ranks = self.vocabulary.pair_ranks(
            np.concatenate([new_ids, prev_ids]),
            np.concatenate([self.token[next_pos], new_ids]),
        ).reshape(2, -1)
        if new_ranks.min() < rank:
            mask = self._up_to_first(new_ranks.min(axis=0) < rank, left)
            left = left[mask]
            right = right[mask]
            prev_pos = prev_pos[mask]
            next_pos = next_pos[mask]
            new_ranks = new_ranks[:, mask]
            self.queue.push(self.pair_rank[positions], positions)

        self.token[left], self.token[right] = rank, NO_TOKEN
        self.after[left], self.before[next_pos] = next_pos, left
        self.pair_rank[right] = self.vocabulary.size
        self.pair_rank[left], self.pair_rank[prev_pos] = new_ranks
        self.queue.push(new_ranks.ravel(), np.concatenate([left, prev_pos]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of a repeated token by keeping alternate pairs from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _up_to_first(
        self, creates_lower_rank: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the merges to apply in this batch.

        Once a merge creates a lower-rank pair, later merges in the same pre-token are deferred.
        """
        runs = run_bounds(np.searchsorted(self.gaps, positions))
        prefix_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
        return prefix_counts == np.repeat(prefix_counts[runs[:-1]], np.diff(runs))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each ``text`` in full and add ``ids`` and ``n_tokens`` columns, without a shuffle.

    There are no special tokens. Null or empty text produces no ids. Rows are encoded independently,
    including duplicates. Existing ``ids`` and ``n_tokens`` columns are overwritten and all others
    are preserved. Empty input returns an empty DataFrame.
    """
    schema = "ids binary, n_tokens long"
    return with_text_columns(docs, make_encoder(vocabulary), schema, MERGE_CHUNK_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    The result is null if ``ids`` is null, is truncated mid-id, or has an out-of-vocabulary id.
    """
    aligned_ids = when(octet_length("ids") % ID_TYPE.itemsize == 0, col("ids"))

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": _decode(vocabulary, ids)}

    return with_text_columns(
        encoded, decode_batch, "decoded binary", source=aligned_ids
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one Python worker instead of two."""
    encode_batch = make_encoder(vocabulary)

    def round_trip_batch(texts: pa.Array) -> Columns:
        encoded = encode_batch(texts)
        return {**encoded, "decoded": _decode(vocabulary, encoded["ids"])}

    schema = "ids binary, n_tokens long, decoded binary"
    return with_text_columns(docs, round_trip_batch, schema, MERGE_CHUNK_BYTES)


def make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], Columns]:
    """Return a per-task function that encodes a batch of texts into ``ids`` and ``n_tokens``."""
    cached_encode = BoundedCache(
        lambda pre_tokens: _TokenList(vocabulary, pre_tokens).merge_all()
    )

    def encode_batch(texts: pa.Array) -> Columns:
        split = regex.compile(vocabulary.pattern).findall
        pre_tokens, counts = [], []
        for chunk in iter_chunk_slices(texts, SPLIT_CHUNK_BYTES):
            matches = [split(text) for text in texts[chunk].to_pylist()]
            pre_tokens.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
            counts.extend(map(len, matches))
        ids = concat_binary(
            cached_encode(pa.concat_arrays(pre_tokens)), sizes_to_bounds(counts)
        )
        return {
            "ids": ids,
            "n_tokens": pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize,
        }

    return encode_batch


def _decode(vocabulary: Vocabulary, encoded: pa.Array) -> pa.Array:
    decoded = []
    for chunk in iter_chunk_slices(encoded, SPLIT_CHUNK_BYTES):
        data, byte_bounds = flatten_bytes(encoded[chunk].fill_null(b""))
        ids = data.view(ID_TYPE)
        tokens = vocabulary.tokens.take(pa.array(ids, mask=ids >= vocabulary.size))
        bounds = pa.array(byte_bounds // ID_TYPE.itemsize, pa.int32())
        token_lists = pa.ListArray.from_arrays(
            bounds, tokens, mask=encoded[chunk].is_null()
        )
        decoded.append(pc.binary_join(token_lists, b""))
    return pa.concat_arrays(decoded)
