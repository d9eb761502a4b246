"""Vectorised word splitting and hashing over UTF-8 bytes."""

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.support.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    concat_ranges,
)

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers in place."""
    values ^= values >> np.uint64(30)
    values *= MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def fold_windows(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window with ``combine`` by repeated doubling; the halves may overlap."""
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        values = combine(values[:-shift], values[shift:])
        span += shift
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``window_size`` words."""
    return fold_windows(
        hashes, window_size, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, stored in ``data`` with a newline after each text.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]`` and
    contains the words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split texts into maximal runs of ``word_bytes``. A null text has no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, text_starts = flatten_bytes(terminated)
        in_word = np.frombuffer(b"\0" + data.tobytes().translate(word_bytes), bool)
        offsets = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = offsets[::2].copy()
        ends = offsets[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def cut_between(self, left_class: bytes, right_class: bytes) -> "Words":
        """Split words wherever a ``left_class`` byte is followed by a ``right_class`` byte."""
        data = self.data.tobytes()
        is_left, is_right = (
            np.frombuffer(data.translate(table), bool)
            for table in (left_class, right_class)
        )
        splits = 1 + np.flatnonzero(is_left[:-1] & is_right[1:])
        starts, ends = (
            np.sort(np.append(offsets, splits)) for offsets in (self.starts, self.ends)
        )
        return replace(
            self, starts=starts, ends=ends, bounds=starts.searchsorted(self.text_starts)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def strings(self) -> pa.Array:
        """Return all words as strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = binary_array(self.data, offsets)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).view(
            pa.string()
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word, of any length, to 64 bits. Different seeds give independent hashes."""
        sizes = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        salt = mix64(np.array([seed + 1], np.uint64) * GOLDEN_GAMMA)

        def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            blocks = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(
                mix64(blocks + salt) + bytes_left.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            tail_counts = (sizes[long_words] - 1) // 8
            word_indices = np.repeat(long_words, tail_counts)
            offsets = 8 * concat_ranges(1, tail_counts)
            tail_hashes = hash_blocks(
                self.starts[word_indices] + offsets, sizes[word_indices] - offsets
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, sizes_to_bounds(tail_counts)[:-1]
            )
        return hashes
