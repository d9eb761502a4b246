"""Line-level surface features for text in any language with space-delimited words."""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from meterhouse.llm.support.arrays import parent_indices
from meterhouse.llm.support.words import GOLDEN_GAMMA, Words, window_hashes

# Characters are classified by their first UTF-8 byte, using the first matching pattern.
CHARACTER_CLASSES = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digits": rb"[0-9]",
    "white_space": rb"[\x20\x09-\x0D]",
    "punctuation": rb"""[.,;:'"()-]""",
    "emphasis": rb"[!?]",
    "symbols": rb"[\x00-\x7F]",
    "beyond_ascii": rb"[\xC0-\xFF]",
}
CONTINUATION = len(CHARACTER_CLASSES)
SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

FEATURE_NAMES = (
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "words_repeated_in_line",
    "phrases_repeated_in_text",
    "word_length",
    "log_words",
    "ends_sentence",
)


def _classify_byte(value: int) -> int:
    matches = (
        re.match(pattern, bytes([value])) for pattern in CHARACTER_CLASSES.values()
    )
    return next(
        (class_id for class_id, match in enumerate(matches) if match), CONTINUATION
    )


BYTE_TO_CLASS = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class Lines:
    """Non-blank lines in a batch of texts. Text ``t`` has the lines ``bounds[t]:bounds[t + 1]``.

    ``numbers`` are zero-based line numbers within each text, counting blank lines. ``sizes`` are
    line lengths in characters. ``features`` has one row per line and one column per entry in
    :data:`FEATURE_NAMES`.
    """

    bounds: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on newlines and compute features for each non-blank line."""
        words = Words.of(texts)
        byte_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        word_bounds = np.searchsorted(words.starts, byte_bounds)
        non_blank_lines = np.flatnonzero(np.diff(word_bounds))
        first_lines = np.searchsorted(byte_bounds, words.text_starts)
        bounds = np.searchsorted(non_blank_lines, first_lines)

        byte_classes = np.frombuffer(
            words.data.tobytes().translate(BYTE_TO_CLASS), np.uint8
        )
        flat_indices = parent_indices(byte_bounds) * (CONTINUATION + 1) + byte_classes
        histogram = np.bincount(
            flat_indices, minlength=(len(byte_bounds) - 1) * (CONTINUATION + 1)
        )
        char_counts = histogram.reshape(-1, CONTINUATION + 1)[
            non_blank_lines, :CONTINUATION
        ]
        line_lengths = char_counts.sum(axis=1)

        features_by_name = dict(zip(CHARACTER_CLASSES, char_counts.T / line_lengths))
        features_by_name |= _compute_word_features(
            words, np.append(word_bounds[non_blank_lines], len(words.starts))
        )
        features = np.column_stack([features_by_name[name] for name in FEATURE_NAMES])
        return cls(
            bounds,
            non_blank_lines - first_lines[parent_indices(bounds)],
            line_lengths,
            features,
        )


def _compute_word_features(
    words: Words, line_bounds: np.ndarray
) -> dict[str, np.ndarray]:
    word_counts = np.diff(line_bounds)
    line_ids = parent_indices(line_bounds)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    text_ids = parent_indices(words.bounds)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(line_ids[: len(values)], values, len(word_counts)) / word_counts
        )

    def mark_duplicates(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return pd.Index(
            values + group_ids.view(np.uint64) * GOLDEN_GAMMA, copy=False
        ).duplicated()

    is_repeated_trigram = mark_duplicates(window_hashes(hashes, 3), text_ids[:-2]) & (
        text_ids[:-2] == text_ids[2:]
    )
    last_bytes = words.data[words.ends[line_bounds[1:] - 1] - 1]
    return {
        "short_words": mean_per_line(word_lengths <= SHORT_WORD_BYTES),
        "long_words": mean_per_line(word_lengths >= LONG_WORD_BYTES),
        "stuttered_words": mean_per_line(
            (hashes[:-1] == hashes[1:]) & (line_ids[:-1] == line_ids[1:])
        ),
        "words_repeated_in_line": mean_per_line(mark_duplicates(hashes, line_ids)),
        "phrases_repeated_in_text": mean_per_line(is_repeated_trigram),
        "word_length": mean_per_line(np.minimum(word_lengths, LONG_WORD_BYTES)),
        "log_words": np.log(np.minimum(word_counts, 1000)),
        "ends_sentence": np.isin(last_bytes, SENTENCE_ENDS),
    }
