"""Substring deduplication: remove passages found in an earlier document, by level-wise doubling.

Every full-length window starts as a candidate. Each level compares shorter subwindows and passes
only the text around repeated ones to the next level, which doubles the subwindow length. The
search stops at the full window length, or as soon as no candidates remain.

Each level only compares minimizers: the subwindow with the smallest hash in each candidate.
Identical candidates have the same minimizer, so no duplicates are missed. Adjacent candidates
usually share one too, so the first level shuffles about one row per twenty words.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct

from meterhouse.llm.support.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_lists,
    list_array,
    parent_indices,
    concat_ranges,
    run_bounds,
    struct_array,
)
from meterhouse.llm.support.rows import (
    doc_id,
    row_key,
    text_version,
    unique_column_name,
)
from meterhouse.llm.support.sightings import (
    OccurrenceTracker,
    filter_seen_in_earlier_docs,
    filter_seen_in_other_docs,
)
from meterhouse.llm.support.steps import (
    ensure_deterministic_order,
    scratch_steps,
    materialize,
)
from meterhouse.llm.support.tasks import Columns, map_chunks, with_text_columns
from meterhouse.llm.support.words import Words, fold_windows, window_hashes

# A passage is a part of a text that may still contain duplicates, starting at word ``origin``.
PASSAGE_KEY = ["doc_id", "version", "origin"]
PASSAGE_FIELDS = "doc_id long, version int, origin int"
# A word range (``stretch``) is packed into one long: start in the high half, end in the low half.
HALF_BITS = 32


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, levels: int = 3
) -> DataFrame:
    """Remove from each ``text`` every window that also occurs under a smaller ``doc_id``.

    A window is ``window`` consecutive whitespace-separated words. Windows are compared by 96-bit
    fingerprints of the original input. ``levels`` is the number of levels in the doubling search.

    Adds ``n_words``, ``n_removed`` and ``removed``, the word spans from ``start`` to ``end``
    (exclusive). Whitespace in the remaining text is preserved. Null texts, texts shorter than a
    window and rows with a null id are unchanged and cause no removals elsewhere. Rows with the
    same id, identical or not, are not deduplicated against each other. Existing output columns are
    overwritten and all others are preserved. Empty input produces empty output.
    """
    schema = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
    return _with_deduplicated_text(
        docs, _find_repeated_ranges(docs, window, levels), _remove_spans, schema
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, levels: int = 3
) -> DataFrame:
    """Like :func:`remove_repeated_passages`, but add no columns and drop fully removed texts."""
    emptied_col = unique_column_name(docs, "emptied")

    def remove_and_flag_emptied(chunk: pa.StructArray) -> Columns:
        result = _remove_spans(chunk)
        return {
            **result,
            emptied_col: np.maximum(result["n_words"], 1) == result["n_removed"],
        }

    repeated_ranges = _find_repeated_ranges(docs, window, levels)
    deduplicated = _with_deduplicated_text(
        docs,
        repeated_ranges,
        remove_and_flag_emptied,
        f"text string, {emptied_col} boolean",
    )
    return deduplicated.filter(~col(emptied_col)).drop(emptied_col)


def level_lengths(window: int, levels: int) -> list[int]:
    """Return the window length for each level, doubling each time and capped at ``window``."""
    if window < 1 or levels < 1:
        raise ValueError("The window and the number of levels must be positive")
    base_length = -(-window // 2 ** (levels - 1))
    return sorted({min(base_length << level, window) for level in range(levels)})


def _with_deduplicated_text(
    docs: DataFrame,
    repeated_ranges: DataFrame,
    remove_fn: Callable[[pa.StructArray], Columns],
    schema: str,
) -> DataFrame:
    match_col = unique_column_name(docs, "found")
    matches = repeated_ranges.select(struct("*").alias(match_col))
    joined = docs.join(matches, row_key() == col(match_col).row_key, "left")
    text = col("text").cast("string").alias("text")
    source = struct(text, col(match_col).stretches.alias("stretches"))
    return with_text_columns(joined, remove_fn, schema, source=source).drop(match_col)


def _find_repeated_ranges(docs: DataFrame, window: int, levels: int) -> DataFrame:
    """Return the word ranges to remove, as ``stretches``, for each ``row_key`` that has any."""
    passages = docs.select(
        doc_id(), text_version(), lit(0).alias("origin"), "text"
    ).dropna()
    with scratch_steps(docs.sparkSession, "passages") as materialize_step:
        passages = ensure_deterministic_order(passages, materialize_step)
        for length in level_lengths(window, levels)[:-1]:
            passages = materialize_step(
                _filter_candidate_passages(passages, length, window)
            )
            if passages.isEmpty():
                break
        schema = "route long, check int, settled boolean, doc_id long, version int, stretch long"
        occurrences = map_chunks(
            passages,
            partial(_emit_full_window_occurrences, OccurrenceTracker(), window),
            schema,
        )
        duplicates = filter_seen_in_earlier_docs(occurrences, "route", "check")
        by_row = duplicates.groupBy(struct("doc_id", "version").alias("row_key"))
        return materialize(
            by_row.agg(sort_array(collect_set("stretch")).alias("stretches"))
        )


def _filter_candidate_passages(
    passages: DataFrame, length: int, window: int
) -> DataFrame:
    """Narrow passages to candidates that share a ``length``-word minimizer with another document."""
    schema = f"route long, settled boolean, {PASSAGE_FIELDS}, stretch long"
    occurrences = map_chunks(
        passages,
        partial(_emit_subwindow_occurrences, OccurrenceTracker(), length, window),
        schema,
    )
    by_passage = filter_seen_in_other_docs(occurrences, "route").groupBy(PASSAGE_KEY)
    candidates = passages.join(
        by_passage.agg(collect_set("stretch").alias("stretches")), PASSAGE_KEY
    )
    return map_chunks(candidates, _narrow_passages, f"{PASSAGE_FIELDS}, text string")


def _find_candidate_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of every full-length window."""
    counts = np.maximum(words.counts - window + 1, 0)
    return parent_indices(sizes_to_bounds(counts)), concat_ranges(
        words.bounds[:-1], counts
    )


def _emit_subwindow_occurrences(
    lookout: OccurrenceTracker, length: int, window: int, chunk: pa.RecordBatch
) -> Columns:
    """Emit one occurrence per run of candidates with the same ``length``-word minimizer."""
    words = Words.of(chunk["text"])
    row, positions = _find_candidate_windows(words, window)
    hashes = window_hashes(words.hashes(), length)
    minimizers = fold_windows(hashes, window - length + 1, np.minimum)[positions]
    runs = run_bounds(minimizers, row)
    first, last = runs[:-1], runs[1:] - 1
    row, start = row[first], positions - words.bounds[row]
    local_matches = lookout.look(minimizers[first], chunk["doc_id"].to_numpy()[row])
    return {
        **{name: chunk[name].take(row) for name in PASSAGE_KEY},
        "route": local_matches.route,
        "settled": local_matches.has_other,
        "stretch": start[first] << HALF_BITS | start[last] + window,
    }


def _emit_full_window_occurrences(
    lookout: OccurrenceTracker, window: int, chunk: pa.RecordBatch
) -> Columns:
    """Emit one occurrence per run of identical windows or of duplicates confirmed within the task."""
    words = Words.of(chunk["text"])
    row, positions = _find_candidate_windows(words, window)
    check_hashes = window_hashes(words.hashes(seed=1), window)[positions].astype(
        np.int32
    )
    fingerprints = window_hashes(words.hashes(), window)[positions]
    local_matches = lookout.look(
        fingerprints, chunk["doc_id"].to_numpy()[row], check_hashes
    )
    is_unresolved = ~local_matches.has_earlier
    runs = run_bounds(
        row, is_unresolved, fingerprints * is_unresolved, check_hashes * is_unresolved
    )
    first, last = runs[:-1], runs[1:] - 1
    start = positions - words.bounds[row] + chunk["origin"].to_numpy()[row]
    return {
        **{name: chunk[name].take(row[first]) for name in ("doc_id", "version")},
        "route": local_matches.route[first],
        "check": check_hashes[first],
        "settled": local_matches.has_earlier[first],
        "stretch": start[first] << HALF_BITS | start[last] + window,
    }


def _merge_spans(
    words: Words, word_ranges: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's overlapping or adjacent ranges. Return each span's row, start and end."""
    packed, bounds = flatten_lists(word_ranges)
    base = words.bounds[parent_indices(bounds)]
    size = len(words.starts) + 1
    start_counts = np.bincount(base + (packed >> HALF_BITS), minlength=size)
    end_counts = np.bincount(base + (packed & (1 << HALF_BITS) - 1), minlength=size)
    covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    row = parent_indices(words.bounds)
    runs = run_bounds(covered, row)
    is_span = covered[runs[:-1]]
    first = runs[:-1][is_span]
    return row[first], first, runs[1:][is_span]


def _byte_range_mask(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in the given ranges, which must be sorted and non-overlapping."""
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _narrow_passages(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    row, first, end = _merge_spans(words, chunk["stretches"])
    starts = words.starts[first]
    ends = words.ends[end - 1]
    texts = binary_array(
        words.data[_byte_range_mask(words, starts, ends)],
        sizes_to_bounds(ends - starts),
    )
    return {
        **{name: chunk[name].take(row) for name in ("doc_id", "version")},
        "origin": chunk["origin"].to_numpy()[row] + first - words.bounds[row],
        "text": texts.view(pa.string()),
    }


def _remove_spans(chunk: pa.StructArray) -> Columns:
    texts, word_ranges = chunk.flatten()
    words = Words.of(texts)
    row, first, end = _merge_spans(words, word_ranges)
    span_bounds = np.searchsorted(row, np.arange(len(texts) + 1))

    # Also remove each span's trailing whitespace, or its leading whitespace if it ends the text.
    at_start = first == words.bounds[row]
    at_end = end == words.bounds[row + 1]
    gap_start = np.where(at_start, words.text_starts[row], words.ends[first - 1])
    starts = np.where(at_end, gap_start, words.starts[first])
    ends = np.where(
        at_end, words.text_starts[row + 1] - 1, words.starts.take(end, mode="clip")
    )
    keep_mask = ~_byte_range_mask(words, starts, ends)
    keep_mask[words.text_starts[1:] - 1] = False
    bytes_removed_before = sizes_to_bounds(ends - starts)[span_bounds] + np.arange(
        len(texts) + 1
    )
    cleaned_texts = binary_array(
        words.data[keep_mask], words.text_starts - bytes_removed_before
    ).view(pa.string())

    spans = struct_array(start=first - words.bounds[row], end=end - words.bounds[row])
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return {
        "text": cleaned_texts.take(nullable_indices),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_bounds(end - first)[span_bounds]),
        "removed": list_array(spans, span_bounds),
    }
