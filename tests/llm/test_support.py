"""Tests for shared operator utilities: hashing, chunking, row numbers, checkpoints and fitting."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse import folders
from meterhouse.llm.support import fitting, steps, tasks
from meterhouse.llm.support.rows import with_row_number
from meterhouse.llm.support.sightings import OccurrenceTracker
from meterhouse.llm.support.words import Words, window_hashes
from tests.builders import collect_multiset
from tests.llm.corpus import documents, labels

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab \n\té\x00", max_size=40), max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^ \n\t]+", text or "") for text in texts]
    actual = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    flat = [word for text in expected for word in text]
    assert actual.counts.tolist() == [len(text) for text in expected]
    assert actual.strings().to_pylist() == flat
    assert (
        len(set(zip(flat, actual.hashes())))
        == len(set(flat))
        == len(set(actual.hashes()))
    )


@pytest.mark.parametrize("length", [1, 2, 5, 13])
def test_window_hashes_match_iff_windows_are_equal(length):
    letters = np.random.default_rng(1).choice(["a", "b"], 3000).tolist()
    hashes = window_hashes(Words.of(pa.array([" ".join(letters)])).hashes(), length)
    windows = [tuple(letters[start : start + length]) for start in range(3001 - length)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_are_bounded_but_never_split_a_text():
    texts = pa.array(["abc", None, "de", "a long text", "", "f"])
    assert list(tasks.iter_chunk_slices(texts, 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@pytest.mark.parametrize(("max_bytes", "asked"), [(1000, "abcd"), (1, "abccd")])
def test_bounded_cache_returns_correct_values_when_full(max_bytes, asked):
    cache_misses = []

    def to_upper(values):
        cache_misses.extend(values.to_pylist())
        return pa.array([value.upper() for value in values.to_pylist()], pa.string())

    cache = tasks.BoundedCache(to_upper, max_bytes)
    for text in ("aba", "cbc", "cda"):
        assert "".join(cache(pa.array(list(text))).to_pylist()) == text.upper()
    assert "".join(cache_misses) == asked


def test_task_routes_one_document_per_hot_fingerprint():
    fingerprints = np.array([7] * 1000 + [8], np.uint64)
    tracker = OccurrenceTracker()
    first_batch = tracker.look(fingerprints, np.arange(1001)[::-1])
    assert len(set(first_batch.route)) == 1001
    assert first_batch.route[-2:].tolist() == [7, 8]
    assert (first_batch.has_earlier.sum(), first_batch.has_other.sum()) == (999, 1000)
    for first_id, expected_routed in ((2000, 0), (4000, 0), (-2000, 1)):
        next_batch = tracker.look(fingerprints, first_id + np.arange(1001))
        assert ((next_batch.route == 7).sum(), next_batch.has_other.sum()) == (
            expected_routed,
            1000,
        )


def test_row_numbering_of_skewed_group_is_distributed_and_deterministic(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS kind")
    numbered = with_row_number(skewed_df, "kind", ["id"], "place")
    expected = [
        *((0, row_num) for row_num in range(2990)),
        *((kind, 0) for kind in range(2990, 3000)),
    ]
    assert sorted(collect_multiset(numbered, "kind", "place").elements()) == expected
    partition_sizes = np.bincount(
        [
            partition_id
            for partition_id, _ in collect_multiset(
                numbered, "spark_partition_id()", "place"
            )
        ]
    )
    assert partition_sizes.max() < 2000

    before = collect_multiset(numbered)
    configure({"spark.sql.shuffle.partitions": "11"})
    assert (
        collect_multiset(
            with_row_number(skewed_df.repartition(2), "kind", ["id"], "place")
        )
        == before
    )


def test_scratch_steps_use_checkpoint_dir_and_clean_up(spark):
    with steps.scratch_steps(spark, "test") as checkpoint:
        file, *_ = checkpoint(spark.range(9).repartition(2)).inputFiles()
        assert folders.qualify_path(spark, file).startswith(
            folders.get_checkpoint_dir(spark)
        )
    assert not folders.exists(spark, file)
    assert spark.conf.get(steps.SHUFFLE_CLEANUP_KEY, None) is None


def test_ensure_deterministic_order_checkpoints_only_shuffled_input(spark):
    with steps.scratch_steps(spark, "test") as checkpoint:
        stable_df = steps.ensure_deterministic_order(
            spark.range(9).repartition(2), checkpoint
        )
        assert stable_df.inputFiles()
        assert steps.ensure_deterministic_order(stable_df, checkpoint) is stable_df


def test_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (5, None)]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (5, 0), (6, 1)]
    )
    assert collect_multiset(fitting.sample_labelled_documents(docs, labels_df, 9)) == {
        (1, 1, "b"): 1,
        (5, 0, None): 1,
    }
    assert fitting.sample_labelled_documents(docs, labels_df, 1).count() == 1


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 10_000.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def objective(point):
        return scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert fitting.minimise(objective, np.zeros(3)) == pytest.approx(optimum, abs=1e-2)
