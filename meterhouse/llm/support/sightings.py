"""Skew-resistant detection of fingerprints that occur in multiple documents.

Each task first resolves duplicates locally, so only its first document per fingerprint has to be
compared across tasks. As with map-side aggregation, even a hot fingerprint found in a third of the
corpus sends only about one document per task to its shuffle partition. A single shuffle resolves
every occurrence.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.llm.support.arrays import parent_indices, run_bounds
from meterhouse.llm.support.words import GOLDEN_GAMMA, mix64


class LocalOccurrences(NamedTuple):
    """Task-local results for each fingerprint occurrence in a chunk.

    ``route`` is the shuffle key: the fingerprint if the occurrence must be compared across tasks,
    otherwise a salted hash that spreads occurrences across partitions.
    """

    route: np.ndarray
    has_earlier: np.ndarray
    has_other: np.ndarray


class OccurrenceTracker:
    """Detects duplicate fingerprints within a task, one chunk at a time.

    Only the first document of each fingerprint duplicated in the previous chunk is carried over,
    so state is bounded by the chunk size and retains only frequent fingerprints. Shuffle keys
    depend on row order, which must therefore be deterministic across task retries.
    """

    def __init__(self) -> None:
        self.carried = (
            np.zeros(0, np.uint64),
            np.zeros(0, np.int64),
            np.zeros(0, np.int32),
        )

    def look(
        self,
        fingerprints: np.ndarray,
        doc_ids: np.ndarray,
        check_bits: np.ndarray | int = 0,
    ) -> LocalOccurrences:
        """Flag duplicates in the next chunk. ``check_bits`` holds additional fingerprint bits."""
        count = len(fingerprints)
        current = fingerprints, doc_ids, np.full(count, check_bits, np.int32)
        fingerprints, doc_ids, check_bits = map(
            np.concatenate, zip(current, self.carried)
        )

        dup_indices = np.flatnonzero(
            pd.Index(fingerprints, copy=False).duplicated(keep=False)
        )
        dup_indices = dup_indices[
            np.lexsort(
                [key[dup_indices] for key in (doc_ids, check_bits, fingerprints)]
            )
        ]
        bounds = run_bounds(fingerprints[dup_indices], check_bits[dup_indices])
        dup_doc_ids = doc_ids[dup_indices]
        run_ids = parent_indices(bounds)
        min_ids = dup_doc_ids[bounds[:-1]]
        max_ids = dup_doc_ids[bounds[1:] - 1]
        carry_indices = dup_indices[bounds[:-1]][min_ids < max_ids]
        self.carried = (
            fingerprints[carry_indices],
            doc_ids[carry_indices],
            check_bits[carry_indices],
        )

        has_earlier, has_other = np.zeros((2, len(fingerprints)), bool)
        has_earlier[dup_indices], has_other[dup_indices] = (
            dup_doc_ids > min_ids[run_ids],
            (min_ids < max_ids)[run_ids],
        )
        salted = (
            fingerprints[has_earlier]
            + doc_ids[has_earlier].view(np.uint64) * GOLDEN_GAMMA
        )
        shuffle_keys = fingerprints.view(np.int64)
        shuffle_keys[has_earlier] = mix64(salted).view(np.int64)
        return LocalOccurrences(
            shuffle_keys[:count], has_earlier[:count], has_other[:count]
        )


def filter_seen_in_other_docs(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Keep rows that are already ``settled`` or whose ``keys`` occur with another ``doc_id``."""
    window = Window.partitionBy(*keys)
    has_other = F.min("doc_id").over(window) < F.max("doc_id").over(window)
    return occurrences.withColumn("settled", col("settled") | has_other).where(
        "settled"
    )


def filter_seen_in_earlier_docs(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Keep rows that are already ``settled`` or whose ``keys`` occur with a smaller ``doc_id``."""
    has_earlier = F.min("doc_id").over(Window.partitionBy(*keys)) < col("doc_id")
    return occurrences.withColumn("settled", col("settled") | has_earlier).where(
        "settled"
    )
