"""Document quality scoring based on classifying each line as good or bad.

A conditional random field (CRF) combines each line's features with those of its neighbours, so a
heading within prose is accepted while an isolated clean line within noise is not. A document's
quality score is the expected fraction of its characters that are in good lines.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from meterhouse.llm.chain_crf import ChainCrf
from meterhouse.llm.line_features import FEATURE_NAMES, Lines
from meterhouse.llm.support.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    parent_indices,
    concat_ranges,
    struct_array,
)
from meterhouse.llm.support.fitting import sample_labelled_documents
from meterhouse.llm.support.rows import unique_column_name
from meterhouse.llm.support.tasks import (
    Columns,
    map_chunks,
    sanitized_text,
    with_text_columns,
)

# Labels are per document, so a chain must span several documents to contain label changes.
DOCUMENTS_PER_CHAIN = 3
# Lower bound on the scale, so that standardisation does not amplify near-constant features.
MIN_FEATURE_SCALE = 0.05
# Ratios are noisy on short lines, so features are shrunk; a line of this many words gets half weight.
SHRINKAGE_WORDS = 6
REGULARIZATION_STRENGTH = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the means and standard deviations used to standardise its features."""

    crf: ChainCrf
    means: np.ndarray
    spreads: np.ndarray

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's ``quality`` score and the probability that each line is good."""
        lines = Lines.of(texts)
        good_probs = self.crf.marginals(
            _scale_features(lines.features, self.means, self.spreads), lines.bounds
        )
        sum_by_doc = partial(
            np.bincount, parent_indices(lines.bounds), minlength=len(texts)
        )
        return {
            "quality": sum_by_doc(good_probs * lines.sizes)
            / np.maximum(sum_by_doc(lines.sizes), 1),
            "lines": list_array(
                struct_array(line=lines.numbers, good=good_probs), lines.bounds
            ),
        }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 16
) -> QualityModel:
    """Fit the model on ``labels``, which has ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Lines inherit their document's label. The training sample is limited to ``max_lines``
    consecutive lines from each of at most ``max_documents`` documents. Null labels and empty texts
    are ignored. With no training data, the model predicts a probability of 0.5 for every line.
    """
    sample = sample_labelled_documents(docs, labels, max_documents)
    hashed_sample = sample.select(
        xxhash64("doc_id").alias("draw"), "label", sanitized_text()
    )
    schema = "draw long, label int, features binary"
    excerpts = (
        map_chunks(
            hashed_sample, partial(_extract_training_features, max_lines), schema
        )
        .toArrow()
        .sort_by("draw")
    )

    data, byte_bounds = flatten_bytes(excerpts["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, len(FEATURE_NAMES)).astype(float)
    bounds = byte_bounds // (np.dtype(np.float32).itemsize * len(FEATURE_NAMES))
    line_labels = excerpts["label"].to_numpy()[parent_indices(bounds)]
    chain_bounds = np.append(bounds[:-1:DOCUMENTS_PER_CHAIN], bounds[-1])

    n_lines = max(len(features), 1)
    means = features.sum(axis=0) / n_lines
    stds = np.maximum(
        np.sqrt(((features - means) ** 2).sum(axis=0) / n_lines), MIN_FEATURE_SCALE
    )
    crf = ChainCrf.fit(
        _scale_features(features, means, stds),
        line_labels,
        chain_bounds,
        REGULARIZATION_STRENGTH,
    )
    return QualityModel(crf, means, stds)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document ``quality`` score in [0, 1] and ``lines`` with each line's ``good`` probability.

    Scoring uses only the text and needs no shuffle. A text that is null or has no words gets no
    lines and a score of 0. Rows are scored independently, including duplicates. Existing output
    columns are overwritten and all others are preserved. Empty input produces empty output.
    """
    schema = "quality double, lines array<struct<line:long, good:double>>"
    return with_text_columns(docs, model.judge, schema)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, unchanged."""
    score_col = unique_column_name(docs, "quality")

    def score_texts(texts: pa.Array) -> Columns:
        return {score_col: model.judge(texts)["quality"]}

    scored = with_text_columns(docs, score_texts, f"{score_col} double")
    return scored.filter(col(score_col) >= threshold).drop(score_col)


def _scale_features(
    features: np.ndarray, means: np.ndarray, stds: np.ndarray
) -> np.ndarray:
    word_counts = np.exp(features[:, [FEATURE_NAMES.index("log_words")]])
    return (features - means) / stds * word_counts / (word_counts + SHRINKAGE_WORDS)


def _extract_training_features(max_lines: int, chunk: pa.RecordBatch) -> Columns:
    lines = Lines.of(chunk["text"])
    line_counts = np.diff(lines.bounds)
    sample_sizes = np.minimum(line_counts, max_lines)
    starts = lines.bounds[:-1] + chunk["draw"].to_numpy() % (
        line_counts - sample_sizes + 1
    )
    features = lines.features[concat_ranges(starts, sample_sizes)].astype(np.float32)
    return {
        "draw": chunk["draw"],
        "label": chunk["label"],
        "features": binary_array(
            features.ravel(), sizes_to_bounds(sample_sizes) * len(FEATURE_NAMES)
        ),
    }
