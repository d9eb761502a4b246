"""License notice detection using a positional index of rare words.

The first pass over the corpus computes the document frequency of each template word. The index
stores the words with the highest inverse document frequency (IDF) and their template offsets.
In the second pass, each occurrence of an indexed word gives a candidate start for a template.
The candidate is scored by the template words found near their expected positions, and its key
phrases must match exactly. Neither pass shuffles document text.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)

from meterhouse.llm.license_notices import BASE_PHRASES, NOTICES, Template
from meterhouse.llm.support.arrays import list_array, run_bounds, struct_array
from meterhouse.llm.support.tasks import (
    Columns,
    map_chunks,
    sanitized_text,
    with_text_columns,
)
from meterhouse.llm.support.words import Words, byte_class

WORD_BYTE = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD_BYTES = byte_class(WORD_BYTE)
# Maximum net words inserted or deleted between a candidate's indexed word and any other word.
MAX_DRIFT = 4
DRIFTS = sorted(range(-MAX_DRIFT, MAX_DRIFT + 1), key=abs)

MATCH_FIELDS = "start:long, template:int, label:string, coverage:double"


class _LicenseWords:
    """Positions of template vocabulary words in a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        self.words = Words.of(pc.ascii_lower(texts), WORD_BYTES)
        self.term_at = (
            pc.index_in(self.words.strings(), vocabulary).fill_null(-1).to_numpy()
        )
        self.places = np.flatnonzero(self.term_at >= 0)
        self.terms = self.term_at[self.places]

    def stands_at(
        self, phrase: Sequence[int], positions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of positions where the phrase starts and fits within that row's text."""
        bounds = self.words.bounds
        is_match = (bounds[rows] <= positions) & (
            positions + len(phrase) <= bounds[rows + 1]
        )
        for offset, term in enumerate(phrase):
            is_match &= self.term_at.take(positions + offset, mode="clip") == term
        return is_match

    def nearest(
        self, phrase: Sequence[int], expected: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the nearest phrase start within ``MAX_DRIFT`` of each expected position, or -1."""
        positions = np.full(len(expected), -1)
        for drift in reversed(DRIFTS):
            is_match = self.stands_at(phrase, expected + drift, rows)
            positions[is_match] = expected[is_match] + drift
        return positions


@dataclass(frozen=True)
class _WeightedTemplate:
    """A template's term ids, their normalized IDF weights, and its key phrases by offset."""

    terms: list[int]
    shares: np.ndarray
    key_phrases: dict[int, list[int]]

    def rare_offsets(self, min_coverage: float) -> list[int]:
        """Select word offsets by descending IDF until every match must include at least one."""
        required = {
            start + i
            for start, phrase in self.key_phrases.items()
            for i in range(len(phrase))
        }
        offsets = []
        for offset in np.argsort(-self.shares, kind="stable").tolist():
            offsets.append(offset)
            if (
                offset in required
                or self.shares[offsets].sum() > 1 - min_coverage + 1e-9
            ):
                break
        return offsets

    def match(
        self, tokens: _LicenseWords, candidate_starts: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify the candidates and return each distinct match start with its highest coverage."""
        coverage = np.zeros(len(candidate_starts))
        for offset, (term, weight) in enumerate(zip(self.terms, self.shares)):
            coverage += weight * (
                tokens.nearest([term], candidate_starts + offset, rows) >= 0
            )
        phrases = self.key_phrases.items()
        positions = np.array(
            [
                tokens.nearest(terms, candidate_starts + phrase_offset, rows)
                for phrase_offset, terms in phrases
            ]
        )
        verified = (positions[0] >= 0) & (np.diff(positions, axis=0) > 0).all(axis=0)
        starts = positions[0, verified]
        coverage = coverage[verified].round(9)
        order = np.lexsort([-coverage, starts])
        best = order[run_bounds(starts[order])[:-1]]
        return starts[best], coverage[best]


class LicenseIndex:
    """An inverted index from rare template words to their (template id, offset) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[str, float],
        min_coverage: float,
    ):
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.vocabulary = pa.array(list(idf), pa.string())
        self.min_coverage = min_coverage
        self.wordings: list[_WeightedTemplate] = []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        word_to_term = {word: term for term, word in enumerate(idf)}
        for template_id, template in enumerate(templates):
            words, key_spans = _parse_template(template)
            terms, weights = [word_to_term[word] for word in words], np.array(
                [idf[w] for w in words]
            )
            key_phrases = {span.start: terms[span] for span in key_spans}
            self.wordings.append(
                _WeightedTemplate(terms, weights / weights.sum(), key_phrases)
            )
            for offset in self.wordings[-1].rare_offsets(min_coverage):
                self.postings.setdefault(terms[offset], []).append(
                    (template_id, offset)
                )

    def scan(self, texts: pa.Array) -> Columns:
        """Return each text's word count and its matches sorted by start position."""
        tokens = _LicenseWords(texts, self.vocabulary)
        candidates_by_template = defaultdict(list)
        for term in self.postings.keys() & set(np.unique(tokens.terms).tolist()):
            positions = tokens.places[tokens.terms == term]
            for template_id, offset in self.postings[term]:
                candidates_by_template[template_id].append(
                    [positions - offset, tokens.words.text_of(positions)]
                )

        results = [(np.zeros(0, int), np.zeros(0, np.int32), np.zeros(0))]
        for template_id, candidates in candidates_by_template.items():
            starts, coverage = self.wordings[template_id].match(
                tokens, *np.hstack(candidates)
            )
            meets_threshold = coverage >= self.min_coverage
            template_ids = np.full(meets_threshold.sum(), template_id, np.int32)
            results.append(
                (starts[meets_threshold], template_ids, coverage[meets_threshold])
            )

        starts, template_ids, coverage = map(np.concatenate, zip(*results))
        order = np.lexsort([template_ids, starts])
        matches = struct_array(
            start=starts - tokens.words.bounds[tokens.words.text_of(starts)],
            template=template_ids,
            label=self.labels.take(template_ids),
            coverage=coverage,
        )
        bounds = np.searchsorted(starts[order], tokens.words.bounds)
        return {
            "n_words": tokens.words.counts,
            "matches": list_array(matches.take(order), bounds),
        }


def license_word_idf(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Return the smoothed IDF of each template word across all documents."""
    words = sorted(
        {word for template in templates for word in _parse_template(template)[0]}
    )
    vocabulary = pa.array(words, pa.string())
    total_docs_index = len(words)

    def count_doc_freqs(chunk: pa.RecordBatch) -> Columns:
        tokens = _LicenseWords(chunk["text"], vocabulary)
        doc_term_keys = np.unique(
            tokens.words.text_of(tokens.places) * len(words) + tokens.terms
        )
        doc_freqs = np.bincount(
            doc_term_keys % max(len(words), 1), minlength=len(words) + 1
        )
        doc_freqs[total_docs_index] = chunk.num_rows
        return {
            "term": np.flatnonzero(doc_freqs),
            "documents": doc_freqs[doc_freqs > 0],
        }

    counts = map_chunks(
        docs.select(sanitized_text()), count_doc_freqs, "term long, documents long"
    )
    doc_freqs = defaultdict(int, counts.groupBy("term").sum("documents").collect())
    return {
        word: float(np.log1p((doc_freqs[total_docs_index] + 1) / (doc_freqs[term] + 1)))
        for term, word in enumerate(words)
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add ``n_words``, ``matches``, the sorted ``licenses`` and ``license_score`` to each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    must contain all key phrases of its ``template`` in order, and its ``coverage`` (the matched
    fraction of the template's total IDF) must be at least ``min_coverage``. Its ``start`` is the
    zero-based word position of its first key phrase; all occurrences are reported. The score is
    the highest coverage, or 0 if nothing matches.

    Null or empty texts have no words and no matches. Rows are scanned independently, including
    duplicates. Existing columns with the output names are overwritten and all others are kept.
    Empty input produces no rows.
    """
    index = LicenseIndex(templates, license_word_idf(docs, templates), min_coverage)
    schema = f"n_words long, matches array<struct<{MATCH_FIELDS}>>"
    return with_text_columns(docs, index.scan, schema).withColumns(
        {
            "licenses": distinct_labels(col("matches")),
            "license_score": coalesce(array_max("matches.coverage"), lit(0.0)),
        }
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return array_sort(array_distinct(matches["label"]))


def _parse_template(template: Template) -> tuple[list[str], list[slice]]:
    """Return a template's words and the word span of each key phrase."""
    words, key_spans = [], []
    for i, part in enumerate(re.split(rb"[{}]", template.wording.encode().lower())):
        start = len(words)
        words.extend(word.decode() for word in re.findall(WORD_BYTE + b"+", part))
        if i % 2 and len(words) > start:
            key_spans.append(slice(start, len(words)))
    if not key_spans:
        raise ValueError(f"A template of {template.label} has no key phrase in braces")
    return words, key_spans
