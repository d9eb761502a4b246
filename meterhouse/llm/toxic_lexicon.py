"""Utilities for normalising obfuscated words and learning toxic terms from labelled documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, desc, explode, left, lit

from meterhouse.llm.levenshtein import MAX_TERM_LETTERS, STEM_WILDCARD
from meterhouse.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    parent_indices,
)
from meterhouse.llm.support.steps import Materializer
from meterhouse.llm.support.tasks import Columns, map_chunks
from meterhouse.llm.support.words import Words, byte_class

# Leetspeak substitutions, and the symbols that are only significant inside a word.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
IN_WORD_SYMBOLS = "@$!*"
WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF@$!*]")
# ASCII replacements for typographic punctuation. Invisible characters are removed.
PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’–—…¡¿\u00a0]": " ",
    "[\u00ad\u200b-\u200d]": "",
}

STEM_LETTERS = range(3, 9)
MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.5
# Minimum log-likelihood ratio of a term against the base rate. Larger samples produce more chance
# correlations, so the threshold rises to the log of the sample size.
MIN_EVIDENCE = 6.0
# A term may be redundant if one already selected term covers this fraction of its toxic documents.
EXPLAINED_SHARE = 0.6
MAX_CANDIDATES = 50_000
MAX_CANDIDATES_PER_DOCUMENT = 500


@dataclass(frozen=True)
class PlainWords:
    """Normalised words of a text batch. Word ``i`` is ``spellings[codes[i]]``; spellings are unique."""

    words: Words
    codes: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "PlainWords":
        """Split texts into words and normalise case and leetspeak."""
        for pattern, replacement in PUNCTUATION_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        words = Words.of(pc.ascii_lower(texts), WORD_BYTES)
        raw = words.strings().dictionary_encode()
        normalised = normalise_words(raw.dictionary).dictionary_encode()
        return cls(
            words,
            normalised.indices.to_numpy()[raw.indices.to_numpy()],
            normalised.dictionary,
        )


@dataclass(frozen=True)
class Term:
    """A lexicon entry with toxic and clean counts: documents for a word, word forms for a stem."""

    spelling: str
    toxic: int
    clean: int


def normalise_words(words: pa.Array) -> pa.Array:
    """Strip surrounding symbols from words, lowercase them and decode leetspeak."""
    lowercased = pc.replace_substring(
        pc.utf8_lower(pc.ascii_trim(words, IN_WORD_SYMBOLS)), "ß", "ss"
    )
    data, bounds = flatten_bytes(lowercased)
    decoded = np.frombuffer(data.tobytes().translate(LEETSPEAK_TABLE), np.uint8)
    return binary_array(decoded, bounds).view(pa.string())


def learn_terms(
    sample: DataFrame,
    sample_size: int,
    toxic_rate: float,
    max_terms: int,
    materializer: Materializer,
) -> list[Term]:
    """Select the words and stems that predict ``label`` 1 in a bounded sample.

    Words are selected first, then stems, each in descending order of evidence. A term that mostly
    co-occurs with one already selected term must have enough evidence without that term's
    documents. This rejects harmless words from heavily duplicated toxic texts. If one stem is a
    prefix of another, only the first one selected is kept.
    """
    min_evidence = max(MIN_EVIDENCE, math.log1p(sample_size))
    chunk_counts = map_chunks(
        sample, _count_words, "spelling string, toxic long, clean long"
    )
    word_counts = materializer(_sum_term_counts(chunk_counts))
    stem_counts, toxic_form_rate = _count_stems(word_counts)
    candidates = (
        _filter_candidate_terms(word_counts, toxic_rate, min_evidence)
        .union(_filter_candidate_terms(stem_counts, toxic_form_rate, min_evidence))
        .orderBy(desc("evidence"), "spelling")
        .limit(MAX_CANDIDATES)
        .orderBy(
            col("spelling").endswith(STEM_WILDCARD), desc("evidence"), desc("spelling")
        )
        .toArrow()
    )
    match_chunk = partial(_match_candidates, candidates["spelling"].combine_chunks())
    matches = map_chunks(
        sample.where("label = 1"), match_chunk, "candidates array<int>"
    ).toArrow()
    candidate_ids, bounds = flatten_lists(matches["candidates"].combine_chunks())
    doc_indices = parent_indices(bounds)
    matches_by_candidate = pd.Series(doc_indices).groupby(candidate_ids).indices

    terms: list[Term] = []
    has_term = np.zeros((matches.num_rows, max_terms), bool)
    for (
        candidate_id,
        spelling,
        toxic,
        clean,
        base_rate,
        _,
    ) in candidates.to_pandas().itertuples():
        if len(terms) == max_terms:
            break
        rows = doc_indices[matches_by_candidate.get(candidate_id, [])]
        max_overlap = has_term[rows, : len(terms)].sum(axis=0).max(initial=0)
        # Count each document once, even if it contains several forms of a stem.
        support = min(
            toxic,
            len(rows) - max_overlap * (max_overlap >= EXPLAINED_SHARE * len(rows)),
        )
        is_significant = (
            support >= clean
            and _evidence_score(support, clean, base_rate) >= min_evidence
        )
        if is_significant and not _overlaps_stem(spelling, terms):
            has_term[rows, len(terms)] = True
            terms.append(Term(spelling, toxic, clean))
    return terms


def _evidence_score(toxic, clean, base_rate: float, log=np.log):
    """Return a term's smoothed log-likelihood ratio against the base rate, for numbers or columns."""
    precision = (toxic + base_rate / 10) / (toxic + clean + 1 / 10)
    clean_log_ratio = clean * log((1 - precision) / (1 - base_rate))
    return toxic * log(precision / base_rate) + clean_log_ratio


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("spelling").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _filter_candidate_terms(
    counts: DataFrame, base_rate: float, min_evidence: float
) -> DataFrame:
    toxic, clean = col("toxic"), col("clean")
    score_cols = {
        "share": lit(base_rate),
        "evidence": _evidence_score(toxic, clean, base_rate, F.log),
    }
    return (
        counts.withColumns(score_cols)
        .where(
            (toxic >= MIN_TOXIC_DOCUMENTS) & (toxic >= MIN_PRECISION * (toxic + clean))
        )
        .where(col("evidence") >= min_evidence)
    )


def _count_stems(word_counts: DataFrame) -> tuple[DataFrame, float]:
    """Return toxic and clean word-form counts per stem, and the toxic rate across all forms.

    Stems generalise to forms missing from the sample. A form counts as toxic if it occurs only in
    toxic documents, and as clean if it occurs in exactly one clean document. Forms in several clean
    documents, such as "assume", are known benign words and do not count against their stem.
    """
    forms = word_counts.where("clean <= 1").withColumn("toxic", 1 - col("clean"))
    num_toxic, num_forms = forms.agg(count_if(col("clean") == 0), count("*")).first()
    exploded_df = forms.withColumn("letters", explode(lit(list(STEM_LETTERS))))
    stem = concat(left("spelling", "letters"), lit(STEM_WILDCARD))
    stems = exploded_df.where("length(spelling) > letters").withColumn("spelling", stem)
    return _sum_term_counts(stems), min((num_toxic + 1) / (num_forms + 2), 0.5)


def _overlaps_stem(spelling: str, terms: Sequence[Term]) -> bool:
    if not spelling.endswith(STEM_WILDCARD):
        return False
    stem = spelling.removesuffix(STEM_WILDCARD)
    selected_stems = (
        term.spelling[:-1] for term in terms if term.spelling.endswith(STEM_WILDCARD)
    )
    return any(
        stem.startswith(other) or other.startswith(stem) for other in selected_stems
    )


def _terms_by_text(
    texts: pa.Array, stem_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (text index, term id) pairs for words and stems, and the term spellings."""
    normalised = PlainWords.of(texts)
    lengths = pc.utf8_length(normalised.spellings).to_numpy()
    no_wildcard = ~pc.match_substring(normalised.spellings, STEM_WILDCARD).to_numpy(
        zero_copy_only=False
    )
    forms = [normalised.spellings]
    valid_masks = [no_wildcard & (0 < lengths) & (lengths <= MAX_TERM_LETTERS)]
    for stem_length in stem_lengths:
        stems = pc.utf8_slice_codeunits(normalised.spellings, 0, stem_length)
        forms.append(pc.binary_join_element_wise(stems, STEM_WILDCARD, ""))
        valid_masks.append(no_wildcard & (lengths > stem_length))
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids = np.where(
        valid_masks, terms.indices.to_numpy().reshape(len(forms), -1), -1
    )[:, normalised.codes]
    vocab_size = max(len(terms.dictionary), 1)
    pairs = pd.unique(
        (parent_indices(normalised.words.bounds) * vocab_size + term_ids)[term_ids >= 0]
    )
    return *np.divmod(pairs, vocab_size), terms.dictionary


def _count_words(chunk: pa.RecordBatch) -> Columns:
    rows, term_ids, spellings = _terms_by_text(chunk["text"])
    bins = 2 * term_ids + chunk["label"].to_numpy()[rows]
    clean, toxic = np.bincount(bins, minlength=2 * len(spellings)).reshape(-1, 2).T
    seen = clean + toxic > 0
    return {
        "spelling": spellings.filter(seen),
        "toxic": toxic[seen],
        "clean": clean[seen],
    }


def _match_candidates(candidates: pa.Array, chunk: pa.RecordBatch) -> Columns:
    rows, term_ids, spellings = _terms_by_text(chunk["text"], STEM_LETTERS)
    candidate_ids = (
        pc.index_in(spellings, candidates).fill_null(-1).to_numpy()[term_ids]
    )
    ids_by_text = pd.Series(candidate_ids[candidate_ids >= 0]).groupby(
        rows[candidate_ids >= 0]
    )
    return {
        "candidates": [
            np.sort(ids)[:MAX_CANDIDATES_PER_DOCUMENT] for _, ids in ids_by_text
        ]
    }
