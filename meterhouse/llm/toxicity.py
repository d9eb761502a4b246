"""Toxicity scoring based on fuzzy lexicon matching and context features.

Levenshtein automata match words to lexicon terms despite misspellings. Each hit is assigned an
abuse probability from its context window: a quoted, reported or negated hit is likely a mention,
while one near a second-person word or other hits is likely an insult. The document score is a
noisy-OR of its hits and a small baseline probability for toxicity that no hit explains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.llm.levenshtein import STEM_WILDCARD, Trie
from meterhouse.llm.support.arrays import list_array, run_bounds, struct_array
from meterhouse.llm.support.fitting import sample_labelled_documents, minimise, sigmoid
from meterhouse.llm.support.rows import doc_id
from meterhouse.llm.support.steps import scratch_steps
from meterhouse.llm.support.tasks import (
    Columns,
    BoundedCache,
    map_chunks,
    sanitized_text,
    with_text_columns,
)
from meterhouse.llm.toxic_lexicon import PlainWords, Term, learn_terms, normalise_words

CONTEXT_WORDS = 4
# Cue words that indicate how a nearby term is used, in English, German, French and Spanish.
CUES = {
    "addressed": "you your yourself dich dein deine toi vous tú eres usted",
    "reported": (
        "said says wrote called calling quoted word term insult slur "
        "sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra"
    ),
    "negated": "not never isn aren wasn nicht kein keine jamais nunca",
}
CUE_WORDS = {cue_type: pa.array(words.split()) for cue_type, words in CUES.items()}

# Prior contribution of each feature to a hit's log-odds of abuse, before fitting to labels.
PRIOR_WEIGHTS = {
    "any_hit": 0.0,
    "term_log_odds": 0.7,
    "stem": -1.0,
    "edits": -0.5,
    "edits_among_look_alikes": -1.5,
    "ordinary_word": -5.0,
    "quoted": -3.5,
    "reported": -1.5,
    "negated": -1.0,
    "addressed": 1.0,
    "near_another": 0.5,
    "other_terms": 0.5,
    "log_repeats": -1.0,
    "guess_in_long_text": 0.0,
}
# Beyond this word count, longer texts are increasingly likely to match a term by chance.
SHORT_TEXT_WORDS = 200
PRIOR_UNEXPLAINED_LOG_ODDS = -3.5
PRIOR_STRENGTH = 2.0
# Pseudo-count of toxic documents assigned to each caller-supplied seed term.
SEED_DOCUMENTS = 5
MAX_TRAINING_HITS_PER_DOCUMENT = 50

HIT_SCHEMA = (
    "row long, word string, term long, edits long, quoted boolean, reported boolean, "
    "negated boolean, addressed boolean, near_another boolean, text_words long"
)


class Lexicon:
    """Toxic terms with their document counts and a trie for fuzzy matching."""

    def __init__(self, terms: Sequence[Term]):
        self.spellings = pa.array([term.spelling for term in terms], pa.string())
        self.toxic = np.array([term.toxic for term in terms], float)
        self.clean = np.array([term.clean for term in terms], float)
        self.is_stem = np.array(
            [term.spelling.endswith(STEM_WILDCARD) for term in terms], bool
        )
        self.trie = Trie(self.spellings.to_pylist())

    def closest(self, words: pa.Array) -> pa.Array:
        """Return each word's best ``term`` and ``edits``: exact match, then stem, then nearest."""
        matches = self.trie.matches(words)
        order = np.lexsort(
            [matches.terms, self.is_stem[matches.terms], matches.edits, matches.words]
        )
        best = order[run_bounds(matches.words[order])[:-1]]
        terms, edits = np.full((2, len(words)), -1, np.int32)
        terms[matches.words[best]], edits[matches.words[best]] = (
            matches.terms[best],
            matches.edits[best],
        )
        return struct_array(term=terms, edits=edits)


def find_hits(closest: BoundedCache, texts: pa.Array) -> pd.DataFrame:
    """Return the lexicon hits in ``texts`` with their ``position`` and context features."""
    tokens = PlainWords.of(texts)
    terms, edits = (
        field.to_numpy() for field in closest.of_distinct(tokens.spellings).flatten()
    )
    hit_indices = np.flatnonzero((terms >= 0)[tokens.codes])
    codes = tokens.codes[hit_indices]
    rows = tokens.words.text_of(hit_indices)
    bounds = tokens.words.bounds

    offsets = np.delete(np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1), CONTEXT_WORDS)
    window = hit_indices[:, None] + offsets
    in_text = (bounds[rows, None] <= window) & (window < bounds[rows + 1, None])
    neighbours = tokens.codes.take(window, mode="clip")

    def any_in_window(vocab_mask: np.ndarray) -> np.ndarray:
        return (vocab_mask[neighbours] & in_text).any(axis=1)

    return pd.DataFrame(
        {
            "row": rows,
            "position": hit_indices - bounds[rows],
            "text_words": tokens.words.counts[rows],
            "word": tokens.spellings.take(codes).to_numpy(zero_copy_only=False),
            "term": terms[codes].astype(int),
            "edits": edits[codes].astype(int),
            "quoted": _is_quoted(tokens.words.data, tokens.words.starts[hit_indices]),
            "near_another": any_in_window(edits == 0),
            **{
                cue_type: any_in_window(
                    pc.is_in(tokens.spellings, cues).to_numpy(zero_copy_only=False)
                )
                for cue_type, cues in CUE_WORDS.items()
            },
        }
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, training statistics for the words that match its terms, and fitted weights.

    A word is treated as benign if its ``clean_lead`` (clean minus toxic documents) is positive.
    """

    lexicon: Lexicon
    clean_lead: pd.Series
    look_alikes: np.ndarray
    weights: np.ndarray
    unexplained_log_odds: float

    def features(
        self, hits: pd.DataFrame, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the hit feature matrix. Training ``labels`` enable leave-one-out counts."""
        own_toxic, own_clean = (0, 0) if labels is None else (labels, 1 - labels)
        term_ids = hits.term.to_numpy()
        edits = hits.edits.to_numpy()
        has_no_edits = edits == 0
        is_stem = self.lexicon.is_stem[term_ids]
        toxic_counts = np.maximum(
            self.lexicon.toxic[term_ids] - own_toxic * has_no_edits, 0
        )
        clean_lead = self.clean_lead.reindex(hits.word, fill_value=0).to_numpy()
        is_inexact = is_stem | ~has_no_edits
        is_benign = (clean_lead - own_clean + own_toxic > 0) & is_inexact
        repeats, other_terms = _count_cooccurrences(
            hits, has_no_edits & ~is_benign & ~hits.quoted.to_numpy()
        )
        features_df = hits.assign(
            any_hit=1,
            term_log_odds=np.log(
                (toxic_counts + 0.5) / (self.lexicon.clean[term_ids] + 0.5)
            ).clip(max=4),
            stem=is_stem,
            edits_among_look_alikes=edits * np.log1p(self.look_alikes[term_ids]),
            ordinary_word=is_benign,
            other_terms=np.log1p(np.minimum(other_terms, 4)),
            log_repeats=np.log(repeats),
            guess_in_long_text=is_inexact
            * np.log(np.maximum(hits.text_words / SHORT_TEXT_WORDS, 1)),
        )
        return features_df[list(PRIOR_WEIGHTS)].to_numpy(float)

    def judge(self, closest: BoundedCache, texts: pa.Array) -> Columns:
        """Return each text's ``toxicity`` and its hits with their abuse probabilities."""
        hits = find_hits(closest, texts)
        log_odds = self.features(hits) @ self.weights
        hazards = _compute_hazards(
            hits.row, log_odds, self.unexplained_log_odds, len(texts)
        )
        hit_structs = struct_array(
            position=hits.position.to_numpy(),
            word=pa.array(hits.word, pa.string()),
            term=self.lexicon.spellings.take(hits.term.to_numpy()),
            edits=hits.edits.to_numpy(),
            quoted=hits.quoted.to_numpy(),
            abuse=sigmoid(log_odds),
        )
        bounds = np.searchsorted(hits.row, np.arange(len(texts) + 1))
        return {
            "toxicity": -np.expm1(-hazards),
            "hits": list_array(hit_structs, bounds),
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_documents: int = 20_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a lexicon and feature weights to ``labels``, keyed by ``doc_id`` with 1 for toxic.

    Training uses at most ``max_documents`` documents and the 50 closest hits in each.
    ``seed_terms`` are always added to the lexicon; a trailing ``*`` marks a stem. Null labels are
    ignored, and without training data the weights default to :data:`PRIOR_WEIGHTS`.
    """
    with scratch_steps(docs.sparkSession, "lexicon") as checkpoint:
        sampled_docs = sample_labelled_documents(docs, labels, max_documents)
        train_df = checkpoint(sampled_docs.select(doc_id(), "label", sanitized_text()))
        label_counts = dict(train_df.groupBy("label").count().collect())
        num_toxic = label_counts.get(1, 0)
        num_clean = label_counts.get(0, 0)
        toxic_rate = min((num_toxic + 1) / (num_toxic + num_clean + 2), 0.5)
        learned_terms = learn_terms(
            train_df, num_toxic + num_clean, toxic_rate, max_terms, checkpoint
        )
        lexicon = Lexicon(
            list(
                {
                    t.spelling: t
                    for t in [*_build_seed_terms(seed_terms), *learned_terms]
                }.values()
            )
        )
        extract_hits = partial(_extract_training_hits, BoundedCache(lexicon.closest))
        hits = (
            map_chunks(train_df, extract_hits, f"{HIT_SCHEMA}, label int")
            .toArrow()
            .to_pandas()
        )
    return _fit_weights(
        lexicon, hits.sort_values("row", kind="stable"), num_toxic, num_clean
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full text, and the contributing ``hits``.

    The score depends only on the text and needs no shuffle. Texts without hits, including null or
    empty ones, get the model's small baseline probability. Rows are scored independently, even
    duplicates. Existing columns with the output names are replaced, all others are preserved, and
    empty input produces empty output.
    """
    hit_fields = "position:long, word:string, term:string, edits:long, quoted:boolean, abuse:double"
    score_texts = partial(model.judge, BoundedCache(model.lexicon.closest))
    return with_text_columns(
        docs, score_texts, f"toxicity double, hits array<struct<{hit_fields}>>"
    )


def _build_seed_terms(spellings: Sequence[str]) -> list[Term]:
    normalised = normalise_words(pa.array(spellings, pa.string())).to_pylist()
    suffixes = (
        STEM_WILDCARD * spelling.endswith(STEM_WILDCARD) for spelling in spellings
    )
    return [
        Term(word + suffix, SEED_DOCUMENTS, 0)
        for word, suffix in zip(normalised, suffixes)
    ]


def _is_quoted(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag byte offsets that are between double quotes on one line, or in a ``>`` blockquote."""
    line_starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    line = np.searchsorted(line_starts, offsets, "right") - 1
    count_quotes_before = partial(np.searchsorted, np.flatnonzero(data == ord('"')))
    is_open = (
        count_quotes_before(offsets) - count_quotes_before(line_starts[line])
    ) % 2 == 1
    is_closed = count_quotes_before(line_starts[line + 1]) > count_quotes_before(
        offsets
    )
    return is_open & is_closed | (data[line_starts[line]] == ord(">"))


def _count_cooccurrences(
    hits: pd.DataFrame, is_strong_hit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, within each hit's text, its word's occurrences and other distinct strong-hit words."""
    text_ids = pd.factorize(hits.row)[0]
    word_ids = pd.factorize(hits.word)[0]
    _, first_indices, pair_ids = np.unique(
        text_ids * len(hits) + word_ids, return_index=True, return_inverse=True
    )
    has_strong_hit = np.bincount(pair_ids, is_strong_hit) > 0
    return (
        np.bincount(pair_ids)[pair_ids],
        np.bincount(text_ids[first_indices], has_strong_hit)[text_ids]
        - has_strong_hit[pair_ids],
    )


def _extract_training_hits(closest: BoundedCache, chunk: pa.RecordBatch) -> Columns:
    hits_by_text = (
        find_hits(closest, chunk["text"])
        .sort_values("edits", kind="stable")
        .groupby("row")
    )
    hits = hits_by_text.head(MAX_TRAINING_HITS_PER_DOCUMENT)
    rows = hits.row.to_numpy()
    return {
        **hits,
        "row": chunk["doc_id"].take(rows),
        "label": chunk["label"].take(rows),
    }


def _compute_hazards(
    rows: np.ndarray, log_odds: np.ndarray, baseline_log_odds: float, num_texts: int
) -> np.ndarray:
    """Return the negative log probability that each text contains no abuse."""
    return np.bincount(rows, np.logaddexp(0, log_odds), num_texts) + np.logaddexp(
        0, baseline_log_odds
    )


def _fit_weights(
    lexicon: Lexicon, hits: pd.DataFrame, num_toxic: int, num_clean: int
) -> ToxicityModel:
    """Fit maximum a posteriori (MAP) weights from the priors and the document labels."""
    labels = hits.label.to_numpy()
    doc_words = hits.drop_duplicates(["row", "word"])
    false_positives = doc_words[
        (doc_words.label == 0) & (doc_words.edits > 0)
    ].drop_duplicates("word")
    look_alikes = np.bincount(false_positives.term, minlength=len(lexicon.spellings))
    clean_lead = (1 - 2 * doc_words.label).groupby(doc_words.word).sum()
    build_model = partial(ToxicityModel, lexicon, clean_lead, look_alikes)
    prior = np.array([*PRIOR_WEIGHTS.values(), PRIOR_UNEXPLAINED_LOG_ODDS])
    features = build_model(prior[:-1], prior[-1]).features(hits, labels)

    # Collapse documents without hits into two extra samples, one per label, weighted by count.
    _, first_indices, rows = np.unique(hits.row, return_index=True, return_inverse=True)
    is_toxic = np.append(labels[first_indices] == 1, [True, False])
    no_hit_counts = [
        num_toxic - is_toxic[:-2].sum(),
        num_clean - (~is_toxic[:-2]).sum(),
    ]
    sample_weights = np.append(np.ones(len(first_indices)), no_hit_counts)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params[:-1]
        hazards = (
            _compute_hazards(rows, log_odds, params[-1], len(sample_weights)) + 1e-12
        )
        probabilities = -np.expm1(-hazards)
        losses = np.where(is_toxic, -np.log(probabilities), hazards)
        hazard_grad = sample_weights * np.where(is_toxic, 1 - 1 / probabilities, 1)
        weight_grad = (hazard_grad[rows] * sigmoid(log_odds)) @ features
        gradient = np.append(weight_grad, hazard_grad.sum() * sigmoid(params[-1]))
        prior_delta = params - prior
        return (
            sample_weights @ losses + PRIOR_STRENGTH * (prior_delta @ prior_delta) / 2,
            gradient + PRIOR_STRENGTH * prior_delta,
        )

    best_params = minimise(objective, prior)
    return build_model(best_params[:-1], best_params[-1])
