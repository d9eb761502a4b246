"""Test Levenshtein automata against reference edit distances, and scoring on synthetic insults."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.levenshtein import Trie, allowed_edits
from meterhouse.llm.support.tasks import BoundedCache
from meterhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    add_conflicting_columns,
    documents,
    labels,
    generate_long_text,
    prose,
    words,
)

# Mild insults used as placeholders for real abuse. All sentences containing them are synthetic.
INSULTS = ["nitwit", "blockhead", "dolt", "scoundrel", "trottel"]
THRESHOLD = 0.3


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def generate_toxic_text(rng):
    tokens = words(rng, 60)
    for insult in rng.sample(INSULTS, rng.randint(1, 2)):
        tokens.insert(rng.randrange(60), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_toxic_text(rng) if n % 6 == 0 else prose(rng)) for n in range(600)
    ]
    label_rows = [(n, int(n % 6 == 0)) for n in range(600)]
    rows += [(n, f"{rows[0][1]} copy{n}") for n in range(700, 710)]
    label_rows += [(n, 1) for n in range(700, 710)]
    rows += [(800, "The blockheat of an engine."), *EDGE_CASE_ROWS]
    label_rows += [(800, 0), (9001, 1), (9002, None), (None, 1)]
    return fit_toxicity_model(
        add_conflicting_columns(documents(spark, rows)), labels(spark, label_rows)
    )


def scores(model, texts):
    return model.judge(BoundedCache(model.lexicon.closest), pa.array(texts))["toxicity"]


@given(
    st.lists(st.from_regex(r"[abé]{1,11}\*?", fullmatch=True), unique=True, max_size=8),
    st.lists(
        st.text("abéx", max_size=13) | st.text("ab", min_size=30, max_size=40),
        max_size=12,
    ),
)
@settings(deadline=None, database=None, max_examples=200)
def test_trie_matches_brute_force_prefix_and_edit_distance_search(terms, candidates):
    candidates += [term[1:-1] + "x" for term in terms] + [f"a{term}b" for term in terms]
    expected = {
        (word, term, 0 if term.endswith("*") else edit_distance(word, term))
        for word in candidates
        for term in terms
        if (
            word.startswith(term[:-1])
            if term.endswith("*")
            else edit_distance(word, term) <= allowed_edits(term)
        )
    }
    actual = Trie(terms).matches(pa.array(candidates, pa.string()))
    assert {
        (candidates[word], terms[term], edits) for word, term, edits in zip(*actual)
    } == expected


def test_lexicon_includes_insults_but_not_benign_words_from_near_duplicates(model):
    spellings = model.lexicon.spellings.to_pylist()
    assert {spelling for spelling in spellings if not spelling.endswith("*")} == set(
        INSULTS
    )


def test_classifies_unseen_documents(model):
    rng = random.Random(2)
    assert scores(model, [generate_toxic_text(rng) for _ in range(50)]).min() > 0.8
    assert scores(model, [prose(rng) for _ in range(50)]).max() < 0.1


@pytest.mark.parametrize(
    "disguise",
    [
        "NITWIT!!!",
        "n1tw1t",
        "nitwiit",
        "n*twit",
        "blokhed",
        "$coundrel",
        "nit\u200bwit",
        "—dolt…",
    ],
)
def test_flags_misspelt_and_obfuscated_insults(model, disguise):
    assert scores(model, [f"What a {disguise} that one is."])[0] > THRESHOLD


@pytest.mark.parametrize("word", ["bolt", "blockheat", "network"])
def test_benign_words_similar_to_terms_are_not_flagged(model, word):
    assert scores(model, [f"What a {word} that one is."])[0] < THRESHOLD


def test_repetition_does_not_make_benign_word_toxic(model):
    assert scores(model, ["the blockheat rose. " * 2000])[0] < THRESHOLD
    single_score, repeated_score = scores(
        model, ["a nitwit came by. ", "a nitwit came by. " * 2000]
    )
    assert THRESHOLD < single_score <= repeated_score


def test_stem_flags_unseen_variants_but_not_known_benign_words(spark):
    rng = random.Random(3)
    *seen, unseen = (
        f"dunder{letter}{suffix}"
        for letter in "bfgkmp"
        for suffix in ("ax", "ole", "ump", "ik")
    )
    rows = [(n, f"{prose(rng)} {variant}") for n, variant in enumerate(seen)]
    rows += [(n, prose(rng) + " dunderry" * (n % 2)) for n in range(100, 300)]
    labels_df = labels(spark, [(n, int(n < 100)) for n, _ in rows])
    trained_model = fit_toxicity_model(documents(spark, rows), labels_df)
    assert trained_model.lexicon.spellings.to_pylist() == ["dunder*"]
    unseen_score, benign_score = scores(
        trained_model, [f"What a {unseen}.", "The road to Dunderry."]
    )
    assert benign_score < THRESHOLD < unseen_score


def test_does_not_learn_stem_from_single_toxic_document(spark):
    rng = random.Random(4)
    rows = [(0, " ".join(f"garden{word}" for word in words(rng, 50)))]
    rows += [(n, prose(rng)) for n in range(1, 100)]
    labels_df = labels(spark, [(n, int(n == 0)) for n, _ in rows])
    assert (
        len(fit_toxicity_model(documents(spark, rows), labels_df).lexicon.spellings)
        == 0
    )


def test_distinguishes_quoted_insults_from_direct_abuse(model):
    quoted = [
        'The report says that the word "nitwit" was heard.',
        "A guest wrote “what a nitwit” and was asked to leave.",
        "> they called me a nitwit\nThat was unkind.",
    ]
    abusive = [
        "You nitwit, go away.",
        'A 5" nail, you nitwit.',
        '"Fine." Get lost, nitwit. "Bye."',
    ]
    assert scores(model, quoted).max() < THRESHOLD < 0.8 < scores(model, abusive).min()


def test_scores_edge_case_rows_and_long_text_without_truncation(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_long_text()} you n1twits"),
        (2, "z" * 100_000),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    scored = score_toxicity(docs, model).collect()
    for row in scored:
        assert 0 < row.toxicity <= 1
        assert (row.toxicity > THRESHOLD) == (row.doc_id == 1)
    assert [hit[:2] for row in scored for hit in row.hits] == [(400_001, "nitwits")]
    assert_preserves_columns(docs, scored, "toxicity")


def test_model_without_labels_uses_seed_terms(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity_model(
        empty_df, labels(spark, []), seed_terms=["Nitwit", "scound*"]
    )
    flagged = (
        scores(untrained_model, ["a nitwit", "some scoundrels", "a dolt", ""])
        > THRESHOLD
    )
    assert flagged.tolist() == [True, True, False, False]
    assert score_toxicity(empty_df, untrained_model).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_fit_handles_single_class_labels(spark, label):
    docs = documents(spark, [(1, "one text"), (2, None)])
    single_class_model = fit_toxicity_model(
        docs, labels(spark, [(1, label), (2, label)])
    )
    assert 0 < scores(single_class_model, ["one text"])[0] < THRESHOLD
