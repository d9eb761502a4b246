"""Tests for the CRF against brute-force enumeration, and for the classifier on unseen documents."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm import chain_crf
from meterhouse.llm.chain_crf import ChainCrf
from meterhouse.llm.line_features import FEATURE_NAMES, Lines
from meterhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    add_conflicting_columns,
    documents,
    labels,
    prose,
    words,
)

BOUNDS = np.array([0, 1, 1, 7, 10])


def junk(chance, lines=4):
    """Generate synthetic low-quality text: all caps, symbols, a menu or one repeated word."""
    corrupt = chance.choice(
        [
            lambda tokens: "!! ".join(tokens).upper(),
            lambda tokens: "$#% ".join(tokens),
            lambda tokens: " | ".join(tokens),
            lambda tokens: " ".join(tokens[:1] * len(tokens)),
        ]
    )
    return "\n".join(corrupt(words(chance, 20)) for _ in range(lines))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(n, junk(rng) if n % 4 == 0 else prose(rng)) for n in range(200)]
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (9001, 1),
        (9002, None),
        (None, 0),
    ]
    return fit_quality_model(
        add_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)),
        labels(spark, label_rows),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(10, 2))
    weights = rng.normal(size=(3, 2))
    crf = ChainCrf(weights, 0.3, rng.normal(size=(2, 2)))
    expected = []
    for start, end in pairwise(BOUNDS):
        padded = np.pad(features[start:end], ((1, 1), (0, 0)))
        raw = [0.3 + (weights * padded[n : n + 3]).sum() for n in range(end - start)]
        log_odds = chain_crf.MAX_LOG_ODDS * np.tanh(
            np.divide(raw, chain_crf.MAX_LOG_ODDS)
        )
        paths = np.array(list(product([0, 1], repeat=end - start)), int)
        scores = paths @ log_odds + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(
            axis=1
        )
        expected.extend(np.exp(scores) @ paths / np.exp(scores).sum())
    assert crf.marginals(features, BOUNDS) == pytest.approx(expected)


def test_likelihood_gradient_matches_finite_differences(monkeypatch):
    rng = np.random.default_rng(2)

    def check_gradient(objective, start):
        point = rng.normal(size=len(start))
        numerical_gradient = [
            (objective(point + step)[0] - objective(point - step)[0]) / 2e-6
            for step in 1e-6 * np.eye(len(point))
        ]
        assert objective(point)[1] == pytest.approx(numerical_gradient, abs=1e-5)
        return point

    monkeypatch.setattr(chain_crf, "minimise", check_gradient)
    assert (
        ChainCrf.fit(rng.normal(size=(10, 2)), rng.integers(0, 2, 10), BOUNDS).bias != 0
    )


def test_line_features_count_characters_and_skip_blank_lines():
    lines = Lines.of(pa.array(["go go on.\n \nÉÉ 12", "", None, "a b c a b c"]))
    features = dict(zip(FEATURE_NAMES, lines.features.T))
    assert lines.bounds.tolist() == [0, 2, 2, 2, 3]
    assert (lines.numbers.tolist(), lines.sizes.tolist()) == ([0, 2, 0], [10, 6, 12])
    assert features["digits"] == pytest.approx([0, 2 / 6, 0])
    assert features["stuttered_words"] == pytest.approx([1 / 3, 0, 0])
    assert features["phrases_repeated_in_text"] == pytest.approx([0, 0, 1 / 6])
    assert features["ends_sentence"].tolist() == [1, 0, 0]


def test_classifies_unseen_documents(model):
    rng = random.Random(3)
    good, bad = (
        model.judge(pa.array([generate(rng) for _ in range(50)]))
        for generate in (prose, junk)
    )
    assert good["quality"].min() > 0.8
    assert bad["quality"].max() < 0.2


def test_mixed_document_score_is_fraction_of_good_characters(model):
    rng = random.Random(4)
    good, bad = prose(rng, 9), junk(rng, 3)
    scored = model.judge(pa.array([f"{good}\n{bad}"]))
    assert [line["good"] > 0.5 for line in scored["lines"][0].as_py()] == [True] * 9 + [
        False
    ] * 3
    assert scored["quality"][0] == pytest.approx(len(good) / len(good + bad), abs=0.06)


def test_ambiguous_line_score_depends_on_adjacent_lines(model):
    rng = random.Random(5)
    ambiguous = "kale | mino pura of seti"
    texts = [
        f"{generate(rng, 2)}\n{ambiguous}\n{generate(rng, 2)}"
        for generate in (prose, junk)
    ]
    scored = model.judge(pa.array(texts))["lines"].tolist()
    score_in_prose, score_in_junk = (lines[2]["good"] for lines in scored)
    assert score_in_prose > score_in_junk + 0.3


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    good = prose(random.Random(6))
    rows = [
        *EDGE_CASE_ROWS,
        (1, good),
        (2, good),
        (3, "x\n" * 300_000),
        (4, "y" * 3_000_000),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    scored = score_quality(docs, model).collect()
    for row in scored:
        assert 0 <= row.quality <= 1
        assert (row.quality == 0 and row.lines == []) == (not (row.text or "").strip())
        if row.text == good:
            assert row.quality == pytest.approx(
                model.judge(pa.array([good]))["quality"][0]
            )
    assert_preserves_columns(docs, scored, "quality", "lines")


def test_drop_low_quality_keeps_good_rows_unchanged(spark, model):
    rng = random.Random(7)
    docs = add_conflicting_columns(
        documents(spark, [*[(1, prose(rng))] * 2, (2, junk(rng)), (3, None)])
    )
    assert collect_multiset(drop_low_quality(docs, model, 0.3)) == collect_multiset(
        docs.filter("doc_id = 1")
    )


def test_model_without_labels_returns_neutral_score(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_quality_model(empty_df, labels(spark, []))
    assert untrained_model.judge(pa.array(["any\ntext"]))["quality"] == pytest.approx(
        [0.5]
    )
    assert score_quality(empty_df, untrained_model).collect() == []
