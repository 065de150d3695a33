"""Toxicity model tests. The insults are made-up words."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tickloom.llm import toxicity
from tickloom.llm.crf import fit_tagger, forward_backward
from tickloom.llm.frames import stored
from tickloom.llm.words import TokenizedTexts

INSULTS = ["zorblat", "quaxhead", "vexwit", "jörkle"]


def insulting(random, length):
    words = prose(random, length)
    for _ in range(2 + length // 50):
        words.insert(random.randrange(len(words)), random.choice(INSULTS))
    return words


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    texts = [
        (insulting if n % 5 == 0 else prose)(random, random.randrange(10, 300))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return toxicity.fit(
        documents(spark, texts), make_df(spark, "doc_id long, toxic int", labels)
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.5, 7.0])
def test_marginals_match_brute_force_enumeration(coupling):
    bounds = np.array([0, 0, 1, 9, 9, 20])
    emissions = np.random.default_rng(1).normal(-2, 4, 20)
    forward, marginals = forward_backward(emissions, coupling, bounds)
    for start, stop in zip(bounds, bounds[1:]):
        tag_sequences = np.array(list(product([0, 1], repeat=stop - start)))
        adjacent_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(
            tag_sequences @ emissions[start:stop] + coupling * adjacent_pairs
        )
        assert marginals[start:stop] == pytest.approx(
            weights @ tag_sequences / weights.sum()
        )
        assert np.prod(1 + forward[start:stop]) == pytest.approx(weights.sum())


def test_tagger_learns_positive_coupling_from_consecutive_tags():
    words = TokenizedTexts(pa.array(["la " * 40] * 30))
    starts = np.random.default_rng(0).integers(0, 32, 30)
    tags = np.concatenate(
        [np.isin(range(40), range(start, start + 8)) for start in starts]
    )
    assert fit_tagger([words], [tags], steps=50).coupling > 3


def test_classifies_unseen_documents(spark, model):
    random = Random(1)
    texts = [
        (insulting if n % 2 else prose)(random, random.randrange(5, 900))
        for n in range(100)
    ]
    scores = collect_values(toxicity.score(documents(spark, texts), model), "score")
    assert [score >= 0.3 for score in scores] == [False, True] * 50


def test_span_offsets_locate_insults_at_end_of_long_text(spark, model):
    text = (
        "\U0001f600 İ "
        + " ".join(prose(Random(2), 150_000))
        + " You JÖRKLE, a (zorblat) and vexwit"
    )
    docs = documents(spark, [None, "", text])
    (null_score, null_spans), (empty_score, _), (toxic_score, spans) = collect_values(
        toxicity.score(docs, model), "score", "spans"
    )
    assert 0 <= null_score == empty_score < 0.3 <= toxic_score <= 1 and null_spans == []
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "JÖRKLE",
        "zorblat",
        "vexwit",
    ]
    assert collect_values(toxicity.drop_toxic(docs, model, 0.3), "doc_id") == [0, 1]


def test_drop_toxic_matches_scores_without_shuffle(spark, model):
    random = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *((insulting if n % 2 else prose)(random, 60) for n in range(40)),
    ]
    base_df = documents(spark, texts)
    docs = stored(base_df.union(base_df))
    scores = dict(collect_values(toxicity.score(docs, model), "doc_id", "score"))
    filtered_df = toxicity.drop_toxic(docs, model, 0.3)
    expected = [row for row in collect_rows(docs) if scores[row["doc_id"]] < 0.3]
    assert len(expected) == 2 * (len(texts) - 20)
    assert_same_rows(filtered_df, expected)
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    random, texts, labels = Random(3), [], []
    for n in range(200):
        prefix, suffix = (" ".join(prose(random, 10)) for _ in range(2))
        phrase = ["soggy turnip", "soggy", "turnip"][n % 3]
        spans = [{"start": len(prefix) + 1, "end": len(prefix) + 13}] * (n % 3 == 0)
        texts.append(f"{prefix} {phrase} {suffix}")
        labels.append((n, len(spans), spans))
    schema = "doc_id long, toxic int, spans array<struct<start:int, end:int>>"
    model = toxicity.fit(documents(spark, texts), make_df(spark, schema, labels))
    scored_df = toxicity.score(
        documents(spark, ["a soggy turnip is", "a turnip is soggy and"]), model
    )
    assert collect_values(scored_df, "spans") == [[{"start": 2, "end": 14}], []]


def test_scores_are_low_without_toxic_training_examples(spark):
    docs = documents(spark, ["some words", None])
    for labels in ([], [(0, 0)]):
        model = toxicity.fit(docs, make_df(spark, "doc_id long, toxic int", labels))
        assert max(collect_values(toxicity.score(docs, model), "score")) < 0.05
