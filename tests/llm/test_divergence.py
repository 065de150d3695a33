from collections import Counter
from math import log2, sqrt
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.helpers import make_df, get_physical_plan, collect_values
from tests.llm.corpus import (
    COMMON_WORDS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    documents,
    prose,
    split_on_whitespace,
)
from tickloom.llm.divergence import fit_profiles, jensen_shannon_distance, judge

GERMAN_WORDS = ["der", "die", "und", "für", "das", "mit", "ist", "von"]


@pytest.fixture(scope="module")
def profiles(spark):
    random = Random(0)
    languages = [("en", COMMON_WORDS), (None, GERMAN_WORDS)] * 15
    rows = [
        (0, " ".join(prose(random, 300, common)), lang) for lang, common in languages
    ]
    return fit_profiles(
        make_df(
            spark, DOCUMENTS_SCHEMA, [*rows, (1, "### " * 999, "en"), (2, " ", "fr")]
        ),
        8,
    )


def plain_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_counts_match_python_reference(spark, profiles):
    random = Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "A\t", "\n", " \n", "é#\r"]
    text_at_threshold = " ".join([*"abcde", *RARE_WORDS[:40], *"abcde"])
    texts = [
        "".join(random.choices(fragments, k=random.randrange(90))) for _ in range(100)
    ]
    texts += [*EDGE_CASE_TEXTS, text_at_threshold, "so " * 30_000]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = judge(documents(spark, texts), profiles)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_values(result_df, *columns) == list(map(plain_counts, texts))


def test_profiles_exclude_low_quality_documents(profiles):
    assert {p.lang: p.words for p in profiles} == {
        "en": sorted(COMMON_WORDS),
        "und": sorted(GERMAN_WORDS),
    }
    assert all(
        p.class_shares[-1] == 0 and sum(p.word_shares) == pytest.approx(1)
        for p in profiles
    )


def test_keeps_prose_and_rejects_low_quality_text_unless_too_short_to_classify(
    spark, profiles
):
    random = Random(2)
    cases = [
        (prose(random, 300), True),
        (prose(random, 300, GERMAN_WORDS), True),
        (
            [
                f"{word} ###" if n % 4 == 0 else word
                for n, word in enumerate(prose(random, 300))
            ],
            False,
        ),
        (random.sample(RARE_WORDS, 300), False),
        (random.sample(RARE_WORDS, 30), True),
        ([word.upper() for word in random.sample(RARE_WORDS, 12)], True),
    ]
    result_df = judge(documents(spark, [text for text, _ in cases]), profiles)
    assert collect_values(result_df, "base_failed", "kept") == [
        (False, is_kept) for _, is_kept in cases
    ]
    assert collect_values(result_df, "nearest_lang")[:2] == ["en", "und"]


def test_falls_back_to_base_rules_without_profiles(spark):
    result_df = judge(documents(spark, [RARE_WORDS[:99], None]), [])
    assert collect_values(result_df, "kept", "char_distance") == [
        (True, None),
        (False, None),
    ]


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(*probabilities):
        return -sum(p * log2(p) for p in probabilities)

    pairs = [([2, 2], [0.5, 0.5]), ([5, 0], [0.0, 1.0]), ([3, 1], [0.5, 0.5])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(*map(lit, pair)) for pair in pairs))
        .first()
    )
    partial_overlap_distance = sqrt(
        entropy(0.625, 0.375) - (entropy(0.75, 0.25) + 1) / 2
    )
    assert list(distances) == pytest.approx([0, 1, partial_overlap_distance])
