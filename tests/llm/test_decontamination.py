from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import make_df, collect_rows, collect_values
from tests.llm.corpus import (
    COMMON_WORDS,
    RARE_WORDS,
    documents,
    apply_random_edits,
    prose,
)
from tickloom.llm import latent
from tickloom.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from tickloom.llm.words import TokenizedTexts

BENCHMARK_SCHEMA = "item_id long, text string"


def naive_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = list(row)
        for j, right_word in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_bit_vector_lcs_matches_dynamic_programming(left, right):
    assert lcs_length(left, right) == naive_lcs_length(left, right)


def test_distributed_svd_matches_dense_svd(spark):
    random = np.random.default_rng(0)
    terms = random.integers(1, 13, (400, 32)) + 12 * random.integers(0, 5, (400, 1))
    idf = np.append(0, random.uniform(1, 3, latent.TERMS - 1)).astype(np.float32)
    dense = np.array([np.bincount(row, minlength=61) * idf[:61] for row in terms])[
        :, 1:
    ]
    _, expected_values, expected_vectors = np.linalg.svd(
        2 * dense / np.linalg.norm(dense, axis=1, keepdims=True)
    )

    table = pa.table(
        {
            "terms": latent.to_arrow_lists(terms.astype(np.int32)),
            "weight": np.full(400, 2.0),
        }
    )
    passages_df = spark.createDataFrame(table).repartition(3)
    singular_values, basis = latent.randomized_svd(
        passages_df, idf, np.arange(1, 61), rank=5, power_steps=2
    )
    assert singular_values == pytest.approx(expected_values[:5], rel=1e-3)
    assert np.linalg.norm(expected_vectors[:5] @ basis, axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    svd_calls = []
    original_svd = latent.randomized_svd

    def spy_svd(passages, idf, vocabulary, rank):
        values, vectors = original_svd(passages, idf, vocabulary, rank)
        svd_calls.append((idf, vocabulary, values))
        return values, vectors

    monkeypatch.setattr(latent, "randomized_svd", spy_svd)
    random = Random(3)
    item = " ".join(RARE_WORDS[:32])
    texts = [
        " ".join(random.choices(RARE_WORDS[n : n + 3], k=40_000 + n)) for n in range(31)
    ]
    texts += [
        " ".join(random.choices(RARE_WORDS[:60], k=300_000)),
        RARE_WORDS[5],
        "",
        None,
    ]
    find_leaks(
        documents(spark, texts).repartition(3),
        make_df(spark, BENCHMARK_SCHEMA, [(1, item)]),
    )
    ((idf, vocabulary, singular_values),) = svd_calls

    def to_normalized_tfidf(terms):
        counts = np.column_stack([(terms == term).sum(axis=1) for term in vocabulary])
        return counts * idf[vocabulary] / latent.tfidf_norms(terms, idf)[:, None]

    benchmark, corpus = (
        latent.Passages(TokenizedTexts(pa.array(batch))) for batch in ([item], texts)
    )
    weighted = to_normalized_tfidf(corpus.terms()) / np.sqrt(len(corpus.halves))
    dense = np.vstack([to_normalized_tfidf(benchmark.terms()), weighted])
    assert singular_values == pytest.approx(
        np.linalg.svd(dense, compute_uv=False), rel=1e-4
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(rank=48, block_bytes=40_000)]
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, search):
    random = Random(1)
    items = [prose(random, random.randrange(15, 90)) for _ in range(250)]
    perturbations = [
        lambda words: words,
        lambda words: [f"{word.upper()}," for word in words],
        lambda words: apply_random_edits(random, words, len(words) // 5),
        lambda words: words[len(words) // 3 :] + words[: len(words) // 3],
    ]
    texts = [
        prose(random, random.randrange(300))
        + perturbations[n % 4](item)
        + prose(random, n % 50)
        for n, item in enumerate(items[:200])
    ]
    texts += [prose(random, 400) for _ in range(150)] + [
        random.choices(COMMON_WORDS, k=900)
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    item_by_doc = dict(
        collect_values(
            find_leaks(documents(spark, texts), benchmark_df, search),
            "doc_id",
            "item_id",
        )
    )
    assert all(item_by_doc[n] == n for n in range(200) if n % 4 < 2)
    assert sum(item_by_doc[n] == n for n in range(200) if n % 4 >= 2) >= 95
    assert all(item_by_doc[n] is None for n in range(200, len(texts)))


def test_locates_leak_at_end_of_long_document(spark):
    random = Random(2)
    long_item = prose(random, 600)
    filler = "é " + " ".join(prose(random, 120_000))
    items = [
        (7, " ".join(long_item)),
        (4, " ".join(long_item)),
        (1, None),
        (2, ""),
        (3, "the of"),
    ]
    docs = documents(spark, [filler, [filler, *long_item[200:290]], None, "the of"])
    leak, *clean_rows = collect_rows(
        find_leaks(docs, make_df(spark, BENCHMARK_SCHEMA, items)).orderBy(
            "n_items", ascending=False
        )
    )
    assert (leak["doc_id"], leak["item_id"], leak["n_items"], leak["lcs_share"]) == (
        1,
        4,
        2,
        1,
    )
    assert len(filler) - 100 < leak["start"] < leak["end"]
    assert [row["contaminated"] for row in clean_rows] == [False] * 3


def test_weak_match_is_contaminated_only_when_answer_is_present(spark):
    question = RARE_WORDS[:30]
    reordered = question[15:] + question[:15]
    docs = documents(
        spark, [[*reordered, "forty", "two"], [*reordered, "forty", "one"], "forty two"]
    )
    benchmark_df = make_df(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(None, " ".join(question), "Forty-two")],
    )
    assert sorted(collect_values(drop_contaminated(docs, benchmark_df), "doc_id")) == [
        1,
        2,
    ]
