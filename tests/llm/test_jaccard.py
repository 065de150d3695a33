from fractions import Fraction
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from tests.helpers import make_df, collect_values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    documents,
    apply_random_edits,
    prose,
    split_on_whitespace,
)
from tickloom.llm import frames
from tickloom.llm.jaccard import drop_near_duplicates, find_similarity_components
from tickloom.llm.set_join import SetSimilarityJoin
from tickloom.llm.set_skipping import SetIndex


def build_set_index(sets, unshared_counts):
    counts = np.array([len(tokens) for tokens in sets])
    return SetIndex(
        np.concatenate([sorted(tokens) for tokens in sets]),
        counts,
        counts + unshared_counts,
    )


def brute_force_components(texts, width, threshold):
    tokenized = [
        [word.encode().lower() for word in split_on_whitespace(text)] for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += neighbors[node]
    return [
        (n, len(shingle_sets[n]), component_ids[n], len(neighbors[n]))
        for n in range(len(shingle_sets))
    ]


@settings(deadline=None, max_examples=150)
@given(st.integers(0, 10**6), st.sampled_from(["0.1", "0.5", "0.8", "0.9", "1"]))
def test_set_index_matches_brute_force(seed, threshold):
    random = Random(seed)
    min_similarity = Fraction(threshold)
    base_sets = [
        set(random.sample(range(1, 70), random.randrange(1, 50))) for _ in range(3)
    ]
    sets = [
        random.choice(base_sets) ^ set(random.sample(range(1, 70), random.randrange(5)))
        or {0}
        for _ in range(25)
    ]
    unshared_counts = [random.choice([0, 0, 1, 3]) for _ in sets]
    index = build_set_index(sets, unshared_counts)
    matches = dict(index.answers(min_similarity))
    for i, a in enumerate(sets):
        expected = [
            j
            for j, b in enumerate(sets)
            if i != j
            and len(a & b)
            >= min_similarity * (len(a | b) + unshared_counts[i] + unshared_counts[j])
        ]
        assert matches[i].tolist() == expected
        first_common_tokens = index.vocabulary[
            index.first_common(i, matches[i], min_similarity)
        ]
        assert first_common_tokens.tolist() == [min(a & sets[j]) for j in expected]


def test_highly_similar_sets_share_one_index_probe():
    index = build_set_index([set(range(200)) - {n} for n in range(50)], 0)
    with patch.object(index, "candidates", wraps=index.candidates) as candidates_spy:
        assert all(len(matches) == 49 for _, matches in index.answers(Fraction("0.9")))
    assert candidates_spy.call_count == 1


def test_position_filter_prunes_candidates():
    sets = [{5, *range(10, 19)}, {5, *range(20, 29)}, {1, 2, 5, *range(30, 37)}]
    assert build_set_index(sets, 0).candidates(0, 0.8).tolist() == [0, 1]


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets", "broadcast_rows"),
    [(3, "0.9", 1024, 10**6), (5, "0.8", 7, -1), (1, "0.5", 20, 10**6)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, block_sets, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    random = Random(width)
    shared_prefix = prose(random, 60)
    cluster_base = prose(random, 150)
    chain = [prose(random, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(random, chain[-1], 2))
    word_lists = [
        *chain,
        *(
            apply_random_edits(random, cluster_base, random.randrange(6))
            for _ in range(70)
        ),
    ]
    word_lists += [
        shared_prefix + prose(random, random.randrange(40)) for _ in range(30)
    ]
    word_lists += [
        RARE_WORDS[:12],
        RARE_WORDS[:11],
        RARE_WORDS[:10],
        ["ONE"],
        ["É"],
        ["é"],
        ["so"] * 99,
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *map(" ".join, word_lists)]
    random.shuffle(texts)
    args = documents(spark, texts), width, float(threshold), block_sets
    result_df = find_similarity_components(*args)
    expected = brute_force_components(texts, width, Fraction(threshold))
    assert sorted(collect_values(result_df, *result_df.columns)) == expected
    deduplicated_ids = collect_values(drop_near_duplicates(*args), "doc_id")
    assert sorted(deduplicated_ids) == [n for n, _, root, _ in expected if n == root]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of sets that each tiled join sends to its tasks."""
    row_counts = []
    original_joined = SetSimilarityJoin._joined

    def spy_joined(join, members, partners, *args, **kwargs):
        row_counts.append(members.select(explode(partners)).count())
        return original_joined(join, members, partners, *args, **kwargs)

    monkeypatch.setattr(SetSimilarityJoin, "_joined", spy_joined)
    return row_counts


def test_deduplicates_large_cluster_without_joining_all_tiles(spark, tile_rows):
    docs = documents(spark, [[*RARE_WORDS[:60], f"own{n}"] for n in range(600)])
    assert collect_values(drop_near_duplicates(docs, block_sets=20), "doc_id") == [0]
    assert sum(tile_rows) <= 2 * 600


def test_tile_rows_scale_linearly_for_cluster_without_equivalent_sets(spark, tile_rows):
    texts = [[f"head{n % 20}", *RARE_WORDS[:60], f"foot{n // 20}"] for n in range(400)]
    docs = documents(spark, texts)
    result_df = find_similarity_components(docs, block_sets=20)
    assert collect_values(result_df, "component_id", "n_links") == [(0, 399)] * 400
    # A set's header and footer groups span at most two blocks each; the group of all sets spans 20.
    small_group_rows, large_group_rows = tile_rows
    assert small_group_rows <= 4 * 400 and large_group_rows == 0
    tile_rows.clear()
    assert collect_values(drop_near_duplicates(docs, block_sets=20), "doc_id") == [0]
    assert sum(tile_rows) <= small_group_rows + 2 * 400


def test_template_variants_link_directly_transitively_or_not_at_all(spark):
    def make_variants(start, num_unique_words):
        template = RARE_WORDS[start : start + 20]
        return [
            [*template, *(f"own{start}x{n}x{i}" for i in range(num_unique_words))]
            for n in range(4)
        ]

    word_lists = [
        *make_variants(0, 2) * 2,
        *make_variants(100, 3),
        RARE_WORDS[100:120],
        *make_variants(200, 3) * 2,
    ]
    texts = list(map(" ".join, word_lists))
    expected = brute_force_components(texts, 1, Fraction("0.8"))
    assert [num_links for *_, num_links in expected] == [7] * 8 + [1] * 4 + [4] + [
        1
    ] * 8
    result_df = find_similarity_components(documents(spark, texts), width=1)
    assert sorted(collect_values(result_df, *result_df.columns)) == expected


def test_keeps_one_row_per_component(spark):
    long_text = " ".join(RARE_WORDS[:99])
    other_text = " ".join(RARE_WORDS[200:299])
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
        (3, other_text),
    ]
    rows += [(7, None), (7, None), (None, "alone")]
    deduplicated = collect_values(
        drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, rows)), "doc_id", "text"
    )
    assert sorted(deduplicated, key=repr) == sorted([rows[1], *rows[4:]], key=repr)
