from collections import Counter, defaultdict
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    setting,
    collect_values,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tickloom.llm.frames import stored
from tickloom.llm.mixing import MixtureConfig, draw, mix, solve_exponent

TOKENS = np.array([100.0, 1000.0, 50_000.0])
SOURCES = np.array([3.0, 2.0, 1.0])


def weights(config):
    unnormalized = np.repeat(TOKENS, SOURCES.astype(int)) ** solve_exponent(
        TOKENS, SOURCES, config
    )
    return unnormalized / unnormalized.sum()


@pytest.fixture(scope="module")
def docs(spark):
    random = Random(0)
    sources = ["hot"] * 600 + ["books"] * 90 + [None] * 60
    rows = [
        (n, "word " * random.randrange(40), "en", source)
        for n, source in enumerate(sources)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def test_exponent_meets_target_entropy():
    source_weights = weights(MixtureConfig(target_entropy=0.7, max_epochs=1000))
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.7 * np.log(6))


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        MixtureConfig(target_entropy=1, max_epochs=3, budget_share=0.5)
    )
    assert source_weights[0] * 0.5 * (TOKENS @ SOURCES) / TOKENS[0] == pytest.approx(3)


def test_sources_above_target_entropy_are_not_reweighted():
    assert solve_exponent(TOKENS, SOURCES, MixtureConfig(target_entropy=0.05)) == 1
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(budget_share=5)


def test_token_quotas_are_filled_by_epochs_of_shuffled_blocks(docs, many_partitions):
    token_counts = {
        row["doc_id"]: row["text"].count(" ") + 1 for row in collect_rows(docs)
    }
    doc_counts = Counter(collect_values(docs, "source"))
    rows_by_source = defaultdict(list)
    for row in collect_rows(
        draw(docs, MixtureConfig(block_documents=8)).orderBy("token_offset")
    ):
        rows_by_source[row["source"]].append(row)
    assert sum(rows[0]["weight"] for rows in rows_by_source.values()) == pytest.approx(
        1
    )

    for source, rows in rows_by_source.items():
        *offsets, total = accumulate(
            (token_counts[row["doc_id"]] for row in rows), initial=0
        )
        assert [row["token_offset"] for row in rows] == offsets
        assert abs(total - rows[0]["weight"] * sum(token_counts.values())) <= 21
        epochs = [list(epoch) for _, epoch in groupby(rows, lambda row: row["epoch"])]
        block_orders = [
            tuple(block for block, _ in groupby(row["block"] for row in epoch))
            for epoch in epochs
        ]
        assert all(len(epoch) == doc_counts[source] for epoch in epochs[:-1])
        assert all(
            len({row["doc_id"] for row in epoch}) == len(epoch) for epoch in epochs
        )
        assert all(len(set(order)) == len(order) for order in block_orders)
        assert (
            len(set(block_orders))
            == len(block_orders)
            == {"hot": 1, "books": 3, None: 4}[source]
        )


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    config = MixtureConfig(budget_share=0.5, max_epochs=1)
    baseline = collect_rows(mix(docs, config))
    assert_same_rows(mix(docs.repartition(5), config), baseline)
    reseeded_ids = collect_values(
        mix(docs, MixtureConfig(budget_share=0.5, max_epochs=1, seed=1)), "doc_id"
    )
    assert len(reseeded_ids) == len(set(reseeded_ids)) and set(reseeded_ids) != {
        row["doc_id"] for row in baseline
    }


@pytest.mark.parametrize(
    "recipe",
    [
        MixtureConfig(block_documents=8),
        MixtureConfig(budget_share=0.002, max_epochs=1, seed=3),
    ],
    ids=["several epochs", "hardly a document"],
)
def test_mix_repeats_each_row_by_its_sample_count(spark, docs, recipe):
    edge_case_rows = [
        (None, "a b", "en", None),
        (None, None, None, "hot"),
        *[(7, "c", "de", "books")] * 2,
    ]
    docs = docs.union(make_df(spark, DOCUMENTS_SCHEMA, edge_case_rows))
    sample_counts = Counter(collect_values(draw(docs, recipe), "doc_id", "source"))
    expected = [
        row
        for row in collect_rows(docs)
        for _ in range(sample_counts[row["doc_id"], row["source"]])
    ]
    assert_same_rows(mix(docs, recipe), expected)


def test_mix_does_not_shuffle_documents(spark, docs):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "partitioning" not in get_physical_plan(mix(stored(docs)))
