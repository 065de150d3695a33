"""Tests for the built-in corpus queries and the pipeline, run against the shared test tables."""

import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_df, collect_rows, collect_values
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.llm.test_jaccard import brute_force_components
from tickloom.llm import queries
from tickloom.llm.frames import stored

TABLES = ("documents", "pages", "labels", "benchmark")


def column(data_dir, table, column_name):
    """Return a column's values as a dict keyed by the table's ID (its first column)."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def find_contaminated_doc_ids(data_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    benchmark_items = list(
        map(normalize, column(data_dir, "benchmark", "text").values())
    )
    texts = {
        doc_id: normalize(text)
        for doc_id, text in column(data_dir, "documents", "text").items()
    }
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }


def test_detects_toxicity_in_held_out_documents(spark, tables):
    data_dir = tables.removesuffix("0.01") + "0.1"
    labels = column(data_dir, "labels", "toxic")
    predictions = collect_values(
        queries.toxicity_scores(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 10
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, tables):
    flagged_ids = collect_values(
        queries.benchmark_leaks(spark, tables).filter("contaminated"), "doc_id"
    )
    assert set(flagged_ids) == find_contaminated_doc_ids(tables) != set()


def test_each_pipeline_stage_takes_effect(spark, tiny_tables):
    docs = queries.read(spark, tiny_tables, "documents")
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, tiny_tables))
        ids_by_stage[name] = sorted(collect_values(docs, "doc_id"))

    texts = column(tiny_tables, "documents", "text")
    labels = column(tiny_tables, "labels", "toxic")
    assert {labels[doc_id] for doc_id in labels.keys() - ids_by_stage["toxicity"]} == {
        1
    }
    components = brute_force_components(
        [texts[doc_id] for doc_id in ids_by_stage["toxicity"]], 5, 0.8
    )
    assert ids_by_stage["near_duplicates"] == [
        ids_by_stage["toxicity"][index]
        for index, _, representative, _ in components
        if index == representative
    ]
    contaminated_ids = find_contaminated_doc_ids(tiny_tables)
    assert (
        set(ids_by_stage["decontamination"])
        == set(ids_by_stage["near_duplicates"]) - contaminated_ids
    )
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )
    assert set(collect_values(docs, "shard")) == set(range(queries.NUM_SHARDS))


def test_toxicity_stage_classifies_unlabeled_documents(spark, tables):
    texts = column(tables, "documents", "text")
    labels = column(tables, "labels", "toxic")
    unlabeled_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(-1 - doc_id, texts[doc_id]) for doc_id in labels]
    )
    retained_ids = collect_values(
        corpus_pipeline.drop_toxic(spark, unlabeled_df, tables), "doc_id"
    )
    counts_before = Counter(labels.values())
    counts_after = Counter(labels[-1 - doc_id] for doc_id in retained_ids)
    assert (
        counts_after[0] >= 0.99 * counts_before[0]
        and counts_after[1] <= 0.2 * counts_before[1]
    )


def test_pipeline_runs_on_empty_tables(spark, tiny_tables, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{tiny_tables}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
