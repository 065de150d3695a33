from random import Random

import pytest

from tests.helpers import make_df, collect_values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    split_on_whitespace,
)
from tickloom.llm.line_windows import remove_repeated_windows


def naive_remove_repeated_windows(texts, size):
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if split_on_whitespace(line)
        ]
        for indices in zip(*(non_blank_indices[offset:] for offset in range(size))):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


@pytest.mark.parametrize("size", [1, 3])
def test_window_removal_matches_sequential_reference(spark, size):
    random = Random(size)
    lines = ["", " ", "menu", "menu ", "home", "ab", "a", "b", "Ø\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(random.choices(lines, k=random.randrange(25))) for _ in range(80)),
    ]
    result_df = remove_repeated_windows(documents(spark, texts), size).orderBy("doc_id")
    assert collect_values(result_df, "text", "n_removed_lines") == list(
        naive_remove_repeated_windows(texts, size)
    )


def test_merges_overlapping_and_adjacent_windows_into_spans(spark):
    texts = ["a\nb\nc\nd", "x\ny\nz", "a\nb\nc\nd\nx\ny\nz\nown\nb\n\nc\nd"]
    last_doc_df = remove_repeated_windows(documents(spark, texts)).filter("doc_id = 2")
    expected_spans = [{"first": 0, "last": 6}, {"first": 8, "last": 11}]
    assert collect_values(last_doc_df, "text", "removed_spans") == [
        ("own", expected_spans)
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, "a\nb\nc") for doc_id in (1, None, None, 1)]
    )
    actual = collect_values(
        remove_repeated_windows(docs).orderBy("doc_id"), "doc_id", "text"
    )
    assert actual == [(None, "a\nb\nc")] * 2 + [(1, "")] * 2
