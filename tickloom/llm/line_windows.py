"""Deduplication of repeated line sequences, such as menus, footers and licence blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.frames import (
    WORD,
    indices,
    null_safe_join,
    bind_once,
    stored,
    total,
    unpack_row_struct,
    with_min_per_duplicate_key,
)

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]


def remove_repeated_windows(docs: DataFrame, window: int = 3) -> DataFrame:
    """Keep only the first occurrence of every ``window`` consecutive lines in the corpus.

    Lines are split on ``\\n`` and compared exactly, using a 128-bit hash. Windows overlap and skip
    blank lines. Occurrences are ordered by ``doc_id`` (nulls first), then by line number. All lines
    covered by a later occurrence are removed, including any blank lines inside it.

    Returns every input row with the deduplicated ``text``, and adds ``removed_spans`` (merged
    spans, as zero-based ``first`` and ``last`` line numbers in the original) and
    ``n_removed_lines``. Texts that are null, empty or shorter than a window are unchanged. Rows with
    the same id and text are treated as one document and get the same result; different texts with
    the same id are ordered by their hash.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_key"), struct("*").alias("row")
    )
    text = col("row.text")
    windows = stored(
        keyed_docs.select(
            *_DOCUMENT_KEY_COLUMNS, inline(_hash_line_windows(text, window))
        )
    )
    occurrences = windows.withColumn("place", struct(*_DOCUMENT_KEY_COLUMNS, "first"))
    duplicate_spans = (
        with_min_per_duplicate_key(occurrences, ["hash", "check"], "place", "earliest")
        .filter(col("place") != col("earliest"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set(struct("first", "last"))).alias("spans"))
        .withColumn("spans", bind_once(col("spans"), _merge_spans))
    )
    spans = coalesce("spans", array())
    return unpack_row_struct(
        null_safe_join(keyed_docs, duplicate_spans, _DOCUMENT_KEY_COLUMNS, "left"),
        {
            "text": when(size(spans) > 0, _remove_line_spans(text, spans)).otherwise(
                text
            ),
            "removed_spans": spans,
            "n_removed_lines": total(
                transform(spans, lambda s: s["last"] - s["first"] + 1)
            ),
        },
    )


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return two hashes and the first and last line numbers for each window."""
    numbered_lines = transform(
        split(text, "\n"), lambda line, i: struct(line.alias("line"), i.alias("number"))
    )

    def hash_window(lines: Column, i: Column) -> Column:
        window_lines = [lines[i + offset]["line"] for offset in range(window_size)]
        return struct(
            xxhash64(*window_lines).alias("hash"),
            xxhash64(lit(window_size), *reversed(window_lines)).alias("check"),
            lines[i]["number"].alias("first"),
            lines[i + window_size - 1]["number"].alias("last"),
        )

    return bind_once(
        F.filter(numbered_lines, lambda entry: entry["line"].rlike(WORD)),
        lambda lines: transform(
            indices(size(lines) - window_size + 1), lambda i: hash_window(lines, i)
        ),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_after(i: Column) -> Column:
        return coalesce(
            get(spans, i + 1)["first"] > get(spans, i)["last"] + 1, lit(True)
        )

    return zip_with(
        F.filter(spans, lambda _, i: has_gap_after(i - 1)),
        F.filter(spans, lambda _, i: has_gap_after(i)),
        lambda head, tail: struct(
            head["first"].alias("first"), tail["last"].alias("last")
        ),
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Return the text without the lines covered by ``spans``."""

    def segment_before_span(lines: Column, i: Column) -> Column:
        start = coalesce(get(spans, i - 1)["last"] + 1, lit(0))
        stop = coalesce(get(spans, i)["first"], size(lines))
        return F.slice(lines, start + 1, stop - start)

    retained_segments = bind_once(
        split(text, "\n"),
        lambda lines: transform(
            indices(size(spans) + 1), lambda i: segment_before_span(lines, i)
        ),
    )
    return array_join(flatten(retained_segments), "\n")
