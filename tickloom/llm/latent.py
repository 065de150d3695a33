"""TF-IDF passage vectors and their latent space, computed with a distributed randomised SVD.

A passage is a sliding window of 32 hashed terms with a stride of 16 words, padded with term 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import valid_text
from tickloom.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    split_batches,
    concat_ranges,
)

TERMS = 1 << 20
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_PASSAGES_AT_ONCE = 1 << 13
_SLICE_VALUES = 1 << 14
_TASKS_PER_SUM = 1024


class Passages:
    """Texts split into 16-term ``halves``. Passage ``i`` is half ``first[i]`` plus the next one."""

    def __init__(self, words: TokenizedTexts) -> None:
        half_counts = np.where(
            words.counts > 0, np.maximum(-(-words.counts // STRIDE), 2), 0
        )
        offsets = counts_to_offsets(half_counts)
        self.halves = np.zeros((offsets[-1], STRIDE), np.int32)
        self.halves.ravel()[concat_ranges(offsets[:-1] * STRIDE, words.counts)] = (
            hashes_to_terms(words.hashes)
        )
        passage_counts = np.maximum(half_counts - 1, 0)
        self.first = concat_ranges(offsets[:-1], passage_counts)
        self.texts = np.repeat(np.arange(len(half_counts)), passage_counts)
        self.first_words = words.bounds[self.texts] + STRIDE * concat_ranges(
            0, passage_counts
        )

    def terms(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the selected passages as rows of term ids."""
        return np.hstack(
            [self.halves[self.first[selection]], self.halves[self.first[selection] + 1]]
        )


@dataclass(frozen=True)
class IdfWeights:
    """Per-term IDF over 16-word segments. ``stretches`` is the total number of segments."""

    idf: np.ndarray
    stretches: int


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids, starting at 1."""
    return np.maximum(hashes & np.uint64(TERMS - 1), 1).astype(np.int32)


def tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row's TF-IDF vector.

    The k-th repeat of a term adds 2k + 1 times its squared weight to the squared norm.
    """
    sorted_terms = np.sort(terms, axis=1).ravel()
    squared_weights = idf.take(sorted_terms) ** 2
    repeats = np.flatnonzero(sorted_terms[1:] == sorted_terms[:-1]) + 1
    repeats = repeats[repeats % terms.shape[1] > 0]
    run_starts = np.maximum.accumulate(
        (repeats - 1) * (np.diff(repeats, prepend=-1) > 1)
    )
    repeat_corrections = squared_weights[repeats] * 2 * (repeats - run_starts)
    base_sums = squared_weights.reshape(terms.shape).sum(axis=1, dtype=float)
    return np.sqrt(
        base_sums
        + np.bincount(repeats // terms.shape[1], repeat_corrections, len(terms))
    )


def project(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each row of indices in ``rows``, sum the corresponding rows of ``table``."""
    sums = np.zeros((len(rows), table.shape[1]), table.dtype)
    for start in range(0, len(rows), 64):
        table.take(rows[start : start + 64].T, axis=0).sum(
            axis=0, out=sums[start : start + 64]
        )
    return sums


def fit_idf_weights(docs: DataFrame) -> IdfWeights:
    """Compute IDF weights from the number of segments containing each term, over the full texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(TERMS + 1, np.int64)
        for chunk in split_batches(batches):
            terms = np.sort(Passages(TokenizedTexts(chunk["text"])).halves, axis=1)
            np.add.at(counts, terms[np.diff(terms, axis=1, prepend=0) > 0], 1)
            counts[TERMS] += len(terms)
        return counts

    counts = sum_partition_arrays(docs.select(valid_text()), count_terms, TERMS + 1)
    idf = np.log((counts[TERMS] + 2) / (counts[:TERMS] + 1)).astype(np.float32)
    idf[0] = 0
    return IdfWeights(idf, int(counts[TERMS]))


def to_arrow_lists(terms: np.ndarray) -> pa.Array:
    """Convert rows of term ids to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(terms) + 1) * PASSAGE_WORDS, terms.ravel()
    )


def randomized_svd(
    passages: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    power_steps: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of a passage-by-term matrix A.

    Each row of ``passages`` holds either a single passage in ``terms`` or a ``text`` to split into
    passages. A has one row per passage: its normalised TF-IDF vector scaled by ``weight`` and
    restricted to the ``vocabulary`` columns. Following Halko, Martinsson and Tropp (2011), a random
    block is multiplied by A'A. Each task computes the partial product for its own rows, so A is
    never collected or materialised.
    """
    sc = passages.sparkSession.sparkContext

    def multiply_by_gram(block: np.ndarray) -> np.ndarray:
        broadcast = sc.broadcast((idf, vocabulary, block.astype(np.float32)))
        product = sum_partition_arrays(
            passages,
            lambda rows: _partial_gram_product(rows, *broadcast.value),
            block.size,
        )
        broadcast.unpersist()
        return product.reshape(block.shape)

    sketch_size = min(rank + 8, len(vocabulary))
    basis = np.random.default_rng(0).standard_normal((len(vocabulary), sketch_size))
    for _ in range(1 + power_steps):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    return (
        np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )


def build_term_table(
    idf: np.ndarray, vocabulary: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a term-to-row index and the table of IDF-weighted vectors it points into.

    Out-of-vocabulary terms map to a row of zeros.
    """
    term_to_row = np.full(TERMS, len(vocabulary), np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))
    return term_to_row, np.pad(
        vectors * idf[vocabulary, None], ((0, 1), (0, 0))
    ).astype(np.float32)


def sum_partition_arrays(
    rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the arrays ``part`` returns per partition, using a sliced two-level tree aggregation."""
    schema = "slice int, team int, values array<double>"

    def to_record_batch(
        slice_id: int, group_id: int, values: np.ndarray
    ) -> pa.RecordBatch:
        keys = [pa.array([key], pa.int32()) for key in (slice_id, group_id)]
        list_array = pa.ListArray.from_arrays([0, len(values)], values.astype(float))
        return pa.record_batch([*keys, list_array], ["slice", "team", "values"])

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = part(batches).ravel()
        group_id = TaskContext.get().partitionId() // _TASKS_PER_SUM
        for slice_id, start in enumerate(range(0, size * values.any(), _SLICE_VALUES)):
            yield to_record_batch(
                slice_id, group_id, values[start : start + _SLICE_VALUES]
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = 0
        for batch in batches:
            values += (
                batch["values"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield to_record_batch(batch["slice"][0].as_py(), 0, values)

    partial_sums = (
        rows.mapInArrow(emit_slices, schema)
        .groupBy("slice", "team")
        .applyInArrow(sum_slices, schema)
    )
    sums = (
        partial_sums.groupBy("slice")
        .applyInArrow(sum_slices, schema)
        .toArrow()
        .sort_by("slice")
    )
    return (
        sums["values"].combine_chunks().flatten().to_numpy()
        if len(sums)
        else np.zeros(size)
    )


def _partial_gram_product(
    batches: Iterator[pa.RecordBatch],
    idf: np.ndarray,
    vocabulary: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    term_to_row, table = build_term_table(idf, vocabulary, block)
    product = np.zeros(block.shape)
    for halves, first_halves, weights in _iter_passage_chunks(batches):
        norms = tfidf_norms(
            np.hstack([halves[first_halves], halves[first_halves + 1]]), idf
        )
        scales = np.zeros((len(halves), 1), np.float32)
        scales[first_halves, 0] = (weights / norms) ** 2
        # Adjacent passages overlap by one half, which is projected and accumulated only once.
        rows = term_to_row.take(halves)
        projected = project(rows, table)
        passage_vectors = np.zeros((len(halves) + 1, table.shape[1]), np.float32)
        np.add(projected[:-1], projected[1:], out=passage_vectors[1:-1])
        passage_vectors[1:] *= scales
        _scatter_add(
            product,
            rows,
            np.add(passage_vectors[:-1], passage_vectors[1:], out=projected),
        )
    return product * idf[vocabulary, None]


def _iter_passage_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all passages in bounded-size chunks of (halves, first-half indices, weights)."""
    for batch in batches:
        if "terms" in batch.column_names:
            term_rows = batch.filter(batch["terms"].is_valid())
            halves = term_rows["terms"].flatten().to_numpy().reshape(-1, STRIDE)
            yield halves, np.arange(0, len(halves), 2), term_rows["weight"].to_numpy()
        if "text" in batch.column_names:
            for sub_batch in split_batches([batch]):
                passages = Passages(TokenizedTexts(sub_batch["text"]))
                weights = sub_batch["weight"].to_numpy()[passages.texts]
                for start in range(0, len(passages.first), _PASSAGES_AT_ONCE):
                    chunk = slice(start, start + _PASSAGES_AT_ONCE)
                    first_halves = passages.first[chunk]
                    yield passages.halves[
                        first_halves[0] : first_halves[-1] + 2
                    ], first_halves - first_halves[0], weights[chunk]


def _scatter_add(sums: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values[i]`` to each row of ``sums`` indexed by ``rows[i]``, skipping out-of-range ones."""
    valid_positions = np.flatnonzero(rows < len(sums))
    targets = rows.ravel()[valid_positions].astype(np.int64)
    sources = np.sort((targets << 32) | (valid_positions // rows.shape[1])) & 0xFFFFFFFF
    counts = np.bincount(targets)
    offsets = counts_to_offsets(counts)
    # Group target rows by update count so that each group is a single vectorised NumPy sum.
    for count in np.unique(counts[counts > 0]):
        target_rows = np.flatnonzero(counts == count)
        source_indices = sources.take(offsets[target_rows] + np.arange(count)[:, None])
        sums[target_rows] += values.take(source_indices, axis=0).sum(axis=0)
