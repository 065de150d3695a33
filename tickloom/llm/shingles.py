"""Compute each text's set of word shingles as 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    split_batches,
    concat_ranges,
    reduce_segments,
    mix64,
)

_SHINGLE_FIELDS_SCHEMA = "n_shingles long, tag long, check long, shingles array<long>"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_shingles(df: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its shingle set, the set's size and two hashes of the set.

    ``shingles`` is sampled down to the lowest ``share`` of the hash range; the other columns
    always describe the full set.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], width)
            sampled_indices = np.flatnonzero(
                shingles >> np.uint64(48) < round(share * (1 << 16))
            )
            new_columns = {
                "n_shingles": np.diff(offsets),
                "tag": reduce_segments(np.add, shingles, offsets).view(np.int64),
                "check": reduce_segments(np.add, mix64(shingles), offsets).view(
                    np.int64
                ),
                "shingles": pa.ListArray.from_arrays(
                    sampled_indices.searchsorted(offsets),
                    shingles[sampled_indices].view(np.int64),
                ),
            }
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | new_columns
            )

    schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(_SHINGLE_FIELDS_SCHEMA)]
    )
    return df.mapInArrow(shingle_batches, schema)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = TokenizedTexts(texts, between_spaces=True)
    padded_offsets = counts_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
    rolling_hashes = padded_hashes[: padded_offsets[-1]]
    for step in range(1, width):
        rolling_hashes = (
            rolling_hashes * _ODD_MULTIPLIER
            + padded_hashes[step : step + padded_offsets[-1]]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], distinct_indices.searchsorted(offsets)
