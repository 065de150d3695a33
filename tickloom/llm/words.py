"""Vectorized tokenization of texts into flat arrays of 64-bit word hashes, for use on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a chunk of text and its derived arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1`` for each start and count."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``. An empty segment reduces to zero."""
    result = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    result[is_nonempty] = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunk_ranges(item_sizes: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, stop)`` ranges that exceed ``size`` by less than their last item."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(item_sizes)[:-1] // size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(item_sizes)])


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of ``text``, keeping each row intact."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(lengths, size):
            yield batch.slice(start, stop - start)


class TokenizedTexts:
    """Hashed words of a batch of texts, with text ``i`` at ``hashes[bounds[i]:bounds[i + 1]]``.

    By default, words are lowercased runs of letters and digits. With ``between_spaces``, texts are
    split on ASCII whitespace and only A to Z are lowercased. A null text has no words.
    """

    def __init__(self, texts: pa.Array, between_spaces: bool = False) -> None:
        lower = pc.ascii_lower if between_spaces else pc.utf8_lower
        space_terminated = pc.binary_join_element_wise(
            lower(texts.cast(pa.string()).fill_null("")), "", " "
        )
        self._text_starts = counts_to_offsets(
            pc.binary_length(space_terminated).to_numpy()
        )
        data = (
            space_terminated.buffers()[2][: self._text_starts[-1]].to_pybytes()
            + b" " * 8
        )
        self._bytes = np.frombuffer(data, np.uint8)

        is_word_byte = np.frombuffer(
            data.translate(_NON_WHITESPACE_TABLE if between_spaces else _ALPHANUMERIC),
            bool,
        )
        if not between_spaces:
            is_word_byte = self._without_wide_punctuation(is_word_byte)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = word_boundaries[::2].copy()
        self._ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hashed()

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stems(self, length: int = 6) -> np.ndarray:
        """Hash each word's first ``length`` bytes (at most 8), distinctly from full-word hashes."""
        prefixes = (
            self._eights()[self._starts]
            & _LOW_BYTES[np.minimum(self._ends - self._starts, length)]
        )
        return mix64(prefixes)

    def offsets(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given words in their texts, in code points."""
        continuations = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        text_starts = self._text_starts[
            np.searchsorted(self.bounds, word_indices, "right") - 1
        ]
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                text_starts,
                self._starts[word_indices],
                self._ends[word_indices],
            )
        )
        return starts - text_starts, ends - text_starts

    def _without_wide_punctuation(self, is_word_byte: np.ndarray) -> np.ndarray:
        """Mask out multibyte punctuation and symbols: U+0080-00BF, U+2000-2FFF and U+3000-303F."""
        is_word_byte = is_word_byte.copy()
        lead_offsets = np.flatnonzero(self._bytes >= 0xC2)
        first = self._bytes[lead_offsets]
        second = self._bytes[lead_offsets + 1]
        widths = 2 * (first == 0xC2) + 3 * (
            (first == 0xE2) | (first == 0xE3) & (second == 0x80)
        )
        is_word_byte[concat_ranges(lead_offsets, widths)] = False
        return is_word_byte

    def _eights(self) -> np.ndarray:
        """Return a strided view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

    def _hashed(self) -> np.ndarray:
        """Hash each full word in eight-byte blocks."""
        blocks = self._eights()
        lengths = self._ends - self._starts
        hashes = mix64(blocks[self._starts] & _LOW_BYTES[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        block_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[self._starts[word_indices] + block_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        tail_hashes = mix64(mix64(tail_blocks) + block_offsets.view(np.uint64))
        hashes[long_words] += reduce_segments(
            np.add, tail_hashes, counts_to_offsets(tail_counts)
        )
        return mix64(hashes + lengths.view(np.uint64))
