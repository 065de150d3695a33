"""Encode texts as token IDs using a ``tokenizers`` vocabulary file."""

import os
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.words import counts_to_offsets, concat_ranges

# Maximum bytes of text that a WordEncoder caches before clearing its cache.
MAX_CACHE_BYTES = 16 << 20

# Latin-1 letters remain letters after normalization, and this punctuation never starts a special token.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, and the token count per text."""
        encode_batch = self._tokenizer.encode_batch_fast
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), 256):
            batch = texts[start : start + 256].to_pylist()
            id_lists = [
                encoding.ids
                for encoding in encode_batch(batch, add_special_tokens=False)
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts.extend(map(len, id_lists))
        return np.concatenate(ids), np.array(counts, np.int64)


class WordEncoder:
    """Encodes each distinct word once and assembles each text's token IDs from the cached results.

    Only valid for tokenizers that are case-insensitive, drop whitespace, and start a new token at
    whitespace and wherever punctuation follows letters.
    """

    def __init__(self, definition: str) -> None:
        self._plain = TextEncoder(definition)
        self._forget()
        sample_texts = pa.array(["It's  a\tTest,\nof 12 WÖRTER?! "])
        if not np.array_equal(
            self.encode(sample_texts)[0], self._plain.encode(sample_texts)[0]
        ):
            raise ValueError(
                "this tokenizer gives other ids when it is applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, and the token count per text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        is_plain_word = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain_word,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, _TRAILING_PUNCTUATION)),
            distinct_words,
        )
        punctuation = pc.if_else(
            is_plain_word, pc.utf8_ltrim(distinct_words, _LETTERS), ""
        )

        cache_indices = (
            self._learn(pa.concat_arrays([stems, punctuation])).reshape(2, -1).T.ravel()
        )
        word_encodings = _joined(
            self._ids,
            self._counts,
            cache_indices,
            np.arange(0, len(cache_indices) + 1, 2),
        )
        return _joined(
            *word_encodings, dict_encoded.indices.to_numpy(), words.offsets.to_numpy()
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._counts = np.empty(0, np.int64)

    def _learn(self, word_parts: pa.Array) -> np.ndarray:
        """Encode and cache any unseen word parts, and return the cache index of every part."""
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._forget()
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, word_parts]).dictionary_encode()
        ids, counts = self._plain.encode(dict_encoded.dictionary[num_cached:])
        self._known = dict_encoded.dictionary
        self._ids = np.concatenate([self._ids, ids])
        self._counts = np.concatenate([self._counts, counts])
        return dict_encoded.indices[num_cached:].to_numpy()


def _joined(
    ids: np.ndarray,
    counts: np.ndarray,
    entry_indices: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of the selected entries, and the token count per group."""
    lengths = counts[entry_indices]
    return ids[
        concat_ranges(counts_to_offsets(counts)[entry_indices], lengths)
    ], np.diff(counts_to_offsets(lengths)[group_offsets])
