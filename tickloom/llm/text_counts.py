"""Column expressions that count words, characters and repetition in a text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat,
    get,
    least,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.frames import WORD, indices, bind_once, total

SYMBOLS = "#*$%&|<>"

# Character classes in addition to whitespace, a-z and the catch-all "other" class.
CAPITALS = r"\p{Lu}\p{Lt}"
OTHER_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
DIGITS = r"\p{N}"
PROSE_PUNCTUATION = r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}¿。、"""
CHAR_CLASSES = (CAPITALS, OTHER_LETTERS, DIGITS, PROSE_PUNCTUATION)
N_CHAR_CLASSES = len(CHAR_CLASSES) + 3


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return array_remove(split(_normalize_whitespace(text), " "), "")


def count_word_characters(text: Column) -> Column:
    """Count the code points that are not ASCII whitespace."""
    return F.length(replace(_normalize_whitespace(text), lit(" "))).cast("long")


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces. Literal replace and split are faster than a regex."""
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return text


def strip_common_characters(text: Column) -> Column:
    """Remove whitespace and a-z, so that later counts only scan the remaining characters."""
    return regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")


def count_matching_characters(char_class: str, text: Column) -> Column:
    """Count the characters in the text that match a regex character class."""
    return F.length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def count_character_classes(
    length: Column, word_chars: Column, stripped_text: Column
) -> Column:
    """Return a character histogram in the order ``CHAR_CLASSES``, whitespace, a-z, other."""

    def append_derived_counts(class_counts: Column) -> Column:
        stripped_length = F.length(stripped_text)
        return concat(
            class_counts,
            array(
                length - word_chars,
                word_chars - stripped_length,
                stripped_length - total(class_counts),
            ),
        )

    return bind_once(
        array(
            *(
                count_matching_characters(char_class, stripped_text)
                for char_class in CHAR_CLASSES
            )
        ),
        append_derived_counts,
    )


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def repeated_words(word_array: Column, ngram_size: int = 5) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    N-grams are compared by 64-bit hash; the risk of a collision within one text is negligible.
    """

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = indices(size(word_hashes) - ngram_size + 1)
        return transform(
            starts,
            lambda i: xxhash64(*(word_hashes[i + step] for step in range(ngram_size))),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            )
        )

    def count_repeated_words(ngram_hashes: Column) -> Column:
        indexed_ngrams = transform(
            ngram_hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
        )
        repeated_count = bind_once(
            bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(
            size(array_distinct(ngram_hashes)) < size(ngram_hashes), repeated_count
        ).otherwise(0)

    return bind_once(
        bind_once(transform(word_array, lambda word: xxhash64(word)), hash_ngrams),
        count_repeated_words,
    )
