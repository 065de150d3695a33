"""Small test corpora. All words, insults and personal data in these tests are synthetic."""

import re
from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that"]
RARE_WORDS = [
    "".join(letters)
    for letters in product("bdfgklmnprst", "aeiou", "lmnrst", "aeiouy", "dks")
]


def prose(random: Random, length: int, common: list[str] = COMMON_WORDS) -> list[str]:
    return [
        random.choice(common if random.random() < 0.35 else RARE_WORDS)
        for _ in range(length)
    ]


def apply_random_edits(random: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = random.randrange(len(words))
        words[index : index + random.randrange(2)] = prose(random, random.randrange(2))
    return words


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    joined = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "web") for n, text in enumerate(joined)],
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two\u00a0Words İİ ΣΊΣΥΦΟΣ\u2028\x1c\x85\x00 e\u0301, \U0001f600\U0001f600 漢字。",
    "x" * 5000,
    "a\n\n\nb\n",
    "It's <|endoftext|> <|ENDOFTEXT|> don't.'S ÉÈ!! 12,5% #*$&|<>",
]
