"""Detect benchmark items in a corpus, including paraphrased ones, by latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
space. The words around each candidate are then verified against the item using their longest common
subsequence (LCS), their IDF-weighted coverage of the item, and the presence of its answer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm import latent
from tickloom.llm.frames import join_lookup_table, stored, unpack_row_struct, valid_text
from tickloom.llm.latent import PASSAGE_WORDS, Passages
from tickloom.llm.words import TokenizedTexts, split_batches, concat_ranges

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]
_EVIDENCE_COLUMNS = ["lcs_share", "coverage", "answer_found", "cosine", "start", "end"]
_LEAKS_SCHEMA = (
    "doc_id long, text_key long, item_id long, lcs_share double, coverage double, "
    "answer_found boolean, cosine double, start long, end long"
)

# Long items are verified in excerpts of this many words, so that partial leaks are detected.
_EXCERPT_WORDS = 64
_DEFAULT_ANSWER_WORDS = 4


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    ``rank``            dimensionality of the latent space, which is fitted on all passages
    ``min_cosine``      similarity required of a candidate; scaled down for items shorter than a passage
    ``min_lcs_share``   fraction of an item's words required in order; times 2/3 if its answer is nearby
    ``min_coverage``    fraction of an item's TF-IDF weight required, as common words are not evidence
    ``min_item_words``  shorter items are too generic and are skipped
    ``block_bytes``     bytes of benchmark text per index; a larger benchmark takes several passes
    """

    rank: int = 128
    min_cosine: float = 0.4
    min_lcs_share: float = 0.6
    min_coverage: float = 0.45
    min_item_words: int = 8
    block_bytes: int = 1 << 19


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Flag each row whose text contains an item of ``benchmark`` (``item_id``, ``text``).

    An item's answer is its ``answer`` column, falling back to its last four words. Matching ignores
    case, punctuation and whitespace. Returns ``doc_id``, ``contaminated``, ``n_items``, and for the
    best match (ties go to the lowest ``item_id``) its ``lcs_share``, ``coverage``, ``answer_found``,
    ``cosine``, and the ``start`` and ``end`` offsets of the retrieved passage in code points.

    Null and empty texts are clean, and null or too-short items never match. Duplicate rows get the
    same result. If the benchmark is empty, all documents are clean.
    """
    best_match = F.min(
        struct((-col("lcs_share")).alias("rank"), "item_id", *_EVIDENCE_COLUMNS)
    )
    leaks_per_doc = (
        _find_leak_pairs(docs, benchmark, config)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            count_distinct(struct("item_id")).alias("n_items"), best_match.alias("best")
        )
    )
    return join_lookup_table(
        _select_document_keys(docs), leaks_per_doc, _DOCUMENT_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in ("item_id", *_EVIDENCE_COLUMNS)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated and return the rest unchanged."""
    leaks = _find_leak_pairs(docs, benchmark, config).select(*_DOCUMENT_KEY_COLUMNS)
    return unpack_row_struct(
        join_lookup_table(
            _select_document_keys(docs, struct("*").alias("row")),
            leaks,
            _DOCUMENT_KEY_COLUMNS,
            "anti",
        ),
        {},
    )


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the length of the longest common subsequence, using the bit-vector algorithm."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()


def _select_document_keys(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_key"), *extra_cols
    )


def _find_leak_pairs(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), valid_text(), answer.cast("string").alias("answer")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "text", "answer")))).first()[0] or 0
    )
    n_blocks = ceil(total_bytes / config.block_bytes)

    idf_weights = latent.fit_idf_weights(docs)
    leak_dfs = [docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block
        ).toArrow()
        sorted_items = block_items.sort_by(
            [(name, "ascending") for name in items.columns]
        )
        index = _Index(sorted_items, idf_weights.idf, config)
        if len(index.terms):
            index.fit(docs, idf_weights.stretches)
            leak_dfs.append(
                stored(
                    _scan_for_leaks(_select_document_keys(docs, valid_text()), index)
                )
            )
    return reduce(DataFrame.unionByName, leak_dfs)


def _scan_for_leaks(texts: DataFrame, index: "_Index") -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_LEAKS_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            leaks = [
                {name: batch[name][text_idx].as_py() for name in _DOCUMENT_KEY_COLUMNS}
                | evidence
                for text_idx, evidence in index.leaks_in(TokenizedTexts(batch["text"]))
            ]
            yield pa.RecordBatch.from_pylist(leaks, schema)

    return texts.mapInArrow(scan_partition, _LEAKS_SCHEMA)


class _Index:
    """A search index over one block of benchmark items, each split into equal-length passages."""

    def __init__(
        self, items: pa.Table, idf: np.ndarray, config: LeakSearchConfig
    ) -> None:
        self._idf = idf
        self._search = config
        self._ids = items["item_id"].to_pylist()
        words, answers = (
            TokenizedTexts(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._items = np.split(words.hashes, words.bounds[1:-1])
        self._answers = [
            answer if len(answer) else item[-_DEFAULT_ANSWER_WORDS:]
            for item, answer in zip(
                self._items, np.split(answers.hashes, answers.bounds[1:-1])
            )
        ]
        passage_counts = -(-words.counts // PASSAGE_WORDS) * (
            words.counts >= config.min_item_words
        )
        self._item_of = np.repeat(np.arange(len(passage_counts)), passage_counts)
        self._starts, stops = (
            concat_ranges(offset, passage_counts)
            * words.counts[self._item_of]
            // passage_counts[self._item_of]
            for offset in (0, 1)
        )
        lengths = stops - self._starts
        self._least_cosines = config.min_cosine * np.sqrt(lengths / PASSAGE_WORDS)
        self.terms = np.zeros((len(lengths), PASSAGE_WORDS), np.int32)
        self.terms[np.arange(PASSAGE_WORDS) < lengths[:, None]] = (
            latent.hashes_to_terms(
                words.hashes[
                    concat_ranges(words.bounds[self._item_of] + self._starts, lengths)
                ]
            )
        )

    def fit(self, docs: DataFrame, n_corpus_passages: int) -> None:
        """Fit the latent space on benchmark and corpus passages, giving both equal total weight."""
        terms_table = pa.table({"terms": latent.to_arrow_lists(self.terms)})
        benchmark_passages = docs.sparkSession.createDataFrame(terms_table).withColumn(
            "weight", lit(1.0)
        )
        corpus_weight = lit(sqrt(len(self.terms) / max(n_corpus_passages, 1))).alias(
            "weight"
        )
        passages = benchmark_passages.unionByName(
            docs.select(valid_text(), corpus_weight), allowMissingColumns=True
        )
        self._vocabulary = np.setdiff1d(self.terms, [0])
        _, vectors = latent.randomized_svd(
            passages, self._idf, self._vocabulary, self._search.rank
        )
        self._row_of, self._table = latent.build_term_table(
            self._idf, self._vocabulary, vectors
        )

        # Rescale each query to offset the norm lost in projection, so its self-similarity is 1,
        # then divide by its cosine threshold, so that a single comparison works for all queries.
        queries = latent.project(self._row_of[self.terms], self._table)
        query_scales = np.maximum(
            (queries**2).sum(axis=1), 1e-12
        ) / latent.tfidf_norms(self.terms, self._idf)
        self._queries = (
            queries / (query_scales * self._least_cosines)[:, None]
        ).astype(np.float32)

    def leaks_in(self, words: TokenizedTexts) -> Iterator[tuple[int, dict]]:
        """Yield the text index and best evidence for each matching (text, item) pair."""
        passages = Passages(words)
        best_matches: dict[tuple[int, int], tuple] = {}
        for passage_idx, query_idx, cosine in self._candidates(passages):
            text_idx = passages.texts[passage_idx]
            first_word = passages.first_words[passage_idx]
            begin, end = words.bounds[text_idx : text_idx + 2]
            if evidence := self._checked(
                words.hashes[begin:end], first_word - begin, query_idx
            ):
                pair = (text_idx, self._item_of[query_idx])
                last_word = min(first_word + PASSAGE_WORDS, end) - 1
                best_matches[pair] = max(
                    best_matches.get(pair, ()),
                    (*evidence, cosine, first_word, last_word),
                )
        if best_matches:
            starts, ends = words.offsets(
                np.array([match[-2:] for match in best_matches.values()])
            )
            for ((text_idx, item_idx), match), start, end in zip(
                best_matches.items(), starts[:, 0], ends[:, 1]
            ):
                yield text_idx, dict(
                    zip(_EVIDENCE_COLUMNS, (*match[:-2], start, end)),
                    item_id=self._ids[item_idx],
                )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, query index, cosine) for pairs that meet the cosine threshold."""
        half_vectors = latent.project(self._row_of[passages.halves], self._table)
        squared_norms = (self._idf[passages.halves] ** 2).sum(axis=1)
        for start in range(0, len(passages.first), 1024):
            first_half = passages.first[start : start + 1024]
            dot_products = (
                half_vectors[first_half] + half_vectors[first_half + 1]
            ) @ self._queries.T
            # Repeated terms only increase the norm, so this lower bound prunes most passages cheaply.
            norm_lower_bounds = np.sqrt(
                squared_norms[first_half] + squared_norms[first_half + 1]
            )
            candidate_idx = np.flatnonzero(
                dot_products.max(axis=1) >= norm_lower_bounds
            )
            norms = latent.tfidf_norms(passages.terms(start + candidate_idx), self._idf)
            scores = dot_products[candidate_idx] / norms[:, None]
            row_idx, query_idx = np.nonzero(scores >= 1)
            cosines = np.minimum(
                scores[row_idx, query_idx] * self._least_cosines[query_idx], 1.0
            )
            yield from zip(start + candidate_idx[row_idx], query_idx, cosines)

    def _checked(
        self, text: np.ndarray, position: int, query_idx: int
    ) -> tuple[float, float, bool] | None:
        """Verify a candidate by comparing its context with the item excerpt around the query."""
        item = self._items[self._item_of[query_idx]]
        excerpt_start = max(
            min(
                self._starts[query_idx] - PASSAGE_WORDS // 2, len(item) - _EXCERPT_WORDS
            ),
            0,
        )
        excerpt = item[excerpt_start : excerpt_start + _EXCERPT_WORDS]
        context = text[
            max(position - len(excerpt), 0) : position + PASSAGE_WORDS + len(excerpt)
        ].tolist()

        weights = self._idf[latent.hashes_to_terms(excerpt)]
        context_words = set(context)
        coverage = (
            weights[[word in context_words for word in excerpt.tolist()]].sum()
            / weights.sum()
        )
        if coverage < self._search.min_coverage:
            return None
        lcs_share = lcs_length(excerpt.tolist(), context) / len(excerpt)
        answer = self._answers[self._item_of[query_idx]]
        radius = len(item) + len(answer) + PASSAGE_WORDS
        answer_window = text[
            max(position - radius, 0) : position + PASSAGE_WORDS + radius
        ]
        answer_found = answer.tobytes() in answer_window.tobytes()
        lcs_threshold = self._search.min_lcs_share * (2 / 3 if answer_found else 1)
        return (
            (lcs_share, float(coverage), answer_found)
            if lcs_share >= lcs_threshold
            else None
        )
