"""Toxic span detection and document scoring with a word-level conditional random field (CRF)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    struct,
    xxhash64,
)

from tickloom.llm.crf import CrfTagger, fit_tagger, minimize_lbfgs
from tickloom.llm.frames import stored, valid_text
from tickloom.llm.shingles import compute_shingle_sets
from tickloom.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    split_batches,
    reduce_segments,
)

_SCORE_FIELDS_SCHEMA = (
    "score double, toxic_words double, spans array<struct<start:int, end:int>>"
)

# Size of the sliding window over which word marginals are summed, regardless of document length.
_PASSAGE_WORDS = 100

# Prior for the calibration weights: without labels, every text has a low toxicity probability.
_PRIOR_WEIGHTS = np.array([-5.0, 0.0, 0.0])

# A word is toxic if its likelihood ratio exceeds _MIN_ODDS. The test compares "toxic documents use
# it at _MIN_RATE_RATIO times the rate of clean ones" with "both classes use it at the same rate".
_MIN_ODDS = 100_000
_MIN_RATE_RATIO = 50

# Cap term frequency and require a minimum document frequency, so a few texts cannot bias a word.
_MAX_OCCURRENCES_PER_TEXT = 3
_MIN_TEXTS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the logistic calibration weights that map its marginals to a score."""

    tagger: CrfTagger
    calibration: np.ndarray

    def judge(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity score of each text and the marginal probability of each word."""
        marginals = self.tagger.marginals(words)
        return (
            _sigmoid(_compute_score_features(marginals, words) @ self.calibration),
            marginals,
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_toxic_bytes: int = 3_000_000,
    max_clean_bytes: int = 5_000_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the matching full texts.

    Training uses a deterministic sample, limited per class by ``max_documents`` and the byte
    limits. If ``labels`` has ``spans`` (``start`` and ``end`` in code points), words that overlap a
    span are tagged as toxic. Otherwise, words that are far more frequent in toxic documents than in
    clean ones are tagged wherever they occur in a toxic document.

    Null ids and labels are ignored, identical texts are deduplicated, and conflicting labels
    resolve to toxic. Without toxic examples, every score is near 0.
    """
    examples = _sample_labeled_texts(
        docs, labels, max_documents, [max_clean_bytes, max_toxic_bytes]
    )
    if not len(examples):
        return ToxicityModel(
            CrfTagger(np.empty(0, np.uint64), np.empty((0, 3)), -10.0, 0.0),
            _PRIOR_WEIGHTS,
        )
    is_toxic = examples["toxic"].to_numpy() == 1
    sample_weights = examples["weight"].to_numpy()
    chunks = list(split_batches(examples.combine_chunks().to_batches()))
    tokenized = [TokenizedTexts(chunk["text"]) for chunk in chunks]
    if "spans" in labels.columns:
        tags = [
            _tag_words_in_spans(words, chunk["spans"].to_pylist())
            for words, chunk in zip(tokenized, chunks)
        ]
    else:
        toxic_terms = _find_indicative_words(
            tokenized, is_toxic, np.fromiter(_flag_first_occurrences(chunks), bool)
        )
        tags = [
            _tag_indicative_words(toxic_terms, words, chunk["toxic"].to_numpy())
            for words, chunk in zip(tokenized, chunks)
        ]
    tagger = fit_tagger(tokenized, tags)
    features = np.vstack(
        [_compute_score_features(tagger.marginals(words), words) for words in tokenized]
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ parameters
        prior_delta = parameters - _PRIOR_WEIGHTS
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + prior_delta @ prior_delta / 2
        )
        return (
            loss,
            features.T @ (sample_weights * (_sigmoid(logits) - is_toxic)) + prior_delta,
        )

    return ToxicityModel(
        tagger, minimize_lbfgs(loss_and_gradient, np.zeros(3), steps=100)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text without a shuffle. The score depends only on the text.

    Returns ``doc_id``, ``score`` (from 0 to 1), ``toxic_words`` (the sum of the marginals) and
    ``spans``: runs of words with a marginal of at least 0.5, as code point offsets with ``end``
    exclusive. A null text is scored as an empty string. Duplicate rows are scored independently.
    """

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = TokenizedTexts(chunk["text"])
            scores, marginals = model.judge(words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": scores,
                    "toxic_words": reduce_segments(np.add, marginals, words.bounds),
                    "spans": _spans(np.flatnonzero(marginals >= 0.5), words),
                }
            )

    texts = docs.select("doc_id", valid_text())
    return texts.mapInArrow(
        score_texts, f"doc_id {dict(texts.dtypes)['doc_id']}, {_SCORE_FIELDS_SCHEMA}"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged, in one pass without a shuffle."""

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = split_batches(iter([pa.record_batch({"text": texts})]))
        scores = (model.judge(TokenizedTexts(chunk["text"]))[0] for chunk in chunks)
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.filter(toxicity(valid_text()) < threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_score_features(marginals: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return per text an intercept and ``log1p`` of the max and mean toxic words per passage."""
    prefix_sums = np.concatenate([[0], np.cumsum(marginals)])
    text_ends = np.repeat(words.bounds[1:], words.counts)
    window_sums = (
        prefix_sums[np.minimum(np.arange(len(marginals)) + _PASSAGE_WORDS, text_ends)]
        - prefix_sums[:-1]
    )
    passage_max = reduce_segments(np.maximum, window_sums, words.bounds)
    passage_mean = reduce_segments(np.add, marginals, words.bounds) / np.maximum(
        words.counts / _PASSAGE_WORDS, 1
    )
    return np.column_stack(
        [np.ones(len(passage_max)), np.log1p(passage_max), np.log1p(passage_mean)]
    )


def _spans(toxic_indices: np.ndarray, words: TokenizedTexts) -> pa.Array:
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | np.isin(
        toxic_indices, words.bounds
    )
    starts, ends = words.offsets(toxic_indices)
    span_bounds = [
        starts[is_span_start].astype(np.int32),
        ends[np.roll(is_span_start, -1)].astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        toxic_indices[is_span_start].searchsorted(words.bounds), spans
    )


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, byte_limits: list[int]
) -> pa.Table:
    """Sample labeled texts within the per-class limits, weighted by the inverse sampling rate."""
    label_columns = ["toxic", "spans"] if "spans" in labels.columns else ["toxic"]
    typed_labels = labels.withColumn("toxic", col("toxic").cast("int")).select(
        "doc_id", *label_columns
    )
    texts = docs.select("doc_id", valid_text(), xxhash64("text").alias("draw"))
    candidates = stored(
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(typed_labels, "doc_id")
        .groupBy("draw")
        .agg(F.max(struct(*label_columns, "doc_id", "size")).alias("one"))
        .select("draw", "one.*")
    )
    samples = []
    for label, max_bytes in enumerate(byte_limits):
        class_candidates = candidates.filter(
            (col("toxic") == label) & (col("size") <= max_bytes)
        )
        sample = class_candidates.orderBy("draw").limit(max_documents).toArrow()
        sample = sample.filter(
            np.cumsum(sample["size"].to_numpy(), dtype=np.int64) <= max_bytes
        )
        weight = np.full(len(sample), class_candidates.count() / max(len(sample), 1))
        samples.append(sample.append_column("weight", [weight]))
    sampled_labels = broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(samples))
    )
    return (
        texts.join(sampled_labels, ["doc_id", "draw"])
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )


def _tag_words_in_spans(
    words: TokenizedTexts, spans: list[list[dict] | None]
) -> np.ndarray:
    starts, ends = words.offsets(np.arange(len(words.hashes)))
    tags = np.zeros(len(starts), bool)
    for text_index, text_spans in enumerate(spans):
        word_slice = slice(words.bounds[text_index], words.bounds[text_index + 1])
        for span in text_spans or ():
            tags[word_slice] |= (starts[word_slice] < span["end"]) & (
                ends[word_slice] > span["start"]
            )
    return tags


def _tag_indicative_words(
    toxic_terms: np.ndarray, words: TokenizedTexts, labels: np.ndarray
) -> np.ndarray:
    is_indicative = np.isin(words.hashes, toxic_terms) | np.isin(
        words.stems(), toxic_terms
    )
    return is_indicative & (labels[words.owners()] == 1)


def _find_indicative_words(
    tokenized: list[TokenizedTexts], is_toxic: np.ndarray, is_included: np.ndarray
) -> np.ndarray:
    """Return the hashes of words and stems that are far more frequent in toxic than in clean texts.

    Each iteration excludes the toxic texts that contain an already selected term, so that rarer
    terms in the remaining texts, such as those of a minority language, can reach the threshold.
    """
    lengths = np.concatenate([words.counts for words in tokenized])
    chunk_offsets = counts_to_offsets([len(words.counts) for words in tokenized])
    term_hashes, text_ids, term_counts = map(
        np.concatenate, zip(*map(_count_terms_per_text, tokenized, chunk_offsets))
    )
    term_ids, vocabulary = pd.factorize(term_hashes, size_hint=len(term_hashes) // 8)

    is_indicative = np.zeros(len(vocabulary), bool)
    while True:
        p_null = (lengths[is_included & is_toxic].sum() + 1) / (
            lengths[is_included].sum() + 2
        )
        p_alt = _MIN_RATE_RATIO * p_null / (_MIN_RATE_RATIO * p_null + 1 - p_null)
        occurrence_log_ratio = np.log(
            np.where(is_toxic, p_alt / p_null, (1 - p_alt) / (1 - p_null))
        )
        log_likelihood_ratio = np.bincount(
            term_ids,
            (occurrence_log_ratio * is_included)[text_ids] * term_counts,
            len(vocabulary),
        )
        toxic_doc_freq = np.bincount(
            term_ids[(is_included & is_toxic)[text_ids]], minlength=len(vocabulary)
        )
        is_new = (
            (log_likelihood_ratio > np.log(_MIN_ODDS))
            & (toxic_doc_freq >= _MIN_TEXTS)
            & ~is_indicative
        )
        if not is_new.any():
            return vocabulary[is_indicative]
        is_indicative |= is_new
        is_included = is_included & ~(
            is_toxic
            & (np.bincount(text_ids[is_new[term_ids]], minlength=len(is_toxic)) > 0)
        )


def _count_terms_per_text(
    words: TokenizedTexts, first_text: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and capped count of each distinct word or stem in each text."""
    term_ids, vocabulary = pd.factorize(np.concatenate([words.hashes, words.stems()]))
    num_texts = len(words.counts)
    pair_keys, counts = np.unique(
        term_ids * num_texts + np.tile(words.owners(), 2), return_counts=True
    )
    capped_counts = np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT).astype(np.int8)
    return (
        vocabulary[pair_keys // num_texts],
        (first_text + pair_keys % num_texts).astype(np.int32),
        capped_counts,
    )


def _flag_first_occurrences(chunks: list[pa.RecordBatch]) -> Iterator[bool]:
    """Yield whether each text is not a near-duplicate of earlier ones, using a bottom-k sketch."""
    seen = set()
    for chunk in chunks:
        shingles, bounds = compute_shingle_sets(chunk["text"], width=3)
        for start, stop in pairwise(bounds):
            sketch = set(shingles[start:stop][:8].tolist())
            yield 2 * len(sketch & seen) < len(sketch)
            seen |= sketch
