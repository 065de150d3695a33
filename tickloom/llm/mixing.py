"""Temperature sampling: flatten the source distribution, then sample documents to those weights."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tickloom.llm.frames import (
    WORD,
    indices,
    null_safe_join,
    join_lookup_table,
    stored,
    text_or_empty,
    unpack_row_struct,
    with_exclusive_prefix_sums,
)


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling a data mixture.

    ``target_entropy``   entropy of the weights, as a fraction of the entropy of uniform weights
    ``max_epochs``       maximum passes over a source; takes precedence over ``target_entropy``
    ``budget_share``     token budget, as a fraction of the tokens in the corpus
    ``block_documents``  mean number of documents sampled together as a block
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    block_documents: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be above 0 and at most max_epochs")
        if not 0 <= self.target_entropy <= 1 or self.block_documents < 1:
            raise ValueError(
                "target_entropy must be from 0 to 1, and block_documents positive"
            )


def solve_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, config: MixtureConfig
) -> float:
    """Solve for the sampling exponent, between 0 and 1.

    ``source_counts[i]`` is the number of sources with ``tokens[i]`` tokens each. Returns the largest
    exponent that reaches the target entropy, increased if necessary to satisfy ``max_epochs``.
    """
    shares = tokens / (tokens @ source_counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -(weights(exponent) * np.log(weights(exponent))) @ source_counts
        return entropy < config.target_entropy * np.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            weights(exponent) / shares
        ).max() * config.budget_share <= config.max_epochs

    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(is_within_max_epochs),
    )


def draw(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample the mixture, returning one row for each time a document is sampled.

    ``tokens`` is a document's token count and defaults to its word count plus an EOS token; values
    that are null or below one count as one. Each source is hash-partitioned into blocks. Every epoch
    reads the blocks in a new order, until the source's token ``quota`` is met to within half a
    document.

    Returns ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``, ``token_offset`` (tokens
    already sampled from the source), the source's ``weight`` and ``quota``, the ``exponent`` and
    ``progress``. Ordering by ``progress``, ``source`` and ``token_offset`` maintains the source
    weights throughout the output.

    A null source is treated as a regular source, and a null text as empty. Rows with the same
    ``doc_id`` (including null) and ``source`` count as one document, with their tokens summed. Empty
    input produces empty output.
    """
    return _sample_within_quotas(docs, config, tokens).select(
        *("doc_id", "source", "n_tokens", "epoch", "block", "token_offset"),
        *("weight", "quota", "exponent"),
        (col("block_offset") / col("quota")).alias("progress"),
    )


def mix(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the input rows unchanged, each repeated as many times as ``draw`` samples it.

    Each source is sampled in order up to a cutoff position, and a row's position can be derived from
    its id. The texts therefore need no shuffle, only a join to a lookup with one row per source.
    """
    sampled = _sample_within_quotas(docs, config, tokens)
    cutoffs = sampled.groupBy("source", "blocks").agg(F.max(_place()).alias("end"))
    in_last_epoch = (
        join_lookup_table(
            docs.select("doc_id", "source", struct("*").alias("row")),
            cutoffs,
            ["source"],
        )
        .withColumns({"epoch": col("end.epoch"), "block": _block(config)})
        .withColumn("turn", _block_sort_key(config))
    )
    repeat_count = col("epoch") + (_place() <= col("end")).cast("int")
    return unpack_row_struct(
        in_last_epoch.select("row", explode(indices(repeat_count))), {}
    )


def _block(config: MixtureConfig) -> Column:
    """Hash a document into one of its source's ``blocks``."""
    return pmod(xxhash64(lit(config.seed), "doc_id"), col("blocks"))


def _block_sort_key(config: MixtureConfig) -> Column:
    """Return the sort key for blocks within an epoch."""
    return xxhash64(lit(config.seed), "source", "epoch", "block")


def _document_sort_key() -> Column:
    """Return the sort key for documents within a block in a given epoch."""
    return xxhash64("turn", "doc_id")


def _place() -> Column:
    """Return a struct that sorts a source's documents in sampling order."""
    return struct(
        "epoch", "turn", "block", _document_sort_key().alias("seat"), "doc_id"
    )


def _sample_within_quotas(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    """Return each document once per epoch in which its midpoint falls within the source quota."""
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(WORD)) + 1
    token_sum = F.sum(greatest(tokens.cast("long"), lit(1))).alias("n_tokens")
    doc_token_counts = stored(docs.groupBy("doc_id", "source").agg(token_sum))
    quotas = _compute_source_quotas(doc_token_counts, config)
    docs_with_block = join_lookup_table(
        doc_token_counts, quotas, ["source"]
    ).withColumn("block", _block(config))

    epochs = sequence(lit(0), expr("(quota - 1) div source_tokens").cast("int"))
    block_epochs = (
        docs_with_block.filter(col("quota") > 0)
        .groupBy("source", "block", "quota", "source_tokens")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .select("source", "block", "block_tokens", explode(epochs).alias("epoch"))
        .withColumn("turn", _block_sort_key(config))
    )
    block_offsets = with_exclusive_prefix_sums(
        block_epochs,
        ["epoch", "turn", "block"],
        {"block_offset": "block_tokens"},
        by=["source"],
    )

    n_tokens = col("n_tokens")
    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        _document_sort_key(), "doc_id"
    )
    return (
        null_safe_join(docs_with_block, block_offsets, ["source", "block"])
        .withColumn(
            "token_offset",
            col("block_offset") + F.sum(n_tokens).over(block_window) - n_tokens,
        )
        .filter(2 * col("token_offset") + n_tokens <= 2 * col("quota"))
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the point where ``predicate`` becomes true; return 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_source_quotas(
    doc_token_counts: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute the weight, token quota and block count for each source."""
    sources = doc_token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"),
        ceil(count("*") / config.block_documents).alias("blocks"),
    )
    # Safe to collect: any number of sources totalling n tokens have under sqrt(2 n) distinct sizes.
    size_histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    tokens, counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = solve_exponent(tokens, counts, config) if len(tokens) else 1.0

    weight = try_divide(
        F.pow("source_tokens", exponent), lit(float(tokens**exponent @ counts))
    )
    target_tokens = F.round(
        weight * float(config.budget_share * (tokens @ counts))
    ).cast("long")
    quota = least(target_tokens, floor(col("source_tokens") * config.max_epochs))
    return sources.withColumns(
        {"weight": weight, "quota": quota, "exponent": lit(exponent)}
    )
