"""Exact document self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. A set with too many unique shingles (found in no other set) cannot match anything. Counting
   shingles over part of the hash range is enough to prove this for most sets, which are pruned.
3. The shingles of the remaining sets are sorted by ascending frequency and joined by ``set_join``.
   Sets that differ only in their unique shingles are joined through a single representative.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.crowds import join_via_representatives
from tickloom.llm.frames import join_lookup_table, stored, unpack_row_struct
from tickloom.llm.set_join import SetSimilarityJoin, min_required_overlap
from tickloom.llm.shingles import with_shingles

_SET_KEY_COLUMNS = ["tag", "check"]
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]

# Extra fraction of the hash range to count, beyond the fraction of shingles a match may lack.
_PREFILTER_MARGIN = 0.2


def find_similarity_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_sets: int = 1024
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words is a single shingle; a null or blank text has no shingles and matches nothing. The
    threshold is rounded to four decimals. Each task joins at most about two blocks of
    ``block_sets`` sets.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``n_links`` (the number of other rows linked to it). Duplicate
    rows count as copies of each other. Rows with a null id are linked as usual but are ignored when
    choosing the component id.
    """
    link_count = (
        zeroifnull("links") + zeroifnull("twin_links") + zeroifnull(col("copies") - 1)
    )
    return _assign_components(
        docs, width, threshold, block_sets, SetSimilarityJoin.with_link_counts
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        link_count.alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_sets: int = 1024
) -> DataFrame:
    """Keep one unmodified row per component, choosing the minimum ``doc_id`` with nulls last.

    Rows without words belong to no component and are always kept.
    """
    duplicates = (
        _assign_components(
            docs, width, threshold, block_sets, SetSimilarityJoin.components
        )
        .filter(col("leader").isNotNull())
        .withColumn("leads", col("leader") == _precedence())
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(bool_or("leads").alias("leads"), count("*").alias("rows"))
        .filter(~col("leads") | (col("rows") > 1))
    )
    flagged = join_lookup_table(
        _select_document_keys(docs, struct("*").alias("row")),
        duplicates,
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    deduped_leaders = flagged.filter(col("leads")).dropDuplicates(_DOCUMENT_KEY_COLUMNS)
    return unpack_row_struct(
        flagged.filter(col("leads").isNull()).unionByName(deduped_leaders), {}
    )


def _select_document_keys(docs: DataFrame, payload: Column) -> DataFrame:
    return docs.select("doc_id", xxhash64("text").alias("text_key"), payload)


def _precedence() -> Column:
    return struct(col("doc_id").isNull().alias("nameless"), *_DOCUMENT_KEY_COLUMNS)


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_sets: int,
    run_join: Callable[[SetSimilarityJoin], DataFrame],
) -> DataFrame:
    """Return all rows, adding the component ``leader`` and ``run_join`` output to linked ones."""
    min_similarity = Fraction(round(threshold * 10_000), 10_000)
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = _select_document_keys(docs, col("text"))
    doc_signatures = stored(with_shingles(texts, width, share=0).drop("shingles"))
    sets = stored(
        doc_signatures.filter(col("n_shingles") > 0)
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles")
        .agg(F.min(_precedence()).alias("leader"), count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )

    ranked = _rank_shingles_by_frequency(
        _filter_candidate_sets(texts, sets, width, min_similarity), min_similarity
    )
    matches = join_via_representatives(
        ranked,
        min_similarity,
        lambda reps: run_join(SetSimilarityJoin(reps, min_similarity, block_sets)),
    )
    linked = stored(
        join_lookup_table(sets, matches, ["set_id"], "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .withColumn("root", coalesce("root", "set_id"))
    )
    leaders = linked.groupBy("root").agg(F.min("leader").alias("leader"))
    sets_with_leader = join_lookup_table(
        linked.drop("leader", "n_shingles"), leaders, ["root"]
    )
    return join_lookup_table(doc_signatures, sets_with_leader, _SET_KEY_COLUMNS, "left")


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, min_similarity: Fraction
) -> DataFrame:
    """Prune sets proven to have too many unique shingles; return the rest with all shingles."""
    unique_counts = (
        with_shingles(
            texts.select("text"),
            width,
            min(1.0, 1 - min_similarity + _PREFILTER_MARGIN),
        )
        .select("tag", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("tag").alias("tag"), F.max("tag").alias("last_tag"))
        .filter(col("tag") == col("last_tag"))
        .groupBy("tag")
        .agg(count("*").alias("private"))
    )
    # The tag is only half of a set's hash, so ignore the count if two sets collide on it.
    reliable_count = when(
        count("*").over(Window.partitionBy("tag")) == 1, col("private")
    )
    candidates = (
        sets.join(unique_counts, "tag", "left")
        .withColumn("private", coalesce(reliable_count, lit(0)))
        .filter(
            col("n_shingles") - col("private") >= min_required_overlap(min_similarity)
        )
        .select("leader.doc_id", "leader.text_key", "set_id", "copies")
    )
    candidate_texts = (
        join_lookup_table(texts, candidates, _DOCUMENT_KEY_COLUMNS)
        .drop(*_DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(["set_id"])
    )
    return stored(with_shingles(candidate_texts, width).drop(*_SET_KEY_COLUMNS))


def _rank_shingles_by_frequency(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Encode each set's shared shingles as sorted ``tokens`` with the frequency in the top bits."""
    exploded = sets.withColumn("shingle", explode("shingles")).drop("shingles")
    frequency_bucket = least(floor(2 * log2("count")), lit(63))
    token = shiftleft(frequency_bucket, 57).bitwiseOR(shiftrightunsigned("shingle", 7))
    shared_shingles = exploded.groupBy("shingle").count().filter(col("count") > 1)
    return stored(
        join_lookup_table(exploded, shared_shingles, ["shingle"])
        .groupBy("set_id", "copies", "n_shingles")
        .agg(sort_array(collect_list(token)).alias("tokens"))
        .filter(size("tokens") >= min_required_overlap(min_similarity))
    )
