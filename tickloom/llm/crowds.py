"""Two exact methods for linking large groups of near-duplicates without pairwise comparison.

Sets are as in ``set_join``. Sets in an *equivalence class* (the ``twins`` key) have the same size
and the same shared tokens, such as templated pages that differ only in a serial number, so only one
representative needs to be joined. Sets in a *clique* are so similar to a common core of tokens that
every pair is guaranteed to meet the similarity threshold.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.frames import indices, join_lookup_table, stored


def join_via_representatives(
    sets: DataFrame, threshold: Fraction, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``join_fn`` on one representative per equivalence class and propagate the results.

    Returns each linked set with the output columns of ``join_fn`` and ``twin_links``, the number of
    copies it links to within its class. Sets with no links inside or outside their class are
    omitted.
    """
    class_key = struct("n_shingles", xxhash64("tokens"), xxhash64(reverse("tokens")))
    keyed_sets = sets.withColumns({"twins": class_key, "n_shared": size("tokens")})
    class_totals = _totals(keyed_sets, "twins", "proxy")
    is_representative = col("proxy") == col("set_id")
    labeled_sets = stored(
        join_lookup_table(keyed_sets, class_totals, ["twins"], "left")
        .withColumn("proxy", coalesce("proxy", "set_id"))
        .withColumn("all_copies", coalesce("all_copies", "copies"))
        .withColumn("tokens", when(is_representative, col("tokens")))
        .drop("twins")
    )
    representatives = labeled_sets.filter(is_representative).select(
        "set_id", col("all_copies").alias("copies"), "n_shingles", "tokens"
    )
    join_results = join_fn(representatives).withColumnRenamed("set_id", "proxy")
    is_linked_within_class = _meets_threshold(col("n_shared"), threshold)
    return (
        join_lookup_table(labeled_sets, join_results, ["proxy"], "left")
        .withColumn(
            "twin_links",
            when(is_linked_within_class, _count_other_copies()).otherwise(0),
        )
        .filter(col("root").isNotNull() | (col("twin_links") > 0))
        .withColumn("root", coalesce("root", "proxy"))
        .select("set_id", "twin_links", *join_results.drop("proxy").columns)
    )


def find_cliques(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each clique member with its in-clique ``links`` and the minimum set id, ``joined_to``.

    Each row of ``members`` is a set assigned to a ``block`` of the group ``home``, which has
    ``blocks`` blocks and ``group_size`` sets. A group's core is the tokens present in a majority of
    its sets. Two sets share every core token that neither is missing, so they link if each would
    still meet the threshold with twice as many missing tokens. A set that matches the cores of
    several groups is assigned to the largest group.
    """
    cores = (
        members.select("home", "blocks", "group_size", explode("tokens").alias("token"))
        .groupBy("home", "blocks", "group_size", "token")
        .count()
        .filter(2 * col("count") > col("group_size"))
        .groupBy("home", "blocks")
        .agg(collect_list("token").alias("core"))
        .select("home", "core", explode(indices(col("blocks"))).alias("block"))
    )
    n_missing = size(array_except("core", "tokens"))
    # Prevent a broadcast join: Spark's size estimate ignores that cores are replicated per block.
    clique_members = stored(
        members.join(cores.hint("shuffle_hash"), ["home", "block"])
        .filter(_meets_threshold(size("core") - 2 * n_missing, threshold))
        .groupBy("set_id", "copies")
        .agg(F.max(struct("group_size", "home"))["home"].alias("home"))
    )
    return join_lookup_table(
        clique_members, _totals(clique_members, "home", "joined_to"), ["home"]
    ).select("set_id", _count_other_copies().alias("links"), "joined_to")


def _totals(sets: DataFrame, key_col: str, min_id_col: str) -> DataFrame:
    """Return the minimum set id and total copies (``all_copies``) per key with multiple sets."""
    return (
        sets.groupBy(key_col)
        .agg(
            F.min("set_id").alias(min_id_col),
            F.sum("copies").alias("all_copies"),
            count("*").alias("n_sets"),
        )
        .filter(col("n_sets") > 1)
        .drop("n_sets")
    )


def _count_other_copies() -> Column:
    return col("all_copies") - col("copies")


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Return whether two equal-sized sets with this overlap meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap.cast("long") * (numerator + denominator) >= 2 * numerator * col(
        "n_shingles"
    )
