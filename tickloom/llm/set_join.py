"""Distributed exact Jaccard similarity self-join over distinct sets.

Each set has a ``set_id``, a duplicate count ``copies``, a size ``n_shingles``, and ``tokens``: the
elements that also occur in other sets, in ascending order of frequency. The join uses prefix
filtering: two linked (similar) sets share one of their first few tokens, their *prefix*, so both
land in that token's group. Large groups are hash-partitioned into blocks, and each task joins a
*tile* of one or two blocks using set-relation skipping. Tasks return one row per set and never
materialize the pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.components import find_connected_components
from tickloom.llm.crowds import find_cliques
from tickloom.llm.frames import (
    indices,
    join_lookup_table,
    stored,
    with_min_per_duplicate_key,
)
from tickloom.llm.set_skipping import SetIndex

_SHINGLES_PER_BLOCK = 500_000


def min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of elements a set must share with another to meet the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


class SetSimilarityJoin:
    """Self-join of materialized sets, in blocks of about ``block_sets`` (fewer for large sets)."""

    def __init__(
        self, sets_df: DataFrame, threshold: Fraction, block_sets: int
    ) -> None:
        self._sets = sets_df
        self._threshold = threshold
        self._block_sets = block_sets

    def with_link_counts(self) -> DataFrame:
        """Return each linked set with its component ``root`` and linked copy count (``links``).

        Link counts within a clique follow from its size. In groups with many blocks, only the sets
        outside the largest clique therefore need to be compared with the rest of the group.
        """
        members_df = stored(self._in_blocks())
        num_blocks = col("blocks")
        if members_df.filter(num_blocks > 2).isEmpty():
            matches_df = self._joined(
                _with_self_as_root(members_df), indices(num_blocks), each_pair_once=True
            )
        else:
            large_groups_df = self._with_sets(members_df.filter(num_blocks > 2))
            cliques_df = stored(find_cliques(large_groups_df, self._threshold))
            roots_df = cliques_df.select(
                col("set_id").alias("node"), col("joined_to").alias("root")
            )
            members_df = stored(_with_root(members_df, roots_df))
            small_group_matches_df = self._joined(
                members_df.filter(num_blocks <= 2),
                indices(num_blocks),
                each_pair_once=True,
            )
            large_group_matches_df = self._outsiders_joined(
                members_df.filter(num_blocks > 2), each_pair_once=True
            )
            matches_df = cliques_df.union(small_group_matches_df).union(
                large_group_matches_df
            )
        link_counts_df = matches_df.groupBy("set_id").agg(F.sum("links").alias("links"))
        return _with_root(
            link_counts_df,
            find_connected_components(matches_df.select("set_id", "joined_to")),
        )

    def components(self) -> DataFrame:
        """Return each linked set with the ``root`` of its connected component.

        Sets that are already connected need no comparison. The first pass joins only adjacent
        blocks of a group, and the second compares the sets still outside the group's largest
        component with the rest. This keeps the cost linear for a large cluster of near-duplicates.
        """
        members_df = stored(self._in_blocks())
        block = col("block")
        num_blocks = col("blocks")
        adjacent_blocks = F.filter(
            array(block - 1, block + 1), lambda n: n.between(0, num_blocks - 1)
        )
        partner_blocks = when(num_blocks > 1, adjacent_blocks).otherwise(array(block))
        matches_df = self._joined(_with_self_as_root(members_df), partner_blocks)
        roots_df = find_connected_components(matches_df.select("set_id", "joined_to"))

        large_groups_df = members_df.filter(num_blocks > 2)
        if not large_groups_df.isEmpty():
            new_matches_df = self._outsiders_joined(
                stored(_with_root(large_groups_df, roots_df))
            )
            matches_df = matches_df.union(new_matches_df)
            roots_df = find_connected_components(
                roots_df.union(new_matches_df.select("set_id", "joined_to"))
            )
        return _with_root(matches_df.select("set_id").distinct(), roots_df)

    def _in_blocks(self) -> DataFrame:
        """Return one row per set and group, with its block and its prefix tokens for that group.

        A token's group key, ``home``, is the minimum ID of the sets with that token in their
        prefix. Sets that share many such tokens are then compared once rather than once per token.
        """
        prefix_length = size("tokens") - min_required_overlap(self._threshold) + 1
        prefix_token = explode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
            "token"
        )
        prefix_tokens_df = self._sets.select("set_id", "n_shingles", prefix_token)
        members_df = stored(
            with_min_per_duplicate_key(prefix_tokens_df, ["token"], "set_id", "home")
            .groupBy("home", "set_id", "n_shingles")
            .agg(collect_list("token").alias("home_tokens"))
        )
        group_sizes_df = members_df.groupBy("home").agg(
            self._blocks_for(lit(True)).alias("blocks"), count("*").alias("group_size")
        )
        sized_members_df = join_lookup_table(
            members_df, group_sizes_df.filter(col("blocks") > 1), ["home"], "left"
        )
        return sized_members_df.fillna({"blocks": 1}).withColumn(
            "block", _hash_to_block("blocks")
        )

    def _blocks_for(self, condition: Column) -> Column:
        total_shingles = F.sum(when(condition, col("n_shingles")))
        return ceil(
            greatest(
                count_if(condition) / self._block_sets,
                total_shingles / _SHINGLES_PER_BLOCK,
            )
        )

    def _outsiders_joined(
        self, members_df: DataFrame, each_pair_once: bool = False
    ) -> DataFrame:
        """Compare the sets outside each group's largest component with the whole group.

        Blocks are reassigned so that those sets come first, and only their tiles are joined.
        """
        component_sizes_df = members_df.groupBy("home", "root").count()
        main_roots_df = component_sizes_df.groupBy("home").agg(
            F.max(struct("count", "root"))["root"].alias("main")
        )
        with_main_root_df = join_lookup_table(members_df, main_roots_df, ["home"])
        in_main_component = col("root") == col("main")
        block_counts_df = with_main_root_df.groupBy("home").agg(
            self._blocks_for(~in_main_component).alias("outer"),
            self._blocks_for(in_main_component).alias("inner"),
        )
        num_outer_blocks = col("outer")
        num_inner_blocks = col("inner")
        reassigned_df = join_lookup_table(
            with_main_root_df, block_counts_df.filter(num_outer_blocks > 0), ["home"]
        ).withColumn(
            "block",
            when(
                in_main_component, num_outer_blocks + _hash_to_block("inner")
            ).otherwise(_hash_to_block("outer")),
        )
        partner_blocks = indices(
            when(in_main_component, num_outer_blocks).otherwise(
                num_outer_blocks + num_inner_blocks
            )
        )
        return self._joined(reassigned_df, partner_blocks, each_pair_once)

    def _with_sets(self, members_df: DataFrame) -> DataFrame:
        return members_df.drop("n_shingles").join(self._sets, "set_id")

    def _joined(
        self,
        members_df: DataFrame,
        partner_blocks: Column,
        each_pair_once: bool = False,
    ) -> DataFrame:
        """Join each block with its ``partner_blocks``.

        For each linked set in a tile, return its ``links`` count and the ID of a set in the same
        component (``joined_to``). Links between sets with the same ``root`` are excluded.
        """
        threshold = self._threshold
        tiles = (
            self._with_sets(members_df)
            .withColumn("other", explode(partner_blocks))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .groupBy("home", "low", "high")
        )
        schema = "set_id long, links long, joined_to long"
        return stored(
            tiles.applyInArrow(
                lambda tile: _join_tile(tile, threshold, each_pair_once), schema
            )
        )


def _hash_to_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("set_id"), num_blocks_col)


def _with_self_as_root(sets_df: DataFrame) -> DataFrame:
    return sets_df.withColumn("root", col("set_id"))


def _with_root(sets_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = sets_df.join(
        roots_df.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "set_id"))


def _join_tile(tile: pa.Table, threshold: Fraction, each_pair_once: bool) -> pa.Table:
    tile = tile.sort_by("set_id")
    set_ids, copies, sizes, blocks, roots = (
        tile[name].to_numpy()
        for name in ("set_id", "copies", "n_shingles", "block", "root")
    )
    tokens, group_tokens = (
        tile[name].combine_chunks() for name in ("tokens", "home_tokens")
    )
    index = SetIndex(
        tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy(), sizes
    )
    is_group_token = np.zeros(len(index.vocabulary), bool)
    is_group_token[index.vocabulary.searchsorted(group_tokens.flatten())] = True
    is_single_block = tile["low"][0] == tile["high"][0]

    link_counts = np.zeros(len(set_ids), np.int64)
    labels = set_ids.copy()
    for set_idx, matches in index.answers(threshold):
        matches = matches[roots[matches] != roots[set_idx]]
        if each_pair_once and len(matches):
            # Count a pair only in the tile of its two blocks and the group of its first common token.
            matches = matches[is_single_block | (blocks[matches] != blocks[set_idx])]
            matches = matches[
                is_group_token[index.first_common(set_idx, matches, threshold)]
            ]
        link_counts[set_idx] = copies[matches].sum()
        if len(unmerged := matches[labels[matches] != labels[set_idx]]):
            labels_to_merge = labels[np.append(unmerged, set_idx)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {"set_id": set_ids, "links": link_counts, "joined_to": labels}
    ).filter(link_counts > 0)
