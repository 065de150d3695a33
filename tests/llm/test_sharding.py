from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import make_df, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents
from tickloom.llm.sharding import assign_shards, find_minimax_cuts, write_shards


def least_capacity(sizes, num_shards):
    """Return the minimum size of the largest shard, using dynamic programming over all cuts."""
    prefix_sums = best = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best, end - prefix_sums)[: n + 1].min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("choices", "count", "shards"),
    [
        ([1], 500, 7),
        (range(1, 900), 1500, 8),
        ([1, 2, 3] * 99 + [10**9], 900, 5),
        ([4, 9], 3, 8),
    ],
)
def test_cuts_minimize_max_shard_size_with_coarse_buckets(
    spark, choices, count, shards
):
    sizes = Random(count).choices(choices, k=count)
    end_offsets = list(accumulate(sizes))
    cuts = find_minimax_cuts(
        make_df(spark, "end long", zip(end_offsets)), shards, cells=32
    )
    assert (
        set(cuts) <= set(end_offsets)
        and cuts[-1] == end_offsets[-1]
        and len(cuts) <= shards
    )
    assert np.diff([0, *cuts]).max() == least_capacity(sizes, shards)


def test_skewed_group_leaves_other_shards_balanced(spark):
    end_offsets = accumulate([10] * 300 + [3500] + [10] * 400)
    cuts = find_minimax_cuts(make_df(spark, "end long", zip(end_offsets)), 8, cells=16)
    assert np.diff([0, *cuts]).tolist() == [1000] * 3 + [3500] + [1000] * 4


def test_duplicates_are_colocated_in_order_with_contiguous_slots(
    spark, many_partitions
):
    random = Random(0)
    texts = [
        random.choice(["copy " * 9, "é" * random.randrange(300), f"{n}" * 99])
        for n in range(300)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        *[(17, texts[17])] * 2,
        (None, "nameless"),
    ]
    assigned_rows = collect_rows(
        assign_shards(make_df(spark, DOCUMENTS_SCHEMA, rows), 8).orderBy(
            "shard", "slot"
        )
    )

    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        groups[text or ""].append((doc_id, len((text or "").encode()) + 1))
    assert [(row["doc_id"], row["size"]) for row in assigned_rows] == sum(
        groups.values(), []
    )
    assert len({(row["text"] or "", row["shard"]) for row in assigned_rows}) == len(
        groups
    )

    shards = [
        [row for row in assigned_rows if row["shard"] == shard] for shard in range(8)
    ]
    assert all(
        [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    group_sizes = [sum(size for _, size in group) for group in groups.values()]
    assert max(
        sum(row["size"] for row in shard_rows) for shard_rows in shards
    ) == least_capacity(group_sizes, 8)


def test_written_shards_are_sorted_by_slot(spark, many_partitions, tmp_path):
    write_shards(
        documents(spark, [f"text {n:03}" for n in range(90)]), 3, f"{tmp_path}/out"
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        doc_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert doc_ids == list(range(30 * shard, 30 * shard + 30))
