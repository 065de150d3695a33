"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.llm.frames import join_lookup_table, stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node id in its connected component.

    ``edges`` has two long columns. Nodes that are their own root are omitted. The edge count never
    grows, and the number of iterations is logarithmic in practice. The neighbours of a high-degree
    node are only ever aggregated, never collected.
    """
    endpoint_cols = edges.columns
    edges = _tidy(
        edges.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _tidy(edges: DataFrame) -> DataFrame:
    return stored(edges.filter(col("node") != col("root")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).count() == 0


def _min_neighbor_per_node(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_lookup_table(
        edges, _min_neighbor_per_node(edges, "root"), ["root"], "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_lookup_table(edges, _min_neighbor_per_node(edges, "node"), ["node"])
    return _tidy(joined.select(source_node.alias("node"), col("lowest").alias("root")))
