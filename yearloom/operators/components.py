"""Distributed connected components for graphs that are too large for one machine.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in the length of the longest chain, and the
edge count never grows. Between iterations each task also contracts the edges in its partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.operators.chunks import reduce_chunks
from yearloom.operators.skew import with_group_aggregates
from yearloom.sources.storage import materialize, scratch_folder


def connected_components(
    edges_df: DataFrame, edges_in_memory: int = 1_000_000, scratch: str | None = None
) -> DataFrame:
    """Map each node to the minimum node of its component, returning ``node, root``.

    ``edges_df`` must have two columns of the same type. Roots and isolated nodes are omitted. Each
    task holds about ``edges_in_memory`` edges at a time, regardless of component size. All files
    are written to ``scratch`` if it is given; otherwise only the result's files are retained.
    """
    if scratch is None:
        with scratch_folder(edges_df.sparkSession) as temp_dir:
            return materialize(
                connected_components(edges_df, edges_in_memory, temp_dir)
            )
    src, dst = edges_df.columns
    links_df = edges_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        links_df = materialize(_contract_locally(links_df, edges_in_memory), scratch)
        if _is_star_forest(links_df):
            return links_df
        links_df = _small_star(materialize(_large_star(links_df), scratch))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours_df = links_df.union(links_df.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    min_node_spec = F.min, F.least("centre", "neighbour")
    with_min_df = with_group_aggregates(
        neighbours_df, ["centre"], "neighbour", {"lowest": min_node_spec}
    )
    larger_neighbours_df = with_min_df.filter(F.col("neighbour") > F.col("centre"))
    return larger_neighbours_df.select("neighbour", "lowest").toDF("node", "root")


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    with_min_df = with_group_aggregates(
        links_df, ["node"], "root", {"lowest": (F.min, F.col("root"))}
    )
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_df.select(relinked_node, "lowest").toDF("node", "root").distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    roles_df = links_df.select("node", F.lit(1).alias("below")).union(
        links_df.select("root", F.lit(0))
    )
    role_count = F.sum("below") + 1 - F.min("below")
    return (
        roles_df.groupBy("node")
        .agg(role_count.alias("uses"))
        .filter(F.col("uses") > 1)
        .isEmpty()
    )


def _contract_locally(links_df: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connectivity."""

    def contract_chunk(chunk: pa.Table) -> pa.Table:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in chunk.columns)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            endpoint_roots = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        child_indices = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table(
            {"node": nodes.take(child_indices), "root": nodes.take(root[child_indices])}
        )

    return reduce_chunks(
        links_df.hint("rebalance", "node"), contract_chunk, edges_in_memory
    )
