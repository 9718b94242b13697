"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, min_by, struct, xxhash64

from tallyloom.operators.tasks import register_pickle_by_value
from tallyloom.sources.scratch import scratch_table

register_pickle_by_value(__name__)


def connected_components(edges_df: DataFrame, chunk_batches: int = 50) -> DataFrame:
    """Label each ``node`` of the undirected ``(source, target)`` edges with its ``component``.

    The label is an arbitrary node of the component. Represent an isolated node as a self-loop.

    Each level contracts the nodes connected within a chunk of edges (``chunk_batches`` Arrow
    batches) into a root, the node with the smallest hash. If a node gets different roots in
    different chunks, they are linked to the one with the smallest hash, and these edges form the
    next level's graph. A task holds at most one chunk in memory, regardless of component size or
    node degree. A star graph takes two levels, and a long chain a logarithmic number.
    """
    levels: list[DataFrame] = []
    while True:
        roots_df = scratch_table(_roots_per_chunk(edges_df, chunk_batches))
        leaders_df = scratch_table(
            roots_df.groupBy("node").agg(
                min_by("root", xxhash64("root")).alias("leader"),
                (F.min("root") != F.max("root")).alias("disputed"),
            )
        )
        levels.append(leaders_df.drop("disputed"))
        conflicts_df = leaders_df.where("disputed")
        if conflicts_df.isEmpty():
            break
        edges_df = (
            roots_df.join(conflicts_df, "node")
            .where(col("root") != col("leader"))
            .select(col("root").alias("source"), col("leader").alias("target"))
        )

    labels_df = levels.pop().withColumnRenamed("leader", "component")
    for level_df in reversed(levels):
        joined_df = level_df.join(
            labels_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels_df


def _roots_per_chunk(edges_df: DataFrame, chunk_batches: int) -> DataFrame:
    """Partition edges by node, splitting oversized partitions, and find each chunk's roots."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    node_type = edges_df.schema["source"].dataType.simpleString()
    merge_fn = partial(_merge_chunks, chunk_batches=chunk_batches)
    return (
        edges_df.select(inline(array(forward, backward)))
        .hint("rebalance", "source")
        .withColumns(
            {
                f"{endpoint}_rank": xxhash64(endpoint)
                for endpoint in ("source", "target")
            }
        )
        .sortWithinPartitions("source_rank")
        .mapInPandas(merge_fn, f"node {node_type}, root {node_type}")
    )


def _merge_chunks(
    batches: Iterator[pd.DataFrame], chunk_batches: int
) -> Iterator[pd.DataFrame]:
    """Within each chunk, map every node to the lowest-ranked node that it is connected to."""
    while chunk := list(islice(batches, chunk_batches)):
        edges_pdf = pd.concat(chunk)
        endpoints = np.concatenate([edges_pdf["source"], edges_pdf["target"]])
        ranks = np.concatenate([edges_pdf["source_rank"], edges_pdf["target_rank"]])
        nodes = pd.Index(pd.unique(endpoints[np.argsort(ranks)]))
        source, target = np.split(nodes.get_indexer(endpoints), 2)
        root = np.arange(len(nodes))
        while (root[source] != root[target]).any():
            src_root, dst_root = root[source], root[target]
            np.minimum.at(
                root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})
