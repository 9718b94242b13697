"""Weighted PageRank over many independent graphs at once."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DoubleType

from tallyloom.operators.joins import null_safe_join, split_by_group_size
from tallyloom.operators.layout import repartition_by_size
from tallyloom.operators.tasks import register_pickle_by_value, solve_per_group
from tallyloom.sources.scratch import checkpoint, scratch_table

register_pickle_by_value(__name__)

MAX_TASK_EDGES = 1_000_000
_STEPS_PER_TABLE = 12


def pagerank(
    edges: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``; scores sum to 1 within each graph.

    ``edges`` contains the graph's ``keys``, integer ``source`` and ``target`` node IDs and a
    positive ``weight``. A dangling node distributes its score uniformly over its graph. This only
    scales all scores by the same factor, so the iteration omits it and normalises at the end.

    Graphs with up to ``max_task_edges`` edges are each solved within one task, in a single pass
    over the data. Larger graphs run the same iterations as joins, twelve per job.
    """
    if not 0 < damping < 1:
        raise ValueError(
            f"The damping must lie strictly between 0 and 1, not {damping}"
        )
    edges = checkpoint(edges.select(*keys, "source", "target", "weight"))
    small_graphs, large_graphs = split_by_group_size(edges, keys, max_task_edges)
    scores = solve_per_group(
        repartition_by_size(small_graphs, edges.count(), *keys),
        keys,
        partial(_rank_in_memory, damping=damping, tolerance=tolerance),
        node=edges.schema["source"].dataType,
        score=DoubleType(),
    )
    if large_graphs is None:
        return scores
    return scores.unionByName(_rank_with_joins(large_graphs, keys, damping, tolerance))


def _iteration_range(damping: float, tolerance: float) -> range:
    """Return enough iterations for any graph: each scales the error by at most ``damping``."""
    return range(math.ceil(math.log(tolerance) / math.log(damping)))


def _rank_in_memory(
    graph: pa.Table, damping: float, tolerance: float
) -> dict[str, np.ndarray]:
    endpoints = np.concatenate([graph["source"].to_numpy(), graph["target"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    source, target = np.split(node_indices, 2)
    weight = graph["weight"].to_numpy()
    damped_weight = damping * weight / np.bincount(source, weight)[source]
    ranks = np.ones(len(nodes))
    for _ in _iteration_range(damping, tolerance):
        ranks = (
            1 - damping + np.bincount(target, damped_weight * ranks[source], len(nodes))
        )
    return {"node": nodes, "score": ranks / ranks.sum()}


def _rank_with_joins(
    edges: DataFrame, keys: Sequence[str], damping: float, tolerance: float
) -> DataFrame:
    node_key = [*keys, "node"]
    out_edges = edges.withColumnRenamed("source", "node")
    out_weights = out_edges.groupBy(*node_key).agg(F.sum("weight").alias("sent"))
    damped_weight = (damping * col("weight") / col("sent")).alias("share")
    links = scratch_table(
        null_safe_join(out_edges, out_weights, node_key).select(
            *node_key, "target", damped_weight
        )
    )

    nodes = links.select(
        *keys, explode(array("node", "target")).alias("node")
    ).distinct()
    nodes = scratch_table(nodes)
    teleports = nodes.withColumn("gain", lit(1 - damping))

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contribution = col("share") * col("mass")
        contributions = null_safe_join(links, ranks, node_key).select(
            *keys, "target", contribution
        )
        return (
            teleports.union(contributions)
            .groupBy(*node_key)
            .agg(F.sum("gain").alias("mass"))
        )

    # Each iteration reads the ranks once, so the plan grows linearly between materializations.
    ranks = nodes.withColumn("mass", lit(1.0))
    for _ in _iteration_range(damping, tolerance)[::_STEPS_PER_TABLE]:
        prev_ranks = ranks.withColumnRenamed("mass", "before")
        for _ in range(_STEPS_PER_TABLE):
            ranks = update_ranks(ranks)
        ranks = scratch_table(ranks)
        not_converged = F.abs(col("before") / col("mass") - 1) > tolerance
        if null_safe_join(ranks, prev_ranks, node_key).filter(not_converged).isEmpty():
            break

    totals = ranks.groupBy(*keys).agg(F.sum("mass").alias("total"))
    score = (col("mass") / col("total")).alias("score")
    return null_safe_join(ranks, totals, keys).select(*node_key, score)
