"""Exact k-nearest-neighbour search for low-dimensional points, without an all-pairs comparison.

A binary space partitioning tree splits the space into cells of a few thousand points. The first
pass searches each point's own cell for a radius that contains enough neighbours. The second pass
queries only the cells within that radius, which must contain the true nearest neighbours. The tree
is fitted to a bounded sample, which affects performance but not the result. Oversized cells are
split into blocks, and a task holds one block of candidates at a time while streaming its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyloom.operators.joins import union_all
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.operators.tasks import register_pickle_by_value
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import scratch_table

register_pickle_by_value(__name__)

CELL_POINTS = 2_048
MAX_SAMPLE = 500_000

_QUERY_BATCH_SIZE = 64


def nearest_neighbours(
    points_df: DataFrame,
    count: int,
    cell_points: int = CELL_POINTS,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Return each ``id``'s ``count`` nearest neighbours as ``pos``, ``neighbour`` and ``distance``.

    ``points_df`` must have a unique ``id`` and a ``point`` array of finite doubles, and is read
    more than once. Distance ties are broken by the smaller id. Deduplicate identical points first,
    since no hyperplane can separate them.
    """
    num_points = points_df.count()
    id_type = points_df.schema["id"].dataType.simpleString()
    sample = points_df.sample(
        min(1.0, max_sample / max(num_points, 1)), seed=0
    ).toArrow()["point"]
    leaf_size = max(
        2 * (count + 1), math.ceil(cell_points * len(sample) / max(num_points, 1))
    )
    tree = _PartitionTree.fit(_to_matrix(sample.combine_chunks()), leaf_size)
    broadcast_tree = points_df.sparkSession.sparkContext.broadcast(
        (tree.normals, tree.offsets)
    )
    schema = f"id {id_type}, point array<double>, radius double"
    route_args = partial(_route_to_cells, shared=broadcast_tree), f"{schema}, cell long"

    zero_radius_df = points_df.select("id", "point", lit(0.0).alias("radius"))
    assigned_df = scratch_table(zero_radius_df.mapInArrow(*route_args))
    num_blocks = ceil(F.count("*") / (2 * cell_points)).alias("blocks")
    cells_df = broadcast(scratch_table(assigned_df.groupBy("cell").agg(num_blocks)))
    candidates_df = assigned_df.join(cells_df, "cell").withColumn(
        "block", pmod(xxhash64("id"), "blocks")
    )

    def search(queries_df: DataFrame) -> DataFrame:
        combined_df = union_all([candidates_df.drop("radius"), queries_df])
        partitioned_df = combined_df.repartition(
            get_shuffle_partitions(points_df.sparkSession), "cell", "block"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "cell", "block", isnotnull("radius"), "id"
        )
        match_schema = f"neighbour array<{id_type}>, distance array<double>"
        return sorted_df.mapInArrow(
            partial(_search_blocks, count=count), f"{schema}, {match_schema}"
        )

    radii_df = search(candidates_df.withColumn("radius", lit(math.inf))).select(
        "id", "point", "radius"
    )
    routed_df = scratch_table(radii_df).mapInArrow(*route_args).join(cells_df, "cell")
    matches_df = search(
        routed_df.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    pairs_df = matches_df.select("id", inline(arrays_zip("neighbour", "distance")))
    return top_n_per_group(pairs_df, ["id"], ["distance", "neighbour"], count)


@dataclass(frozen=True)
class _PartitionTree:
    """A tree of splitting hyperplanes. The root is 1, and node ``n`` has children ``2n``, ``2n + 1``."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int) -> _PartitionTree:
        """Recursively split the sample at the median of its first principal component."""
        num_leaves = 1 << (max(len(sample) - 1, 0) // leaf_size).bit_length()
        tree = cls(np.zeros((num_leaves, sample.shape[1])), np.zeros(num_leaves))
        subsets = {1: sample}
        for node in range(1, num_leaves):
            subset = subsets.pop(node)
            centred = subset - subset.mean(axis=0)
            tree.normals[node] = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
            projections = subset @ tree.normals[node]
            tree.offsets[node] = np.median(projections)
            subsets[2 * node], subsets[2 * node + 1] = np.array_split(
                subset[np.argsort(projections)], 2
            )
        return tree

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with the cells within its radius, or its own cell if that is 0."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        # Pad the radii so that floating-point error in the projections can't exclude a cell.
        radii = radii + 1e-9 * (radii > 0) * (radii + np.abs(points).sum(axis=1))
        while len(nodes) and nodes[0] < len(self.offsets):
            signed_dist = (points[point_idx] * self.normals[nodes]).sum(
                axis=1
            ) - self.offsets[nodes]
            below = signed_dist <= radii[point_idx]
            above = signed_dist > -radii[point_idx]
            point_idx = np.concatenate([point_idx[below], point_idx[above]])
            nodes = np.concatenate([2 * nodes[below], 2 * nodes[above] + 1])
        return point_idx, nodes


def _to_matrix(points: pa.ListArray) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1 if len(points) else 0)


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    tree = _PartitionTree(*shared.value)
    for batch in batches:
        point_idx, cells = tree.cells_within(
            _to_matrix(batch["point"]), batch["radius"].to_numpy()
        )
        yield batch.take(point_idx).append_column("cell", pa.array(cells))


def _search_blocks(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Search each block. Its candidates (rows with a null radius) must precede its queries."""
    current_block, candidates = None, None
    for batch in batches:
        keys = np.stack(
            [batch["cell"], batch["block"], batch["radius"].is_valid()], axis=1
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(keys)]):
            *block_key, is_query = keys[start].tolist()
            if block_key != current_block:
                current_block, candidates = block_key, batch[:0]
            if not is_query:
                candidates = pa.concat_batches([candidates, batch[start:end]])
            elif len(candidates):
                for offset in range(start, end, _QUERY_BATCH_SIZE):
                    queries = batch[offset : min(offset + _QUERY_BATCH_SIZE, end)]
                    yield _find_nearest_in_block(queries, candidates, count)


def _find_nearest_in_block(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    """Return each query with its nearest neighbours within its radius, and the tightened radius."""
    axes = zip(_to_matrix(queries["point"]).T, _to_matrix(candidates["point"]).T.copy())
    distances = np.sqrt(sum(np.subtract.outer(q, c) ** 2 for q, c in axes))
    radii = queries["radius"].to_numpy()
    # The query point may itself be a candidate, so include one extra neighbour.
    if len(candidates) > count:
        radii = np.minimum(radii, np.partition(distances, count, axis=1)[:, count])
    rows, columns = np.nonzero(distances <= radii[:, None])
    not_self = np.asarray(queries["id"].take(rows)) != np.asarray(
        candidates["id"].take(columns)
    )
    rows, columns = rows[not_self], columns[not_self]
    offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
    matches = {
        "neighbour": candidates["id"].take(columns),
        "distance": distances[rows, columns],
    }
    match_cols = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in matches.items()
    }
    query_cols = {name: queries[name] for name in ("id", "point")}
    return pa.record_batch({**query_cols, "radius": radii, **match_cols})
