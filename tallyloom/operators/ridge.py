"""Sparse ridge regression with the coefficients stored in a distributed DataFrame.

MLlib keeps a model's coefficients on one machine. Ratings have a coefficient per player or team,
so they grow with the data. Here they always stay distributed, and only three sums per conjugate
gradient iteration are collected to the driver. Observations are partitioned once. Each iteration
exchanges one value per feature with each partition, so the design matrix is never reshuffled.

Most features co-occur with only a few others, such as the players of one division. They are grouped
into blocks of bounded size, and each iteration first solves every block independently (a block
Jacobi preconditioner). The outer iterations then only have to resolve the coupling between blocks.
The choice of blocks affects the iteration count, never the solution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.operators.layout import repartition_by_size
from tallyloom.operators.tasks import register_pickle_by_value
from tallyloom.session import temporary_settings
from tallyloom.sources.scratch import checkpoint, passing_tables, scratch_table

register_pickle_by_value(__name__)

BLOCK_TERMS = 100_000

_VECTORS = ("coefficient", "residual", "direction")
_PARTS_PER_BLOCK = 16
_MIN_FEATURES_PER_BLOCK = 16
_BLOCK_TOLERANCE = 1e-13
_MAX_BLOCK_STEPS = 2000


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge to the requested tolerance."""


def fit_ridge(
    terms: DataFrame,
    keys: Sequence[str],
    penalty: float,
    tolerance: float,
    max_steps: int = 10_000,
    cluster: Column | None = None,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Fit a ridge regression and return each feature's ``coefficient``, to within ``tolerance``.

    ``terms`` lists the non-zero entries of the design matrix: an ``observation`` with its
    ``target``, and the ``keys`` of a feature with its ``value``. An observation must have few
    terms; a feature may have any number. The coefficients minimise the sum of squared errors plus
    ``penalty`` times their squared L2 norm. Features are indexed first, so the iterations shuffle
    only numeric data.

    ``cluster`` groups related terms, and each feature is assigned the minimum cluster value of its
    terms. A cluster with more than ``block_terms`` terms is split into blocks of about that size.
    Without ``cluster``, the preconditioner is diagonal.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, not {penalty}")
    max_feature_terms = 0 if cluster is None else block_terms // _MIN_FEATURES_PER_BLOCK
    key = struct(*keys)
    value = col("value").cast("double")
    cluster = lit(0) if cluster is None else cluster
    terms = terms.select(
        key.alias("key"), cluster.alias("cluster"), "observation", "target", value
    )
    with passing_tables(terms.sparkSession) as retain:
        num_terms = terms.count()
        columns = _checkpoint_partitioned(
            _columns(terms, num_terms, block_terms), "part"
        )
        num_columns = columns.count()
        features = _index_features(columns, num_columns, block_terms, max_feature_terms)
        block_columns = columns.join(
            features.filter(isnull("squares"))["key", "block", "feature"], "key"
        )
        block_features = features["block", "feature", "squares", "places"]
        blocks = union_all(
            [
                block_features,
                block_columns["block", "feature", "observations", "values"],
            ]
        )
        state = _solve_conjugate_gradient(
            features["block", "feature", "residual"],
            columns["part", "column", "observations", "values"],
            _checkpoint_partitioned(
                repartition_by_size(blocks, num_terms, "block"), "block"
            ),
            penalty,
            tolerance,
            max_steps,
        )
        return retain(
            scratch_table(
                state.join(features, "feature").select("key.*", "coefficient")
            )
        )


def _columns(terms: DataFrame, num_terms: int, block_terms: int) -> DataFrame:
    """Build one sparse column per ``part`` and feature, with a ``column`` ID and partial sums.

    An observation never spans partitions. Observations of the same cluster are co-located, and
    clusters with more than ``block_terms`` terms are salted.
    """
    cluster_hash = xxhash64("cluster")
    value = col("value")
    entries = col("entries")
    hash_bounds = terms.groupBy("observation").agg(
        F.min(cluster_hash).alias("home"), F.max(cluster_hash).alias("other")
    )
    multi_cluster = scratch_table(
        hash_bounds.filter(col("home") != col("other")).drop("other")
    )
    assigned_df = null_safe_join(terms, multi_cluster, ["observation"], "left")
    assigned_df = assigned_df.withColumn("home", coalesce("home", cluster_hash))
    salt_counts = assigned_df.groupBy("home").agg(
        ceil(count("*") / block_terms).alias("pieces")
    )
    large_clusters = broadcast(scratch_table(salt_counts.filter(col("pieces") > 1)))
    salted_key = xxhash64("home", pmod(xxhash64("observation"), "pieces"))
    partition_id = pmod(
        salted_key, lit(_PARTS_PER_BLOCK * num_terms // block_terms + 1)
    )
    salted_df = assigned_df.join(large_clusters, "home", "left").withColumn(
        "part", partition_id
    )
    columns = repartition_by_size(salted_df, num_terms, "part").groupBy("part", "key")
    return columns.agg(
        F.min("cluster").alias("cluster"),
        F.sum(value * col("target")).alias("residual"),
        F.sum(value * value).alias("squares"),
        collect_list(struct("observation", "value")).alias("entries"),
    ).select(
        *("part", "key", "cluster", "residual", "squares"),
        monotonically_increasing_id().alias("column"),
        size(entries).alias("terms"),
        entries.observation.alias("observations"),
        entries.value.alias("values"),
    )


def _index_features(
    columns: DataFrame, num_columns: int, block_terms: int, max_feature_terms: int
) -> DataFrame:
    """Assign each ``key`` a ``feature`` ID, a ``block`` and its initial ``residual``.

    ``places`` lists the feature's (part, column) locations. A feature with more than
    ``max_feature_terms`` terms contributes only its diagonal entry, ``squares``, to its block.
    """
    is_large = F.sum("terms") > max_feature_terms
    by_key = repartition_by_size(
        columns.drop("observations", "values"), num_columns, "key"
    ).groupBy("key")
    features = by_key.agg(
        F.min("cluster").alias("cluster"),
        F.sum("residual").alias("residual"),
        when(is_large, F.sum("squares")).alias("squares"),
        when(is_large, count("*")).otherwise(F.sum("terms")).alias("load"),
        collect_list(struct("part", "column")).alias("places"),
    )
    features = scratch_table(features)
    block_counts = features.groupBy("cluster").agg(
        ceil(F.sum("load") / block_terms).alias("blocks")
    )
    block_id = xxhash64("cluster", pmod(xxhash64("key"), "blocks")).alias("block")
    feature_id = monotonically_increasing_id().alias("feature")
    joined_df = null_safe_join(features, block_counts, ["cluster"])
    return scratch_table(
        joined_df.select("key", feature_id, block_id, "squares", "residual", "places")
    )


def _checkpoint_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Sort and checkpoint data already partitioned by ``key``, so iterations can reuse its layout.

    A checkpoint preserves partitioning and sort order only with adaptive query execution disabled.
    """
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(df.sortWithinPartitions(key))


def _solve_conjugate_gradient(
    features: DataFrame,
    partitions: DataFrame,
    blocks: DataFrame,
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Run preconditioned conjugate gradient, scanning partitions and blocks once per iteration."""
    coefficient, residual, direction = map(col, _VECTORS)
    preconditioned = col("guess")
    prev_rho = math.inf
    iteration = 0
    updates = features.withColumns(
        dict.fromkeys(("coefficient", "direction"), lit(0.0))
    )
    while True:
        state = scratch_table(_apply_preconditioner(updates, blocks, penalty))
        # An Observation would avoid this job, but in Spark 4.1 it prevents MLlib models from being
        # serialized to tasks for the rest of the session.
        squared_norm, rho = state.agg(
            F.sum(residual * residual), F.sum(preconditioned * residual)
        ).first()
        if not math.sqrt(squared_norm or 0) > penalty * tolerance:
            return state
        if iteration == max_steps:
            raise ConvergenceError(f"No solution after {max_steps} steps")
        state = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        products = scratch_table(_partial_products(state, partitions))
        penalty_curvature = state.select(
            (penalty * direction * direction).alias("curvature")
        )
        step_size = (
            rho
            / penalty_curvature.union(products.select("curvature"))
            .agg(F.sum("curvature"))
            .first()[0]
        )
        updated_cols = {
            "coefficient": coefficient + step_size * direction,
            "residual": residual - step_size * penalty * direction,
        }
        residual_deltas = products.withColumn("residual", -step_size * col("product"))
        updates = union_all([state.withColumns(updated_cols), residual_deltas])
        prev_rho, iteration = rho, iteration + 1


def _apply_preconditioner(
    updates: DataFrame, blocks: DataFrame, penalty: float
) -> DataFrame:
    """Sum ``updates`` into one state row per feature, with its ``places``, and solve each block.

    ``guess`` is the preconditioned residual: the exact correction if the blocks were uncoupled.
    """

    def solve(block_updates: pa.Table, block: pa.Table) -> pa.Table:
        features = block.filter(block["places"].is_valid()).sort_by("feature")
        feature_ids = features["feature"].to_numpy()
        feature_indices = np.searchsorted(
            feature_ids, block_updates["feature"].to_numpy()
        )
        sums = {
            n: np.bincount(feature_indices, block_updates[n].fill_null(0).to_numpy())
            for n in _VECTORS
        }
        rows, parent_indices, values = _sparse_entries(block)
        columns = np.searchsorted(feature_ids, block["feature"].to_numpy())[
            parent_indices
        ]
        diagonal = penalty + features["squares"].fill_null(0).to_numpy()
        preconditioned = _solve_block(rows, columns, values, diagonal, sums["residual"])
        id_cols = {name: features[name] for name in ("block", "feature", "places")}
        return pa.table({**id_cols, **sums, "guess": preconditioned})

    vector_cols = dict.fromkeys((*_VECTORS, "guess"), lit(0.0))
    schema = (
        blocks["block", "feature", "places"]
        .withColumns(vector_cols)
        .schema.toNullable()
    )
    vector_updates = updates.select("block", "feature", *_VECTORS)
    return (
        vector_updates.groupBy("block")
        .cogroup(blocks.groupBy("block"))
        .applyInArrow(solve, schema)
    )


def _sparse_entries(columns: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse columns into COO arrays: observation index, table row index and value."""
    observations, values = (
        columns[name].combine_chunks() for name in ("observations", "values")
    )
    encoded = observations.flatten().dictionary_encode(null_encoding="encode")
    lengths = values.value_lengths().fill_null(0).to_numpy()
    return (
        encoded.indices.to_numpy().astype(np.intp),
        np.repeat(np.arange(len(lengths)), lengths),
        values.flatten().to_numpy(zero_copy_only=False),
    )


def _solve_block(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    diagonal: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Solve (X'X + diagonal) x = ``residual`` by conjugate gradient, without forming X'X."""
    preconditioner = diagonal + np.bincount(columns, values * values, len(residual))
    solution = np.zeros(len(residual))
    direction = residual / preconditioner
    rho = initial_rho = (residual * direction).sum()
    for _ in range(_MAX_BLOCK_STEPS):
        if rho <= _BLOCK_TOLERANCE**2 * initial_rho:
            break
        fitted = np.bincount(rows, values * direction[columns])
        product = diagonal * direction + np.bincount(
            columns, values * fitted[rows], len(residual)
        )
        step_size = rho / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
        rho = (residual * residual / preconditioner).sum()
        direction = residual / preconditioner + rho / prev_rho * direction
    return solution


def _partial_products(state: DataFrame, partitions: DataFrame) -> DataFrame:
    """Compute each partition's per-feature contribution to the ``product`` of X'X and the direction.

    ``curvature`` sums to the squared norm of X times the direction.
    """

    def multiply(directions: pa.Table, partition: pa.Table) -> pa.Table:
        directions = directions.sort_by("column")
        rows, columns, values = _sparse_entries(partition.sort_by("column"))
        fitted = np.bincount(rows, values * directions["direction"].to_numpy()[columns])
        product = np.bincount(columns, values * fitted[rows])
        curvature = np.pad([(fitted * fitted).sum()], (0, len(product) - 1))
        id_cols = {name: directions[name] for name in ("block", "feature")}
        return pa.table({**id_cols, "product": product, "curvature": curvature})

    directions = state.select("block", "feature", "direction", inline("places"))
    schema = "block long, feature long, product double, curvature double"
    return (
        directions.groupBy("part")
        .cogroup(partitions.groupBy("part"))
        .applyInArrow(multiply, schema)
    )
