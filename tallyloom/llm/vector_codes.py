"""Product quantisation of embeddings to a few bytes each, using exact integer arithmetic.

Components are scaled and floored to integers, and each vector is split into equal-length
subvectors. Each subspace has a codebook trained by k-means over all vectors, and a code holds the
index of the nearest centroid in each. There is no rounding error (see ``exact_products``), so codes
do not depend on partitioning, retries or hardware. Each iteration is one scan in which tasks emit
only per-centroid partial sums, so no vectors are shuffled and skewed clusters cost nothing extra.
Only the codebooks, whose size is fixed by the parameters, are collected and broadcast.

Operators take a DataFrame with ``vec_id`` and ``embedding``. A row is dropped if its vector is null
or contains a null, NaN or infinity. Shorter vectors, including empty ones, are zero-padded to the
longest length, rounded up to a multiple of ``parts``. Duplicate rows each count. Ties go to the
lowest centroid index, null ids sort last, and equal ids are ordered by vector. Other columns do not
affect the result, and empty input produces empty codebooks and no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size

from tallyloom.llm.arrays import flatten, lengths_to_offsets, run_start_mask
from tallyloom.llm.corpus import Batches, Columns, limit_arrow_batch_size, map_batches
from tallyloom.llm.exact_products import nearest

_BYTE_VALUES = 256
# The squared distance between any two integer vectors up to this norm fits in an int64.
_MAX_VECTOR_NORM = 1.5e9


@dataclass(frozen=True)
class Quantizer:
    """Product quantisation parameters.

    A code has one byte for each of ``parts`` codebooks, each with ``entries`` centroids trained for
    ``rounds`` k-means iterations. A component ``x`` becomes the integer ``floor(scale * x)``.
    """

    parts: int = 4
    entries: int = _BYTE_VALUES
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if min(self.parts, self.entries, self.scale) < 1 or self.entries > _BYTE_VALUES:
            raise ValueError(
                "Parts, entries and scale must be positive, and entries at most 256"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``), indexed by subspace, centroid and dimension, and ``scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return the digest of all components in row-major order, as comma-separated decimals."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into scaled integer subvectors, indexed by subspace, row and dimension."""
        n_subspaces, _, subvector_dim = self.entries.shape
        components, offsets = flatten(vectors)
        lengths = np.diff(offsets)
        if lengths.max(initial=0) > n_subspaces * subvector_dim:
            raise ValueError(
                f"The codebooks cover {n_subspaces * subvector_dim} components, not {lengths.max()}"
            )
        padded = np.zeros((len(vectors), n_subspaces * subvector_dim))
        padded[np.arange(n_subspaces * subvector_dim) < lengths[:, None]] = (
            components.to_numpy()
        )
        scaled = np.floor(self.scale * padded).reshape(
            len(vectors), n_subspaces, subvector_dim
        )
        if np.linalg.norm(scaled, axis=2).max(initial=0) > _MAX_VECTOR_NORM:
            raise ValueError(
                f"Squared distances overflow 64 bits at the scale {self.scale}"
            )
        return scaled.swapaxes(0, 1).astype(np.int64, order="C")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet directory for later encoding and decoding."""
        row = self.scale, list(self.entries.shape), self.entries.ravel().tolist()
        df = spark.createDataFrame(
            [row], "scale long, shape array<int>, entries array<long>"
        )
        df.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load the codebooks saved at ``path``."""
        scale, shape, entries = spark.read.parquet(path).first()
        return cls(np.array(entries, np.int64).reshape(shape), scale)


def train(vectors: DataFrame, quantizer: Quantizer = Quantizer()) -> Codebooks:
    """Train codebooks on all vectors, initialising centroids from those with the smallest ids.

    Each iteration replaces a centroid with the floored mean of its assigned subvectors; centroids
    of empty clusters are unchanged. There are never more centroids than vectors. A subvector whose
    scaled norm exceeds 1.5 billion raises an error, since its squared distances would overflow.
    """
    valid_df = vectors.filter(_is_finite_embedding()).select("vec_id", "embedding")
    max_dim = valid_df.agg(F.max(size("embedding"))).first()[0] or 0
    sorted_df = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
    seeds = sorted_df.limit(quantizer.entries).toArrow()["embedding"]
    shape = quantizer.parts, 0, math.ceil(max_dim / quantizer.parts)
    codebooks = Codebooks(np.zeros(shape, np.int64), quantizer.scale)
    codebooks = replace(codebooks, entries=codebooks.cut(seeds.combine_chunks()))
    for _ in range(quantizer.rounds):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each valid ``embedding`` with its ``code``, one byte per subspace, and ``error``.

    The error is the squared distance to the code's centroids in integer units, or null on overflow.
    Other columns are preserved, except an existing ``code`` or ``error``. There is no shuffle.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(
        (codebooks.entries, codebooks.scale)
    )

    @arrow_udf("code binary, error long")
    def assign_codes(embeddings: pa.Array) -> pa.Array:
        local_codebooks = Codebooks(*broadcast_codebooks.value)
        indexes, distances = zip(
            *map(nearest, local_codebooks.cut(embeddings), local_codebooks.entries)
        )
        codes = np.stack(indexes, axis=1).astype(np.uint8)
        # Distances are non-negative, so a negative cumulative sum indicates overflow.
        errors = np.cumsum(distances, axis=0)
        columns = pa.array(map(bytes, codes)), pa.array(
            errors[-1], mask=(errors < 0).any(axis=0)
        )
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    encoded_df = vectors.filter(_is_finite_embedding()).withColumn(
        "embedding", assign_codes("embedding")
    )
    fields = {name: col("embedding")[name] for name in ("code", "error")}
    return encoded_df.withColumns(fields).drop("embedding")


def decode(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each ``code`` with its reconstructed ``embedding``; a null code decodes to null.

    Each component is dequantised to the midpoint of the interval that its integer represents.
    """
    limit_arrow_batch_size(codes.sparkSession)
    broadcast_centroids = codes.sparkSession.sparkContext.broadcast(
        (codebooks.entries + 0.5) / codebooks.scale
    )
    n_subspaces, _, subvector_dim = codebooks.entries.shape

    @arrow_udf("array<double>")
    def reconstruct(code_batch: pa.Array) -> pa.Array:
        indexes = np.frombuffer(b"".join(code_batch.drop_null().to_pylist()), np.uint8)
        components = broadcast_centroids.value[
            np.arange(n_subspaces), indexes.reshape(-1, n_subspaces)
        ].ravel()
        offsets = lengths_to_offsets(
            n_subspaces * subvector_dim * np.asarray(code_batch.is_valid())
        )
        return pa.ListArray.from_arrays(offsets, components, mask=code_batch.is_null())

    return codes.withColumn("embedding", reconstruct("code")).drop("code")


def _is_finite_embedding() -> Column:
    return forall("embedding", lambda component: F.abs(component) < math.inf)


def _update_centroids(embeddings: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. Each centroid's accumulator holds component sums, then a count."""
    broadcast_codebooks = embeddings.sparkSession.sparkContext.broadcast(
        (codebooks.entries, codebooks.scale)
    )
    n_subspaces, n_centroids, subvector_dim = codebooks.entries.shape
    shape = n_subspaces, n_centroids, subvector_dim + 1

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        local_codebooks = Codebooks(*broadcast_codebooks.value)
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for points, centroids, sums in zip(
                local_codebooks.cut(batch["embedding"]), local_codebooks.entries, totals
            ):
                indexes, _ = nearest(points, centroids)
                order = np.argsort(indexes)
                starts = np.flatnonzero(run_start_mask(indexes[order]))
                sums[indexes[order[starts]], :-1] += np.add.reduceat(
                    points[order], starts
                )
                sums[:, -1] += np.bincount(indexes, minlength=n_centroids)
        cells = np.flatnonzero(totals)
        yield cells, totals.ravel()[cells]

    partial_sums = map_batches(
        embeddings, compute_partial_sums, "cell long, total long"
    ).groupBy("cell")
    totals = np.zeros(shape, object)
    for cell, total in partial_sums.agg(
        F.sum(col("total").cast("decimal(38,0)"))
    ).collect():
        totals.flat[cell] = int(total)
    broadcast_codebooks.unpersist()
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means.astype(np.int64))
