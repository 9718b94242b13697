"""Mutable tables stored as append-only Parquet change logs, where a batch writes only changed rows.

    <path>/generation=0/by_season=2017-2018/part-<id>.parquet

Each row carries its batch ID, and readers keep the latest row per key. Writes are therefore
idempotent: replaying a batch, even after a partial write, is safe and no commit is needed. Every
hundredth batch compacts all current rows into a new generation. Readers need only the last two
generations, so read cost doesn't grow with the table's age; older generations can be expired.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DataType, LongType, StructField, StructType

from tallyloom.sources import filesystem
from tallyloom.sources.folders import PartitionSpec

_BATCH = "_batch"
_BATCHES_PER_GENERATION = 100
_LAYOUT = "layout.json"


@dataclass(frozen=True)
class ChangeLog:
    """A table with one current row per key. ``keys`` must determine the partition (``folders``)."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    folders: PartitionSpec = PartitionSpec()

    @classmethod
    def create(
        cls,
        template_df: DataFrame,
        path: str,
        keys: Sequence[str],
        spec: PartitionSpec = PartitionSpec(),
    ) -> ChangeLog:
        """Return the table at ``path`` with ``template_df``'s schema, creating it empty if absent."""
        spark = template_df.sparkSession
        layout = {
            "schema": template_df.schema.toNullable().toDDL(),
            "keys": [*keys],
            "by": spec.names,
        }
        if _LAYOUT not in filesystem.list_names(spark, path):
            filesystem.create_text(spark, f"{path}/{_LAYOUT}", json.dumps(layout))
        elif layout != (
            stored_layout := json.loads(
                filesystem.read_text(spark, f"{path}/{_LAYOUT}")
            )
        ):
            raise ValueError(f"{path} has another layout: {stored_layout}")
        return cls(spark, path, template_df.schema, keys, spec)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ChangeLog:
        """Open an existing table for reading."""
        layout = json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT}"))
        return cls(spark, path, DataType.fromDDL(layout["schema"]), layout["keys"])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key. Batch IDs must be consecutive, starting from 0."""
        generation, offset = divmod(batch_id, _BATCHES_PER_GENERATION)
        compacted_df = self._latest(self._scan([] if offset else self._generations()))
        # Put the stored rows first in the union so that this table's session plans the write. A
        # streaming session has adaptive query execution disabled and would not rebalance it.
        combined_df = compacted_df.unionByName(rows.withColumn(_BATCH, lit(batch_id)))
        self.folders.write(combined_df, f"{self.path}/generation={generation}")

    def read(
        self, near: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key.

        ``near`` prunes the scan to the partitions that its rows belong to. ``before`` considers
        only batches with a lower ID.
        """
        rows = self._scan(self._generations())
        if near is not None:
            rows = rows.filter(self.folders.touched_by(near))
        if before is not None:
            rows = rows.filter(col(_BATCH) < before)
        return self._latest(rows).drop(_BATCH)

    def _generations(self) -> list[str]:
        names = set(filesystem.list_names(self.spark, self.path)) - {_LAYOUT}
        sorted_names = sorted(names, key=lambda name: int(name.partition("=")[2]))
        return [f"{self.path}/{name}" for name in sorted_names[-2:]]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH, LongType())])
        rows = (
            self.folders.reader(self.spark, schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return rows if paths else rows.limit(0)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_cols = (name for name in self.schema.names if name not in self.keys)
        latest_df = rows.groupBy(*self.keys).agg(
            F.max(struct(_BATCH, *value_cols)).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(*self.schema.names, _BATCH)
