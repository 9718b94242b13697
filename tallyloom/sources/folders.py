"""Hive-style partitioned Parquet, supporting Spark's partition discovery and pruning.

Each partition value goes into a separate derived column, ``by_<name>``, so that null, empty and
very long values are preserved in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, concat_ws
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.text import safe_folder_name


class PartitionSpec:
    """A partitioning scheme with one level per given column or named expression."""

    def __init__(self, *columns: str, **expressions: Column) -> None:
        partition_exprs = {name: col(name) for name in columns} | expressions
        self.names = list(partition_exprs)
        self._levels = {
            f"by_{name}": safe_folder_name(expr)
            for name, expr in partition_exprs.items()
        }

    def write(self, df: DataFrame, path: str, mode: str = "append") -> None:
        """Write ``df`` as partitioned Parquet.

        Rebalancing gives each small partition a single file and splits large ones across tasks.
        """
        if self._levels:
            df = df.withColumns(self._levels).hint("rebalance", *self._levels)
        df.write.parquet(path, mode, partitionBy=list(self._levels))

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a reader for the columns of ``schema`` plus the partition columns."""
        partition_fields = (StructField(name, StringType()) for name in self._levels)
        return spark.read.schema(StructType([*schema, *partition_fields]))

    def touched_by(self, df: DataFrame) -> Column:
        """Return a predicate that prunes a scan to the partitions that ``df``'s rows belong to."""
        partitions_df = df.agg(collect_set(concat_ws("/", *self._levels.values())))
        return array_contains(partitions_df.scalar(), concat_ws("/", *self._levels))
