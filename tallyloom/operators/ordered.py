"""Window functions over groups that may be too large for one task.

A plain window sorts each group in a single task. Here a large group is split into contiguous slices
of its sort order. The window runs within each slice, and a one-row summary per slice propagates the
contribution of the preceding slices. The result does not depend on the slice boundaries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.operators.layout import repartition_by_size, task_count
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import checkpoint, scratch_table

_log = logging.getLogger(__name__)

MAX_GROUP_ROWS = 100_000
_SLICES_PER_TASK = 4
_PART, _TIE = "_part", "_tie"


class _ScanAggregate(NamedTuple):
    """A two-level window aggregate: first over rows, then over per-slice summaries."""

    aggregate: Callable[[Column], Column]
    last_row: int
    summary: Callable[[Column], Column]
    last_slice: int
    combine: Callable[[Column, Column], Column]
    direction: Callable[[Column | str], Column] = asc


def nulls_last(name: str) -> list[Column]:
    """Return sort keys that order the column ascending with nulls last."""
    return [isnull(name), col(name)]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``; tied rows must be identical.

    Create with ``sliced`` or ``balanced``, chain the ``with_`` methods and finish with ``to_frame``.
    ``size`` is the input row count passed to ``balanced``.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame | None = None
    cut: DataFrame | None = None
    few_slices: bool = False
    size: int = 0

    @classmethod
    def sliced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        by: Column,
    ) -> OrderedGroups:
        """Split each group into one slice per value of ``by``, which must be non-decreasing in ``order``."""
        return cls(
            keys, order, cut=df.withColumn(_PART, struct(*keys, by.alias("_slice")))
        )

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        max_group_rows: int = MAX_GROUP_ROWS,
        keep_repeats: bool = False,
    ) -> OrderedGroups:
        """Deduplicate the rows and range-partition only the skewed groups into equal slices.

        A group is skewed if it exceeds both ``max_group_rows`` and the average rows per shuffle
        task. The task count therefore bounds the number of skewed keys and slices, which are
        broadcast. Detecting skew eagerly runs a count job.

        For the other groups, deduplication and all windows share a single shuffle.
        With ``keep_repeats``, duplicates are retained and the order of tied rows is arbitrary.
        """

        def maybe_deduplicate(subset_df: DataFrame) -> DataFrame:
            return subset_df if keep_repeats else subset_df.distinct()

        group_sizes = df.groupBy(*keys).count()
        max_size, total = group_sizes.agg(
            F.max("count"), zeroifnull(F.sum("count"))
        ).first()
        num_tasks = max(
            get_shuffle_partitions(df.sparkSession), task_count(df.sparkSession, total)
        )
        if not total or max_size <= (
            skew_threshold := max(max_group_rows, total / num_tasks)
        ):
            return cls(
                keys,
                order,
                whole=maybe_deduplicate(repartition_by_size(df, total, *keys)),
                size=total,
            )

        _log.info("Cutting hot groups; the largest has %d of %d rows", max_size, total)
        hot_keys = broadcast(
            checkpoint(group_sizes.filter(col("count") > skew_threshold))
        )
        num_slices = math.ceil(_SLICES_PER_TASK * total / skew_threshold)
        skewed_df = maybe_deduplicate(null_safe_join(df, hot_keys, keys, "semi"))
        tiebreakers = []
        if keep_repeats:
            # Materialized row IDs allow tied rows to be split too, consistently across task retries.
            skewed_df = scratch_table(
                skewed_df.withColumn(_TIE, monotonically_increasing_id())
            )
            tiebreakers = [_TIE]
        # Range boundaries are sampled, so materialize the result to give all readers the same slices.
        ranged_df = skewed_df.repartitionByRange(
            num_slices, *keys, *order, *tiebreakers
        ).drop(_TIE)
        return cls(
            keys,
            order,
            whole=maybe_deduplicate(
                repartition_by_size(
                    null_safe_join(df, hot_keys, keys, "anti"), total, *keys
                )
            ),
            cut=scratch_table(
                cls.sliced(ranged_df, keys, order, by=spark_partition_id()).cut
            ),
            few_slices=True,
            size=total,
        )

    def with_previous(self, **values: Column) -> OrderedGroups:
        """Add each expression's last non-null value among the group's preceding rows."""
        return self._carry(values, max_by, asc)

    def with_next(self, **values: Column) -> OrderedGroups:
        """Add each expression's first non-null value among the group's following rows."""
        return self._carry(values, min_by, desc)

    def with_running_totals(self, **values: Column) -> OrderedGroups:
        """Add each value's cumulative sum, including the current row. Values must not be null."""

        def combine(local: Column, carry: Column) -> Column:
            return local + coalesce(carry, lit(0))

        return self._add(
            values, _ScanAggregate(F.sum, Window.currentRow, F.sum, -1, combine)
        )

    def with_earlier_totals(self, **values: Column) -> OrderedGroups:
        """Add each value's sum over the group's preceding rows, or null if none has a value."""

        def combine(local: Column, carry: Column) -> Column:
            return coalesce(local + carry, local, carry)

        return self._add(values, _ScanAggregate(F.sum, -1, F.sum, -1, combine))

    def with_totals(self, **values: Column) -> OrderedGroups:
        """Add each value's sum over the whole group."""
        end = Window.unboundedFollowing
        return self._add(
            values, _ScanAggregate(F.sum, end, F.sum, end, lambda local, carry: carry)
        )

    def to_frame(self) -> DataFrame:
        """Return all rows with the added columns."""
        return union_all(
            df.drop(_PART) for df in (self.whole, self.cut) if df is not None
        )

    def _carry(
        self,
        values: Mapping[str, Column],
        nearest_by: Callable[[Column, Column], Column],
        direction: Callable[[Column | str], Column],
    ) -> OrderedGroups:
        order = [col(key) if isinstance(key, str) else key for key in self.order]
        # A plain numeric key allows hash aggregation, whereas a struct forces sort aggregation.
        sort_key = order[0] if len(order) == 1 else struct(*order)

        def nearest_non_null(value: Column) -> Column:
            return nearest_by(value, when(value.isNotNull(), sort_key))

        scan = _ScanAggregate(
            lambda value: last(value, True),
            -1,
            nearest_non_null,
            -1,
            coalesce,
            direction,
        )
        return self._add(values, scan)

    def _add(self, values: Mapping[str, Column], scan: _ScanAggregate) -> OrderedGroups:
        return replace(
            self,
            whole=None if self.whole is None else self._scan_whole(values, scan),
            cut=None if self.cut is None else self._scan_cut(values, scan),
        )

    def _scan_whole(
        self, values: Mapping[str, Column], scan: _ScanAggregate
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(
            *map(scan.direction, self.order)
        )
        row_frame = group_window.rowsBetween(Window.unboundedPreceding, scan.last_row)
        return self.whole.withColumns(
            {n: scan.aggregate(v).over(row_frame) for n, v in values.items()}
        )

    def _scan_cut(
        self, values: Mapping[str, Column], scan: _ScanAggregate
    ) -> DataFrame:
        group_window = Window.partitionBy(*(f"{_PART}.{key}" for key in self.keys))
        group_window = group_window.orderBy(scan.direction(_PART))
        slice_frame = group_window.rowsBetween(
            Window.unboundedPreceding, scan.last_slice
        )
        carry_df = (
            self.cut.groupBy(_PART)
            .agg(*(scan.summary(value).alias(name) for name, value in values.items()))
            .select(
                _PART,
                *(
                    scan.aggregate(col(n)).over(slice_frame).alias(f"_{n}")
                    for n in values
                ),
            )
        )
        joined_df = self.cut.join(
            broadcast(carry_df) if self.few_slices else carry_df, _PART
        )

        slice_window = Window.partitionBy(_PART).orderBy(
            *map(scan.direction, self.order)
        )
        row_frame = slice_window.rowsBetween(Window.unboundedPreceding, scan.last_row)
        output_cols = {
            name: scan.combine(scan.aggregate(value).over(row_frame), col(f"_{name}"))
            for name, value in values.items()
        }
        return joined_df.withColumns(output_cols).drop(*(f"_{name}" for name in values))
