"""Extract pixels and classify them into basic colours.

Counting runs in NumPy inside the scan tasks and yields one narrow row per image, so pixels are
never exploded into rows or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    isnotnull,
    octet_length,
    posexplode,
    regexp_extract_all,
)

from tallyloom.operators.tasks import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__)

# Channels are quantised to low, medium or high; these are the lower bounds of medium and high.
LEVEL_THRESHOLDS = (85, 170)
MIN_VISIBLE_ALPHA = 128
# Colour names indexed by red level (one line each), then green level, then blue level.
PALETTE = """
    Black Blue Blue      Green Green Blue      Green Green Blue
    Red Purple Purple    Green Gray Purple     Green Green Blue
    Red Pink Purple      Orange Orange Pink    Yellow Yellow White
""".split()

COLORS = tuple(sorted(set(PALETTE)))
TRANSPARENT = "None"

_CELL_COLOR_MATRIX = np.equal.outer(PALETTE, COLORS).astype(np.int64)
_NUM_SHADES = 1 << 24
_PIXEL_BATCH_SIZE = 1 << 18
_COUNTER_FLUSH_THRESHOLD = 1 << 31


def image_pixels(images: DataFrame) -> DataFrame:
    """Explode images into one row per pixel, with its storage-order index and hex-encoded bytes."""
    pixel_pattern = format_string(".{%d}", 2 * col("n_channels"))
    pixels = regexp_extract_all(F.hex("pixel_data"), pixel_pattern, 0)
    return _filter_nonempty_images(images).select(
        "origin", posexplode(pixels).alias("pixel_index", "pixel_hex")
    )


def count_image_colors(images: DataFrame) -> DataFrame:
    """Return one row per non-empty image, with its ``origin`` and a pixel count column per colour.

    A pixel is transparent if its alpha is below half, or if the image has no alpha channel.
    """
    origin_ddl = images.select("origin").schema.toNullable().toDDL()
    schema = ", ".join(
        [origin_ddl, *(f"{name} long" for name in (*COLORS, TRANSPARENT))]
    )
    return _filter_nonempty_images(images).mapInArrow(_count_colors, schema)


def build_color_histogram(counts: DataFrame) -> DataFrame:
    """Unpivot the counts to one row per image and ``color``, dropping rows with zero ``pixels``."""
    color_cols = [*COLORS, TRANSPARENT]
    id_cols = [column for column in counts.columns if column not in color_cols]
    return counts.unpivot(id_cols, color_cols, "color", "pixels").filter(
        col("pixels") > 0
    )


def find_frequent_shades(
    images: DataFrame, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find the exact shades that make up at least ``support`` of all visible pixels.

    Each task emits only the shades that reach ``error`` of its own pixels. Counts are therefore
    underestimated by less than ``error`` of all pixels, and shades within that margin of the
    threshold may also be returned.
    """
    if not 0 < error < support:
        raise ValueError(
            f"The error must lie strictly between 0 and the support, not {error}"
        )
    limit_arrow_batch_size(images.sparkSession)
    totals = (
        _filter_nonempty_images(images)
        .mapInArrow(
            partial(_count_frequent_shades, error=error), "shade int, pixels long"
        )
        .groupBy("shade")
        .agg(F.sum("pixels").alias("pixels"))
    )
    # Upper bound on the shades that can reach the threshold, plus one row for the grand total.
    max_rows = math.ceil(1 / (support - error)) + 1
    top_shades = totals.orderBy(desc("pixels")).limit(max_rows)
    total_visible = col("visible_pixels")
    return (
        top_shades.withColumn(
            "visible_pixels", F.max("pixels").over(Window.partitionBy())
        )
        .filter(
            isnotnull("shade") & (col("pixels") >= (support - error) * total_visible)
        )
        .select(
            format_string("%06X", "shade").alias("shade_hex"), "pixels", total_visible
        )
    )


def _filter_nonempty_images(images: DataFrame) -> DataFrame:
    has_pixels = col("n_channels").between(1, octet_length("pixel_data"))
    return images.filter(has_pixels).select("origin", "n_channels", "pixel_data")


def _iter_bgra_pixels(images: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each image as a matrix with one BGRA row per complete pixel."""
    for num_channels, data in zip(
        images["n_channels"].to_pylist(), images["pixel_data"]
    ):
        samples = np.frombuffer(data.as_buffer(), np.uint8)
        num_pixels = len(samples) // num_channels
        if num_channels < 4:
            yield np.zeros((num_pixels, 4), np.uint8)
        else:
            yield samples[: num_pixels * num_channels].reshape(
                num_pixels, num_channels
            )[:, :4]


def _count_colors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    medium, high = LEVEL_THRESHOLDS
    for batch in batches:
        cell_counts = np.zeros((batch.num_rows, len(PALETTE)), np.int64)
        sizes = np.zeros(batch.num_rows, np.int64)
        for row, pixels in enumerate(_iter_bgra_pixels(batch)):
            blue, green, red, _ = np.add(
                pixels >= medium, pixels >= high, dtype=np.uint8
            ).T
            cell_ids = (9 * red + 3 * green + blue)[pixels[:, 3] >= MIN_VISIBLE_ALPHA]
            cell_counts[row], sizes[row] = np.bincount(
                cell_ids, minlength=len(PALETTE)
            ), len(pixels)
        columns = [
            batch["origin"],
            *(cell_counts @ _CELL_COLOR_MATRIX).T,
            sizes - cell_counts.sum(axis=1),
        ]
        yield pa.record_batch(columns, names=["origin", *COLORS, TRANSPARENT])


def _count_frequent_shades(
    batches: Iterator[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's frequent shades, plus its visible pixel total under a null shade.

    Pixels are accumulated in chunks into one fixed-size counter array, which is flushed before it
    can overflow.
    """
    counts = np.zeros(_NUM_SHADES, np.uint32)
    total = 0
    for image in chain.from_iterable(map(_iter_bgra_pixels, batches)):
        for start in range(0, len(image), _PIXEL_BATCH_SIZE):
            pixels = np.ascontiguousarray(image[start : start + _PIXEL_BATCH_SIZE])
            visible = pixels.view(">u4")[:, 0][pixels[:, 3] >= MIN_VISIBLE_ALPHA]
            np.add.at(counts, visible >> 8, np.uint32(1))
            total += len(visible)
        if total >= _COUNTER_FLUSH_THRESHOLD:
            yield _build_frequent_shades_batch(counts, total, error)
            counts = np.zeros(_NUM_SHADES, np.uint32)
            total = 0
    if total:
        yield _build_frequent_shades_batch(counts, total, error)


def _build_frequent_shades_batch(
    counts: np.ndarray, total: int, error: float
) -> pa.RecordBatch:
    frequent_shades = np.flatnonzero(counts >= math.ceil(error * total))
    return pa.record_batch(
        {
            "shade": pa.array([None, *frequent_shades.tolist()], pa.int32()),
            "pixels": pa.array([total, *counts[frequent_shades].tolist()], pa.int64()),
        }
    )
