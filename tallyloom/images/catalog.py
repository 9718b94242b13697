"""Join a collection's files and descriptions into one catalogue, including unmatched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    get,
    isnull,
    lit,
    struct,
    when,
)

from tallyloom.functions.text import file_stem
from tallyloom.images.pixels import COLORS, count_image_colors
from tallyloom.images.questions import colored_pixels
from tallyloom.operators.joins import union_all
from tallyloom.sources.scratch import scratch_table


def build_image_catalog(
    files: DataFrame, images: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Build a catalogue with one row per file and one per description without a matching file.

    ``images`` holds the ``files`` that decoded successfully. ``catalog_status`` is the first that
    applies of ``no_file``, ``broken``, ``undescribed`` and ``ok``. ``main_color`` is the most
    frequent colour, with ties broken by name. Pixels are counted in the task that decodes them, so
    only the per-image statistics are passed downstream.
    """
    color_counts = array(*COLORS)
    dominant_color = get(
        lit(list(COLORS)), array_position(color_counts, array_max(color_counts)) - 1
    )
    with_metadata = images.withColumn("origin", struct("file_path", "height", "width"))
    image_stats = count_image_colors(with_metadata).select(
        "origin.*",
        colored_pixels().alias("colored_pixels"),
        when(colored_pixels() > 0, dominant_color).alias("main_color"),
    )
    descriptions = scratch_table(descriptions)
    keyed_files = files.withColumn("image_key", file_stem("file_name"))
    files_with_stats = keyed_files.join(scratch_table(image_stats), "file_path", "left")
    unmatched_descriptions = descriptions.join(
        keyed_files.select("image_key").distinct(), "image_key", "anti"
    )
    status = (
        when(isnull("file_name"), "no_file")
        .when(isnull("height"), "broken")
        .when(isnull("line_count"), "undescribed")
        .otherwise("ok")
    )
    return union_all(
        [
            files_with_stats.join(descriptions, "image_key", "left"),
            unmatched_descriptions,
        ]
    ).select(
        *(
            "image_key",
            "file_name",
            status.alias("catalog_status"),
            "annotation",
            "image_group",
        ),
        *image_stats.drop("file_path").columns,
    )
