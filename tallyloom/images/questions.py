"""Analytical queries on the colours of an image collection.

Each query takes colour counts joined with descriptions: one row per image, one column per colour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from tallyloom.images.pixels import COLORS, TRANSPARENT, build_color_histogram
from tallyloom.operators.joins import union_all
from tallyloom.operators.ranking import top_n
from tallyloom.sources.scratch import checkpoint

FLAG_ANNOTATION = "flag: Finland"
SIGNATURE_COLORS = ("Blue", "Yellow", "Black")


def colored_pixels() -> Column:
    """Return an expression for the number of non-transparent pixels in an image."""
    return sum(map(col, COLORS))


def most_colored(images: DataFrame, count: int = 4) -> DataFrame:
    """Return the images with the most coloured pixels."""
    totals = images.select(
        "origin", "annotation", colored_pixels().alias("colored_pixels")
    )
    return top_n(totals, [desc("colored_pixels"), "origin"], count)


def find_lowest_color_ratio(images: DataFrame, count: int = 5) -> DataFrame:
    """Return the images with the lowest coloured-to-transparent ratio; opaque images sort last."""
    ratios = images.select(
        "origin",
        "annotation",
        colored_pixels().alias("colored_pixels"),
        col(TRANSPARENT).alias("transparent_pixels"),
    ).withColumn("color_ratio", try_divide("colored_pixels", "transparent_pixels"))
    return top_n(ratios, [asc_nulls_last("color_ratio"), "origin"], count)


def get_top_colors(
    images: DataFrame, annotation: str = FLAG_ANNOTATION, count: int = 3
) -> DataFrame:
    """Return the top colours of each image with ``annotation``, in percent of coloured pixels."""
    ranked = images.filter(col("annotation") == annotation).select(
        "origin",
        colored_pixels().alias("colored"),
        posexplode(F.slice(_colors_by_frequency(), 1, count)).alias("place", "entry"),
    )
    pixels = col("entry.pixels")
    return ranked.filter(pixels > 0).select(
        "origin",
        (col("place") + 1).alias("pos"),
        "entry.color",
        pixels,
        (100 * pixels / col("colored")).alias("share_pct"),
    )


def count_signature_matches(
    images: DataFrame, colors: Sequence[str] = SIGNATURE_COLORS
) -> DataFrame:
    """Return one row counting the images whose top colours are exactly ``colors``, in order."""
    top_colors = F.slice(_colors_by_frequency()["color"], 1, len(colors))
    all_present = array_min(array(*map(_pixel_count, colors))) > 0
    return images.agg(
        count_if(all_present & (top_colors == lit(list(colors)))).alias("images")
    )


def get_top_images_by_color(
    images: DataFrame, color: str = "Red", group: str = "activities", count: int = 5
) -> DataFrame:
    """Return a group's images with the most pixels of ``color``, counted in ``<color>_pixels``."""
    pixels = _pixel_count(color)
    output_col = f"{color.lower()}_pixels"
    candidates = images.filter((col("image_group") == group) & (pixels > 0)).select(
        "origin", "annotation", pixels.alias(output_col)
    )
    return top_n(candidates, [desc(output_col), "origin"], count)


def build_group_color_profile(images: DataFrame) -> DataFrame:
    """Aggregate image count, pixel count and pixel share by group and colour.

    ``leading_images`` counts the images in which the colour is the most frequent one.
    """
    color = col("color")
    totals = (
        build_color_histogram(
            images.withColumn("leader", _colors_by_frequency()[0]["color"])
        )
        .filter(color != TRANSPARENT)
        .groupBy("image_group", "color")
        .agg(
            F.count("*").alias("images"),
            F.sum("pixels").alias("pixels"),
            count_if(color == col("leader")).alias("leading_images"),
        )
    )
    share = (
        100 * col("pixels") / F.sum("pixels").over(Window.partitionBy("image_group"))
    )
    return totals.select(
        "image_group",
        "color",
        "images",
        "pixels",
        share.alias("share_pct"),
        "leading_images",
    )


def build_color_report(images: DataFrame) -> DataFrame:
    """Union the five standard queries into one long-format table, scanning the pixels once."""
    images = checkpoint(images)
    flag_colors = get_top_colors(images).withColumn("annotation", lit(FLAG_ANNOTATION))
    results = {
        "most_colored": (most_colored(images), "colored_pixels"),
        "lowest_ratio": (find_lowest_color_ratio(images), "color_ratio"),
        "flag_colors": (flag_colors, "share_pct"),
        "blue_yellow_black": (
            count_signature_matches(images).withColumn("pos", lit(1)),
            "images",
        ),
        "most_red": (get_top_images_by_color(images), "red_pixels"),
    }
    report = union_all(
        df.withColumns(
            {"question": lit(query_name), "amount": col(metric_col).cast("double")}
        )
        for query_name, (df, metric_col) in results.items()
    )
    return report.select(
        "question",
        "pos",
        col("origin").alias("file_name"),
        "annotation",
        "color",
        "amount",
    )


def _pixel_count(color: str) -> Column:
    if color not in COLORS:
        raise ValueError(f"Unknown colour {color!r}; choose from {', '.join(COLORS)}")
    return col(color)


def _colors_by_frequency() -> Column:
    """Return all ten colours and their pixel counts, sorted by descending count, then by name."""
    entries = (
        struct((-col(c)).alias("rank"), lit(c).alias("color"), col(c).alias("pixels"))
        for c in COLORS
    )
    return sort_array(array(*entries))
