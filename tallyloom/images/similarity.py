"""Nearest-neighbour search over the colour distributions of images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallyloom.images.pixels import COLORS
from tallyloom.images.questions import colored_pixels
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.neighbours import CELL_POINTS, nearest_neighbours
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.sources.scratch import scratch_table


def find_similar_images(
    color_counts: DataFrame, count: int = 5, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each image that has a coloured pixel.

    The search is exact and uses the Euclidean distance between colour proportions. Identical
    vectors are deduplicated before the search. Only the first ``count + 1`` images per vector,
    ordered by origin, are neighbour candidates, since no result needs more.
    """
    proportions = array(*(col(color) / col("colored") for color in COLORS))
    colored_images = color_counts.withColumn("colored", colored_pixels()).filter(
        col("colored") > 0
    )
    image_points = scratch_table(
        colored_images.select("origin", proportions.alias("point"))
    )
    distinct_points = scratch_table(
        top_n_per_group(image_points, ["point"], ["origin"], count + 1)
        .groupBy("point")
        .agg(F.min("origin").alias("id"), collect_list("origin").alias("origins"))
    )
    self_pairs = distinct_points.select(
        "id", col("id").alias("neighbour"), lit(0.0).alias("distance")
    )
    neighbour_pairs = nearest_neighbours(
        distinct_points.select("id", "point"), count, cell_points
    ).drop("pos")
    point_origins = distinct_points.select(
        col("id").alias("neighbour"), explode("origins").alias("other")
    )
    candidates = (
        self_pairs.unionByName(neighbour_pairs)
        .join(point_origins, "neighbour")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("distance", "other"))).alias("near"))
        .join(distinct_points, "id")
        .select("point", F.slice("near", 1, count + 1).alias("near"))
    )
    nearest = F.slice(
        F.filter("near", lambda candidate: candidate.other != col("origin")), 1, count
    )
    return (
        null_safe_join(image_points, candidates, ["point"])
        .select("origin", posexplode(nearest))
        .select("origin", col("pos") + 1, "col.other", "col.distance")
        .toDF("origin", "pos", "neighbour", "distance")
    )
