"""Cluster images by colour distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, greatest, lit, sqrt

from tallyloom.functions.holdout import SEED
from tallyloom.images.pixels import COLORS
from tallyloom.images.questions import colored_pixels
from tallyloom.operators.layout import checkpoint_deterministic
from tallyloom.sources.scratch import checkpoint


def cluster_palettes(
    color_counts: DataFrame, num_clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Run k-means on the colour proportions of images with at least one coloured pixel.

    ``distance`` is measured to the mean of the images in the final cluster assignment.
    """
    proportions = checkpoint(
        color_counts.withColumn("colored", colored_pixels())
        .filter(col("colored") > 0)
        .select(
            "origin", *((col(color) / col("colored")).alias(color) for color in COLORS)
        )
    )
    any_color_varies = greatest(*(F.min(color) < F.max(color) for color in COLORS))
    num_images, has_variance = proportions.agg(count("*"), any_color_varies).first()
    if not has_variance:
        return proportions.select(
            "origin", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )

    training_df = checkpoint_deterministic(proportions, ["origin"], num_images)
    training_df = training_df.withColumn("features", array_to_vector(array(*COLORS)))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
        training_df
    )
    predictions = model.transform(training_df)
    centroids = predictions.groupBy("cluster_id").agg(
        array(*map(avg, COLORS)).alias("mean")
    )
    squared_diffs = (
        (col(color) - col("mean")[i]) ** 2 for i, color in enumerate(COLORS)
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of images.
    return predictions.join(broadcast(centroids), "cluster_id").select(
        "origin", "cluster_id", sqrt(sum(squared_diffs)).alias("distance")
    )
