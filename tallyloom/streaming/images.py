"""Streaming color histograms for incoming PNG files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyloom.images.pixels import count_image_colors, build_color_histogram
from tallyloom.streaming.sinks import LiveTable, append_stream


def keep_color_histograms(
    images: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Append each new file's color histogram to the ``colors`` table without shuffling pixels."""
    histogram_df = build_color_histogram(
        count_image_colors(images.withColumnRenamed("file_name", "origin"))
    )
    output_df = histogram_df.withColumnRenamed("origin", "file_name")
    return append_stream(output_df, f"{output_dir}/colors", every)
