"""Colour analysis queries for icon collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tallyloom.functions.text import file_stem
from tallyloom.images import catalog, clusters, metadata, pixels, questions, similarity
from tallyloom.images.metadata import KEY_FIELD
from tallyloom.jobs.loads import load_image_metadata, load_images
from tallyloom.sources.lines import (
    IMAGE_METADATA_DATASET,
    read_lines,
    read_text_files,
    resolve_text_folder,
)
from tallyloom.sources.png import resolve_png_folder
from tallyloom.sources.scratch import checkpoint, new_scratch_path
from tallyloom.sources.store import write_tables
from tallyloom.sources.tables import read_bitmaps, read_table


def image_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the PNG files into a table of dimensions and pixel bytes, and list corrupt files."""
    return load_images(
        resolve_png_folder(spark, data_dir),
        output_dir or new_scratch_path(spark, "bitmaps"),
    )


def image_metadata_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_member: str = KEY_FIELD,
) -> DataFrame:
    """Load the JSON Lines metadata into one record per image and quarantine invalid lines."""
    output_dir = output_dir or new_scratch_path(spark, "metadata")
    return load_image_metadata(
        _read_metadata_files(spark, data_dir), output_dir, key_member
    )


def image_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_member: str = KEY_FIELD,
) -> DataFrame:
    """Publish a PNG catalogue that flags corrupt files, missing metadata and missing files."""
    folder = resolve_png_folder(spark, data_dir)
    descriptions_df = metadata.parse_image_descriptions(
        _read_metadata_files(spark, data_dir), key_member
    )
    catalog_df = catalog.build_image_catalog(
        folder.files(), folder.read(), descriptions_df
    )
    return write_tables(
        output_dir or new_scratch_path(spark, "catalog"), catalog=catalog_df
    )[0]


def image_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PNG files by decoded height, width and number of channels."""
    by_format = (
        resolve_png_folder(spark, data_dir)
        .read()
        .groupBy("height", "width", "n_channels")
    )
    return by_format.agg(F.count("*").alias("files"))


def metadata_records(
    spark: SparkSession, data_dir: str, key_member: str = KEY_FIELD
) -> DataFrame:
    """Return all valid metadata records, including duplicate and conflicting ones."""
    return metadata.metadata_records(_read_metadata_files(spark, data_dir), key_member)


def image_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and stored size of every image in the file and bitmap tables."""

    def read_inventory(table_name: str, path_col: str, content_col: str) -> DataFrame:
        return read_table(spark, data_dir, table_name).select(
            lit(table_name).alias("collection"),
            file_stem(path_col).alias("image_key"),
            octet_length(content_col).alias("stored_bytes"),
        )

    files_df = read_inventory("image_files", "file_name", "file_bytes")
    return files_df.union(read_inventory("image_bitmaps", "origin", "pixel_data"))


def image_color_report(
    spark: SparkSession, data_dir: str, key_member: str = KEY_FIELD
) -> DataFrame:
    """Build a report of all five colour queries from the PNG files and their metadata."""
    images_df = (
        resolve_png_folder(spark, data_dir)
        .read()
        .withColumnRenamed("file_name", "origin")
    )
    return questions.build_color_report(
        _color_counts_with_metadata(
            images_df, _read_metadata_files(spark, data_dir), key_member
        )
    )


def image_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the decoded images into one row per pixel, with its bytes as a hex string."""
    return pixels.image_pixels(read_bitmaps(spark, data_dir))


def image_color_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each image's pixels per basic colour; transparent pixels are labelled ``None``."""
    return pixels.build_color_histogram(
        pixels.count_image_colors(read_bitmaps(spark, data_dir))
    )


def image_metadata_join(
    spark: SparkSession, data_dir: str, key_member: str = KEY_FIELD
) -> DataFrame:
    """Return pixel counts per colour, annotation and group for each image that has metadata."""
    lines_df = _read_metadata_files(spark, data_dir)
    histogram_df = pixels.build_color_histogram(
        _color_counts_with_metadata(read_bitmaps(spark, data_dir), lines_df, key_member)
    )
    return histogram_df.select(
        "origin", "color", "pixels", "image_key", "annotation", "image_group"
    )


def images_most_colored(
    spark: SparkSession, data_dir: str, count: int = 4, key_member: str = KEY_FIELD
) -> DataFrame:
    """Return the images with the most coloured (non-transparent) pixels."""
    return questions.most_colored(
        _bitmap_color_counts(spark, data_dir, key_member), count
    )


def images_lowest_color_ratio(
    spark: SparkSession, data_dir: str, count: int = 5, key_member: str = KEY_FIELD
) -> DataFrame:
    """Return the images with the lowest ratio of coloured to transparent pixels."""
    return questions.find_lowest_color_ratio(
        _bitmap_color_counts(spark, data_dir, key_member), count
    )


def image_top_colors(
    spark: SparkSession,
    data_dir: str,
    annotation: str = questions.FLAG_ANNOTATION,
    count: int = 3,
    key_member: str = KEY_FIELD,
) -> DataFrame:
    """Return the top colours of images with the given annotation, as a % of coloured pixels."""
    color_counts_df = _filtered_bitmap_color_counts(
        spark, data_dir, key_member, col("annotation") == annotation
    )
    return questions.get_top_colors(color_counts_df, annotation, count)


def image_signature_count(
    spark: SparkSession,
    data_dir: str,
    colors: Sequence[str] = questions.SIGNATURE_COLORS,
    key_member: str = KEY_FIELD,
) -> DataFrame:
    """Count the images whose most frequent colours match ``colors``, in order."""
    return questions.count_signature_matches(
        _bitmap_color_counts(spark, data_dir, key_member), colors
    )


def images_top_by_color(
    spark: SparkSession,
    data_dir: str,
    color: str = "Red",
    group: str = "activities",
    count: int = 5,
    key_member: str = KEY_FIELD,
) -> DataFrame:
    """Return the images in a group with the most pixels of the given colour."""
    color_counts_df = _filtered_bitmap_color_counts(
        spark, data_dir, key_member, col("image_group") == group
    )
    return questions.get_top_images_by_color(color_counts_df, color, group, count)


def group_color_profile(
    spark: SparkSession, data_dir: str, key_member: str = KEY_FIELD
) -> DataFrame:
    """Return each colour's pixel count, share and number of images it dominates, per group."""
    return questions.build_group_color_profile(
        _bitmap_color_counts(spark, data_dir, key_member)
    )


def approx_frequent_pixels(
    spark: SparkSession, data_dir: str, support: float = 0.01
) -> DataFrame:
    """Find exact shades that reach a ``support`` share of visible pixels, with estimated counts."""
    return pixels.find_frequent_shades(
        read_bitmaps(spark, data_dir), support, error=support / 10
    )


def image_palette_clusters(
    spark: SparkSession, data_dir: str, families: int = 8
) -> DataFrame:
    """Cluster the images by their distribution of basic colours."""
    return clusters.cluster_palettes(
        pixels.count_image_colors(read_bitmaps(spark, data_dir)), families
    )


def similar_images(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each image's nearest neighbours by colour distribution across the whole collection."""
    return similarity.find_similar_images(
        pixels.count_image_colors(read_bitmaps(spark, data_dir)), count
    )


def _read_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_files(
        spark, resolve_text_folder(spark, data_dir, IMAGE_METADATA_DATASET)
    )


def _color_counts_with_metadata(
    images_df: DataFrame, lines_df: DataFrame, key_member: str
) -> DataFrame:
    descriptions_df = metadata.parse_image_descriptions(lines_df, key_member)
    return metadata.join_descriptions(
        pixels.count_image_colors(images_df), descriptions_df
    )


def _bitmap_color_counts(
    spark: SparkSession, data_dir: str, key_member: str
) -> DataFrame:
    lines_df = read_lines(spark, data_dir, IMAGE_METADATA_DATASET)
    return _color_counts_with_metadata(
        read_bitmaps(spark, data_dir), lines_df, key_member
    )


def _filtered_bitmap_color_counts(
    spark: SparkSession, data_dir: str, key_member: str, condition: Column
) -> DataFrame:
    """Return colour counts joined with metadata for images whose metadata matches ``condition``."""
    lines_df = read_lines(spark, data_dir, IMAGE_METADATA_DATASET)
    descriptions_df = checkpoint(
        metadata.parse_image_descriptions(lines_df, key_member).filter(condition)
    )
    bitmaps_df = metadata.prefilter_described_images(
        read_bitmaps(spark, data_dir), descriptions_df
    )
    return metadata.join_descriptions(
        pixels.count_image_colors(bitmaps_df), descriptions_df
    )
