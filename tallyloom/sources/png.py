"""Reader for folders of PNG files, using the same decoder as Spark's image data source.

The data folder stores the files either in ``images/`` or packed into the ``image_files`` table.

The image data source holds the full file listing on the driver, and skips or fails on some file
names. Here the executors list, read and decode the files, and the paths are never collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, substring_index

from tallyloom.sources import filesystem, listing
from tallyloom.sources.decoding import decode_images
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import read_table

FILES_PER_READ = 100_000

# Paths that Spark treats as hidden.
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]|\._COPYING_\z"


@dataclass(frozen=True)
class PngFolder:
    """An image source backed by the files under ``path``."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """List the ``file_name`` and relative ``file_path`` of every file, image or not."""
        return self._paths.select(_file_name(col("file_path")), "file_path")

    def read(self, files_per_read: int = FILES_PER_READ) -> DataFrame:
        """Return one row per decodable file: name, dimensions, channels, mode, pixels and path.

        Each task buffers at most ``files_per_read`` files ahead of the decoder.
        """
        return self.decode(self._stored(), files_per_read)

    def arrived(self) -> DataFrame:
        """List the ``file_path`` and ``stored_path`` of non-hidden files, bypassing the cache."""
        stored_path = col("file_path")
        visible_df = listing.list_files(self.spark, self.path).filter(
            ~stored_path.rlike(_HIDDEN_PATH_PATTERN)
        )
        return visible_df.select(self._file_path(stored_path), stored_path).toDF(
            "file_path", "stored_path"
        )

    def in_transit(self) -> DataFrame:
        """List the hidden files, which streaming jobs skip as in-progress uploads."""
        return self.files().filter(col("file_path").rlike(_HIDDEN_PATH_PATTERN))

    def decode(
        self, files_df: DataFrame, files_per_read: int = FILES_PER_READ
    ) -> DataFrame:
        """Decode each ``stored_path`` in a batch or streaming DataFrame, as ``read`` does."""
        paths_df = files_df.select(col("stored_path").alias("file_path"))
        image = explode(decode_images(self.spark, col("file_bytes"))).alias("image")
        images_df = listing.read_files(paths_df, self.path, files_per_read).select(
            "file_path", image
        )
        return _flatten_image_struct(images_df, self._file_path(col("file_path")))

    @cached_property
    def _paths(self) -> DataFrame:
        return listing.list_files(self.spark, self.path)

    def _stored(self) -> DataFrame:
        return self._paths.toDF("stored_path")

    def _file_path(self, stored_path: Column) -> Column:
        return stored_path


@dataclass(frozen=True)
class _UnpackedFolder(PngFolder):
    """An image source backed by staged copies of the ``packed`` files."""

    packed: DataFrame

    def in_transit(self) -> DataFrame:
        return self.files().limit(0)

    @property
    def _paths(self) -> DataFrame:
        return self.packed

    def _stored(self) -> DataFrame:
        # A task that failed while unpacking may have left a hidden temporary file.
        return self.arrived()

    def _file_path(self, stored_path: Column) -> Column:
        return listing.decode_staged_path(concat(lit("/"), stored_path))


def resolve_png_folder(
    spark: SparkSession, data_dir: str, unpack_to: str | None = None
) -> PngFolder:
    """Return the ``PngFolder`` for ``data_dir``, unpacking to shared storage if needed."""
    if filesystem.is_folder(spark, f"{data_dir}/images"):
        return PngFolder(spark, f"{data_dir}/images")
    files_df = read_table(spark, data_dir, "image_files")
    packed_df = files_df.select(col("file_name").alias("file_path"), "file_bytes")
    return unpack_files(packed_df, unpack_to or new_scratch_path(spark, "images"))


def unpack_files(packed_df: DataFrame, path: str) -> PngFolder:
    """Stage each (``file_path``, ``file_bytes``) row as a file under ``path``, on the executors."""
    listing.write_staged_files(packed_df, path)
    return _UnpackedFolder(packed_df.sparkSession, path, packed_df)


def _flatten_image_struct(images_df: DataFrame, file_path: Column) -> DataFrame:
    return images_df.select(
        _file_name(file_path),
        "image.height",
        "image.width",
        col("image.nChannels").alias("n_channels"),
        col("image.mode").alias("pixel_mode"),
        col("image.data").alias("pixel_data"),
        file_path.alias("file_path"),
    )


def _file_name(file_path: Column) -> Column:
    return substring_index(file_path, "/", -1).alias("file_name")
