"""Stream new PNG files from a directory using distributed file discovery.

Spark's file source lists the whole directory on the driver before every batch and tracks every
file name there. Here, executors list the directory, and an anti-join against a Parquet log finds
the new files. Their paths are appended to the log, one Parquet file per batch. The stream reads
the few log files, and its tasks load and decode the images they reference. Spark's own checkpoint
therefore tracks progress, and files missed by an interrupted scan are picked up by the next one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources import filesystem
from tallyloom.sources.png import PngFolder
from tallyloom.sources.scratch import passing_tables, scratch_table
from tallyloom.streaming.feeds import UNLIMITED_FILE_AGE

MAX_BATCH_FILES = 1_000_000

_LOG_ENTRY_SCHEMA = "file_path string, stored_path string"


@dataclass(frozen=True)
class FileArrivalLog:
    """A single-writer log of the files discovered in ``folder``, stored as a table at ``path``.

    Files are deduplicated by path and must be fully written before they get a non-hidden name.
    A file deleted before its batch runs produces no rows.
    """

    folder: PngFolder
    path: str

    def search(self, batches: int = 1, max_batch_files: int = MAX_BATCH_FILES) -> int:
        """Append new files to the log and return their count.

        Files are split into ``batches`` batches, or more if ``max_batch_files`` requires it.
        """
        spark = self.folder.spark
        filesystem.make_folder(spark, self.path)
        logged_df = spark.read.schema(_LOG_ENTRY_SCHEMA).parquet(self.path)
        with passing_tables(spark):
            new_files_df = scratch_table(
                self.folder.arrived().join(logged_df, "file_path", "anti")
            )
            if num_new_files := new_files_df.count():
                num_partitions = max(
                    batches, math.ceil(num_new_files / max_batch_files)
                )
                new_files_df.repartition(num_partitions, "file_path").write.parquet(
                    self.path, "append"
                )
        return num_new_files

    def keep_searching(
        self, query: StreamingQuery, poll_interval_seconds: float
    ) -> None:
        """Poll for new files until the query that reads the log terminates."""
        while not query.awaitTermination(poll_interval_seconds):
            self.search()

    def images(self) -> DataFrame:
        """Stream the logged files that can be decoded, with the schema of ``PngFolder.read``."""
        spark = self.folder.spark
        filesystem.make_folder(spark, self.path)
        reader = spark.readStream.options(
            maxFilesPerTrigger=1, maxFileAge=UNLIMITED_FILE_AGE
        )
        return self.folder.decode(reader.schema(_LOG_ENTRY_SCHEMA).parquet(self.path))
