"""File system helpers for the jobs, usable on any storage that Spark can access."""

from __future__ import annotations

import uuid
from typing import Any, NamedTuple
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
    zeroifnull,
)

from tallyloom.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class ContentSummary(NamedTuple):
    """A file count and total size in bytes."""

    files: int
    bytes: int


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for executor code that opens files directly."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def relative_file_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file URI reported by a Spark reader to a path relative to ``folder``."""
    base_path = unquote(urlsplit(qualify_path(spark, folder)).path)
    encoded_path = regexp_replace(uri, "^[^/]*(//[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(decoded_path, lit(len(base_path) + 2))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path of a ``qualify_path`` URI, for use on executors."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return (
        hadoop_fs.exists(hadoop_path)
        and hadoop_fs.getFileStatus(hadoop_path).isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    hadoop_fs, hadoop_path = locate(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it doesn't exist."""
    hadoop_fs, hadoop_path = locate(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def measure(spark: SparkSession, path: str) -> ContentSummary:
    """Return the number and total size of the files at or under ``path``."""
    hadoop_fs, hadoop_path = locate(spark, path)
    summary = hadoop_fs.getContentSummary(hadoop_path)
    return ContentSummary(summary.getFileCount(), summary.getLength())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every data file at or under ``path``."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(zeroifnull(digest))).first()[0]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    hadoop_fs, hadoop_path = locate(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, never overwriting an existing one."""
    hadoop_fs, hadoop_path = locate(spark, path)
    _, temp_path = locate(spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
    stream = hadoop_fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if hadoop_fs.exists(hadoop_path) or not hadoop_fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, using the application's Hadoop config."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
