"""Distributed listing, reading and writing of large numbers of small files."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, unhex

from tallyloom.operators.joins import union_all
from tallyloom.operators.tasks import register_pickle_by_value
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.filesystem import make_folder, qualify_path, resolve_filesystem
from tallyloom.sources.scratch import scratch_table

register_pickle_by_value(__name__)

_BYTES_PER_BATCH = 2 << 20
_ENTRIES_PER_BATCH = 10_000
_PATH_SEGMENT_LENGTH = 200


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file_path`` of every file under ``folder``, even empty or hidden ones.

    The traversal is breadth-first: each level's folders are distributed across tasks, which write
    their entries to a scratch table.
    """
    list_fn = partial(_list_entry_batches, root=qualify_path(spark, folder))
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        partitioned_df = (
            folders_df.repartition(get_shuffle_partitions(spark), "file_path")
            if level_dfs
            else folders_df
        )
        level_dfs.append(
            scratch_table(partitioned_df.mapInArrow(list_fn, "file_path string"))
        )
        folders_df = level_dfs[-1].filter(col("file_path").endswith("/"))
    return union_all(level_dfs).filter(~col("file_path").endswith("/"))


def read_files(paths_df: DataFrame, folder: str, files_per_batch: int) -> DataFrame:
    """Read the ``file_bytes`` of each ``file_path`` under ``folder``, skipping deleted files.

    The partition count is set explicitly, since Spark would size partitions by the path strings
    rather than by the file contents.
    """
    spark = paths_df.sparkSession
    read_fn = partial(
        _read_file_batches,
        root=qualify_path(spark, folder),
        files_per_batch=files_per_batch,
    )
    partitioned_df = paths_df.repartition(get_shuffle_partitions(spark), "file_path")
    return partitioned_df.mapInArrow(read_fn, "file_path string, file_bytes binary")


def write_staged_files(files_df: DataFrame, folder: str) -> list[tuple[str, int]]:
    """Write each row's ``file_bytes`` under a safe file name that encodes its ``file_path``.

    Returns the subfolder and file count of each non-empty task. Files are written atomically, so a
    retried task skips those that already exist.
    """
    make_folder(files_df.sparkSession, folder)
    write_fn = partial(
        _write_file_batches, root=qualify_path(files_df.sparkSession, folder)
    )
    task_results = files_df.mapInArrow(write_fn, "part string, files long").collect()
    return [
        (f"{folder}/{part_name}", file_count)
        for part_name, file_count in task_results
        if file_count
    ]


def decode_staged_path(staged_path: Column) -> Column:
    """Recover the original ``file_path`` from the path of a staged file."""
    hex_path = regexp_extract(staged_path, r"/part-\d+/([0-9a-f/]*)-[0-9a-f]+\z", 1)
    return unhex(replace(hex_path, lit("/"))).cast("string")


def _encode_staged_path(file_path: str) -> str:
    """Hex-encode a path, split into folders if long. A hash suffix makes the file name unique."""
    hex_path = file_path.encode().hex()
    segments = (
        hex_path[i : i + _PATH_SEGMENT_LENGTH]
        for i in range(0, len(hex_path), _PATH_SEGMENT_LENGTH)
    )
    return f"{'/'.join(segments)}-{hashlib.sha1(file_path.encode()).hexdigest()}"


def _list_entry_batches(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = resolve_filesystem(root)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            paths = (
                folder + name
                for name in _iter_entry_names(arrow_fs, f"{base_path}/{folder}")
            )
            while chunk := list(islice(paths, _ENTRIES_PER_BATCH)):
                yield pa.record_batch({"file_path": chunk})


def _iter_entry_names(arrow_fs: fs.FileSystem, folder: str) -> Iterator[str]:
    """Iterate over a folder's entry names, with a trailing slash on subfolders.

    PyArrow can't list lazily, so local folders use ``os.scandir`` instead.
    """
    if isinstance(arrow_fs, fs.LocalFileSystem):
        return (entry.name + "/" * entry.is_dir() for entry in os.scandir(folder))
    entries = arrow_fs.get_file_info(fs.FileSelector(folder))
    return (entry.base_name + "/" * (not entry.is_file) for entry in entries)


def _read_file_batches(
    batches: Iterator[pa.RecordBatch], root: str, files_per_batch: int
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = resolve_filesystem(root)
    paths, contents, buffered_bytes = [], [], 0
    for batch in batches:
        for file_path in batch["file_path"].to_pylist():
            try:
                with arrow_fs.open_input_stream(
                    f"{base_path}/{file_path}", compression=None
                ) as stream:
                    contents.append(stream.read())
            except FileNotFoundError:
                if arrow_fs.get_file_info(base_path).type == fs.FileType.NotFound:
                    raise
                continue
            paths.append(file_path)
            buffered_bytes += len(contents[-1])
            if len(paths) >= files_per_batch or buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.record_batch({"file_path": paths, "file_bytes": contents})
                paths, contents, buffered_bytes = [], [], 0
    if paths:
        yield pa.record_batch({"file_path": paths, "file_bytes": contents})


def _write_file_batches(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    part_name = f"part-{TaskContext.get().partitionId():05d}"
    file_count = 0
    arrow_fs, folder = resolve_filesystem(f"{root}/{part_name}")
    arrow_fs.create_dir(folder)
    existing_names = set(_iter_entry_names(arrow_fs, folder))
    # Object store writes are atomic; local and HDFS writes need a temporary file and a rename.
    temp_path = (
        f"{folder}/_draft-{uuid.uuid4().hex}"
        if arrow_fs.type_name in ("local", "hdfs")
        else None
    )
    for batch in batches:
        file_count += batch.num_rows
        for file_path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"]
        ):
            if (name := _encode_staged_path(file_path)) in existing_names:
                continue
            if "/" in name:
                arrow_fs.create_dir(f"{folder}/{name.rpartition('/')[0]}")
            with arrow_fs.open_output_stream(temp_path or f"{folder}/{name}") as stream:
                stream.write(content.as_buffer())
            if temp_path:
                arrow_fs.move(temp_path, f"{folder}/{name}")
    yield pa.record_batch({"part": [part_name], "files": [file_count]})
