"""Read and write WARC archives with a Parquet index for random access.

The writer produces gzipped WARC files and a Parquet index with each record's file, offset, length,
URL and digest. External archives can be indexed in a single scan. The reader takes any subset of
index rows, sorts them, and coalesces nearby records into byte-range reads, so its cost scales with
the selection rather than the archive size.

Every task attempt writes to unique file names, and only committed attempts are added to the index.
A lost executor can leave an orphaned file, but the index never references it.

Each page is written as one record, regardless of size. A null id is omitted from the header, and a
null URL is written as ``about:blank``; both are read back as null. Extra columns are ignored, and
an empty input produces an empty index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    sha1,
    struct,
    unhex,
)

from tallyloom.llm.corpus import Batches, Columns, map_batches, stored
from tallyloom.llm.warc_format import (
    REVISIT_PROFILE,
    base32,
    format_record,
    parse_record,
    scan_records,
    target_uri,
)
from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.filesystem import make_folder, qualify_path, resolve_filesystem
from tallyloom.sources.listing import list_files

IndexEntry = dict[str, Any]

_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string"
)
_INDEX_SCHEMA = f"{_RECORD_SCHEMA}, file string, offset long, length long"
_ENTRIES_PER_BATCH = 10_000


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``, then URL (nulls
    sort lowest), is written as a response and the rest, including exact duplicate rows, as
    revisits. Smaller payloads are always written as responses. Files roll over once they reach
    ``file_bytes``. Fails if the folder already has an index.
    """
    spark = pages.sparkSession
    make_folder(spark, f"{folder}/archives")
    archive_dir = qualify_path(spark, f"{folder}/archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    namespace = uuid.uuid4()

    def write_partition(batches: Batches) -> Iterator[Columns]:
        fs, path = resolve_filesystem(archive_dir)
        for first_batch in batches:
            name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
            with fs.open_output_stream(
                f"{path}/{name}", None, buffer_size=1 << 20
            ) as file:
                for batch in chain([first_batch], batches):
                    entries = []
                    for page in batch.to_pylist():
                        fields = _fields(page, date, namespace)
                        length = file.write(
                            format_record(fields, page["size"], page["payload"])
                        )
                        entries.append(
                            (
                                *_record_metadata(fields, page["url"]),
                                name,
                                offset,
                                length,
                            )
                        )
                        offset += length
                    yield zip(*entries)
                    if offset >= file_bytes:
                        break

    map_batches(
        _records(pages, min_revisit_bytes), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the index of externally crawled ``.warc.gz`` files under ``archives``.

    All record types are indexed. Each record must be a separate gzip member, as the WARC standard
    recommends. Each task streams one file at a time. Fails if the folder already has an index.
    """
    archive_dir = qualify_path(spark, f"{folder}/archives")

    def scan_file(name: str) -> Iterator[tuple]:
        fs, path = resolve_filesystem(archive_dir)
        with fs.open_input_stream(f"{path}/{name}", None, buffer_size=1 << 20) as file:
            for offset, length, fields in scan_records(
                iter(partial(file.read, 1 << 16), b"")
            ):
                yield *_record_metadata(
                    fields, fields.get("WARC-Target-URI")
                ), name, offset, length

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        names = chain.from_iterable(batch["file_path"].to_pylist() for batch in batches)
        entries = chain.from_iterable(map(scan_file, names))
        while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield zip(*entry_batch)

    files = list_files(spark, f"{folder}/archives").filter(
        col("file_path").endswith(".warc.gz")
    )
    repartitioned = files.repartition(get_shuffle_partitions(spark), "file_path")
    map_batches(repartitioned, scan_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index in ``folder``, which has one row per record."""
    return spark.read.parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Read the records referenced by ``index_rows``, including their verified ``payload``.

    Revisit records have a null payload; see ``resolve_revisits``.
    """
    spark = index_rows.sparkSession
    archive_dir = qualify_path(spark, f"{folder}/archives")

    def read_partition(batches: Batches) -> Iterator[Columns]:
        fs, path = resolve_filesystem(archive_dir)
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{path}/{name}") as file:
                for range_entries in coalesce_ranges(file_entries, max_gap, max_read):
                    yield zip(*_read_range(file, range_entries))

    sorted_index = (
        index_rows.select("file", "offset", "length", "url")
        .repartitionByRange(get_shuffle_partitions(spark), "file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    return map_batches(
        sorted_index, read_partition, f"{_RECORD_SCHEMA}, payload binary"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page's id as ``refers_to``.

    The values are null if the response isn't in ``records``. The input is scanned multiple times.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = (
        records.filter(is_revisit)
        .drop(*columns)
        .join(originals, "refers_to_record", "left")
    )
    return union_all([responses, revisits])


def coalesce_ranges(
    entries: Iterable[IndexEntry], max_gap: int, max_read: int
) -> Iterator[list[IndexEntry]]:
    """Group one file's sorted entries into byte ranges of at most ``max_read`` bytes.

    A larger record gets its own range. A range may include gaps of up to ``max_gap`` bytes, since
    reading them is cheaper than issuing another request.
    """
    group: list[IndexEntry] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``role``. Each task shuffles only one copy of a duplicated payload."""
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("size"),
        unhex(sha1(payload)).alias("digest"),
    )
    is_large = col("size") >= min_revisit_bytes
    dedup_window = Window.partitionBy("digest").orderBy(desc("page_id"), desc("url"))
    ranked = hashed.filter(is_large).withColumn(
        "place", row_number().over(dedup_window)
    )

    page_metadata = stored(
        hashed.filter(is_large)
        .drop("payload")
        .withColumn("row", monotonically_increasing_id())
    )
    digest_groups = page_metadata.groupBy("digest").agg(
        F.max(struct("page_id", "url", "row")).alias("best"), count("*").alias("pages")
    )
    revisits = (
        null_safe_join(
            page_metadata, digest_groups.filter(col("pages") > 1), ["digest"]
        )
        .filter(col("row") != col("best.row"))
        .select(
            "page_id", "url", "size", "digest", col("best.url").alias("original_url")
        )
        .withColumn("payload", lit(b""))
    )
    pages_by_role = {
        "small": hashed.filter(~is_large) if min_revisit_bytes > 0 else hashed.limit(0),
        "original": ranked.filter(col("place") == 1).drop("place"),
        "revisit": revisits,
    }
    return union_all(
        df.withColumn("role", lit(role)) for role, df in pages_by_role.items()
    )


def _fields(page: IndexEntry, date: str, namespace: uuid.UUID) -> IndexEntry:
    """Build a record's WARC header fields.

    An original's record id is derived from its digest, so revisits can reference it.
    """
    digest = base32(page["digest"])
    original_id = uuid.uuid5(namespace, digest)
    fields = {
        "WARC-Type": "revisit" if page["role"] == "revisit" else "response",
        "WARC-Record-ID": f"<{(original_id if page['role'] == 'original' else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if page["role"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original_id.urn}>"
        fields["WARC-Refers-To-Target-URI"] = target_uri(page["original_url"])
        fields["WARC-Refers-To-Date"] = date
    return fields


def _record_metadata(fields: IndexEntry, url: str | None) -> tuple:
    """Extract the column values shared by index rows and records."""
    page_id = fields.get("Page-ID")
    return (
        None if page_id is None else int(page_id),
        url,
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To"),
        fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
    )


def _read_range(file: pa.NativeFile, entries: list[IndexEntry]) -> Iterator[tuple]:
    start = entries[0]["offset"]
    data = file.read_at(_end_offset(entries[-1]) - start, start)
    for entry in entries:
        fields, payload = parse_record(
            data[entry["offset"] - start : _end_offset(entry) - start]
        )
        yield *_record_metadata(fields, entry["url"]), payload


def _end_offset(entry: IndexEntry) -> int:
    return entry["offset"] + entry["length"]
