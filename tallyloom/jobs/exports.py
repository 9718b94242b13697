"""Load files whose schema must be inferred from their contents.

Rejected records are written to ``quarantine`` unchanged. Rerunning a load overwrites its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull

from tallyloom.sales.parsing import FIELD_TYPES, REQUIRED_FIELDS, SEPARATOR
from tallyloom.sources.delimited import DelimitedFiles
from tallyloom.sources.json_lines import JsonLines
from tallyloom.sources.store import write_tables


def merge_sales_files(
    lines: DataFrame, output_dir: str, separator: str = SEPARATOR
) -> DataFrame:
    """Write the releases from all files to ``sales``, and file headers and statuses to ``files``.

    Columns that aren't sales fields are ignored. Returns control totals per file, computed from
    the written tables.
    """
    files = DelimitedFiles(lines, separator, REQUIRED_FIELDS)
    sales, quarantine, statuses = write_tables(
        output_dir,
        sales=files.table(FIELD_TYPES, with_file=True),
        quarantine=files.rejected(),
        files=files.statuses(),
    )
    totals = sales.groupBy("file_name").agg(
        count("*").alias("releases"),
        count_distinct("publisher").alias("publishers"),
        F.max("release_date").alias("last_release"),
        F.sum("na_sales").alias("na_total"),
        F.sum("total_sales").alias("global_total"),
    )
    quarantine_counts = quarantine.groupBy("file_name").agg(
        count("*").alias("quarantined")
    )
    count_cols = (
        zeroifnull(name).alias(name)
        for name in ("releases", "quarantined", "publishers")
    )
    return (
        statuses.join(totals, "file_name", "left")
        .join(quarantine_counts, "file_name", "left")
        .select(
            "file_name",
            "file_status",
            *count_cols,
            "last_release",
            "na_total",
            "global_total",
        )
    )


def load_delimited_export(
    lines: DataFrame, output_dir: str, separator: str
) -> DataFrame:
    """Write all records to ``records`` with inferred types, and return each file's profile."""
    files = DelimitedFiles(lines, separator)
    write_tables(output_dir, records=files.table(), quarantine=files.rejected())
    return files.profile()


def load_json_export(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to ``records`` with all their fields, and return the inferred structure."""
    export = JsonLines(lines)
    write_tables(output_dir, records=export.table(), quarantine=export.rejected())
    return export.structure()
