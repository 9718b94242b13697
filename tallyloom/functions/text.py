"""Helpers for parsing lines, formatting numbers and handling file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    left,
    length,
    lit,
    substring,
    substring_index,
    translate,
    url_encode,
    when,
    xxhash64,
)


def with_pushdown_barrier(parsed: Column) -> Column:
    """Wrap the value in a single-row generator to block predicate pushdown.

    Otherwise the optimiser inlines the parsing expression into every filter on one of its fields.
    """
    return explode(array(parsed))


def format_signed(number: Column) -> Column:
    """Format an integer with its sign, as in league tables: ``+5``, ``0`` or ``-5``."""
    return concat(when(number > 0, "+").otherwise(""), number.cast("string"))


def file_stem(path: Column | str) -> Column:
    """Return the file name from a path, without its last extension."""
    name = substring_index(path, "/", -1)
    stem_length = length(name) - length(substring_index(name, ".", -1)) - 1
    return when(name.contains("."), left(name, stem_length)).otherwise(name)


def safe_folder_name(value: Column) -> Column:
    """Encode the value as a short, unique directory name that is safe on any file system.

    Simple values such as ``2017-2018`` are unchanged, and null becomes ``~null``. Others get a
    readable prefix and a hash suffix, so empty, very long and differently cased strings don't
    collide.
    """
    text = value.cast("string")
    readable_prefix = translate(substring(url_encode(text), 1, 40), "+*%", "___")
    return (
        when(text.isNull(), "~null")
        .when(text.rlike(r"\A[a-z0-9-]{1,40}\z"), text)
        .otherwise(concat(readable_prefix, lit("~"), F.hex(xxhash64(text))))
    )
