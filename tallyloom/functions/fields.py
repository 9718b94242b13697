"""Split delimited lines into fields and cast the fields to typed values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Accepted format for each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": PLAIN_NUMBER_PATTERN,
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def build_line_pattern(separator: str, num_fields: int | None = None) -> str:
    """Build a regex for a well-formed line, with exactly ``num_fields`` fields if given."""
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return rf"\A{_build_field_pattern(separator)}(?:{re.escape(separator)}{_build_field_pattern(separator)}){quantifier}\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field is malformed."""
    terminated_field_pattern = (
        rf"\G({_build_field_pattern(separator)}){re.escape(separator)}"
    )
    quoted_split = regexp_extract_all(
        concat(line, lit(separator)), lit(terminated_field_pattern), 1
    )
    plain_split = when(~line.contains('"'), split(line, re.escape(separator)))
    return plain_split.when(line.rlike(build_line_pattern(separator)), quoted_split)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def field_text(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty."""
    return when(~field.isin("", '""'), unquoted(field))


def cast_strict(text: Column, data_type: str) -> Column:
    """Cast the text to ``data_type``, returning null if it is invalid.

    Numbers and dates must match ``TYPE_PATTERNS``, so ``1e3``, ``0,42`` and ``2009-2-3`` are null.
    Other types fall back to Spark's ``try_cast``.
    """
    value = text.try_cast(data_type)
    return (
        when(text.rlike(TYPE_PATTERNS[data_type]), value)
        if data_type in TYPE_PATTERNS
        else value
    )


def _build_field_pattern(separator: str) -> str:
    """Build a regex for a field that is fully quoted, or has no separator and no leading quote."""
    if len(separator) != 1 or separator in '"\n':
        raise ValueError(
            f"{separator!r} isn't one character other than a quote or line feed"
        )
    return rf'(?:(?:"[^"]*+")++|(?!")[^\x{{{ord(separator):x}}}]*+)'
