"""Parse delimited sales files into typed release records."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_csv,
    lit,
    raise_error,
    replace,
    sort_array,
    split,
    when,
)

from tallyloom.functions.fields import (
    PLAIN_NUMBER_PATTERN,
    build_line_pattern,
    cast_strict,
)
from tallyloom.functions.text import with_pushdown_barrier
from tallyloom.sources.delimited import DelimitedFiles

TEXT_FIELDS = ("title", "platform", "genre", "publisher")
SALES_FIELDS = ("na_sales", "eu_sales", "jp_sales", "other_sales", "total_sales")
FIELDS = (*TEXT_FIELDS, "release_date", *SALES_FIELDS)
FIELD_TYPES = {
    **dict.fromkeys(TEXT_FIELDS, "string"),
    "release_date": "date",
    **dict.fromkeys(SALES_FIELDS, "double"),
}
REQUIRED_FIELDS = ("publisher", "release_date", "na_sales", "total_sales")
SEPARATOR = "|"
HEADER = SEPARATOR.join(FIELDS)
SALES_DECIMAL_TYPE = "decimal(38,18)"

_DECIMAL_PATTERN = r"\A-?0*[0-9]{1,20}(\.[0-9]{1,18}0*)?\z"


def classify_line(header: str = HEADER) -> Column:
    """Classify ``line_text`` as ``empty``, ``header``, ``release`` or ``malformed``.

    A header with the expected columns in a different order fails the job, since its file would be
    parsed incorrectly. Any other line, including a truncated header, is classified by field count.
    """
    line = col("line_text")
    separator = _detect_separator(header)
    field_names = header.split(separator)
    candidate_header = when(line.contains("release_date"), replace(line, lit('"')))
    is_reordered = sort_array(split(candidate_header, re.escape(separator))) == lit(
        sorted(field_names)
    )
    hint = f"; pass that as `header`, or just {separator!r} to follow each file's own header"
    error_message = concat(lit("A sales file has the header "), line, lit(hint))
    return (
        when(line == "", "empty")
        .when(~line.rlike(build_line_pattern(separator, len(field_names))), "malformed")
        .when(candidate_header == header, "header")
        .when(is_reordered, raise_error(error_message))
        .otherwise("release")
    )


def parse_sales(
    lines: DataFrame, amount_type: str = SALES_DECIMAL_TYPE, header: str = HEADER
) -> DataFrame:
    """Parse each well-formed line into a release record with one column per ``header`` field.

    Fields are read as strings and cast strictly, so ``N/A``, ``1e3`` or an invalid date becomes
    null without dropping the row. Sales amounts default to decimals for exact sums; an amount that
    exceeds the decimal's precision or scale raises an error instead of becoming null.
    """
    options = {
        "sep": _detect_separator(header).replace("\\", "\\\\"),
        "quote": '"',
        "escape": '"',
    }
    schema = ", ".join(
        f"`{name}` string" for name in header.split(_detect_separator(header))
    )
    release_lines = lines.filter(classify_line(header) == "release")
    parsed_df = release_lines.select(
        with_pushdown_barrier(from_csv("line_text", schema, options)).alias("all")
    )
    return _cast_fields(parsed_df.select("all.*"), amount_type)


def parse_sales_files(
    lines: DataFrame, amount_type: str = SALES_DECIMAL_TYPE, separator: str = SEPARATOR
) -> DataFrame:
    """Parse numbered lines into releases using each file's own header, skipping rejected files."""
    raw_df = DelimitedFiles(lines, separator, REQUIRED_FIELDS).table(
        dict.fromkeys(FIELDS, "string")
    )
    return _cast_fields(raw_df, amount_type)


def filter_malformed_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Return the non-empty lines whose field count does not match the header."""
    return lines.filter(classify_line(header) == "malformed")


def _detect_separator(header: str) -> str:
    """Infer the separator from the character next to the required ``release_date`` column."""
    if match := re.search(r"(\W)release_date(?:\1|$)|^release_date(\W)", header):
        return match[1] or match[2]
    raise ValueError(f"The header {header!r} has no column release_date")


def _cast_fields(raw_df: DataFrame, amount_type: str) -> DataFrame:
    amounts = {
        name: _parse_sales_amount(name, amount_type)
        for name in SALES_FIELDS
        if name in raw_df.columns
    }
    return raw_df.withColumns(
        {"release_date": cast_strict(col("release_date"), "date"), **amounts}
    )


def _parse_sales_amount(name: str, amount_type: str) -> Column:
    raw_value = col(name)
    if amount_type != SALES_DECIMAL_TYPE:
        return when(
            raw_value.rlike(PLAIN_NUMBER_PATTERN), raw_value.try_cast(amount_type)
        )
    error_template = f"{name} %s can't be summed exactly: over 20 digits before the point or 18 after it"
    return when(raw_value.rlike(_DECIMAL_PATTERN), raw_value.cast(amount_type)).when(
        raw_value.rlike(PLAIN_NUMBER_PATTERN),
        raise_error(format_string(error_template, raw_value)),
    )
