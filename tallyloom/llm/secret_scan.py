"""Secret detection using regexes and randomness tests, with no Python on the executors.

Three kinds are detected by regex: ``assign`` (an assignment to a password, secret, token or API
key), ``access`` (an access key id) and ``hex`` (a long hex number). A fourth, ``random``, is any
other long token that the tests in ``randomness`` cannot distinguish from random. Texts are read
once and never shuffled.

Every row is scanned in full and reported regardless of id. Tokens are deduplicated before the
thresholds are computed, so duplicates do not affect the spans. Other columns are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyloom.llm.corpus import let, stored, text_or_empty
from tallyloom.llm.randomness import (
    detect_encoding,
    compute_score_thresholds,
    non_randomness_score,
    get_stratum,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"


def find_secrets(
    docs: DataFrame,
    max_false_negative_rate: float = 0.01,
    max_false_positive_rate: float = 0.05,
) -> DataFrame:
    """Return each document's ``secrets``, an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are zero-based code points with an exclusive end, and an assignment's span starts at its
    keyword. Spans are sorted by start and then by ``KINDS`` order; spans of the same kind never
    overlap. Regex matches are always reported. A null or empty text has no secrets. The two error
    rates are passed to ``randomness.compute_score_thresholds``.
    """
    text = col("text")
    scanned_df = stored(
        docs.select("doc_id", text_or_empty().alias("text")).select(
            "doc_id",
            _pattern_spans(text).alias("matched"),
            _score_tokens(text).alias("tokens"),
        )
    )
    distinct_tokens_df = (
        scanned_df.select(inline("tokens"))
        .select("stratum", "grade", "hash")
        .distinct()
    )
    thresholds = compute_score_thresholds(
        distinct_tokens_df, max_false_negative_rate, max_false_positive_rate
    )
    random_tokens = F.filter(
        "tokens", lambda token: _is_below_threshold(token, thresholds)
    )
    random_spans = array_except(
        _tag_spans(random_tokens, "random"), _tag_spans(col("matched"), "random")
    )
    secrets = transform(
        sort_array(concat("matched", random_spans)),
        lambda span: struct(
            lit(list(KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return scanned_df.select("doc_id", secrets.alias("secrets"))


def _is_below_threshold(token: Column, thresholds: Mapping[str, int]) -> Column:
    if not thresholds:
        return lit(True)
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit(list(thresholds.values()))
    )
    return coalesce(
        token.grade < try_element_at(threshold_map, token.stratum), lit(True)
    )


def _pattern_spans(text: Column) -> Column:
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_VALUE_LENGTH,
    )
    matches = (
        assignments,
        _find_matches(text, _ACCESS_KEY_PATTERN),
        _find_matches(text, _HEX_PATTERN),
    )
    return concat(*map(_tag_spans, matches, PATTERN_KINDS))


def _score_tokens(text: Column) -> Column:
    """Return the span, stratum, score and hash of each long token with a recognised encoding."""

    def score_match(match: Column, encoding: Column) -> Column:
        token = struct(
            match.start.alias("start"),
            match.end.alias("end"),
            get_stratum(match.value, encoding).alias("stratum"),
            non_randomness_score(match.value, encoding).alias("grade"),
            xxhash64(match.value).alias("hash"),
        )
        return when(encoding.isNotNull(), token)

    return array_compact(
        transform(
            _find_matches(text, _TOKEN_PATTERN),
            lambda match: let(
                detect_encoding(match.value),
                lambda encoding: score_match(match, encoding),
            ),
        )
    )


def _tag_spans(spans: Column, kind: str) -> Column:
    """Tag spans with the index of ``kind``, as structs that sort by start and then by kind."""
    kind_index = lit(KINDS.index(kind)).alias("kind")
    return transform(
        spans,
        lambda span: struct(
            span.start.alias("start"), kind_index, span.end.alias("end")
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of the leftmost non-overlapping matches.

    Spark provides the matches and the gaps between them; offsets are prefix sums of their lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, let(lengths, _prefix_sums)).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending copies the array each time."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - shift)))

    levels = sequence(lit(0), length(F.bin(size(numbers))) - 1)
    return aggregate(levels, numbers, add_shifted)
