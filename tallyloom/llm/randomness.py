"""Column expressions for distinguishing random tokens from human-written ones.

Each token is assigned the narrowest encoding whose alphabet covers it. Three tests check whether
its symbols could have been drawn uniformly and independently from that alphabet, and Fisher's
method combines their p-values. The resulting score (the ``grade`` column) is ``-10 log10 p``
rounded down: 0 looks fully random, and higher scores less so. Thresholds depend on the full corpus.
"""

from __future__ import annotations

import math
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    concat_ws,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    replace,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tallyloom.llm.corpus import let

# Alphabets of common key encodings, narrowest first. Symbols are listed in order of value.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHAR_CLASSES = (f"[{digits}]", "[A-Z]", "[a-z]", f"[^{digits}{ascii_letters}]")
_WORST_GRADE = 300
_MEDIAN_SCORE = 3


def detect_encoding(token: Column) -> Column:
    """Return the token's encoding as a struct of ``name``, ``alphabet`` and expected statistics.

    Returns null for all-digit, all-uppercase or all-lowercase tokens, which are numbers or words.
    """
    num_classes = sum(token.rlike(pattern).cast("int") for pattern in _CHAR_CLASSES[:3])
    candidates = (
        when(
            token.rlike(f"^[{re.escape(alphabet)}]*+\\z"),
            _encoding_struct(name, alphabet),
        )
        for name, alphabet in ENCODINGS.items()
    )
    return when(num_classes > 1, coalesce(*candidates))


def get_stratum(token: Column, encoding: Column) -> Column:
    """Return the token's stratum key: its encoding and power-of-two length bucket."""
    return concat_ws("/", encoding["name"], F.length(F.bin(F.length(token))))


def non_randomness_score(token: Column, encoding: Column) -> Column:
    """Combine the three tests into a score from 0 to 300, where higher means less random."""
    p_values = (
        uniformity_p(token, encoding),
        runs_p(token, encoding),
        serial_p(token, encoding),
    )
    neg_log_sum = -sum(log(greatest(p, lit(1e-300))) for p in p_values)
    log_p = let(
        neg_log_sum,
        lambda half_chi2: log(1 + half_chi2 + half_chi2 * half_chi2 / 2) - half_chi2,
    )
    score = floor(-10 / math.log(10) * log_p)
    return least(greatest(score, lit(0)), lit(_WORST_GRADE)).cast("int")


def uniformity_p(token: Column, encoding: Column) -> Column:
    """Chi-squared test that all symbols are equally likely (Wilson-Hilferty approximation)."""
    length = F.length(token).cast("double")
    alphabet_size = F.length(encoding.alphabet)
    sum_squared_counts = aggregate(
        _split_chars(encoding.alphabet),
        lit(0.0),
        lambda acc, symbol: acc + F.pow(length - F.length(replace(token, symbol)), 2),
    )
    statistic = alphabet_size * sum_squared_counts / length - length
    dof = alphabet_size - 1
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def runs_p(token: Column, encoding: Column) -> Column:
    """Two-sided runs test over character classes: digit, uppercase, lowercase and other."""
    num_pairs = F.length(token) - 1
    transitions = (
        regexp_count(token, lit("|".join(f"{pattern}+" for pattern in _CHAR_CLASSES)))
        - 1
    )
    p_transition = encoding.change_chance
    variance = num_pairs * p_transition * (1 - p_transition) + (num_pairs - 1) * (
        2 * encoding.change_covariance
    )
    return 2 * _normal_tail(
        F.abs(transitions - num_pairs * p_transition) / sqrt(variance)
    )


def serial_p(token: Column, encoding: Column) -> Column:
    """Two-sided test of the serial correlation between the values of adjacent symbols.

    Values are centred within their character class. Otherwise this would detect the same signal as
    the runs test, and Fisher's method would count it twice.
    """
    num_pairs = F.length(token) - 1

    def sum_lagged_products(values: Column) -> Column:
        pairs = F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs)
        products = zip_with(*pairs, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    centred = transform(
        _split_chars(token),
        lambda symbol: encoding.centred[instr(encoding.alphabet, symbol) - 1],
    )
    return 2 * _normal_tail(
        F.abs(let(centred, sum_lagged_products)) / encoding.variance / sqrt(num_pairs)
    )


def compute_score_thresholds(
    tokens: DataFrame, max_miss_rate: float, max_fdr: float
) -> dict[str, int]:
    """Return the lowest ``grade`` classified as non-random for each ``stratum`` that has one.

    The tests have low power on short tokens and high power on long ones, so each stratum gets its
    own threshold. It is the lower of:

    - The Benjamini-Hochberg threshold: at most a fraction ``max_miss_rate`` of the rejected tokens
      is expected to be random.
    - The score at which the false discovery rate among reported tokens would exceed ``max_fdr``.
      Half of all random tokens have p above 0.5, which bounds how many a stratum can contain.

    Both treat rows as independent observations, so ``tokens`` must be deduplicated. Only a
    histogram is shuffled, and the result has at most one entry per encoding and length bucket.
    """
    stratum_window = Window.partitionBy("stratum")
    score, count = col("grade"), col("count")
    total = F.sum(count).over(stratum_window)
    num_reported = F.sum(count).over(stratum_window.orderBy(score))
    num_rejected = total - num_reported + count
    num_below_median = (
        F.sum(when(score < _MEDIAN_SCORE, count).otherwise(0)).over(stratum_window) + 1
    )
    max_random_count = 2 * (num_below_median + 2 * sqrt(num_below_median))
    is_rejected = F.pow(lit(10), -score / 10) <= max_miss_rate * num_rejected / total
    thresholds = (
        tokens.groupBy("stratum", "grade")
        .count()
        .withColumn(
            "beyond", is_rejected | (num_reported * (1 - max_fdr) > max_random_count)
        )
        .filter("beyond")
        .groupBy("stratum")
        .agg(F.min(score))
    )
    return dict(thresholds.collect())


def _encoding_struct(name: str, alphabet: str) -> Column:
    classes = [re.findall(pattern, alphabet) for pattern in _CHAR_CLASSES]
    centred = {
        symbol: i - (len(chars) - 1) / 2
        for chars in classes
        for i, symbol in enumerate(chars)
    }
    class_probs = [len(chars) / len(alphabet) for chars in classes]
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit([centred[symbol] for symbol in alphabet]).alias("centred"),
        lit(sum(value**2 for value in centred.values()) / len(alphabet)).alias(
            "variance"
        ),
        lit(1 - p_same_pair).alias("change_chance"),
        lit(p_same_triple - p_same_pair**2).alias("change_covariance"),
    )


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _normal_tail(z_score: Column) -> Column:
    """Return P(Z > z_score) to within 0.3%, using the Börjesson-Sundberg approximation."""

    def survival_function(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, survival_function)
