"""Test the as-of join against a brute-force nested-loop join."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, isnotnull, lit

from tallyloom.operators.as_of import DIRECTIONS, as_of_join
from tallyloom.sources.scratch import scratch_table
from tests.compare import assert_same_rows

RNG = random.Random(8)
KEYS = ["hot"] * 8 + ["a", "b", None]
LEFT_ROWS = [(RNG.choice(KEYS), RNG.randrange(-50, 400)) for _ in range(400)]
LEFT_ROWS += [
    ("hot", None),
    ("lonely", 3),
    ("far", -(2**63)),
    ("far", 0),
    *[("hot", 7)] * 2,
]
# The hot key has a long gap on the right side, so a match must carry across several time ranges.
RIGHT_TIMES = [*range(60), *range(330, 350)]
RIGHT_ROWS = [
    (RNG.choice(KEYS), RNG.choice(RIGHT_TIMES), RNG.randrange(3)) for _ in range(60)
]
RIGHT_ROWS += [("hot", None, 0), ("far", 2**63 - 1, 1), *[("a", 5, 2)] * 2]
CASES = list(
    product(DIRECTIONS, [(None, False, 10), (3, True, 10), (None, True, 10_000)])
)


def brute_force_as_of_join(direction, tolerance, strict):
    for key, time in LEFT_ROWS:
        key_matches = [
            row
            for row in RIGHT_ROWS
            if row[0] == key and None not in (key, time, row[1])
        ]
        allowed_signs = {"backward": {-1}, "forward": {1}, "nearest": {-1, 1}}[
            direction
        ]
        allowed_signs |= set() if strict else {0}
        candidates = [
            (abs(right_time - time), right_time, value)
            for _, right_time, value in key_matches
            if (right_time > time) - (right_time < time) in allowed_signs
            and abs(right_time - time) <= (tolerance or math.inf)
        ]
        yield key, time, *min(candidates, default=[None] * 3)[1:]


@pytest.fixture(scope="module")
def joined(spark):
    """Return a future of the joined rows for each case. Cases run concurrently to save time."""
    left_df = scratch_table(spark.createDataFrame(LEFT_ROWS, "key string, time long"))
    right_df = scratch_table(
        spark.createDataFrame(RIGHT_ROWS, "key string, since long, value int")
    )

    def run_join(direction, options):
        return as_of_join(
            left_df, right_df, ["key"], "time", "since", direction, *options
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_join, *case) for case in CASES}


@pytest.mark.parametrize("direction, options", CASES, ids=str)
def test_matches_brute_force_with_and_without_hot_key_splitting(
    joined, direction, options
):
    assert_same_rows(
        joined[direction, options].result(),
        brute_force_as_of_join(direction, *options[:2]),
    )


@pytest.mark.parametrize(
    "kind, times, tolerance",
    [
        ("double", ["0.25", "1", "1.01"], 0.75),
        ("date", ["2020-02-28", "2020-03-01", "2020-03-02"], 2),
        # DST starts at 02:00 in the session time zone, which affects timestamp but not timestamp_ntz.
        (
            "timestamp",
            ["2021-03-14 01:59:59.5", "2021-03-14 03:00:00", "2021-03-14 03:00:01"],
            0.5,
        ),
        (
            "timestamp_ntz",
            ["2021-03-14 01:59:59", "2021-03-14 02:00:00", "2021-03-14 03:00:00"],
            1,
        ),
    ],
)
def test_tolerance_applies_to_each_time_type_without_join_keys(
    spark, kind, times, tolerance
):
    left_df = spark.range(1, 3).withColumn(
        "time", lit(times)[col("id").cast("int")].cast(kind)
    )
    right_df = spark.range(1).select(lit(times[0]).cast(kind).alias("since"))
    joined_df = as_of_join(left_df, right_df, [], "time", "since", tolerance=tolerance)
    assert sorted(joined_df.select("id", isnotnull("since")).collect()) == [
        (1, True),
        (2, False),
    ]


def test_non_finite_times_and_empty_inputs_produce_no_matches(spark):
    left_df = spark.range(1).select(
        explode(lit([math.nan, math.inf, 1.0])).alias("time")
    )
    right_df = left_df.filter("time != 1").toDF("since")
    actual = as_of_join(left_df, right_df, [], "time", "since", "nearest").collect()
    assert [row.since for row in actual] == [None] * 3
    assert as_of_join(
        left_df.limit(0), right_df.limit(0), [], "time", "since"
    ).isEmpty()


def test_rejects_invalid_arguments(spark):
    left_df = spark.range(1)
    right_df = spark.range(1).toDF("since")
    with pytest.raises(ValueError, match="direction"):
        as_of_join(left_df, right_df, [], "id", "since", "sideways")
    with pytest.raises(ValueError, match="Both"):
        as_of_join(left_df, left_df, [], "id", "id")
    with pytest.raises(ValueError, match="string"):
        as_of_join(
            left_df, right_df.withColumn("since", lit("noon")), [], "id", "since"
        )
