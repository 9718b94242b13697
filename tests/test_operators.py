"""Compare the generic operators with brute-force results on their small- and large-input paths."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyloom.operators.components import connected_components
from tallyloom.operators.counting import count_distinct_ids, id_bitmaps
from tallyloom.operators.joins import null_safe_join, split_by_group_size
from tallyloom.operators.least_squares import least_squares_by_group
from tallyloom.operators.ordered import OrderedGroups, nulls_last
from tallyloom.operators.pagerank import pagerank
from tallyloom.operators.ranking import rank_in_group, top_n_per_group, top_n
from tallyloom.operators.ridge import ConvergenceError, fit_ridge
from tallyloom.sources.scratch import scratch_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.workloads import collect_shuffle_metrics


def test_count_distinct_ids_handles_any_magnitude_and_sign(spark):
    rng = random.Random(3)
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        63,
        64,
        2**63 - 1,
        *rng.choices(range(500), k=900),
    ]
    rows = [(n, [None, "a", "b"][n % 3], [True, False, None][n % 7 % 3]) for n in ids]
    df = spark.createDataFrame(rows, "id long, key string, flag boolean")
    counts = count_distinct_ids(
        df, "id", ["key"], {"all": lit(True), "flagged": col("flag")}
    )
    totals = Counter(key for _, key, _ in set(rows))
    flagged = Counter(key for _, key, flag in set(rows) if flag)
    assert_same_rows(
        counts.collect(), [(key, totals[key], flagged[key]) for key in totals]
    )


def test_id_bitmaps_compress_adjacent_ids_and_uncounted_rows(spark):
    df = spark.range(6400).withColumn("key", lit(1))
    assert id_bitmaps(df, "id", ["key"], {"all": lit(True)}).count() == 100
    assert id_bitmaps(df, "id", ["key"], {"first": col("id") == 0}).count() == 2


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame(
        [(None, 1), ("a", None), ("a", 1)], "first string, second int"
    )
    right = spark.createDataFrame(
        [(None, 1, "x"), ("a", None, "y")], [*left.columns, "fact"]
    )
    joined = null_safe_join(left, right, ["first", "second"], "left")
    assert_same_rows(
        joined.collect(), [(None, 1, "x"), ("a", None, "y"), ("a", 1, None)]
    )


def test_split_by_group_size_preserves_all_rows(spark):
    df = spark.createDataFrame([(None,)] * 3 + [("a",)] * 2, "key string")
    small, large = split_by_group_size(df, ["key"], 2)
    assert (small.collect(), large.collect()) == ([("a",)] * 2, [(None,)] * 3)
    assert split_by_group_size(df, ["key"], 3)[1] is None


def test_rankings_break_ties_by_name(spark):
    scores = [
        ("x", "b", 5),
        ("x", None, 5),
        ("x", "a", 5),
        ("x", "c", 9),
        (None, "d", 1),
    ]
    df = spark.createDataFrame(scores, "key string, name string, score int")
    ranked = rank_in_group(df, ["key"], [col("score")], "name").select("name", "pos")
    assert dict(ranked.collect()) == {"c": 1, "a": 2, "b": 3, None: 4, "d": 1}
    order = [desc("score"), asc_nulls_last("name")]
    assert {
        row.name for row in top_n_per_group(df, ["key"], order, 2).collect()
    } == set("cad")
    assert top_n(df, order, 2).select("pos", "name").collect() == [(1, "c"), (2, "a")]


def test_large_fully_tied_group_is_ranked_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_000).withColumn("key", col("id") >= 39_990)
    ranked = rank_in_group(df, ["key"], [col("id") * 0], "id")
    in_order = ranked.filter(col("pos") == col("id") % 39_990 + 1)
    rows_per_task = Counter(in_order.select(spark_partition_id()).collect())
    assert rows_per_task.total() == 40_000 and max(rows_per_task.values()) < 10_000


@pytest.mark.parametrize(
    "layout", ["whole groups", "sampled cuts", "given slices", "row by row"]
)
def test_ordered_groups_match_brute_force_for_any_slicing(spark, layout):
    rng = random.Random(5)
    times = [None, math.nan, -1.0, 7.0, 7.0, 7.0, 7.0, 9.5]
    keys = [rng.choice([None, "hot", "hot", f"cold {n % 40}"]) for n in range(1500)]
    rows = [
        (key, rng.choice(times), n, rng.randint(0, 9)) for n, key in enumerate(keys)
    ]
    df = spark.createDataFrame(rows + rows[:1] * 700, ["key", "time", "id", "value"])
    order = [*nulls_last("time"), "id"]
    if layout in ("given slices", "row by row"):
        slice_key = struct(*(order if layout == "row by row" else order[:2]))
        groups = OrderedGroups.sliced(df.distinct(), ["key"], order, slice_key)
    else:
        max_group_rows = {"whole groups": 10_000, "sampled cuts": 200}[layout]
        groups = OrderedGroups.balanced(df, ["key"], order, max_group_rows)
    value = col("value")
    actual = (
        groups.with_previous(last_nine=when(value == 9, col("id")))
        .with_running_totals(so_far=value)
        .with_totals(total=value)
        .to_frame()
    )

    expected = []
    rows.sort(key=lambda row: (str(row[0]), row[1] is None, str(row[1]), row[2]))
    for _, members in groupby(rows, lambda row: row[0]):
        members, last_nine, running_total = list(members), None, 0
        for row in members:
            running_total += row[3]
            expected.append(
                (*row, last_nine, running_total, sum(member[3] for member in members))
            )
            last_nine = row[2] if row[3] == 9 else last_nine
    assert_same_rows(actual.collect(), expected)


def test_skewed_group_with_equal_times_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_000).withColumns({"key": lit(1), "time": lit(0.0)})
    groups = OrderedGroups.balanced(df, ["key"], ["time", "id"], max_group_rows=1000)
    numbered = groups.with_running_totals(number=lit(1)).to_frame()
    in_order = numbered.filter(col("number") == col("id") + 1)
    rows_per_task = [
        row["count"] for row in in_order.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 40_000
    assert max(rows_per_task) < 10_000


@pytest.mark.parametrize("batch_rows", [10_000, 12])
def test_connected_components_of_long_chain_star_self_loop_and_pair(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    chain = random.Random(2).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = [*zip(chain, chain[1:]), *star, *star, (-1, -1), (2**60, 2**60 + 1)]
    graph = spark.createDataFrame(edges, "source long, target long")
    labels = connected_components(graph, chunk_batches=1)
    members = defaultdict(list)
    for node, component in labels.collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        brute_force.components(edges)
    )


@pytest.mark.parametrize("max_task_edges", [1000, 3])
def test_pagerank_with_dangling_nodes_and_null_key(spark, max_task_edges):
    graphs = {
        "pair": [(1, 2, 1)],
        "cycle": [(1, 2, 4), (2, 1, 1), (3, 1, 1)],
        None: [
            (1, 2, 3),
            (2, 1, 1),
            (1, 3, 9),
            (2, 2**60, 20),
            (3, 2**60, 1),
            (5, 1, 2),
        ],
    }
    edges = spark.createDataFrame(
        [(key, *edge) for key, graph in graphs.items() for edge in graph],
        "key string, source long, target long, weight long",
    )
    with mock.patch(
        "tallyloom.operators.pagerank.scratch_table", wraps=scratch_table
    ) as scratch_spy:
        scores = pagerank(edges, ["key"], max_task_edges=max_task_edges)
    assert scratch_spy.call_count <= 14
    expected = [
        (key, *s) for key, graph in graphs.items() for s in brute_force.pagerank(graph)
    ]
    assert_same_rows(scores.collect(), expected)


@pytest.mark.parametrize(
    "cluster, block_terms",
    [(None, 1000), ("key", 100_000), ("key", 480), ("feature", 100_000)],
    ids=["no clusters", "whole clusters", "a hot feature", "useless clusters"],
)
def test_ridge_matches_normal_equations(spark, cluster, block_terms):
    rng = random.Random(4)
    problems = defaultdict(list)
    for observation in range(70):
        target = rng.uniform(-1, 1)
        for feature in ["everywhere", *rng.sample("abcdefg", 2)]:
            term = (observation, target, feature, rng.choice([-1.0, 1.0, 0.5]))
            problems["small" if observation < 5 else None].append(term)
    problems["nothing to learn"].append((99, 0.0, "a", 1.0))
    terms = spark.createDataFrame(
        [(key, *term) for key, problem in problems.items() for term in problem],
        "key string, observation long, target double, feature string, value double",
    )
    block_options = {"cluster": cluster and col(cluster), "block_terms": block_terms}
    fitted = fit_ridge(terms, ["key", "feature"], 3.0, 1e-10, **block_options)
    expected = [
        (key, *c) for key in problems for c in brute_force.ridge(problems[key], 3)
    ]
    assert_same_rows(fitted.collect(), expected)


def test_ridge_converges_in_one_iteration_unless_clusters_are_split(spark):
    chain = [
        (i, i % 3 - 0.5, i + offset, 1.0 - 2 * offset)
        for i in range(60)
        for offset in (0, 1)
    ]
    terms = spark.createDataFrame(
        chain, "observation long, target double, id long, value double"
    )
    expected = list(brute_force.ridge(chain, 20))
    single_cluster = lit(0)
    assert_same_rows(
        fit_ridge(terms, ["id"], 20.0, 1e-11, 1, single_cluster).collect(), expected
    )
    with pytest.raises(ConvergenceError):
        fit_ridge(terms, ["id"], 20.0, 1e-11, 1, single_cluster, block_terms=32)
    split_fit = fit_ridge(
        terms, ["id"], 20.0, 1e-11, 12, single_cluster, block_terms=32
    )
    assert_same_rows(split_fit.collect(), expected)


@pytest.mark.parametrize("max_broadcast_fits", [100, 0])
def test_least_squares_fits_each_group_and_is_null_when_rank_deficient(
    spark, max_broadcast_fits
):
    rng = np.random.default_rng(6)
    full_rank = rng.normal([1e6, 0, 50], [1, 1e-3, 10], (200, 3))
    groups = {
        "sound": full_rank,
        None: full_rank[:3],
        "too few": full_rank[:2],
        "constant": [(0.1, b, y) for _, b, y in full_rank],
        "collinear": [(b, 3 * b + 1, y) for _, b, y in full_rank],
    }
    df = spark.createDataFrame(
        [(key, *map(float, row)) for key, group in groups.items() for row in group],
        "key string, a double, b double, y double",
    )
    fits = least_squares_by_group(
        df, ["key"], ["a", "b"], "y", max_broadcast_fits
    ).collect()
    assert len(fits) == len(groups)
    for key, count, *fit in fits:
        assert count == len(groups[key])
        if key in ("sound", None):
            assert fit == pytest.approx(
                brute_force.fit_least_squares(groups[key]), rel=1e-6, abs=1e-6
            )
        else:
            assert fit == [None] * 4


def test_solvers_reject_invalid_parameters(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(spark.range(1), ["id"], damping=1)
    with pytest.raises(ValueError, match="penalty"):
        fit_ridge(spark.range(1), ["id"], penalty=0, tolerance=1e-3)


def test_ridge_iterations_do_not_shuffle_terms(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    ring = [(i, i % 5 - 1.0, (i + j) % 6, 1.0 + j) for i in range(3000) for j in (0, 1)]
    terms = spark.createDataFrame(
        ring, "observation long, target double, id long, value double"
    )
    fitted, stages = collect_shuffle_metrics(
        spark,
        lambda: fit_ridge(terms, ["id"], 20.0, 1e-10, cluster=col("id") % 2).collect(),
    )
    assert_same_rows(fitted, list(brute_force.ridge(ring, 20)))
    assert sum(stage.rows_written >= len(ring) for stage in stages) <= 3
