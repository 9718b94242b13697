"""Tests that compare nearest-neighbour search with brute-force pairwise distances."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallyloom.images.pixels import COLORS, count_image_colors
from tallyloom.images.similarity import find_similar_images
from tallyloom.operators.neighbours import _PartitionTree, nearest_neighbours
from tallyloom.plans import images
from tallyloom.plans.images_sql import IMAGE_COLOR_HISTOGRAM
from tallyloom.sources.tables import read_bitmaps
from tests.compare import assert_same_rows, run_sql
from tests.rows import write_tables


@pytest.mark.parametrize(
    "max_sample", [60, 10_000], ids=["overfull cells", "whole sample"]
)
def test_nearest_neighbours_are_exact_with_tied_distances(spark, configure, max_sample):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    points = np.random.default_rng(0).geometric(0.15, (1500, 3)).astype(float)
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * len(points)
    )
    expected = [
        (point_id, int(neighbour_id), float(distances[point_id, neighbour_id]), rank)
        for point_id, nearest_ids in enumerate(
            distances.argsort(axis=1, stable=True)[:, :4]
        )
        for rank, neighbour_id in enumerate(nearest_ids, 1)
    ]
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, point array<double>"
    )
    assert_same_rows(
        nearest_neighbours(points_df, 4, 30, max_sample).collect(), expected
    )


def test_partition_tree_prunes_most_cells():
    points = np.random.default_rng(0).dirichlet(np.ones(4), 100_000)
    radii = np.sort(np.linalg.norm(points[:100, None] - points, axis=2))[:, 5]
    tree = _PartitionTree.fit(points, 500)
    assert (
        len(tree.offsets) == 256
        and len(tree.cells_within(points[:100], radii)[0]) < 300
    )


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir", "empty_dir"])
def test_similar_image_distances_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    histograms = defaultdict(lambda: np.zeros(len(COLORS)))
    for origin, color, pixel_count in run_sql(
        IMAGE_COLOR_HISTOGRAM, data_dir
    ).fetchall():
        if color in COLORS:
            histograms[origin][COLORS.index(color)] = pixel_count

    def distance(*origins):
        return math.dist(
            *(histograms[origin] / histograms[origin].sum() for origin in origins)
        )

    actual = find_similar_images(
        count_image_colors(read_bitmaps(spark, data_dir)), cell_points=16
    ).collect()
    expected = [
        (origin, *rank_and_distance)
        for origin in histograms
        for rank_and_distance in enumerate(
            sorted(distance(origin, other) for other in histograms)[1:6], 1
        )
    ]
    assert_same_rows([(row.origin, row.pos, row.distance) for row in actual], expected)
    assert all(
        row.distance == pytest.approx(distance(row.origin, row.neighbour))
        for row in actual
    )
    assert len({row[::2] for row in actual if row.origin != row.neighbour}) == len(
        actual
    )


def test_similar_images_handles_thousands_of_duplicate_profiles(spark, tmp_path):
    red, blue = b"\0\0\xff\xff", b"\xff\0\0\xff"
    pixels_by_name = {f"red{i:04}": red * (1 + i % 3) for i in range(3000)}
    pixels_by_name |= {"blue": blue, "clear": bytes(4)}
    bitmaps = [
        dict(origin=name, n_channels=4, pixel_data=data)
        for name, data in pixels_by_name.items()
    ]
    result_df = images.similar_images(
        spark, write_tables(tmp_path, image_bitmaps=bitmaps), 2
    )
    assert result_df.count() == 2 * 3001
    assert sorted(
        result_df.filter("origin in ('blue', 'red0001', 'red2999')").collect()
    ) == [
        ("blue", 1, "red0000", 2**0.5),
        ("blue", 2, "red0001", 2**0.5),
        ("red0001", 1, "red0000", 0.0),
        ("red0001", 2, "red0002", 0.0),
        ("red2999", 1, "red0000", 0.0),
        ("red2999", 2, "red0001", 0.0),
    ]
