"""Tests for colour classification, PNG folder reads and image queries with no SQL equivalent."""

import json
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import reverse

from tallyloom.images import pixels, questions
from tallyloom.images.clusters import cluster_palettes
from tallyloom.plans import images, images_sql, streams
from tallyloom.sources import filesystem
from tallyloom.sources.decoding import decode_images
from tallyloom.sources.png import resolve_png_folder
from tallyloom.sources.tables import read_bitmaps
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import make_df, png, write_tables

RGBA_BYTES = bytes(range(24))
# Synthetic files; the last three are intentionally corrupt.
PNG_FILES = {
    "rgba.png": png(RGBA_BYTES, 3),
    "same content +%41.png": png(RGBA_BYTES, 3),
    "rgb.png": png(RGBA_BYTES, 2, channels=3),
    "grey.png": png(RGBA_BYTES, 24, channels=1),
    "no end marker.png": png(RGBA_BYTES, 1)[:-12],
    "cut.png": png(RGBA_BYTES, 3)[:50],
    "empty.png": b"",
    "text.png": b"not an image",
}


def bitmaps(spark, **hex_pixels):
    rows = [
        {"origin": origin, "n_channels": 4, "pixel_data": bytes.fromhex(data)}
        for origin, data in hex_pixels.items()
    ]
    return make_df(spark, "image_bitmaps", rows)


def test_bgra_byte_order_and_alpha_and_level_thresholds(spark):
    expected = {
        **{
            "0000FFFF": "Red",
            "FF0000FF": "Blue",
            "00FF00FF": "Green",
            "00FFFFFF": "Yellow",
        },
        **{"0080FFFF": "Orange", "8000FFFF": "Pink", "FF00FFFF": "Purple"},
        **{"0000FF7F": "None", "0000FF80": "Red"},
        **{
            "545454FF": "Black",
            "555555FF": "Gray",
            "A9A9A9FF": "Gray",
            "AAAAAAFF": "White",
        },
    }
    counts_df = pixels.count_image_colors(
        bitmaps(spark, **{pixel: pixel for pixel in expected})
    )
    assert (
        dict(
            pixels.build_color_histogram(counts_df).select("origin", "color").collect()
        )
        == expected
    )


def test_every_palette_cell_maps_to_expected_color(spark):
    # Map each colour name to its quantised RGB levels, one digit per channel.
    cells_by_color = {
        "Black": "000",
        "Blue": "001 002 012 022 122",
        "Green": "010 011 020 021 110 120 121",
        "Red": "100 200",
        "Purple": "101 102 112 202",
        "Gray": "111",
        "Pink": "201 212",
        "Orange": "210 211",
        "Yellow": "220 221",
        "White": "222",
    }
    level_to_hex = str.maketrans({"0": "20", "1": "80", "2": "E0"})
    expected = {
        cell: color for color, cells in cells_by_color.items() for cell in cells.split()
    }
    bitmaps_df = bitmaps(
        spark, **{cell: cell[::-1].translate(level_to_hex) + "FF" for cell in expected}
    )
    result_df = pixels.build_color_histogram(
        pixels.count_image_colors(bitmaps_df)
    ).select("origin", "color")
    assert len(expected) == 27 and dict(result_df.collect()) == expected


def test_rejects_unknown_color(spark):
    with pytest.raises(ValueError, match="Unknown colour 'Teal'"):
        questions.get_top_images_by_color(spark.range(1), "Teal")


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_png_queries_match_sql_on_equivalent_bitmaps(spark, request, tmp_path, tables):
    source_dir = request.getfixturevalue(tables)
    pixels_by_name = {
        row["origin"].rpartition("/")[2]: row["pixel_data"]
        for row in pq.read_table(f"{source_dir}/image_bitmaps.parquet").to_pylist()
        if row["n_channels"] == 4
        and row["pixel_data"]
        and len(row["pixel_data"]) % 4 == 0
    }
    data_dir = write_tables(
        tmp_path,
        image_bitmaps=[
            {"origin": n, "n_channels": 4, "pixel_data": d}
            for n, d in pixels_by_name.items()
        ],
        image_files=[
            {"file_name": n, "file_bytes": png(d, len(d) // 4)}
            for n, d in pixels_by_name.items()
        ],
        image_meta_lines=pq.read_table(
            f"{source_dir}/image_meta_lines.parquet"
        ).to_pylist(),
    )
    report_df = images.image_color_report(spark, data_dir)
    assert report_df.select("question").distinct().count() == 5
    assert_matches_sql(report_df, images_sql.BITMAP_COLOR_REPORT, data_dir)
    streamed_df = streams.stream_image_colors(spark, data_dir).withColumnRenamed(
        "file_name", "origin"
    )
    assert_matches_sql(streamed_df, images_sql.IMAGE_COLOR_HISTOGRAM, data_dir)


def test_png_queries_handle_empty_input(spark, empty_dir):
    assert images.image_folder_load(spark, empty_dir).isEmpty()
    assert streams.stream_image_colors(spark, empty_dir).isEmpty()
    report = images.image_color_report(spark, empty_dir).collect()
    assert report == [("blue_yellow_black", 1, None, None, None, 0.0)]


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir", "empty_dir"])
def test_finds_all_frequent_shades_within_error_bound(
    spark, request, configure, tables
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    data_dir = request.getfixturevalue(tables)
    exact_counts = dict(run_sql(images_sql.EXACT_SHADE_COUNTS, data_dir).fetchall())
    total = sum(exact_counts.values())
    actual = images.approx_frequent_pixels(spark, data_dir).collect()
    assert {row.shade_hex for row in actual} >= {
        s for s, n in exact_counts.items() if n >= total / 100
    }
    for shade, estimate, visible_pixels in actual:
        assert visible_pixels == total
        assert (
            0.009 * total <= estimate <= exact_counts[shade] <= estimate + 0.001 * total
        )


def test_palette_clusters_are_compact_and_deterministic(spark, sample_dir):
    histogram = run_sql(images_sql.IMAGE_COLOR_HISTOGRAM, sample_dir).df()
    counts = (
        histogram[histogram.color != "None"]
        .pivot(index="origin", columns="color")
        .fillna(0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clustered_df = images.image_palette_clusters(spark, sample_dir)
    actual = clustered_df.toPandas().set_index("origin").sort_index()
    assert actual.index.tolist() == profiles.index.tolist()

    centroids = profiles.groupby(actual.cluster_id).mean()
    assert centroids.index.tolist() == list(range(8))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.distance.to_numpy() == pytest.approx(
        np.choose(actual.cluster_id, distances.T)
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    repartitioned_df = read_bitmaps(spark, sample_dir).repartition(3, reverse("origin"))
    assert_same_rows(
        cluster_palettes(pixels.count_image_colors(repartitioned_df)).collect(),
        clustered_df.collect(),
    )


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    bitmaps_df = bitmaps(spark, red="0000FFFF", redder="0000FFFF" * 2, clear="00000000")
    actual = cluster_palettes(pixels.count_image_colors(bitmaps_df)).collect()
    assert_same_rows(actual, [("red", 0, 0.0), ("redder", 0, 0.0)])
    assert cluster_palettes(pixels.count_image_colors(bitmaps(spark))).isEmpty()


def write_png_files(folder, form, files):
    if form == "table":
        rows = [
            {"file_name": name, "file_bytes": content}
            for name, content in files.items()
        ]
        return write_tables(folder, image_files=rows)
    for name, content in files.items():
        (folder / "images" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "images" / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("form", ["folder", "table"])
def test_reads_any_valid_file_name_with_small_batch_size(spark, tmp_path, form):
    names = [
        "a+" * 100,
        "значок " * 17,
        "_a",
        ".b",
        "c:d",
        "[e]*",
        "%41",
        "plain",
        "_metadata",
    ]
    files = {f"{name}.png": png(RGBA_BYTES, 3) for name in names}
    folder = resolve_png_folder(spark, write_png_files(tmp_path / "ä b", form, files))
    for df in (folder.files(), folder.read(files_per_read=2)):
        assert sorted(row.file_name for row in df.collect()) == sorted(files)


@pytest.mark.parametrize("form", ["folder", "table"])
def test_job_count_is_constant_and_paths_are_not_collected_to_driver(
    spark, tmp_path, form
):
    scheduler = spark._jsc.sc().dagScheduler()

    def count_jobs(num_files):
        files = {f"{i}.png": png(RGBA_BYTES, 3) for i in range(num_files)}
        folder = resolve_png_folder(
            spark, write_png_files(tmp_path / str(num_files), form, files)
        )
        jobs_before = scheduler.numTotalJobs()
        with (
            mock.patch.object(
                type(spark.range(0)), "toLocalIterator", side_effect=AssertionError
            ),
            mock.patch.object(type(spark.read), "load", side_effect=AssertionError),
        ):
            rows = folder.read(files_per_read=2).collect()
        assert sorted(row.file_path for row in rows) == sorted(files)
        return scheduler.numTotalJobs() - jobs_before

    assert count_jobs(2) == count_jobs(41)


def test_decoding_matches_spark_image_source_across_formats(spark, tmp_path):
    noise = np.random.default_rng(0).bytes(4 * 800 * 800)
    data_dir = write_png_files(
        tmp_path, "folder", PNG_FILES | {"large.png": png(noise, 800)}
    )
    # Java BufferedImage types: 1 is RGB, 11 is 16-bit greyscale, 12 is 1-bit and 13 is indexed.
    formats = [
        (11, "png"),
        (12, "png"),
        (13, "png"),
        (13, "gif"),
        (1, "jpg"),
        (1, "bmp"),
    ]
    for image_type, extension in formats:
        image = spark._jvm.java.awt.image.BufferedImage(3, 2, image_type)
        image.setRGB(1, 1, -12345)
        file = spark._jvm.java.io.File(f"{data_dir}/images/{image_type}.{extension}")
        assert spark._jvm.javax.imageio.ImageIO.write(image, extension, file)
    source_df = spark.read.format("image").load(f"{data_dir}/images", dropInvalid=True)
    expected = source_df.select("image.*").drop("origin").collect()
    actual = (
        resolve_png_folder(spark, data_dir)
        .read()
        .drop("file_name", "file_path")
        .collect()
    )
    assert len(actual) == 12 and sorted(actual) == sorted(expected)


def test_ignores_temp_files_left_by_unpacking(spark, tmp_path):
    data_dir = write_png_files(tmp_path / "in", "table", {"a.png": png(RGBA_BYTES, 3)})
    folder = resolve_png_folder(spark, data_dir, unpack_to=f"{tmp_path}/files")
    (next(tmp_path.glob("files/part-*")) / "_draft-0").write_bytes(png(RGBA_BYTES, 3))
    assert [row.file_path for row in folder.read().collect()] == ["a.png"]


def test_path_without_scheme_uses_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.icons.link./out", tmp_path.as_uri())
    original_fs = hadoop_conf.get("fs.defaultFS")
    try:
        hadoop_conf.set("fs.defaultFS", "viewfs://icons")
        assert filesystem.qualify_path(spark, "/out/a b") == "viewfs://icons/out/a%20b"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


@pytest.mark.parametrize("form", ["folder", "table"])
def test_catalog_matches_hand_computed_rows(spark, tmp_path, form):
    red, blue = b"\0\0\xff\xff", b"\xff\0\0\xff"
    tied_png = png(red + blue + bytes(4), 3)
    transparent_png = png(bytes(8), 1)
    red_png = png(red, 1)
    files = {
        "a.b.png": tied_png,
        "a.b.gif": transparent_png,
        "cut.png": tied_png[:30],
        "x.png": red_png,
        "y": b"",
    }
    # Synthetic metadata.
    records = [
        {"code": "a.b", "annotation": "flag", "group": "signs"},
        {"code": "cut", "group": "signs"},
        {"code": "X"},
        {"image_key": "x"},
    ]
    data_dir = write_png_files(tmp_path, form, files)
    write_tables(
        tmp_path,
        image_meta_lines=[{"line_text": json.dumps(record)} for record in records],
    )
    catalog_df = images.image_catalog_publish(spark, data_dir, key_member="code")
    assert [dtype for _, dtype in catalog_df.dtypes[5:]] == [
        "int",
        "int",
        "bigint",
        "string",
    ]
    assert_same_rows(
        catalog_df.collect(),
        [
            ("a.b", "a.b.png", "ok", "flag", "signs", 1, 3, 2, "Blue"),
            ("a.b", "a.b.gif", "ok", "flag", "signs", 2, 1, 0, None),
            ("cut", "cut.png", "broken", None, "signs", *[None] * 4),
            ("x", "x.png", "undescribed", None, None, 1, 1, 1, "Red"),
            ("y", "y", "broken", *[None] * 6),
            ("X", None, "no_file", *[None] * 6),
        ],
    )


def test_catalog_is_empty_for_empty_input(spark, empty_dir):
    assert images.image_catalog_publish(spark, empty_dir).isEmpty()


def test_decoding_rejects_unsupported_spark_version():
    with pytest.raises(RuntimeError, match="needs Spark 4.1, not 4.10"):
        decode_images(mock.Mock(version="4.10.0"), None)


def test_shade_counting_memory_does_not_grow_with_batch_size():
    def measure_peak_memory(num_images):
        image = bytes([1, 2, 3, 255]) * 300_000
        batch = pa.record_batch(
            {"n_channels": [4] * num_images, "pixel_data": [image] * num_images}
        )
        tracemalloc.start()
        try:
            [result] = pixels._count_frequent_shades(iter([batch]), 0.001)
            assert result.to_pydict() == {
                "shade": [None, 0x010203],
                "pixels": [num_images * 300_000] * 2,
            }
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(2) * 1.1 > measure_peak_memory(20)
