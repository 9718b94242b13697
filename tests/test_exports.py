"""Tests for schema inference on delimited and JSON Lines files, using synthetic records.

Malformed records are intentional.
"""

import datetime
import gzip
import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyloom.plans import exports, sales
from tallyloom.sales.parsing import HEADER
from tallyloom.sources.delimited import DelimitedFiles, read_delimited
from tallyloom.sources.json_lines import JsonLines
from tallyloom.sources.lines import read_numbered_lines
from tests.compare import assert_same_rows
from tests.rows import make_df
from tests.test_scaling import TINY_SKEW_LIMITS

RELEASE_DATE = datetime.date(2010, 5, 1)
RELEASE_LINE = "Quest|Box|Sports|Acme|2010-05-01|2|1|2|4|9"


def write_files(folder, files):
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        content = "\n".join(lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


@pytest.mark.parametrize("separator", [",", "\t", "\\", "]", "§"])
def test_supports_any_separator_character(spark, tmp_path, separator):
    lines = [
        line.replace("|", separator)
        for line in (HEADER, RELEASE_LINE.replace("Acme", '"A|B"'))
    ]
    write_files(tmp_path / "game_sales", {"all.txt": lines})
    for header in (lines[0], separator):
        top_publisher_df = sales.sales_top_publisher(
            spark, str(tmp_path), header=header
        )
        assert top_publisher_df.collect() == [(f"A{separator}B", 2.0)]


def test_large_file_is_split_across_tasks_with_skew_join(
    spark, tmp_path, configure, capsys
):
    files = {f"{i}.csv": ["b;a", f"{i};1"] for i in range(20)}
    files["large.csv"] = [*[""] * 30_000, "a;b", *(f"1;{i}" for i in range(20_000))]
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure(TINY_SKEW_LIMITS)
    records_df = read_delimited(
        spark, write_files(tmp_path, files), ";", {"a": "bigint", "c": "int"}
    )
    assert records_df.collect() == [(1, None)] * 20_020
    records_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_headerless_files_exceed_column_limit(spark, tmp_path):
    folder = write_files(tmp_path, {str(i): [f"{i},x"] for i in range(9)})
    with pytest.raises(ValueError, match="over 5 columns"):
        DelimitedFiles(read_numbered_lines(spark, folder), ",").inferred_types(
            max_columns=5
        )


def parse_json_objects(lines):
    def reject_constant(constant):
        raise ValueError(constant)

    for line in lines:
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def expected_structure_report(lines):
    """Yield the expected structure report rows by recursively traversing every JSON object."""
    values_by_path = defaultdict(list)

    def walk(container, path, record_index):
        members = (
            container.items()
            if isinstance(container, dict)
            else (("*", item) for item in container)
        )
        for name, value in members:
            values_by_path[f"{path}/{name}"] += (
                [] if value is None else [(record_index, value)]
            )
            if isinstance(value, (dict, list)):
                walk(value, f"{path}/{name}", record_index)

    for record_index, record in enumerate(parse_json_objects(lines)):
        walk(record, "", record_index)
    type_checks = {
        "null": lambda value: False,
        "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "double": lambda value: type(value) in (int, float),
        "boolean": lambda value: type(value) is bool,
        "string": lambda value: type(value) is str,
        "array": lambda value: type(value) is list,
        "object": lambda value: type(value) is dict,
        "mixed": lambda value: True,
    }
    for path, entries in values_by_path.items():
        inferred_type = next(
            dtype
            for dtype, check in type_checks.items()
            if all(check(value) for _, value in entries)
        )
        distinct_strings = {value for _, value in entries if type(value) is str}
        yield path, inferred_type, len(entries), len(
            {index for index, _ in entries}
        ), len(distinct_strings)


def random_json_value(rng, depth):
    scalars = [
        None,
        True,
        0,
        -(2**63),
        2**63,
        1.0,
        1e30,
        "",
        "1",
        "2010-05-01",
        'é"\\\n😀',
    ]
    size = rng.randrange(3)
    shape = rng.randrange(3) if depth else 0
    children = (random_json_value(rng, depth - 1) for _ in range(size))
    if shape == 0:
        return rng.choice(scalars)
    keys = rng.sample(["a", "b.c", "é `", ""], size)
    return list(children) if shape == 1 else dict(zip(keys, children))


def make_json_lines(spark, lines):
    return JsonLines(
        make_df(spark, "image_meta_lines", ({"line_text": line} for line in lines))
    )


def without_nulls(value):
    if isinstance(value, dict):
        return {
            key: without_nulls(child)
            for key, child in value.items()
            if child is not None
        }
    return list(map(without_nulls, value)) if isinstance(value, list) else value


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir", "empty_dir"])
def test_metadata_structure_report_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = pq.read_table(f"{data_dir}/image_meta_lines.parquet")[
        "line_text"
    ].to_pylist()
    assert_same_rows(
        exports.jsonl_export_load(spark, data_dir).collect(),
        expected_structure_report(lines),
    )


def test_random_json_is_profiled_and_round_trips_losslessly(spark):
    rng = random.Random(0)
    records = [
        {"n": n, f"m{rng.randrange(150)}": random_json_value(rng, 3)}
        for n in range(400)
    ]
    lines = [json.dumps(record, ensure_ascii=record["n"] % 2) for record in records]
    export = make_json_lines(spark, lines)
    assert_same_rows(export.structure().collect(), expected_structure_report(lines))
    assert len({dtype for _, dtype, *_ in expected_structure_report(lines)}) == 8
    for max_members in (2000, 200):
        rows = (
            export.table(max_members)
            .orderBy("n")
            .selectExpr("to_json(struct(*))")
            .collect()
        )
        assert [without_nulls(json.loads(row[0])) for row in rows] == without_nulls(
            records
        )
    assert export.table(max_members=9).dtypes == [("record", "variant")]
