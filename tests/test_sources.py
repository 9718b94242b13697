"""Tests for schema validation, persisted tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, lit, struct

from tallyloom.sources import changes, filesystem, scratch
from tallyloom.sources.changes import ChangeLog
from tallyloom.sources.folders import PartitionSpec
from tallyloom.sources.schemas import SchemaError, enforce_schema
from tests.compare import assert_same_rows
from tests.faults import SimulatedCrash, crash_during_write
from tests.rows import event, make_df


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "part string, value int")


def test_schema_error_lists_all_violations(spark):
    events = make_df(spark, "match_events", [event(1)]).drop("season")
    events = events.withColumns(
        {"tags": array(lit(1)), "end_position": col("end_position").dropFields("y")}
    )
    with pytest.raises(SchemaError) as exc_info:
        enforce_schema(events, "match_events", required=["season"])
    assert str(exc_info.value).split("; ") == [
        "match_events.season is missing",
        "match_events.tags[] is int, not string",
        "match_events.end_position.y is missing",
    ]


def test_enforce_schema_widens_numeric_types_and_keeps_extra_columns(spark):
    reordered_position = struct(lit(2).cast("short").alias("y"), lit(1).alias("x"))
    events = make_df(spark, "match_events", [event(1)]).withColumns(
        {"event_id": lit(7), "note": lit("kept"), "start_position": reordered_position}
    )
    conformed = enforce_schema(events, "match_events").select(
        "event_id", "note", "start_position"
    )
    assert conformed.dtypes[0] == ("event_id", "bigint")
    assert conformed.collect() == [(7, "kept", (1, 2))]


def corrupt_files(directory):
    """Corrupt every Parquet file under a directory so that reading any of them fails."""
    assert [file.write_bytes(b"spoilt") for file in directory.rglob("*.parquet")]


def create_change_log(spark, directory, *levels):
    return ChangeLog.create(
        pairs(spark), str(directory), ["part"], PartitionSpec(*levels)
    )


def test_partition_values_round_trip_and_can_be_upserted_independently(spark, tmp_path):
    values = [
        None,
        "",
        "~null",
        "007",
        "a/b=c%20",
        "A",
        "a",
        "É",
        "Ö",
        "x" * 400,
        "*",
        " ",
    ]
    table = create_change_log(spark, tmp_path, "part")
    updates = pairs(spark, ("", 0), ("É", 2), (None, 2))
    table.append(pairs(spark, *((value, 1) for value in values)), 0)
    table.append(updates, 1)
    expected = dict.fromkeys(values, 1) | dict(updates.collect())
    assert_same_rows(
        ChangeLog.open(spark, str(tmp_path)).read().collect(), expected.items()
    )
    assert_same_rows(table.read(before=1).collect(), [(value, 1) for value in values])
    corrupt_files(tmp_path / "generation=0" / "by_part=007")
    assert_same_rows(table.read(near=updates).collect(), updates.collect())


def test_change_log_tolerates_partial_writes_and_skips_old_generations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "_BATCHES_PER_GENERATION", 2)
    table = create_change_log(spark, tmp_path / "log")
    expected = {}
    for batch_id in range(5):
        updates = {None: -batch_id, str(batch_id): batch_id}
        with crash_during_write("log"), pytest.raises(SimulatedCrash):
            table.append(pairs(spark, *updates.items()), batch_id)
        assert expected.keys() <= dict(table.read().collect()).keys()
        table.append(pairs(spark, *updates.items()), batch_id)
        expected |= updates
    corrupt_files(tmp_path / "log" / "generation=0")
    assert_same_rows(table.read().collect(), expected.items())


def test_change_log_rejects_different_partition_spec(spark, tmp_path):
    assert create_change_log(spark, tmp_path, "part").read().collect() == []
    with pytest.raises(ValueError, match="another layout"):
        create_change_log(spark, tmp_path, "value")


def test_only_intermediate_scratch_tables_are_deleted(spark):
    def exists(table):
        return Path(table.inputFiles()[0].removeprefix("file://")).exists()

    preexisting = scratch.scratch_table(spark.range(1))
    with scratch.passing_tables(spark) as keep:
        intermediate = scratch.scratch_table(preexisting)
        result = keep(scratch.scratch_table(intermediate))
    assert [exists(table) for table in (preexisting, intermediate, result)] == [
        True,
        False,
        True,
    ]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    filesystem.create_text(spark, f"{tmp_path}/note", "ensimmäinen")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, f"{tmp_path}/note", "second")
    assert filesystem.read_text(spark, f"{tmp_path}/note") == "ensimmäinen"


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn", {}))
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(configured_session, "test").startswith(
        "hdfs:///shared/test-"
    )


def test_local_session_falls_back_to_temp_dir():
    assert Path(scratch.get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
