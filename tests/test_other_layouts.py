"""Tests for exports with alternative column names, narrower types or a different header."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tallyloom.football.results import MATCH_KEYS
from tallyloom.plans import images, league, players, sales, sensors, streams
from tallyloom.sales.parsing import FIELDS
from tallyloom.sensors.readings import MEASURES
from tallyloom.sources.schemas import SchemaError
from tallyloom.sources.tables import conform_to_schema
from tests.rows import make_arrow_table, make_df, goal, reading, write_tables

POSITION_TYPE = "struct<x: int, y: int>"
EVENTS_SCHEMA = f"""
    competition string, season string, matchId int, eventId int, homeTeam string, awayTeam string,
    event string, subEvent string, eventTeam string, eventPlayerId int, eventPeriod string,
    eventTime double, tags array<string>, startPosition {POSITION_TYPE}, endPosition {POSITION_TYPE}
"""
SUBSTITUTION_TYPE = "struct<playerIn: int, playerOut: int, minute: int>"
TEAM_TYPE = f"""struct<
    team: string, coachId: int, lineup: array<int>, bench: array<int>,
    substitution1: {SUBSTITUTION_TYPE}, substitution2: {SUBSTITUTION_TYPE}, substitution3: {SUBSTITUTION_TYPE}
>"""
MATCH_SHEETS_SCHEMA = f"""
    matchId int, competition string, season string, roundId int, gameWeek int, date date,
    status string, homeTeamData {TEAM_TYPE}, awayTeamData {TEAM_TYPE}
"""
PLAYERS_SCHEMA = (
    "playerId int, firstName string, lastName string, birthArea string, role string"
)


def test_reads_camel_case_football_exports(spark, tmp_path):
    def write_table(table, schema, row):
        spark.createDataFrame([row], schema).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    shot = ("Shot", None, "A", 12, "2H", 2845.0, ["Goal", "Accurate"], (90, 50), None)
    home = ("A", 5, [1], [12], (12, 1, 60), None, None)
    write_table(
        "match_events", EVENTS_SCHEMA, ("League", "2017-2018", 1, 1, "A", "B", *shot)
    )
    write_table(
        "match_sheets",
        MATCH_SHEETS_SCHEMA,
        (1, "League", "2017-2018", 1, 1, None, "Played", home, None),
    )
    write_table("players", PLAYERS_SCHEMA, (12, "Ana", "Quo", "Nowhere", "Forward"))

    data_dir = str(tmp_path)
    expected = (1, "League", "2017-2018", "A", "B", 1, 0)
    assert league.match_results(spark, data_dir).collect() == [expected]
    assert streams.stream_match_scores(spark, data_dir).collect() == [(*expected, 0, 0)]
    leaders = players.most_minutes_by_role(spark, data_dir).collect()
    assert leaders == [("Forward", 12, "Ana Quo", "Nowhere", 33)]


def test_single_site_export_gets_default_site_id(spark, tmp_path):
    export = spark.createDataFrame([(1685566800, *[1.0] * 7)], ["time", *MEASURES])
    export.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    site_id, first_reading, _ = sensors.site_coverage(spark, str(tmp_path)).first()
    assert (site_id, str(first_reading)) == (0, "2023-06-01 00:00:00")


def test_table_in_declared_layout_gets_no_default_columns(spark):
    readings = make_df(spark, "sensor_readings", [reading(0)]).drop("site_id")
    with pytest.raises(SchemaError, match="site_id is missing"):
        conform_to_schema(readings, "sensor_readings", required=["site_id"])


def test_reads_sales_files_with_custom_header(spark, tmp_path):
    header = "total_sales|publisher|user score|na_sales|release_date"
    (tmp_path / "game_sales").mkdir()
    (tmp_path / "game_sales" / "all.csv").write_text(
        f"{header}\n2.5|Acme|9|1.5|2010-05-01\n"
    )
    report = sales.sales_publisher_report(spark, str(tmp_path), header=header)
    assert report.collect() == [("Acme", 1.5, 0, 2010, 1.5, 2.5)]


def write_sales_lines(directory, *lines):
    return write_tables(
        directory, game_sales_lines=[{"line_text": line} for line in lines]
    )


def test_reordered_sales_columns_require_explicit_header(spark, tmp_path):
    header = "|".join(reversed(FIELDS))
    data_dir = write_sales_lines(
        tmp_path, header, "9|4|2|1|2|2010-05-01|Acme|Sports|Box|Quest"
    )
    with pytest.raises(SparkRuntimeException, match="has the header total_sales"):
        sales.sales_top_publisher(spark, data_dir).collect()
    assert sales.sales_top_publisher(spark, data_dir, header=header).collect() == [
        ("Acme", 2.0)
    ]


@pytest.mark.parametrize("figure", ["1" + "0" * 20, "0." + "0" * 18 + "1"])
def test_value_exceeding_decimal_precision_is_not_treated_as_null(
    spark, tmp_path, figure
):
    data_dir = write_sales_lines(
        tmp_path, f"Quest|Box|Sports|Acme|2010-05-01|{figure}||||"
    )
    with pytest.raises(SparkRuntimeException, match="can't be summed exactly"):
        sales.sales_top_publisher(spark, data_dir).collect()
    assert sales.period_releases(spark, data_dir).first().na_sales == float(figure)


def test_query_requires_only_referenced_columns(spark, tmp_path):
    events = make_arrow_table("match_events", [goal(1)]).select(
        ["event_id", *MATCH_KEYS, "event_team", "tags"]
    )
    pq.write_table(events, tmp_path / "match_events.parquet")
    standings = league.league_table(spark, str(tmp_path), "League")
    assert standings.select("pos", "team", "pts").collect() == [
        (1, "A", 3),
        (2, "B", 0),
    ]
    with pytest.raises(AnalysisException, match="event_period"):
        players.match_lengths(spark, str(tmp_path))


def test_metadata_with_custom_key_member_and_spoofed_line_terminators(spark, tmp_path):
    # Synthetic metadata; every line except the first is intentionally invalid.
    lines = [
        '{"hex.code": "a", "annotation": "sun"}',
        '{"image_key": "b"}',
        '{"hex.code": "c"},{"hex.code": "end of line"}',
        '{"hex.code": "d"},{"group": "0"}]',
    ]
    data_dir = write_tables(
        tmp_path, image_meta_lines=[{"line_text": line} for line in lines]
    )
    records = images.metadata_records(spark, data_dir, key_member="hex.code")
    assert records.collect() == [("a", "sun", None)]
