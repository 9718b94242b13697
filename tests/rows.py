"""Builders for small test inputs. All teams, people and figures in the tests are fictional."""

import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.sensors.readings import MEASURES
from tallyloom.sources.schemas import SCHEMAS

GOAL_TAGS = ["Goal", "Accurate"]
_PNG_COLOR_TYPES = {1: 0, 3: 2, 4: 6}


def event(event_id, **overrides):
    """Build a match event, by default an accurate pass by home team A against B."""
    return {
        "event_id": event_id,
        "match_id": 1,
        "competition": "League",
        "season": "2017-2018",
        "home_team": "A",
        "away_team": "B",
        "event_type": "Pass",
        "event_team": "A",
        "event_player_id": 1,
        "event_period": "1H",
        "event_time": 0.0,
        "tags": ["Accurate"],
        **overrides,
    }


def goal(event_id, **overrides):
    """Build the scorer's shot event for a goal."""
    return event(event_id, **{"event_type": "Shot", "tags": GOAL_TAGS, **overrides})


def side(team, lineup, bench=(), substitutions=()):
    """Build one team's match sheet data; ``substitutions`` holds (player in, player out, minute)."""
    field_names = ("player_in", "player_out", "sub_minute")
    substitution_fields = {
        f"substitution{number}": substitution and dict(zip(field_names, substitution))
        for number, substitution in enumerate(substitutions, 1)
    }
    return {"team": team, "lineup": lineup, "bench": bench, **substitution_fields}


def make_match_sheet(match_id, home, away, **overrides):
    """Build the match sheet row for a played match."""
    return {
        "match_id": match_id,
        "competition": "League",
        "season": "2017-2018",
        "match_status": "Played",
        "home_team_data": home,
        "away_team_data": away,
        **overrides,
    }


def reading(unix_time, site_id=1, **measures):
    """Build a sensor reading with every measure defaulting to 1.0."""
    return {
        "site_id": site_id,
        "unix_time": unix_time,
        **dict.fromkeys(MEASURES, 1.0),
        **measures,
    }


def png(pixel_data, width, channels=4):
    """Encode greyscale, BGR or BGRA pixel data as PNG bytes."""
    samples = bytearray(pixel_data)
    if channels >= 3:
        samples[0::channels], samples[2::channels] = (
            samples[2::channels],
            samples[0::channels],
        )
    stride = width * channels
    scanlines = [
        b"\0" + samples[start : start + stride]
        for start in range(0, len(samples), stride)
    ]
    header = struct.pack(
        ">IIBBBBB", width, len(scanlines), 8, _PNG_COLOR_TYPES[channels], 0, 0, 0
    )
    chunks = [b"IHDR" + header, b"IDAT" + zlib.compress(b"".join(scanlines)), b"IEND"]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named input table's schema; missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)
