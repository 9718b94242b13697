"""A small synthetic dataset with hand-calculated expected query results.

A beats B 2-1 at home, then draws 0-0 at B; C beats A 1-0 by an own goal.
"""

import json
import math
from datetime import date

import pytest

from tallyloom.plans.catalog import all_queries
from tallyloom.sales.parsing import HEADER
from tests.rows import event, goal, reading, make_match_sheet, side, write_tables

SEASON = "2017-2018"
LEAGUE_SEASON = ("League", SEASON)
# Midnight in Helsinki at the start of 1 June 2023.
JUNE_EPOCH_SECONDS = 1685566800
PIXEL_HEX_BY_COLOR = {
    "r": "0000FFFF",
    "b": "FF0000FF",
    "y": "00FFFFFF",
    "k": "000000FF",
    "w": "FFFFFFFF",
}


def make_position_fields(start, end):
    return {
        "start_position": dict(zip("xy", start)),
        "end_position": dict(zip("xy", end)),
    }


def make_icon_row(name, pixels):
    pixel_data = bytes.fromhex(
        "".join(PIXEL_HEX_BY_COLOR.get(pixel, "00000000") for pixel in pixels)
    )
    return {"origin": f"{name}.png", "n_channels": 4, "pixel_data": pixel_data}


def make_description_row(name, annotation, group):
    return {
        "line_text": json.dumps(
            {"image_key": name, "annotation": annotation, "group": group}
        )
    }


def release(publisher, year, na_sales):
    return {"line_text": f"Quest|Box|Action|{publisher}|{year}-03-01|{na_sales}||||"}


INPUT_TABLES = {
    "match_events": [
        event(1, event_time=10.0, **make_position_fields((10, 10), (30, 100))),
        event(1, event_time=10.0, **make_position_fields((10, 10), (30, 100))),
        event(
            2,
            event_time=20.0,
            event_player_id=2,
            tags=[],
            **make_position_fields((0, 24), (40, 75)),
        ),
        goal(3, event_time=30.0, event_team="B", event_player_id=7),
        event(4, event_time=31.0, event_type="Save attempt", tags=["Goal"]),
        goal(5, event_time=40.0),
        event(6, event_period="2H", event_time=900.0, event_player_id=3),
        goal(7, event_period="2H", event_time=910.0),
        event(8, match_id=2, home_team="B", away_team="A", tags=[]),
        goal(9, match_id=3, home_team="C", away_team="A", tags=["Own goal"]),
    ],
    "match_sheets": [
        make_match_sheet(
            1,
            side("A", [1, 2], [3], [(3, 2, 60)]),
            side("B", [7], [7]),
            game_week=1,
            match_date=date(2017, 9, 1),
        ),
        make_match_sheet(
            2,
            side("B", []),
            side("A", []),
            game_week=2,
            match_date=date(2017, 9, 8),
            match_status="Abandoned",
        ),
        make_match_sheet(
            3, None, None, game_week=2, match_date=date(2017, 9, 9), match_status=None
        ),
        make_match_sheet(4, None, None, match_status="Postponed"),
    ],
    "players": [
        {
            "player_id": player_id,
            "first_name": name,
            "last_name": "Quo",
            "player_role": "Forward",
        }
        for player_id, name in [(1, "Ana"), (2, "Bo"), (3, None)]
    ],
    "game_sales_lines": [
        *(release("Acme", 2010, na_sales) for na_sales in ("1.5", "1.5", "N/A")),
        *(release(publisher, 2010, "0.5") for publisher in ("Zed", "Bit")),
        release("Acme", 2011, ""),
        {"line_text": "Duel|Box|Sports|Zed|2005-12-31|||2||2.005"},
        {"line_text": HEADER},
        # A truncated header row.
        {"line_text": "title|platform|genre|publisher|release_date"},
    ],
    "image_files": [{"file_name": "a.b.png", "file_bytes": b"???"}],
    "image_bitmaps": [
        make_icon_row("flag", "wwwb"),
        make_icon_row("kite", "bbbyykr."),
        make_icon_row("ball", "rr.."),
        make_icon_row("undescribed", "r"),
    ],
    "image_meta_lines": [
        make_description_row("flag", "flag: Finland", "flags"),
        make_description_row("kite", "kite", "activities"),
        make_description_row("ball", "ball", "activities"),
        make_description_row("absent", "nothing", "activities"),
    ],
    "sensor_readings": [
        reading(
            JUNE_EPOCH_SECONDS - 60,
            power_tenants=59_999.0,
            power_solar_panels=0.0,
            electricity_price=-20.0,
        ),
        *[
            reading(
                JUNE_EPOCH_SECONDS,
                power_tenants=29_999.0,
                power_solar_panels=90_000.0,
                humidity=None,
            )
        ]
        * 2,
        reading(JUNE_EPOCH_SECONDS + 60, temperature=4.0, electricity_price=math.nan),
    ],
}

EXPECTED_SCORES = [
    (1, *LEAGUE_SEASON, "A", "B", 2, 1),
    (3, *LEAGUE_SEASON, "C", "A", 1, 0),
    (2, *LEAGUE_SEASON, "B", "A", 0, 0),
]
EXPECTED_AVERAGES = [
    (*LEAGUE_SEASON, "C", 1, 1, 3.0, 1.0),
    (*LEAGUE_SEASON, "A", 3, 0, 4 / 3, 0.0),
    (*LEAGUE_SEASON, "B", 2, -1, 0.5, -0.5),
]
EXPECTED_SUBSTITUTION = (1, "home", "A", 1, 3, 2, 60)
QUEST_SALES_ROWS = [
    ("Quest", "Box", "Action", publisher, date(year, 3, 1), na_sales, *[None] * 4)
    for publisher, year, na_sales in [
        *[("Acme", 2010, 1.5)] * 2,
        *(("Acme", year, None) for year in (2010, 2011)),
        *((publisher, 2010, 0.5) for publisher in ("Zed", "Bit")),
    ]
]
DUEL_SALES_FIGURES = (None, None, 2.0, None, 2.005)

QUERY_ARGUMENTS = {
    "teams_above_points": {"threshold": 3},
    "league_results": {"competition": "League"},
    "feature_statistics": {"feature_set": "weather"},
}
# For larger results: (total row count, filter predicate, expected matching rows).
EXPECTED_EXCERPTS = {
    "image_pixels": (
        17,
        lambda row: row.origin == "ball.png",
        [
            ("ball.png", i, pixel)
            for i, pixel in enumerate(["0000FFFF"] * 2 + ["00000000"] * 2)
        ],
    ),
    "sensor_missing_profile": (
        20,
        lambda row: row.missing > 0,
        [
            (1, "2023-06", "humidity", 2, 1),
            (1, "2023-06", "electricity_price", 2, 1),
            (1, "2023-06", "weather", 2, 1),
            (1, "2023-06", "all", 2, 2),
        ],
    ),
    "sensor_month_hour_profile": (
        14,
        lambda row: row.measure in ("temperature", "humidity"),
        [
            (5, 23, "temperature", 1, 1.0, 1.0, 1.0),
            (5, 23, "humidity", 1, 1.0, 1.0, 1.0),
            (6, 0, "temperature", 2, 2.5, 1.0, 4.0),
            (6, 0, "humidity", 1, 1.0, 1.0, 1.0),
        ],
    ),
}


def test_reports_unattributed_goals_and_rejected_events(spark, tmp_path):
    events = [
        goal(1),
        goal(2, event_team="C"),
        goal(3, event_period="ET"),
        event(4, event_team="C"),
    ]
    data_dir = write_tables(tmp_path, match_events=events * 2)
    assert all_queries()["unattributed_goals"](spark, data_dir).collect() == [
        (2, 1, "A", "B", "C")
    ]
    rejected = sorted(all_queries()["rejected_events"](spark, data_dir).collect())
    assert [row.event_id for row in rejected] == [2, 3, 4] and rejected[1][
        -1
    ] == "bad_period"
