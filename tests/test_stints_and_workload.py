"""Check stints, workloads and goalkeeper events against hand-computed results on synthetic matches."""

from datetime import date

from tallyloom.plans import squads
from tests.compare import assert_same_rows
from tests.rows import event, goal, make_match_sheet, side, write_tables

SEASON = "2017-2018"


def make_second_half_fields(minute):
    return {"event_period": "2H", "event_time": 60.0 * (minute - 45)}


def test_substitution_starts_stint_that_includes_goals_in_same_minute(spark, tmp_path):
    home = side("A", [2, 1, None], [3], [(3, 2, 60)])
    away = side("B", [7, 8], [9], [(None, 8, 60), (9, 7, 95), (9, None, None)])
    events = [
        *[goal(1, **make_second_half_fields(59.9))] * 2,
        goal(2, event_team="B", **make_second_half_fields(60)),
        goal(3, tags=["Own goal"], **make_second_half_fields(89.5)),
        goal(4, event_time=None),
        goal(5, match_id=2),
    ]
    sheets = [
        make_match_sheet(1, home, away),
        make_match_sheet(2, side("A", [1, 2]), None),
        make_match_sheet(3, home, away),
    ]
    data_dir = write_tables(tmp_path, match_events=events, match_sheets=sheets)
    assert_same_rows(
        squads.lineup_stints(spark, data_dir).collect(),
        [
            (1, SEASON, 1, 0, 60, 60, "A", "B", [1, 2], [7, 8], 1, 0),
            (1, SEASON, 2, 60, 95, 30, "A", "B", [1, 3], [7], 0, 2),
            (1, SEASON, 3, 95, None, 0, "A", "B", [1, 3], [9], 0, 0),
            (2, SEASON, 1, 0, None, 45, "A", None, [1, 2], [], 1, 0),
        ],
    )
    assert_same_rows(
        squads.lineup_plus_minus(spark, data_dir).collect(),
        [
            (SEASON, "A", [1, 2], 2, 105, 2, 0, 2),
            (SEASON, "A", [1, 3], 1, 30, 0, 2, -2),
            (SEASON, "B", [7, 8], 1, 60, 0, 1, -1),
            (SEASON, "B", [7], 1, 30, 2, 0, 2),
            (SEASON, "B", [9], 1, 0, 0, 0, 0),
        ],
    )


def test_workload_window_covers_four_weeks_and_excludes_current_day(spark, tmp_path):
    dates = [date(2018, 1, day) for day in (1, 29, 29, 30)] + [None]
    sheets = [
        make_match_sheet(i, side("A", [1], [2]), None, match_date=day)
        for i, day in enumerate(dates)
    ]
    events = [
        event(i, match_id=i, **make_second_half_fields(90 + i))
        for i in range(len(dates))
    ]
    data_dir = write_tables(tmp_path, match_events=events, match_sheets=sheets)
    assert_same_rows(
        squads.player_workload(spark, data_dir).collect(),
        [
            (0, 1, dates[0], 90, None, 0, 0),
            (1, 1, dates[1], 91, 28, 1, 90),
            (2, 1, dates[2], 92, 28, 1, 90),
            (3, 1, dates[3], 93, 1, 2, 183),
        ],
    )


def test_goal_is_joined_to_nearest_event_of_conceding_goalkeeper(spark, tmp_path):
    def failed_save(event_id, team, event_time, **fields):
        base_fields = {
            "event_team": team,
            "event_player_id": 100 + event_id,
            "event_time": event_time,
        }
        return event(
            event_id, event_type="Save attempt", tags=["Goal"], **base_fields, **fields
        )

    events = [
        *[goal(1, event_time=100.0)] * 2,
        *(
            failed_save(11, "B", 97.0),
            failed_save(12, "B", 101.5),
            failed_save(13, "A", 100.0),
        ),
        goal(2, event_time=102.0, tags=["Own goal"]),
        goal(3, event_time=500.0),
        *(failed_save(14, "B", 510.5), failed_save(15, "B", 500.0, event_period="2H")),
    ]
    assert_same_rows(
        squads.beaten_goalkeepers(
            spark, write_tables(tmp_path, match_events=events)
        ).collect(),
        [
            (1, 1, "B", 12, 112, 1.5),
            (2, 1, "A", 13, 113, -2.0),
            (3, 1, "B", None, None, None),
        ],
    )
