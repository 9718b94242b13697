"""Tests for season simulations, checked against exact probabilities for the remaining fixtures."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from tallyloom.football.odds import simulate_title_odds
from tallyloom.football.results import match_results
from tallyloom.plans import forecasts
from tallyloom.plans.league_sql import MATCH_RESULTS
from tallyloom.sources.tables import read_events, read_match_sheets
from tests.compare import assert_same_rows, run_sql
from tests.rows import goal, make_match_sheet, side, write_tables

FIXTURES_SQL = f"""
SELECT competition, season, home_team_data.team AS home, away_team_data.team AS away,
       CASE WHEN 2 * game_week <= max(game_week) OVER (PARTITION BY competition, season)
            THEN score END
FROM match_sheets LEFT JOIN (
    SELECT match_id, [sum(home_goals), sum(away_goals)] AS score FROM ({MATCH_RESULTS}) GROUP BY ALL
) USING (match_id)
WHERE game_week IS NOT NULL AND home <> away
"""


def scores(home_mean, away_mean, goal_limit=25):
    """Return each scoreline of an unplayed fixture with its Poisson probability."""
    home_pmf, away_pmf = (
        [
            math.exp(goals * math.log(mean) - mean - math.lgamma(goals + 1))
            for goals in range(goal_limit)
        ]
        for mean in (home_mean, away_mean)
    )
    return [
        (h, a, home_pmf[h] * away_pmf[a])
        for h, a in product(range(goal_limit), repeat=2)
    ]


def points(scored, conceded):
    return 3 * (scored > conceded) + (scored == conceded)


def test_simulated_odds_match_exhaustive_enumeration(spark, tmp_path):
    # A beat B. The B vs C result falls after the cutoff week, and D's only opponent is itself.
    schedule = [
        (1, "A", "B"),
        (2, "B", "C"),
        (2, "C", "A"),
        (9, "D", "D"),
        (None, "A", "D"),
    ]
    sheets = [
        make_match_sheet(-i, side(home, []), side(away, []), game_week=week)
        for i, (week, home, away) in enumerate(schedule)
    ]
    events = [goal(0, match_id=0), goal(1, match_id=-1)]
    title_probs, last_probs = Counter(), Counter()
    for (b, c_away, prob_bc), (c_home, a, prob_ca) in product(
        scores(0.5, 1, 10), scores(0.5, 1, 10)
    ):
        standings = sorted(
            [
                (-3 - points(a, c_home), c_home - a - 1, -1 - a, "A"),
                (-points(b, c_away), 1 + c_away - b, -b, "B"),
                (
                    -points(c_away, b) - points(c_home, a),
                    a + b - c_away - c_home,
                    -c_away - c_home,
                    "C",
                ),
            ]
        )
        title_probs[standings[0][-1]] += prob_bc * prob_ca
        last_probs[standings[-1][-1]] += prob_bc * prob_ca
    data_dir = write_tables(tmp_path, match_sheets=sheets, match_events=events)
    actual = sorted(
        forecasts.season_title_odds(spark, data_dir, runs=200_000).collect()
    )
    assert [row[2:6] for row in actual] == [
        ("A", 1, 3, 1),
        ("B", 1, 0, 1),
        ("C", 0, 0, 2),
    ]
    assert {row.team: row.title_chance for row in actual} == pytest.approx(
        title_probs, abs=0.005
    )
    assert {row.team: row.last_chance for row in actual} == pytest.approx(
        last_probs, abs=0.005
    )


def test_sample_team_records_are_exact_and_expected_points_within_tolerance(
    spark, sample_dir
):
    played = defaultdict(list)
    opponents = defaultdict(list)
    for *league, home, away, score in run_sql(FIXTURES_SQL, sample_dir).fetchall():
        for team_name, opponent_name, step in ((home, away, 1), (away, home, -1)):
            played[(*league, team_name)] += [score[::step]] if score else []
            opponents[(*league, team_name)] += (
                [] if score else [(*league, opponent_name)]
            )

    def mean_goals(attacker, defender):
        goals = [game[0] for game in played[attacker]] + [
            game[1] for game in played[defender]
        ]
        return (1 + sum(goals)) / (1 + len(goals))

    odds_df = forecasts.season_title_odds(spark, sample_dir)
    rows_by_team = {row[:3]: row for row in odds_df.collect()}
    assert rows_by_team.keys() == played.keys()
    for team, row in rows_by_team.items():
        earned_points = sum(points(*game) for game in played[team])
        assert row[3:6] == (len(played[team]), earned_points, len(opponents[team]))
        games = (
            scores(mean_goals(team, other), mean_goals(other, team))
            for other in opponents[team]
        )
        future_points = sum(
            points(*score) * prob for game in games for *score, prob in game
        )
        assert abs(
            row.expected_points - earned_points - future_points
        ) <= 0.1 * math.sqrt(row.games_left)


@pytest.mark.parametrize("tables", ["hostile_dir", "empty_dir"])
def test_sharding_leagues_and_teams_does_not_change_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = match_results(read_events(spark, data_dir))
    sheets = read_match_sheets(spark, data_dir)
    baseline = simulate_title_odds(results, sheets, runs=200)
    assert_same_rows(
        simulate_title_odds(results, sheets, 200, sides_per_share=3).collect(),
        baseline.collect(),
    )
    totals = (
        baseline.groupBy("competition", "season")
        .sum("title_chance", "last_chance")
        .collect()
    )
    assert all(row[2:] == pytest.approx((1, 1)) for row in totals)
