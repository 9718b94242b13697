"""Validate football queries with no SQL equivalent against brute force or held-out matches."""

from collections import defaultdict

import pytest

from tallyloom.plans import league, league_sql, passes, passes_sql, players, players_sql
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_adjusted_plus_minus_matches_ridge_solution(spark, data_dir):
    terms_by_season = defaultdict(list)
    credits = run_sql(players_sql.GOAL_PLUS_MINUS, data_dir).fetchall()
    for event_id, player_id, _, season, _, _, credit in credits:
        if credit is not None:
            terms_by_season[season].append((event_id, 1, player_id, credit))
    expected = {
        (season, player_id): rating
        for season, terms in terms_by_season.items()
        for player_id, rating in brute_force.ridge(terms, 50)
    }
    actual = players.adjusted_plus_minus(spark, data_dir).collect()
    assert {row[:2]: row.rating for row in actual} == pytest.approx(expected, abs=1e-4)
    totals = run_sql(players_sql.SEASON_PLUS_MINUS, data_dir).fetchall()
    assert_same_rows(
        [row[:4] for row in actual], [(s, p, f + a, b) for s, p, f, a, b in totals]
    )


def test_team_ratings_satisfy_colley_equations(spark, data_dir):
    actual = {
        row.team: row for row in league.team_strength_ratings(spark, data_dir).collect()
    }
    margins_sql = (
        f"SELECT team, opponent, scored - conceded FROM ({league_sql.TEAM_MATCHES})"
    )
    matches_by_team = defaultdict(list)
    for team, *match in run_sql(
        f"{margins_sql} WHERE team <> opponent", data_dir
    ).fetchall():
        matches_by_team[team].append(match)
    assert actual.keys() == matches_by_team.keys()
    for team, matches in matches_by_team.items():
        wins, losses = (
            sum(sign * margin > 0 for _, margin in matches) for sign in (1, -1)
        )
        assert actual[team][1:4] == (len(matches), wins, losses)
        opponent_rating_sum = sum(actual[opponent].rating for opponent, _ in matches)
        rhs = 1 + (wins - losses) / 2 + opponent_rating_sum
        assert (2 + len(matches)) * actual[team].rating == pytest.approx(rhs, abs=1e-8)


def test_pass_network_rank_matches_brute_force_pagerank(spark, data_dir):
    graphs = defaultdict(list)
    for season, team, *edge in run_sql(passes_sql.PASS_NETWORK, data_dir).fetchall():
        graphs[season, team].append(edge)
    expected = [
        (*key, *s) for key, edges in graphs.items() for s in brute_force.pagerank(edges)
    ]
    assert_same_rows(passes.pass_network_rank(spark, data_dir).collect(), expected)


def test_club_transfer_groups_match_connected_components(spark, data_dir):
    lineups_sql = f"SELECT team, lineup FROM ({players_sql.MATCH_SHEET_SIDES}) WHERE team IS NOT NULL"
    clubs_by_node = defaultdict(set)
    for team, lineup in run_sql(lineups_sql, data_dir).fetchall():
        for node in {team, *lineup} - {None}:
            clubs_by_node[node].add(team)
    groups = brute_force.components(clubs_by_node.values())
    expected = [(team, group[0], len(group)) for group in groups for team in group]
    assert_same_rows(players.club_transfer_groups(spark, data_dir).collect(), expected)


def test_active_player_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(players_sql.EXACT_ACTIVE_PLAYERS, data_dir).fetchall()
    actual = players.approx_active_players(spark, data_dir).collect()
    expected = pytest.approx({row[:3]: row[3] for row in exact}, rel=0.03, abs=1)
    assert {row[:3]: row.players for row in actual} == expected


def test_shot_model_ranks_held_out_shots_and_is_calibrated(spark, sample_dir):
    shots = run_sql(players_sql.SHOTS_WITH_POSITION, sample_dir).df()
    predictions = players.shot_goal_model(spark, sample_dir).toPandas()
    merged = predictions.merge(
        shots, on=["event_id", "match_id", "is_goal"], validate="1:1"
    )
    assert len(merged) == len(predictions) == len(shots)
    assert merged.groupby("match_id").is_test.nunique().max() == 1
    assert 0.15 < merged.groupby("match_id").is_test.first().mean() < 0.25
    assert merged.groupby(["x", "y"]).goal_probability.nunique().max() == 1
    held_out = merged[merged.is_test]
    assert (
        brute_force.area_under_roc(held_out.is_goal, held_out.goal_probability) >= 0.7
    )
    assert merged.goal_probability.sum() == pytest.approx(merged.is_goal.sum(), rel=0.1)


def test_shot_model_returns_no_rows_for_empty_input(spark, empty_dir):
    assert players.shot_goal_model(spark, empty_dir).isEmpty()
