"""DuckDB SQL equivalents of the ``matches`` queries."""

from tallyloom.plans.defaults import COMPETITION, SEASON
from tallyloom.plans.league_sql import MATCH_RESULTS, TEAM_MATCHES
from tallyloom.plans.players_sql import MATCH_LENGTHS

FIXTURES = """
SELECT match_id, competition, season, game_week, match_date, match_status,
       home_team_data.team AS home_team, away_team_data.team AS away_team,
       home_team_data.coach_id AS home_coach_id, away_team_data.coach_id AS away_coach_id
FROM match_sheets
"""

FIXTURE_LENGTHS = f"""
SELECT match_id, competition, season, match_status, match_length
FROM match_sheets LEFT JOIN ({MATCH_LENGTHS}) USING (match_id)
"""

LEAGUE_MATCH_LENGTHS = f"""
SELECT competition, season, count(match_length) AS timed_matches,
       avg(match_length) AS mean_length, max(match_length) AS max_length
FROM ({FIXTURE_LENGTHS})
GROUP BY ALL
"""

HALF_LENGTHS = """
SELECT match_id, event_period, ceil(max(event_time) / 60)::BIGINT AS minutes,
       abs(minutes - 45) AS minutes_off
FROM match_events
WHERE event_period IN ('1H', '2H') AND isfinite(event_time)
GROUP BY match_id, event_period
"""

LEAGUE_RESULTS = f"""
SELECT * FROM ({MATCH_RESULTS}) WHERE competition = '{COMPETITION}' AND season = '{SEASON}'
"""

SCORELINES = f"""
SELECT competition AS league, season, home_team AS home, home_goals || '-' || away_goals AS score,
       away_team AS away, match_id
FROM ({MATCH_RESULTS})
"""

MATCH_WINNERS = f"""
SELECT match_id, competition, season, home_team, away_team,
       ['away', 'draw', 'home'][sign(home_goals - away_goals) + 2] AS outcome,
       CASE outcome WHEN 'home' THEN home_team WHEN 'away' THEN away_team END AS winner
FROM ({MATCH_RESULTS})
"""

HOME_ADVANTAGE = f"""
SELECT competition, season,
       count(*) FILTER (outcome = 'home') AS home_wins,
       count(*) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'away') AS away_wins
FROM ({MATCH_WINNERS})
GROUP BY ALL
"""

TEAM_RESULTS = f"""
SELECT match_id, competition, season, venue, team, opponent,
       scored AS goals_scored, conceded AS goals_conceded, points
FROM ({TEAM_MATCHES})
"""

HIGHEST_SCORING_MATCHES = f"""
SELECT row_number() OVER (
           ORDER BY home_goals + away_goals DESC,
                    match_id, competition, season, home_team, away_team
       )::INTEGER AS pos, *
FROM ({MATCH_RESULTS})
QUALIFY pos <= 10
"""
