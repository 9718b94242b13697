"""DuckDB SQL equivalents of the ``passes`` queries."""

from tallyloom.plans.defaults import SEASON
from tallyloom.plans.players_sql import (
    DISTINCT_EVENTS,
    PLAYER_DIRECTORY,
    PLAYER_MINUTES,
)

PASS_EVENTS = f"SELECT * FROM ({DISTINCT_EVENTS}) WHERE event_type = 'Pass'"

TIMED_EVENTS = f"""
SELECT * FROM ({DISTINCT_EVENTS}) WHERE clock_minute IS NOT NULL AND event_team IS NOT NULL
"""

MATCH_PASSES = f"""
SELECT match_id, competition, season, team,
       count(*) FILTER (event_team = team) AS total_passes,
       count(*) FILTER (event_team = team AND accurate) AS successful_passes
FROM (
    SELECT DISTINCT event_id, match_id, competition, season, event_team, accurate,
           unnest([home_team, away_team]) AS team
    FROM ({PASS_EVENTS})
)
GROUP BY match_id, competition, season, team
"""

PASS_SUMMARY = f"""
SELECT count(*) AS team_matches,
       count(*) FILTER (total_passes > 700) AS over_700_passes,
       count(*) FILTER (successful_passes > 600) AS over_600_successful
FROM ({MATCH_PASSES})
"""

MEAN_PASS_RATIOS = f"""
SELECT competition, season, team,
       avg(100 * successful_passes / nullif(total_passes, 0))::DECIMAL(12, 9) AS ratio
FROM ({MATCH_PASSES})
GROUP BY ALL
"""

TEAM_PASS_RATIO = f"""
SELECT competition, season, team, round(ratio, 2)::DOUBLE AS pass_success_ratio
FROM ({MEAN_PASS_RATIOS})
"""

WORST_PASSING_TEAMS = f"""
SELECT competition, team, round(ratio, 2)::DOUBLE AS pass_success_ratio
FROM ({MEAN_PASS_RATIOS})
WHERE season = '{SEASON}' AND ratio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY competition ORDER BY ratio, team) = 1
ORDER BY ratio, team, competition NULLS LAST
"""

LEAGUE_PASS_RATIO = f"""
SELECT competition, season,
       avg(100 * successful_passes / nullif(total_passes, 0)) AS pass_success_ratio
FROM ({MATCH_PASSES})
GROUP BY ALL
"""

PASSING_RANKS = f"""
SELECT *, row_number() OVER league::INTEGER AS pos
FROM ({TEAM_PASS_RATIO})
WHERE pass_success_ratio IS NOT NULL
WINDOW league AS (PARTITION BY competition, season ORDER BY pass_success_ratio DESC, team)
"""

PLAYER_PASS_ACCURACY = f"""
WITH per_match AS (
    SELECT season, event_player_id AS player_id, match_id,
           count(*) AS tried, count(*) FILTER (accurate) AS good
    FROM ({PASS_EVENTS})
    GROUP BY ALL
)
SELECT season, player_id, player, player_role, count(*) AS matches, sum(tried)::BIGINT AS passes,
       sum(good)::BIGINT AS successful_passes, avg(100 * good / tried) AS pass_success_ratio
FROM per_match LEFT JOIN ({PLAYER_DIRECTORY}) USING (player_id)
GROUP BY ALL
"""

ON_PITCH_PASSING = f"""
SELECT m.season, player_id,
       count(*) FILTER (event_team = player_team) AS team_passes,
       count(*) FILTER (event_team = player_team AND accurate) AS team_successful,
       count(*) FILTER (event_team <> player_team) AS opponent_passes
FROM ({PASS_EVENTS}) JOIN ({PLAYER_MINUTES}) m USING (match_id)
WHERE event_team IN (home_team, away_team) AND player_team IS NOT NULL
    AND start_minute <= clock_minute AND (NOT went_off OR clock_minute < end_minute)
GROUP BY m.season, player_id
"""

PASS_ZONE_FLOWS = f"""
SELECT competition, season,
       4 * least(start_position.x // 25, 3) + least(start_position.y // 25, 3) AS from_zone,
       4 * least(end_position.x // 25, 3) + least(end_position.y // 25, 3) AS to_zone,
       count(*) AS passes,
       count(*) FILTER (accurate) AS successful_passes,
       avg(end_position.x - start_position.x) AS mean_advance
FROM ({PASS_EVENTS})
WHERE start_position.x BETWEEN 0 AND 100 AND start_position.y BETWEEN 0 AND 100
    AND end_position.x BETWEEN 0 AND 100 AND end_position.y BETWEEN 0 AND 100
GROUP BY ALL
"""

POSSESSION_RUNS = f"""
WITH marked AS (
    SELECT *, event_team IS DISTINCT FROM lag(event_team) OVER half AS starts_run
    FROM ({TIMED_EVENTS})
    WINDOW half AS (PARTITION BY match_id, event_period ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER so_far AS run_no
    FROM marked
    WINDOW so_far AS (PARTITION BY match_id, event_period ORDER BY event_time, event_id)
)
SELECT match_id, event_period, run_no::INTEGER AS run_no, event_team AS team,
       min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
       count(*) FILTER (event_type = 'Pass') AS passes,
       count(*) FILTER (event_type = 'Shot') AS shots
FROM numbered
GROUP BY ALL
"""

PASS_NETWORK = f"""
WITH followed AS (
    SELECT *, lead(event_team) OVER half AS next_team,
           lead(event_player_id) OVER half AS receiver_id
    FROM ({TIMED_EVENTS})
    WINDOW half AS (PARTITION BY match_id, event_period ORDER BY event_time, event_id)
)
SELECT season, event_team AS team, event_player_id AS passer_id, receiver_id, count(*) AS passes
FROM followed
WHERE event_type = 'Pass' AND accurate AND next_team = event_team
    AND event_player_id <> 0 AND receiver_id <> 0 AND event_player_id <> receiver_id
GROUP BY ALL
"""
