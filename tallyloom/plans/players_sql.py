"""DuckDB SQL equivalents of the ``players`` queries."""

from tallyloom.plans.defaults import SEASON

DISTINCT_EVENTS = """
SELECT *,
       coalesce(list_contains(tags, 'Accurate'), false) AS accurate,
       coalesce(list_contains(tags, 'Own goal'), false) AS own_goal,
       coalesce(list_contains(tags, 'Goal'), false) AS tagged_goal,
       own_goal OR (tagged_goal AND accurate) AS goal,
       CASE WHEN goal AND event_team = home_team THEN if(own_goal, 'away', 'home')
            WHEN goal AND event_team = away_team THEN if(own_goal, 'home', 'away')
       END AS scoring_side,
       CASE WHEN event_time IS NULL OR NOT isfinite(event_time) THEN NULL
            WHEN event_period = '1H' THEN least(floor(event_time / 60), 44)
            WHEN event_period = '2H' THEN floor(event_time / 60) + 45
       END::BIGINT AS clock_minute
FROM (SELECT DISTINCT ON (event_id) * FROM match_events)
"""

PLAYER_DIRECTORY = """
SELECT player_id, first_name || ' ' || last_name AS player, birth_area, player_role FROM players
"""

MATCH_SHEET_SIDES = """
SELECT match_id, competition, season, match_status, side, data.team,
       coalesce(data.lineup, []) AS lineup,
       coalesce(data.bench, []) AS bench,
       [data.substitution1, data.substitution2, data.substitution3] AS slots
FROM (
    SELECT *, 'home' AS side, home_team_data AS data FROM match_sheets
    UNION ALL
    SELECT *, 'away', away_team_data FROM match_sheets
)
"""

ROSTER_ENTRIES_WITH_SIDE = f"""
WITH sides AS ({MATCH_SHEET_SIDES}),
changes AS (SELECT match_id, side, unnest(slots) AS slot FROM sides),
mentions(match_id, side, player_id, entry_kind, start_minute, end_minute) AS (
    SELECT match_id, side, unnest(lineup), 'lineup', 0::BIGINT, NULL::BIGINT FROM sides
    UNION ALL SELECT match_id, side, unnest(bench), 'bench', NULL, NULL FROM sides
    UNION ALL SELECT match_id, side, slot.player_in, 'on', slot.sub_minute, NULL FROM changes
    UNION ALL SELECT match_id, side, slot.player_out, 'off', NULL, slot.sub_minute FROM changes
)
SELECT match_id, competition, season, team AS player_team, player_id, entry_kind,
       start_minute, end_minute, side
FROM mentions JOIN sides USING (match_id, side)
WHERE player_id IS NOT NULL
"""

ROSTER_ENTRIES = f"SELECT * EXCLUDE (side) FROM ({ROSTER_ENTRIES_WITH_SIDE})"

MATCH_LENGTHS = """
SELECT match_id,
       45 + coalesce(
           ceil(max(event_time) FILTER (event_period = '2H' AND isfinite(event_time)) / 60), 0
       )::BIGINT AS match_length
FROM match_events
GROUP BY match_id
"""

PLAYER_MINUTES = f"""
WITH spells AS (
    SELECT match_id, player_id, competition, season,
           first(player_team ORDER BY side DESC) AS player_team,
           min(start_minute) AS start_minute,
           max(end_minute) AS off
    FROM ({ROSTER_ENTRIES_WITH_SIDE})
    GROUP BY match_id, player_id, competition, season
)
SELECT match_id, player_id, competition, season, player_team, start_minute,
       coalesce(off, if(start_minute IS NULL, NULL, match_length)) AS end_minute,
       off IS NOT NULL AS went_off,
       if(start_minute IS NULL, 0, end_minute - start_minute) AS minutes
FROM spells LEFT JOIN ({MATCH_LENGTHS}) USING (match_id)
"""

SEASON_MINUTES = f"""
SELECT player_id, sum(minutes)::BIGINT AS minutes, player, birth_area, player_role
FROM ({PLAYER_MINUTES}) JOIN ({PLAYER_DIRECTORY}) USING (player_id)
WHERE season = '{SEASON}'
GROUP BY ALL
"""

MOST_MINUTES_BY_ROLE = f"""
SELECT player_role, player_id, player, birth_area, minutes
FROM ({SEASON_MINUTES})
QUALIFY row_number() OVER (PARTITION BY player_role ORDER BY minutes DESC NULLS LAST, player_id) = 1
"""

PLAYER_PAIR_MINUTES = f"""
WITH spells AS (
    SELECT * FROM ({PLAYER_MINUTES}) WHERE start_minute IS NOT NULL AND end_minute IS NOT NULL
),
pairs AS (
    SELECT a.season, player_team AS team, a.player_id AS player_a, b.player_id AS player_b,
           least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute) AS shared
    FROM spells a JOIN spells b USING (match_id, player_team)
    WHERE a.player_id < b.player_id
)
SELECT season, team, player_a, player_b,
       count(*) AS matches, sum(shared)::BIGINT AS minutes_together
FROM pairs
WHERE shared > 0
GROUP BY ALL
"""

GOAL_TIMELINE = f"""
SELECT event_id, match_id, competition, season,
       if(scoring_side = 'home', home_team, away_team) AS scoring_team,
       own_goal, clock_minute AS goal_minute
FROM ({DISTINCT_EVENTS})
WHERE scoring_side IS NOT NULL
"""

GOAL_PLUS_MINUS = f"""
SELECT event_id, player_id, match_id, m.season, player_team, goal_minute,
       CASE WHEN player_team = scoring_team THEN 1 WHEN player_team <> scoring_team THEN -1 END
           AS plus_minus
FROM ({GOAL_TIMELINE}) JOIN ({PLAYER_MINUTES}) m USING (match_id)
WHERE start_minute <= goal_minute AND (NOT went_off OR goal_minute < end_minute)
"""

SEASON_PLUS_MINUS = f"""
SELECT season, player_id,
       count(*) FILTER (plus_minus = 1) AS goals_for,
       count(*) FILTER (plus_minus = -1) AS goals_against,
       sum(plus_minus)::BIGINT AS plus_minus
FROM ({GOAL_PLUS_MINUS})
WHERE plus_minus IS NOT NULL
GROUP BY season, player_id
"""

PLUS_MINUS_TABLE = f"""
SELECT * REPLACE (if(plus_minus > 0, '+', '') || plus_minus AS plus_minus)
FROM ({SEASON_PLUS_MINUS})
"""

TOP_PLUS_MINUS = f"""
SELECT player_id, player, birth_area, player_role, plus_minus
FROM ({SEASON_PLUS_MINUS}) JOIN ({PLAYER_DIRECTORY}) USING (player_id)
WHERE season = '{SEASON}' AND plus_minus > 65
"""

PLAYER_SEASON_STATS = f"""
WITH played AS (
    SELECT season, player_id, count(*) AS listed, count(start_minute) AS appearances,
           coalesce(sum(minutes), 0)::BIGINT AS minutes
    FROM ({PLAYER_MINUTES})
    GROUP BY season, player_id
)
SELECT m.season, m.player_id, player, player_role, listed, appearances, minutes,
       coalesce(g.plus_minus, 0) AS plus_minus,
       CASE WHEN minutes > 0 THEN 90 * coalesce(g.plus_minus, 0) / minutes END AS plus_minus_per_90
FROM played m
LEFT JOIN ({SEASON_PLUS_MINUS}) g
    ON g.player_id = m.player_id AND g.season IS NOT DISTINCT FROM m.season
LEFT JOIN ({PLAYER_DIRECTORY}) p ON p.player_id = m.player_id
"""

TOP_SCORERS = f"""
WITH tallies AS (
    SELECT competition, season, event_player_id AS player_id, count(*) AS goals
    FROM ({DISTINCT_EVENTS})
    WHERE goal AND NOT own_goal AND event_player_id <> 0
    GROUP BY ALL
)
SELECT competition, season, player_id, player, goals,
       rank() OVER (PARTITION BY competition, season ORDER BY goals DESC)::INTEGER AS place
FROM tallies LEFT JOIN ({PLAYER_DIRECTORY}) USING (player_id)
QUALIFY place <= 3
"""

EXACT_ACTIVE_PLAYERS = """
SELECT CASE grouping(competition, season) WHEN 0 THEN 'competition_season' WHEN 2 THEN 'season'
            ELSE 'all' END AS grain,
       competition, season, count(DISTINCT event_player_id) AS players
FROM match_events
WHERE event_player_id <> 0
GROUP BY ROLLUP (season, competition)
"""

SHOTS_WITH_POSITION = f"""
SELECT event_id, match_id, goal AND NOT own_goal AS is_goal, start_position.x, start_position.y
FROM ({DISTINCT_EVENTS})
WHERE event_type = 'Shot'
    AND start_position.x BETWEEN 0 AND 100 AND start_position.y BETWEEN 0 AND 100
"""
