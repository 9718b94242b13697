"""DuckDB SQL equivalents of the ``squads`` queries."""

from tallyloom.football.incidents import MAX_KEEPER_DELAY_SECONDS
from tallyloom.football.workload import RECENT_DAYS
from tallyloom.plans.players_sql import (
    DISTINCT_EVENTS,
    GOAL_TIMELINE,
    MATCH_LENGTHS,
    ROSTER_ENTRIES_WITH_SIDE,
    PLAYER_MINUTES,
    ROSTER_ENTRIES,
    MATCH_SHEET_SIDES,
)

SUBSTITUTION_SLOTS = f"""
SELECT match_id, side, team, slot, change.player_in, change.player_out, change.sub_minute
FROM (SELECT *, unnest([1, 2, 3]) AS slot, unnest(slots) AS change FROM ({MATCH_SHEET_SIDES}))
WHERE coalesce(change.player_in, change.player_out, change.sub_minute) IS NOT NULL
"""

SUBSTITUTIONS = f"SELECT * FROM ({SUBSTITUTION_SLOTS}) WHERE coalesce(player_in, player_out) IS NOT NULL"

PITCH_ENTRIES = f"""
SELECT match_id, player_team AS team, player_id, 0 AS minute, NULL AS replaced_id
FROM ({ROSTER_ENTRIES})
WHERE entry_kind = 'lineup'
UNION ALL
SELECT match_id, team, player_in, sub_minute, player_out
FROM ({SUBSTITUTIONS})
WHERE player_in IS NOT NULL
"""

MATCH_INCIDENTS = f"""
SELECT match_id,
       row_number() OVER (
           PARTITION BY match_id
           ORDER BY match_minute NULLS LAST, side DESC NULLS LAST, slot,
                    event_period NULLS LAST, event_time NULLS LAST, event_id
       )::INTEGER AS incident_no,
       incident, match_minute, team, player_id, player_out, side, slot, event_id
FROM (
    SELECT g.match_id, goal_minute AS match_minute, if(g.own_goal, 'own_goal', 'goal') AS incident,
           scoring_team AS team, event_player_id AS player_id, event_id, event_period, event_time
    FROM ({GOAL_TIMELINE}) g JOIN ({DISTINCT_EVENTS}) USING (event_id)
    UNION ALL BY NAME
    SELECT *, sub_minute AS match_minute, 'substitution' AS incident, player_in AS player_id
    FROM ({SUBSTITUTION_SLOTS})
)
"""

GOALS_AFTER_SUBSTITUTIONS = f"""
SELECT * EXCLUDE (own, other),
       if(team IS NULL OR sub_minute IS NULL, NULL, own) AS goals_for,
       if(team IS NULL OR sub_minute IS NULL, NULL, other) AS goals_against
FROM (
    SELECT s.*,
           count(*) FILTER (scoring_team = team) AS own,
           count(*) FILTER (scoring_team <> team) AS other
    FROM ({SUBSTITUTION_SLOTS}) s
    LEFT JOIN ({GOAL_TIMELINE}) g ON g.match_id = s.match_id AND goal_minute >= sub_minute
    GROUP BY ALL
)
"""

BEATEN_GOALKEEPERS = f"""
WITH logged AS ({DISTINCT_EVENTS}),
goals AS (
    SELECT *, if(scoring_side = 'home', away_team, home_team) AS conceding_team
    FROM logged
    WHERE scoring_side IS NOT NULL
),
keepers AS (SELECT * FROM logged WHERE event_type = 'Save attempt' AND tagged_goal AND NOT goal)
SELECT g.event_id, g.match_id, conceding_team, k.event_id AS keeper_event_id,
       k.event_player_id AS keeper_id, k.event_time - g.event_time AS seconds_later
FROM goals g
LEFT JOIN keepers k
  ON k.match_id = g.match_id AND k.event_period = g.event_period AND k.event_team = conceding_team
 AND abs(k.event_time - g.event_time) <= {MAX_KEEPER_DELAY_SECONDS}
QUALIFY row_number() OVER (
    PARTITION BY g.event_id ORDER BY abs(seconds_later), k.event_time, k.event_id
) = 1
"""

LINEUP_STINTS = f"""
WITH spells AS (
    SELECT match_id, player_id, max(side) AS own_side,
           greatest(min(start_minute), 0) AS since, max(end_minute) AS till
    FROM ({ROSTER_ENTRIES_WITH_SIDE})
    GROUP BY match_id, player_id
    HAVING min(start_minute) IS NOT NULL AND (till IS NULL OR since < till)
),
cuts(match_id, start_minute) AS (
    SELECT match_id, 0::BIGINT FROM match_sheets
    UNION SELECT match_id, since FROM spells
    UNION SELECT match_id, till FROM spells WHERE till IS NOT NULL
),
stints AS (
    SELECT match_id, season, (row_number() OVER in_order)::INTEGER AS stint_no, start_minute,
           lead(start_minute) OVER in_order AS end_minute,
           greatest(least(end_minute, match_length) - start_minute, 0) AS minutes,
           home_team_data.team AS home_team, away_team_data.team AS away_team
    FROM cuts JOIN match_sheets USING (match_id) JOIN ({MATCH_LENGTHS}) USING (match_id)
    WINDOW in_order AS (PARTITION BY match_id ORDER BY start_minute)
),
lineups AS (
    SELECT match_id, stint_no,
           list(player_id ORDER BY player_id) FILTER (own_side = 'home') AS at_home,
           list(player_id ORDER BY player_id) FILTER (own_side = 'away') AS visiting
    FROM stints JOIN spells USING (match_id)
    WHERE since <= start_minute AND (till IS NULL OR start_minute < till)
    GROUP BY ALL
),
scores AS (
    SELECT match_id, stint_no,
           count(*) FILTER (scoring_team = home_team) AS scored,
           count(*) FILTER (scoring_team = away_team AND away_team IS DISTINCT FROM home_team)
               AS conceded
    FROM stints JOIN ({GOAL_TIMELINE}) USING (match_id)
    WHERE start_minute <= goal_minute AND (end_minute IS NULL OR goal_minute < end_minute)
    GROUP BY ALL
)
SELECT stints.*, coalesce(at_home, []) AS home_players, coalesce(visiting, []) AS away_players,
       coalesce(scored, 0) AS home_goals, coalesce(conceded, 0) AS away_goals
FROM stints
LEFT JOIN lineups USING (match_id, stint_no)
LEFT JOIN scores USING (match_id, stint_no)
"""

LINEUP_PLUS_MINUS = f"""
WITH stretches AS ({LINEUP_STINTS}),
views(match_id, season, length, team, players, scored, conceded) AS (
    SELECT match_id, season, minutes, home_team, home_players, home_goals, away_goals FROM stretches
    UNION ALL
    SELECT match_id, season, minutes, away_team, away_players, away_goals, home_goals FROM stretches
)
SELECT season, team, players, count(DISTINCT match_id) AS matches, sum(length)::BIGINT AS minutes,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       goals_for - goals_against AS plus_minus
FROM views
WHERE team IS NOT NULL AND len(players) > 0
GROUP BY season, team, players
"""

PLAYER_WORKLOAD = f"""
WITH played AS (
    SELECT match_id, player_id, match_date, minutes
    FROM ({PLAYER_MINUTES}) JOIN match_sheets USING (match_id)
    WHERE minutes > 0 AND match_date IS NOT NULL
),
pairs AS (
    SELECT own.*, own.match_date - past.match_date AS age, past.minutes AS past_minutes
    FROM played own
    LEFT JOIN played past ON past.player_id = own.player_id AND past.match_date < own.match_date
)
SELECT match_id, player_id, match_date, minutes, min(age)::INTEGER AS rest_days,
       count(*) FILTER (age <= {RECENT_DAYS}) AS recent_matches,
       coalesce(sum(past_minutes) FILTER (age <= {RECENT_DAYS}), 0)::BIGINT AS recent_minutes
FROM pairs
GROUP BY ALL
"""

SELECTION_COUNTS = f"""
SELECT season, player_team, player_id,
       count(*) FILTER (entry_kind = 'lineup') AS in_lineup,
       count(*) FILTER (entry_kind = 'bench') AS on_bench
FROM ({ROSTER_ENTRIES})
GROUP BY ALL
HAVING in_lineup + on_bench > 0
"""

PLAYER_TENURES = f"""
SELECT player_id, player_team, min(season) AS first_season, max(season) AS last_season
FROM ({ROSTER_ENTRIES})
GROUP BY ALL
"""

PLAYER_CLUB_SPELLS = f"""
WITH listed AS (
    SELECT player_id, match_date, min(team) AS team
    FROM (SELECT match_id, team, unnest(lineup || bench) AS player_id FROM ({MATCH_SHEET_SIDES}))
    JOIN match_sheets USING (match_id)
    WHERE player_id <> 0 AND team IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT * FROM listed
    QUALIFY team IS DISTINCT FROM lag(team) OVER (PARTITION BY player_id ORDER BY match_date)
),
spells AS (
    SELECT player_id, (row_number() OVER career)::INTEGER AS spell_no, team,
           match_date AS valid_from, lead(match_date) OVER career AS valid_to
    FROM moves
    WINDOW career AS (PARTITION BY player_id ORDER BY match_date)
),
records(who, day, kind, event_team) AS (
    SELECT player_id, match_date, 'listing', NULL FROM listed
    UNION ALL
    SELECT event_player_id, match_date, 'event', event_team
    FROM ({DISTINCT_EVENTS}) JOIN match_sheets USING (match_id)
)
SELECT spells.*,
       count(*) FILTER (kind = 'listing') AS listed_dates,
       count(*) FILTER (kind = 'event') AS events,
       count(*) FILTER (event_team <> team) AS other_team_events
FROM spells
JOIN records ON who = player_id AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)
GROUP BY ALL
"""
