"""DuckDB SQL reference implementations of the ``audits`` queries."""

from tallyloom.plans.players_sql import (
    DISTINCT_EVENTS,
    GOAL_PLUS_MINUS,
    GOAL_TIMELINE,
    ROSTER_ENTRIES_WITH_SIDE,
    PLAYER_MINUTES,
    MATCH_SHEET_SIDES,
)

VALIDATED_EVENTS = """
SELECT *, [start_position.x, start_position.y, end_position.x, end_position.y] AS coordinates,
       CASE WHEN competition IS NULL OR season IS NULL OR home_team IS NULL OR away_team IS NULL
                THEN 'missing_match_field'
            WHEN event_team IS NULL OR event_team NOT IN (home_team, away_team) THEN 'unknown_team'
            WHEN event_period IS NULL OR event_period NOT IN ('1H', '2H') THEN 'bad_period'
            WHEN event_time IS NULL OR event_time < 0 OR NOT isfinite(event_time) THEN 'bad_time'
            WHEN list_min(coordinates) < 0 OR list_max(coordinates) > 100 THEN 'bad_position'
            ELSE 'valid'
       END AS load_status
FROM match_events
"""

MATCH_EVENTS_LOAD = f"""
SELECT competition, season, load_status, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS repeats_dropped
FROM ({VALIDATED_EVENTS})
GROUP BY ALL
"""

MATCH_SHEET_CHECKS = f"""
WITH sides AS (SELECT * FROM ({MATCH_SHEET_SIDES}) WHERE match_status = 'Played'),
people AS (
    SELECT match_id, side, player_id,
           bool_or(entry_kind = 'lineup') AS starts, bool_or(entry_kind = 'bench') AS on_bench,
           bool_or(entry_kind = 'on') AS enters, bool_or(entry_kind = 'off') AS leaves
    FROM ({ROSTER_ENTRIES_WITH_SIDE}) SEMI JOIN sides USING (match_id)
    GROUP BY ALL
),
squads AS (SELECT * FROM people WHERE starts OR on_bench)
SELECT match_id, side, 'lineup_size' AS problem FROM sides WHERE len(list_distinct(lineup)) <> 11
UNION SELECT match_id, side, 'starter_on_bench' FROM people WHERE starts AND on_bench
UNION SELECT match_id, a.side, 'in_both_teams'
      FROM squads a JOIN squads b USING (match_id, player_id) WHERE a.side <> b.side
UNION SELECT match_id, side, 'unknown_player' FROM squads ANTI JOIN players USING (player_id)
UNION SELECT match_id, side, 'incomplete_substitution'
      FROM (SELECT *, unnest(slots) AS slot FROM sides)
      WHERE list_count([slot.player_in, slot.player_out, slot.sub_minute]) IN (1, 2)
UNION SELECT match_id, side, 'entrant_not_on_bench' FROM people WHERE enters AND NOT on_bench
UNION SELECT match_id, side, 'leaver_never_on' FROM people WHERE leaves AND NOT (starts OR enters)
"""

MATCH_COVERAGE_CHECK = f"""
SELECT match_id, match_status, count(event_id) AS events,
       CASE WHEN count(s.match_id) = 0 THEN 'no_sheet'
            WHEN count(event_id) = 0 THEN 'no_events'
            WHEN bool_or(
                e.competition IS DISTINCT FROM s.competition
                OR e.season IS DISTINCT FROM s.season
                OR home_team IS DISTINCT FROM home_team_data.team
                OR away_team IS DISTINCT FROM away_team_data.team
            ) THEN 'conflict'
            WHEN count(*) FILTER (event_period = '1H') = 0
                OR count(*) FILTER (event_period = '2H') = 0 THEN 'missing_half'
            ELSE 'ok'
       END AS coverage
FROM ({DISTINCT_EVENTS}) e FULL JOIN match_sheets s USING (match_id)
GROUP BY 1, 2
"""

GOAL_EVENT_RECONCILIATION = f"""
SELECT match_id,
       count(*) FILTER (goal) AS scorer_events,
       count(*) FILTER (own_goal) AS own_goals,
       count(*) FILTER (NOT goal AND tagged_goal AND event_type = 'Save attempt') AS keeper_events
FROM ({DISTINCT_EVENTS})
GROUP BY match_id
HAVING scorer_events <> keeper_events
"""

EVENTS_OFF_PITCH = f"""
SELECT event_id, e.match_id, event_player_id AS player_id, clock_minute AS event_minute,
       CASE WHEN m.player_id IS NULL THEN 'not_on_sheet'
            WHEN start_minute IS NULL THEN 'never_on'
            WHEN clock_minute < start_minute THEN 'before_entry'
            WHEN went_off AND clock_minute >= end_minute THEN 'after_exit'
       END AS reason
FROM ({DISTINCT_EVENTS}) e
LEFT JOIN ({PLAYER_MINUTES}) m ON m.match_id = e.match_id AND m.player_id = event_player_id
WHERE e.match_id IN (SELECT match_id FROM match_sheets)
    AND event_player_id <> 0 AND clock_minute IS NOT NULL AND reason IS NOT NULL
"""

EVENT_TAG_COUNTS = f"""
WITH tagged AS (
    SELECT event_type, sub_event,
           count(*) OVER (PARTITION BY event_type, sub_event) AS all_events,
           if(list_count(tags) > 0, list_distinct(tags), [NULL]) AS distinct_tags
    FROM ({DISTINCT_EVENTS})
)
SELECT event_type, sub_event, tag, count(*) AS events, count(*) / max(all_events) AS share
FROM (SELECT *, unnest(distinct_tags) AS tag FROM tagged)
GROUP BY event_type, sub_event, tag
"""

REJECTED_EVENTS = f"""
SELECT DISTINCT event_id, match_id, delivery_date, load_status
FROM ({VALIDATED_EVENTS})
WHERE load_status <> 'valid'
"""

EVENT_TYPE_COUNTS = f"""
SELECT event_type, count(*) AS events, count(nullif(event_player_id, 0)) AS with_player,
       count(event_team) AS with_team
FROM ({DISTINCT_EVENTS})
GROUP BY event_type
"""

TAGGED_EVENTS = f"""
SELECT event_id, match_id, event_type, event_player_id
FROM ({DISTINCT_EVENTS})
WHERE tagged_goal AND accurate
"""

UNATTRIBUTED_GOALS = f"""
SELECT event_id, match_id, home_team, away_team, event_team
FROM ({DISTINCT_EVENTS})
WHERE goal AND (event_team = home_team OR event_team = away_team) IS NOT TRUE
"""

GOAL_HEADCOUNTS = f"""
SELECT players_on_pitch, count(*) AS goals
FROM (
    SELECT count(player_id) AS players_on_pitch
    FROM ({GOAL_TIMELINE}) LEFT JOIN ({GOAL_PLUS_MINUS}) USING (event_id)
    GROUP BY event_id
)
GROUP BY players_on_pitch
"""

PERIOD_SPANS = """
SELECT match_id, event_period,
       min(event_time) FILTER (isfinite(event_time)) AS first_time,
       max(event_time) FILTER (isfinite(event_time)) AS last_time
FROM match_events
GROUP BY ALL
"""
