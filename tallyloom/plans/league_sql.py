"""DuckDB SQL equivalents of the ``league`` queries."""

from tallyloom.plans.defaults import COMPETITION, SEASON
from tallyloom.plans.passes_sql import (
    MATCH_PASSES,
    TEAM_PASS_RATIO,
    WORST_PASSING_TEAMS,
)
from tallyloom.plans.players_sql import (
    DISTINCT_EVENTS,
    MOST_MINUTES_BY_ROLE,
    PLAYER_MINUTES,
    TOP_PLUS_MINUS,
)

MATCH_TALLIES = f"""
SELECT match_id, competition, season, home_team, away_team,
       count(*) AS events,
       count(*) FILTER (delivery_date < DATE '2018-01-01') AS early_events,
       count(*) FILTER (scoring_side = 'home') AS home_goals,
       count(*) FILTER (scoring_side = 'away') AS away_goals,
       count(*) FILTER (event_type = 'Pass' AND event_team = home_team) AS home_passes,
       count(*) FILTER (event_type = 'Pass' AND event_team = away_team) AS away_passes,
       count(*) FILTER (event_type = 'Pass' AND event_team = home_team AND accurate) AS home_good,
       count(*) FILTER (event_type = 'Pass' AND event_team = away_team AND accurate) AS away_good
FROM ({DISTINCT_EVENTS})
GROUP BY ALL
"""

MATCH_RESULTS = f"""
SELECT match_id, competition, season, home_team, away_team, home_goals, away_goals
FROM ({MATCH_TALLIES})
"""

MATCH_SUMMARY = f"""
SELECT count(*) AS matches,
       count(*) FILTER (home_goals + away_goals = 0) AS goalless_matches,
       max(home_goals + away_goals) AS most_goals,
       sum(home_goals + away_goals)::BIGINT AS total_goals
FROM ({MATCH_RESULTS})
"""

TEAM_MATCHES = f"""
WITH tallies AS ({MATCH_TALLIES}),
sides AS (
    SELECT match_id, competition, season, 'home' AS venue, home_team AS team,
           away_team AS opponent, home_goals AS scored, away_goals AS conceded,
           home_passes AS passes, home_good AS good
    FROM tallies
    UNION ALL
    SELECT match_id, competition, season, 'away', away_team,
           home_team, away_goals, home_goals, away_passes, away_good
    FROM tallies
)
SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS points
FROM sides
"""

SEASON_STANDINGS = f"""
SELECT competition, season, team,
       count(*) AS games,
       count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS losses,
       sum(scored)::BIGINT AS goals_scored,
       sum(conceded)::BIGINT AS goals_conceded,
       sum(points)::BIGINT AS points
FROM ({TEAM_MATCHES})
GROUP BY ALL
"""

SEASON_SUMMARY = f"""
SELECT count(*) AS team_seasons,
       count(*) FILTER (points > 70) AS teams_above_70,
       min(points) AS lowest_points,
       sum(points)::BIGINT AS total_points,
       sum(goals_scored)::BIGINT AS total_scored,
       sum(goals_conceded)::BIGINT AS total_conceded
FROM ({SEASON_STANDINGS})
"""

RANKED_STANDINGS = f"""
SELECT competition, season, team,
       row_number() OVER (
           PARTITION BY competition, season
           ORDER BY points DESC, goals_scored - goals_conceded DESC, goals_scored DESC,
                    team NULLS LAST
       )::INTEGER AS pos,
       games, wins, draws, losses, goals_scored, goals_conceded, points
FROM ({SEASON_STANDINGS})
"""

LEAGUE_TABLES_PUBLISH = f"""
SELECT competition, season, pos, team, games AS pld, wins AS w, draws AS d, losses AS l,
       goals_scored AS gf, goals_conceded AS ga,
       if(gf > ga, '+', '') || (gf - ga) AS gd,
       points AS pts
FROM ({RANKED_STANDINGS})
"""

LEAGUE_TABLE = f"""
SELECT * FROM ({LEAGUE_TABLES_PUBLISH})
WHERE competition = '{COMPETITION}' AND season = '{SEASON}'
ORDER BY pos
"""

BEST_TEAMS = f"""
SELECT t.team, t.competition AS league, pos, pld, w, d, l, gf, ga, gd, pts,
       ((200 * pts + pld) // (2 * pld)) / 100 AS avg_points,
       r.pass_success_ratio AS pass_ratio
FROM ({LEAGUE_TABLES_PUBLISH}) t
LEFT JOIN ({TEAM_PASS_RATIO}) r
    ON r.competition IS NOT DISTINCT FROM t.competition
    AND r.season = t.season
    AND r.team IS NOT DISTINCT FROM t.team
WHERE t.season = '{SEASON}'
QUALIFY row_number() OVER (PARTITION BY t.competition ORDER BY pts / pld DESC, pos) <= 2
ORDER BY pts / pld DESC, pos, league NULLS LAST
"""

TEAM_AVERAGES = f"""
SELECT competition, season, team, games, goals_scored - goals_conceded AS goal_difference,
       points / games AS points_per_game, goal_difference / games AS margin_per_game
FROM ({SEASON_STANDINGS})
"""

TEAM_SEASONS_BY_AVERAGE = f"""
SELECT * FROM ({TEAM_AVERAGES})
ORDER BY points_per_game DESC, margin_per_game DESC, team, competition, season
"""

TEAMS_ABOVE_POINTS = f"""
SELECT competition, season, team, games, points FROM ({SEASON_STANDINGS}) WHERE points > 70
"""

STANDINGS_BY_GAME_WEEK = f"""
WITH played AS (
    SELECT m.*, s.game_week
    FROM ({TEAM_MATCHES}) m JOIN match_sheets s USING (match_id)
    WHERE s.game_week IS NOT NULL
),
totals AS (
    SELECT w.competition, w.season, w.game_week, p.team,
           count(*) FILTER (p.game_week <= w.game_week) AS games,
           sum(if(p.game_week <= w.game_week, points, 0))::BIGINT AS points,
           sum(if(p.game_week <= w.game_week, scored - conceded, 0))::BIGINT AS goal_difference,
           sum(if(p.game_week <= w.game_week, scored, 0))::BIGINT AS goals_scored
    FROM (SELECT DISTINCT competition, season, game_week FROM played) w
    JOIN played p
        ON p.competition IS NOT DISTINCT FROM w.competition
        AND p.season IS NOT DISTINCT FROM w.season
    GROUP BY w.competition, w.season, w.game_week, p.team
)
SELECT competition, season, game_week, team,
       row_number() OVER (
           PARTITION BY competition, season, game_week
           ORDER BY points DESC, goal_difference DESC, goals_scored DESC, team NULLS LAST
       )::INTEGER AS pos,
       games, points, goal_difference, goals_scored
FROM totals
"""

HOME_AWAY_SPLITS = f"""
SELECT competition, season, team, venue,
       count(*) AS games,
       sum(points)::BIGINT AS points,
       sum(scored)::BIGINT AS goals_scored,
       sum(conceded)::BIGINT AS goals_conceded,
       avg(100 * good / nullif(passes, 0)) AS pass_ratio
FROM ({TEAM_MATCHES})
GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
SELECT team AS team_a, opponent AS team_b,
       count(*) AS games,
       count(*) FILTER (scored > conceded) AS a_wins,
       count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS b_wins,
       sum(scored)::BIGINT AS a_goals,
       sum(conceded)::BIGINT AS b_goals
FROM ({TEAM_MATCHES})
WHERE team < opponent
GROUP BY ALL
"""

TEAM_STREAKS = f"""
WITH numbered AS (
    SELECT team, scored - conceded AS margin,
           row_number() OVER (PARTITION BY team ORDER BY match_date, match_id, margin) AS n
    FROM ({TEAM_MATCHES}) JOIN match_sheets USING (match_id)
    WHERE team IS NOT NULL AND match_date IS NOT NULL
),
current_runs AS (
    SELECT team,
           n - max(if(margin <= 0, n, 0)) OVER so_far AS winning,
           n - max(if(margin < 0, n, 0)) OVER so_far AS unbeaten,
           n - max(if(margin > 0, n, 0)) OVER so_far AS winless
    FROM numbered
    WINDOW so_far AS (PARTITION BY team ORDER BY n)
)
SELECT team, count(*) AS games, max(winning) AS longest_winning,
       max(unbeaten) AS longest_unbeaten, max(winless) AS longest_winless
FROM current_runs
GROUP BY team
"""

RUNNING_SCORE = f"""
WITH scores AS (
    SELECT event_id, match_id, scoring_side,
           row_number() OVER so_far AS goal_no,
           count(*) FILTER (scoring_side = 'home') OVER so_far AS home_goals,
           count(*) FILTER (scoring_side = 'away') OVER so_far AS away_goals,
           count(*) FILTER (scoring_side = 'home') OVER (PARTITION BY match_id) AS home_final,
           count(*) FILTER (scoring_side = 'away') OVER (PARTITION BY match_id) AS away_final
    FROM ({DISTINCT_EVENTS})
    WHERE scoring_side IS NOT NULL
    WINDOW so_far AS (
        PARTITION BY match_id ORDER BY event_period NULLS LAST, event_time NULLS LAST, event_id
    )
)
SELECT event_id, match_id, goal_no::INTEGER AS goal_no, home_goals, away_goals,
       (scoring_side = 'home' AND home_final > away_final AND home_goals = away_final + 1)
       OR (scoring_side = 'away' AND away_final > home_final AND away_goals = home_final + 1)
           AS is_decider
FROM scores
"""

MATCH_RESULTS_UPSERT = f"""
SELECT match_id, competition, season, home_team, away_team, events, home_goals, away_goals,
       CASE early_events WHEN 0 THEN 'inserted' WHEN events THEN 'unchanged' ELSE 'updated' END
           AS last_change
FROM ({MATCH_TALLIES})
"""

FOOTBALL_SEASON_RUN = f"""
SELECT table_name, row_count,
       if(table_name = 'worst_passing_teams', NULL, coalesce(total, 0))::BIGINT AS control_total
FROM (
    SELECT 'match_results', count(*), sum(home_goals) FROM ({MATCH_RESULTS})
    UNION ALL SELECT 'season_standings', count(*), sum(points) FROM ({SEASON_STANDINGS})
    UNION ALL SELECT 'league_table', count(*), sum(pts) FROM ({LEAGUE_TABLE})
    UNION ALL SELECT 'match_passes', count(*), sum(successful_passes) FROM ({MATCH_PASSES})
    UNION ALL SELECT 'worst_passing_teams', count(*), NULL FROM ({WORST_PASSING_TEAMS})
    UNION ALL SELECT 'best_teams', count(*), sum(pts) FROM ({BEST_TEAMS})
    UNION ALL SELECT 'player_minutes', count(*), sum(minutes) FROM ({PLAYER_MINUTES})
    UNION ALL SELECT 'most_minutes_by_role', count(*), sum(minutes) FROM ({MOST_MINUTES_BY_ROLE})
    UNION ALL SELECT 'top_plus_minus', count(*), sum(plus_minus) FROM ({TOP_PLUS_MINUS})
) totals(table_name, row_count, total)
"""
