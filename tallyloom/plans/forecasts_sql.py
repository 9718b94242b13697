"""DuckDB SQL equivalents of the ``forecasts`` queries, excluding model output columns."""

from tallyloom.plans.league_sql import MATCH_RESULTS
from tallyloom.plans.sensors_sql import CLEAN_READINGS
from tallyloom.sensors.readings import DEFAULT_TIMEZONE

HOURLY_POWER_BASELINES = f"""
WITH hours AS (
    SELECT site_id, (floor(unix_time / 3600) * 3600)::BIGINT AS hour_start,
           timezone('{DEFAULT_TIMEZONE}', to_timestamp(hour_start))::DATE AS local_date,
           avg(power_tenants) AS actual
    FROM ({CLEAN_READINGS})
    WHERE power_tenants IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, avg(past.actual) AS baseline
FROM hours own
LEFT JOIN hours past ON own.site_id = past.site_id AND past.local_date < own.local_date
GROUP BY ALL
"""

MATCH_FORM = f"""
WITH matches AS (
    SELECT results.*, match_date
    FROM ({MATCH_RESULTS}) results JOIN match_sheets USING (match_id)
    WHERE home_team <> away_team AND match_date IS NOT NULL
),
sides(team, day, margin) AS (
    SELECT home_team, match_date, home_goals - away_goals FROM matches
    UNION ALL SELECT away_team, match_date, away_goals - home_goals FROM matches
)
SELECT match_id, competition, season, home_team, away_team, match_date,
       CASE sign(home_goals - away_goals) WHEN 1 THEN 'home' WHEN 0 THEN 'draw' ELSE 'away' END
           AS outcome,
       (SELECT avg(margin) FROM sides WHERE team = home_team AND day < match_date) AS home_form,
       (SELECT avg(margin) FROM sides WHERE team = away_team AND day < match_date) AS away_form,
       match_date >= DATE '2018-01-01' AS is_test
FROM matches
"""
