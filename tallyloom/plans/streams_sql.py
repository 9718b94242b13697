"""DuckDB SQL equivalents of the final output tables of the ``streams`` queries."""

from tallyloom.plans.league_sql import MATCH_TALLIES, RANKED_STANDINGS
from tallyloom.plans.players_sql import SEASON_PLUS_MINUS
from tallyloom.plans.sensors_sql import CLEAN_READINGS

STREAM_MATCH_SCORES = f"""
SELECT match_id, competition, season, home_team, away_team,
       home_goals, away_goals, home_passes, away_passes
FROM ({MATCH_TALLIES})
"""

STREAM_SEASON_STANDINGS = RANKED_STANDINGS

STREAM_PLAYER_PLUS_MINUS = SEASON_PLUS_MINUS

STREAM_SENSOR_HOURLY = f"""
SELECT site_id, floor(unix_time / 3600)::BIGINT * 3600 AS hour_start,
       count(*) AS readings,
       count(*) FILTER (complete) AS complete_readings,
       avg(temperature) AS mean_temperature,
       avg(power_tenants) AS mean_power_tenants,
       max(power_solar_panels) AS max_power_solar_panels
FROM ({CLEAN_READINGS})
GROUP BY ALL
"""
