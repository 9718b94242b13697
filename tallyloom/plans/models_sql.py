"""DuckDB SQL equivalents of the ``models`` queries that do not require a trained model."""

from tallyloom.plans.sensors_sql import CLEAN_READINGS

ML_PREPARE = f"""
WITH clean AS (
    SELECT *, [temperature, humidity, wind_speed] AS weather,
           [power_tenants, power_maintenance, power_solar_panels] AS power
    FROM ({CLEAN_READINGS})
)
SELECT feature_set, site_id, unix_time, local_time, local_month, local_hour, features
FROM (
    SELECT *, 'weather' AS feature_set, weather AS features FROM clean WHERE has_weather
    UNION ALL SELECT *, 'power', power FROM clean WHERE has_power
    UNION ALL SELECT *, 'all', weather || power || [electricity_price] FROM clean WHERE complete
)
"""

BASELINE_PREDICTIONS = f"""
WITH clean AS ({CLEAN_READINGS}),
binned(target, ring, bin, label) AS (
    SELECT 'month', 12, floor(temperature / 2), local_month FROM clean
    UNION ALL SELECT 'hour', 24, floor(power_tenants / 2000), local_hour FROM clean
),
shared AS (
    SELECT *,
           count(*) OVER (PARTITION BY target, bin, label)
               / count(*) OVER (PARTITION BY target, bin) AS true_probability
    FROM binned
    WHERE bin IS NOT NULL
),
guessed AS (
    SELECT *,
           first_value(label) OVER (PARTITION BY target, bin ORDER BY true_probability DESC, label)
               AS prediction
    FROM shared
)
SELECT *, least(abs(label - prediction), ring - abs(label - prediction)) AS steps_off FROM guessed
"""

ML_CYCLIC_METRICS = f"""
WITH counts AS (
    SELECT target, nullif(count(label), 0) AS n,
           count(*) FILTER (steps_off = 0) AS hits,
           count(*) FILTER (steps_off <= 1) AS within_1,
           count(*) FILTER (steps_off <= 2) AS within_2,
           avg(true_probability) AS mean_true_probability
    FROM (VALUES ('month'), ('hour')) targets(target)
    LEFT JOIN ({BASELINE_PREDICTIONS}) USING (target)
    GROUP BY target
)
SELECT target, coalesce(n, 0) AS readings, hits / n AS accuracy,
       ((20000 * hits + n) // (2 * n)) / 100 AS pct_correct,
       ((20000 * within_1 + n) // (2 * n)) / 100 AS pct_within_1,
       ((20000 * within_2 + n) // (2 * n)) / 100 AS pct_within_2,
       mean_true_probability
FROM counts
"""
