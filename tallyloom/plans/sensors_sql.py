"""DuckDB SQL equivalents of the ``sensors`` queries."""

from tallyloom.sensors.readings import MEASURES, DEFAULT_TIMEZONE

_MEASURE_COLUMNS_SQL = ", ".join(MEASURES)

CLEAN_READINGS = f"""
WITH finite AS (
    SELECT DISTINCT site_id, unix_time,
           CASE WHEN isfinite(COLUMNS({list(MEASURES)})) THEN COLUMNS({list(MEASURES)}) END
    FROM sensor_readings
)
SELECT *,
       timezone('{DEFAULT_TIMEZONE}', to_timestamp(unix_time)) AS local_time,
       month(local_time)::INTEGER AS local_month,
       hour(local_time)::INTEGER AS local_hour,
       temperature + humidity + wind_speed IS NOT NULL AS has_weather,
       power_tenants + power_maintenance + power_solar_panels IS NOT NULL AS has_power,
       has_weather AND has_power AND electricity_price IS NOT NULL AS complete
FROM finite
"""

UNPIVOTED_READINGS = f"""
SELECT * FROM ({CLEAN_READINGS}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURE_COLUMNS_SQL}))
"""

SENSOR_MISSING_PROFILE = f"""
WITH clean AS ({CLEAN_READINGS}),
subjects(site_id, local_time, subject, present) AS (
    SELECT site_id, local_time, measure, value IS NOT NULL FROM ({UNPIVOTED_READINGS})
    UNION ALL SELECT site_id, local_time, 'weather', has_weather FROM clean
    UNION ALL SELECT site_id, local_time, 'power', has_power FROM clean
    UNION ALL SELECT site_id, local_time, 'all', complete FROM clean
)
SELECT site_id, strftime(local_time, '%Y-%m') AS year_month, subject,
       count(*) AS readings, count(*) FILTER (NOT present) AS missing
FROM subjects
GROUP BY ALL
"""

SENSOR_GAPS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY unix_time) AS n
    FROM ({CLEAN_READINGS})
)
SELECT site_id, unix_time AS last_time,
       lead(unix_time) OVER site AS next_time,
       lead(unix_time) OVER site - unix_time - 60 AS gap_seconds,
       lead(n) OVER site - n - 1 AS incomplete_readings
FROM numbered
WHERE complete
WINDOW site AS (PARTITION BY site_id ORDER BY unix_time)
QUALIFY gap_seconds > 0
"""

SENSOR_MONTH_HOUR_PROFILE = f"""
SELECT local_month, local_hour, measure, count(*) AS readings,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM ({UNPIVOTED_READINGS})
WHERE value IS NOT NULL
GROUP BY ALL
"""

SENSOR_DAILY_ENERGY_COST = f"""
SELECT site_id, local_time::DATE AS local_date, count(*) AS readings,
       sum(power_tenants + power_maintenance) / 60000 AS used_kwh,
       sum(power_solar_panels) / 60000 AS solar_kwh,
       sum((power_tenants + power_maintenance - power_solar_panels) * electricity_price)
           / 60000 / 1000 AS net_cost_eur
FROM ({CLEAN_READINGS})
WHERE has_power AND electricity_price IS NOT NULL
GROUP BY ALL
"""

SENSOR_CORRELATIONS = f"""
WITH names AS (SELECT unnest({list(MEASURES)}) AS measure),
present AS (SELECT * FROM ({UNPIVOTED_READINGS}) WHERE value IS NOT NULL),
pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
    FROM present a JOIN present b USING (site_id, unix_time)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(x) AS readings,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM names a
JOIN names b ON a.measure < b.measure
LEFT JOIN pairs ON pairs.measure_a = a.measure AND pairs.measure_b = b.measure
GROUP BY a.measure, b.measure
"""

COMPLETE_READINGS = f"SELECT site_id, unix_time, {_MEASURE_COLUMNS_SQL} FROM ({CLEAN_READINGS}) WHERE complete"

POWER_BALANCE = f"""
SELECT site_id, unix_time, power_tenants + power_maintenance AS used_watts,
       used_watts - power_solar_panels AS grid_watts,
       100 * power_solar_panels / nullif(used_watts, 0) AS solar_pct
FROM ({CLEAN_READINGS})
WHERE has_power
"""

SITE_COVERAGE = f"""
SELECT site_id, arg_min(local_time, unix_time) AS first_reading,
       arg_max(local_time, unix_time) AS last_reading
FROM ({CLEAN_READINGS})
GROUP BY site_id
"""

SENSOR_OVERVIEW = f"""
SELECT count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(electricity_price) AS mean_price,
       sum(power_solar_panels) AS solar_watt_minutes
FROM ({CLEAN_READINGS})
"""

SENSOR_SERIES_REPAIR = f"""
WITH measured AS (SELECT site_id, unix_time, measure, value FROM ({UNPIVOTED_READINGS})),
known AS (SELECT * FROM measured WHERE value IS NOT NULL),
mended AS (
    SELECT own.*, coalesce(own.value, CASE WHEN b.unix_time - a.unix_time <= 3600 THEN
               a.value + (b.value - a.value) * (own.unix_time - a.unix_time)
                                             / (b.unix_time - a.unix_time) END) AS repaired
    FROM measured own
    ASOF LEFT JOIN known a
        ON own.site_id = a.site_id AND own.measure = a.measure AND own.unix_time > a.unix_time
    ASOF LEFT JOIN known b
        ON own.site_id = b.site_id AND own.measure = b.measure AND own.unix_time < b.unix_time
)
SELECT site_id, unix_time,
       {", ".join(f"max(repaired) FILTER (measure = '{name}') AS {name}" for name in MEASURES)},
       (count(repaired) - count(value))::INTEGER AS filled_values,
       (count(*) - count(repaired))::INTEGER AS missing_values
FROM mended
GROUP BY ALL
"""

SENSOR_OUTLIER_SCREEN = f"""
WITH known AS (SELECT * FROM ({UNPIVOTED_READINGS}) WHERE value IS NOT NULL)
SELECT site_id, own.unix_time, measure, own.value AS measured_value, count(*) AS neighbours,
       median(other.value) AS local_median, 1.4826 * mad(other.value) AS local_spread
FROM known own JOIN known other USING (site_id, measure)
WHERE other.unix_time BETWEEN own.unix_time - 900 AND own.unix_time + 900
GROUP BY ALL
HAVING neighbours >= 5 AND local_spread > 0
   AND abs(measured_value - local_median) > 5 * local_spread
"""

PRICE_SPIKE_RESPONSE = f"""
WITH clean AS (
    SELECT site_id, unix_time, electricity_price AS price,
           power_tenants + power_maintenance - power_solar_panels AS watts
    FROM ({CLEAN_READINGS})
),
starts AS (
    SELECT site_id, unix_time AS start_time FROM clean WHERE price IS NOT NULL
    QUALIFY price > 100 AND lag(price, 1, 0) OVER (PARTITION BY site_id ORDER BY unix_time) <= 100
),
spikes AS (
    SELECT starts.*, calm.unix_time AS end_time
    FROM starts ASOF LEFT JOIN (FROM clean WHERE price <= 100) calm
        ON starts.site_id = calm.site_id AND start_time < calm.unix_time
),
paired AS (
    SELECT *, unix_time >= start_time AND (end_time IS NULL OR unix_time < end_time) AS during,
           unix_time >= start_time - 604800 AND unix_time < start_time AS earlier
    FROM spikes JOIN clean USING (site_id)
)
SELECT site_id, start_time, end_time, max(price) FILTER (during) AS peak_price,
       count(watts) FILTER (during) AS spike_readings, avg(watts) FILTER (during) AS spike_watts,
       count(watts) FILTER (earlier) AS baseline_readings,
       avg(watts) FILTER (earlier) AS baseline_watts
FROM paired
GROUP BY ALL
"""
