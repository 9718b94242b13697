"""DuckDB SQL reference implementations of the ``diagnostics`` queries that need no trained model."""

from tallyloom.plans.models_sql import BASELINE_PREDICTIONS
from tallyloom.plans.sensors_sql import UNPIVOTED_READINGS

FEATURE_STATISTICS = f"""
SELECT 'all' AS feature_set, measure AS feature, avg(value) AS mean,
       coalesce(stddev_samp(value), 0) AS std
FROM ({UNPIVOTED_READINGS})
WHERE complete
GROUP BY measure
"""

BASELINE_MISSES = f"""
SELECT steps_off, count(*) AS readings
FROM ({BASELINE_PREDICTIONS})
WHERE target = 'month'
GROUP BY steps_off
"""
