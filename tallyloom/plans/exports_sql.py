"""DuckDB SQL equivalents of the ``exports`` queries."""

from tallyloom.plans.sales_sql import LINES_WITH_HEADER

DELIMITED_EXPORT_LOAD = rf"""
WITH cells AS (
    SELECT file_name, fits, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INTEGER AS column_no, unnest(if(fits, fields, [])) AS text
    FROM ({LINES_WITH_HEADER})
    WHERE list_unique(names) = len(names)
),
typed AS (
    SELECT *, try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT) AS whole,
           try_cast(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DOUBLE) AS number,
           try_cast(regexp_extract(text, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS day
    FROM cells
),
types AS (
    SELECT column_name,
           CASE count(text) WHEN 0 THEN 'string' WHEN count(whole) THEN 'bigint'
                WHEN count(number) THEN 'double' WHEN count(day) THEN 'date' ELSE 'string'
           END AS column_type
    FROM typed
    GROUP BY column_name
)
SELECT file_name, column_name, column_no, column_type,
       count(*) FILTER (fits AND text IS NULL) AS null_count,
       count(number) AS number_count, count(day) AS date_count,
       count(text) - count(number) - count(day) AS other_count, sum(number) AS number_total
FROM typed JOIN types USING (column_name)
GROUP BY ALL
"""
