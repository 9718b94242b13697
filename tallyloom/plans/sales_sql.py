"""DuckDB SQL equivalents of the ``sales`` queries."""

from tallyloom.plans.defaults import SALES_YEARS
from tallyloom.sales.parsing import HEADER, REQUIRED_FIELDS

SPLIT_LINES = r"""
SELECT *, list_transform(
           regexp_extract_all(line_text || '|', '("[^"]*"|[^|]*)\|', 1),
           lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
       ) AS fields
FROM game_sales_lines
"""

SALES_LINE_COUNTS = f"""
SELECT CASE WHEN line_text = '' THEN 'empty' WHEN line_text = '{HEADER}' THEN 'header'
            WHEN len(fields) = 10 THEN 'release' ELSE 'malformed' END AS kind,
       count(*) AS lines
FROM ({SPLIT_LINES})
GROUP BY kind
"""

RELEASES = rf"""
WITH typed AS (
    SELECT fields, list_transform(
               fields[6:],
               lambda field: try_cast(regexp_extract(field, '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6))
           ) AS figures
    FROM ({SPLIT_LINES})
    WHERE len(fields) = 10 AND line_text <> '{HEADER}'
)
SELECT fields[1] AS title, fields[2] AS platform, fields[3] AS genre, fields[4] AS publisher,
       try_cast(regexp_extract(fields[5], '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS release_date,
       figures[1] AS na_sales, figures[2] AS eu_sales, figures[3] AS jp_sales,
       figures[4] AS other_sales, figures[5] AS total_sales
FROM typed
"""

SALES_CSV_LOAD = f"""
SELECT title, platform, genre, publisher, release_date, COLUMNS('_sales')::DOUBLE FROM ({RELEASES})
"""

PUBLISHER_YEARS = f"""
SELECT publisher, year(release_date)::INTEGER AS release_year, count(*) AS titles,
       count(*) - count(na_sales) AS missing_titles,
       sum(na_sales) AS na_total, sum(total_sales) AS global_total
FROM ({RELEASES})
WHERE publisher IS NOT NULL AND release_date IS NOT NULL
GROUP BY ALL
"""

SALES_PUBLISHER_REPORT = f"""
WITH years AS (
    SELECT * FROM ({PUBLISHER_YEARS})
    WHERE release_year BETWEEN {SALES_YEARS[0]} AND {SALES_YEARS[1]}
),
leader AS (
    SELECT publisher, sum(na_total) AS sold, sum(missing_titles)::BIGINT AS missing
    FROM years
    GROUP BY publisher
    ORDER BY sold DESC NULLS LAST, publisher
    LIMIT 1
)
SELECT publisher, round(sold, 2)::DOUBLE AS total_na_sales, missing AS missing_titles,
       release_year, round(na_total, 2)::DOUBLE AS na_total,
       round(global_total, 2)::DOUBLE AS global_total
FROM years JOIN leader USING (publisher)
ORDER BY release_year
"""

PUBLISHER_YEAR_RANKING = f"""
SELECT release_year,
       row_number() OVER (PARTITION BY release_year ORDER BY y.na_total DESC, publisher)::INTEGER
           AS pos,
       publisher, titles, missing_titles, y.na_total::DOUBLE AS na_total,
       y.na_total::DOUBLE / nullif(sum(y.na_total) OVER (PARTITION BY release_year), 0) AS na_share
FROM ({PUBLISHER_YEARS}) y
WHERE y.na_total IS NOT NULL
QUALIFY pos <= 5
"""

SALES_TOP_PUBLISHER = (
    f"SELECT DISTINCT publisher, total_na_sales FROM ({SALES_PUBLISHER_REPORT})"
)

SALES_MISSING_COUNT = (
    f"SELECT DISTINCT publisher, missing_titles FROM ({SALES_PUBLISHER_REPORT})"
)

SALES_BY_YEAR = f"""
SELECT release_year, na_total, global_total FROM ({SALES_PUBLISHER_REPORT})
ORDER BY release_year
"""

PERIOD_RELEASES = f"""
SELECT * FROM ({SALES_CSV_LOAD})
WHERE year(release_date) BETWEEN {SALES_YEARS[0]} AND {SALES_YEARS[1]}
"""

LEADING_PUBLISHER_RELEASES = f"""
SELECT * FROM ({PERIOD_RELEASES}) SEMI JOIN ({SALES_TOP_PUBLISHER}) USING (publisher)
"""

RELEASES_WITHOUT_FIGURES = f"""
SELECT * FROM ({SALES_CSV_LOAD}) WHERE na_sales IS NULL AND total_sales IS NOT NULL
"""

GENRE_SALES = (
    f"SELECT genre, sum(COLUMNS('_sales'))::DOUBLE FROM ({RELEASES}) GROUP BY genre"
)

GENRE_BESTSELLERS = f"""
WITH titles AS (
    SELECT genre, title, sum(total_sales) AS sold
    FROM ({RELEASES})
    WHERE title IS NOT NULL AND total_sales IS NOT NULL
    GROUP BY ALL
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY sold DESC, title)::INTEGER AS pos,
       title, round(sold, 2)::DOUBLE AS total_sales
FROM titles
QUALIFY pos <= 3
"""

MARKET_BY_YEAR = f"""
SELECT year(release_date)::INTEGER AS release_year, round(sum(COLUMNS('_sales')), 2)::DOUBLE
FROM ({RELEASES})
GROUP BY release_year
"""

RELEASES_PER_MONTH = f"""
SELECT year(release_date)::INTEGER AS release_year, month(release_date)::INTEGER AS release_month,
       count(*) AS releases
FROM ({RELEASES})
GROUP BY ALL
"""

PUBLISHERS_BY_RELEASES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, publisher)::INTEGER AS pos,
       publisher, count(*) AS releases
FROM ({RELEASES})
WHERE publisher IS NOT NULL
GROUP BY publisher
"""

LINES_WITH_HEADER = f"""
SELECT *, first(line_text) OVER file AS header, first(fields) OVER file AS names,
       line_text <> header AND len(fields) = len(names) AS fits
FROM ({SPLIT_LINES})
WHERE line_text <> ''
WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
"""

SALES_FILES_MERGE = rf"""
WITH judged AS (
    SELECT *, list_unique(names) = len(names) AND names @> {list(REQUIRED_FIELDS)} AS loaded,
           CASE WHEN loaded AND fits THEN map(names, fields) END AS stored
    FROM ({LINES_WITH_HEADER})
)
SELECT file_name, if(loaded, 'loaded', 'refused') AS file_status, count(stored) AS releases,
       count(*) FILTER (NOT loaded OR len(fields) <> len(names)) AS quarantined,
       count(DISTINCT stored['publisher']) AS publishers,
       max(try_cast(regexp_extract(stored['release_date'], '^\d\d\d\d-\d\d-\d\d$') AS DATE))
           AS last_release,
       sum(try_cast(regexp_extract(stored['na_sales'], '^-?\d+(\.\d+)?$') AS DOUBLE)) AS na_total,
       sum(try_cast(regexp_extract(stored['total_sales'], '^-?\d+(\.\d+)?$') AS DOUBLE))
           AS global_total
FROM judged
GROUP BY ALL
"""
