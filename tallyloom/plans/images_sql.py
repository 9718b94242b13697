"""DuckDB SQL equivalents of the ``images`` queries, excluding PNG decoding, which SQL can't do."""

from tallyloom.images.pixels import PALETTE

IMAGE_PIXELS = """
WITH cut AS (
    SELECT origin, regexp_extract_all(hex(pixel_data), repeat('..', n_channels)) AS pixels
    FROM image_bitmaps
    WHERE n_channels >= 1
)
SELECT origin, (generate_subscripts(pixels, 1) - 1)::INTEGER AS pixel_index,
       unnest(pixels) AS pixel_hex
FROM cut
"""

IMAGE_COLOR_HISTOGRAM = f"""
WITH levels AS (
    SELECT origin, pixel_hex[7:8] >= '80' AS visible,
           (pixel_hex[1:2] >= '55')::INTEGER + (pixel_hex[1:2] >= 'AA')::INTEGER AS blue,
           (pixel_hex[3:4] >= '55')::INTEGER + (pixel_hex[3:4] >= 'AA')::INTEGER AS green,
           (pixel_hex[5:6] >= '55')::INTEGER + (pixel_hex[5:6] >= 'AA')::INTEGER AS red
    FROM ({IMAGE_PIXELS})
)
SELECT origin, if(visible, {PALETTE}[9 * red + 3 * green + blue + 1], 'None') AS color,
       count(*) AS pixels
FROM levels
GROUP BY ALL
"""

METADATA_RECORDS = """
SELECT record ->> 'image_key' AS image_key, record ->> 'annotation' AS annotation,
       record ->> 'group' AS image_group
FROM (SELECT try_cast(line_text AS JSON) AS record FROM image_meta_lines)
WHERE json_type(record, 'image_key') = 'VARCHAR'
"""

IMAGE_METADATA_LOAD = f"""
SELECT *, count(*) OVER (PARTITION BY image_key) AS line_count
FROM ({METADATA_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY image_key ORDER BY annotation NULLS LAST, image_group NULLS LAST
) = 1
"""

IMAGE_METADATA_JOIN = rf"""
SELECT origin, color, pixels, image_key, annotation, image_group
FROM ({IMAGE_COLOR_HISTOGRAM})
JOIN ({IMAGE_METADATA_LOAD})
    ON image_key = regexp_replace(string_split(origin, '/')[-1], '\.[^.]*$', '')
"""

IMAGE_COVERAGE = f"""
SELECT origin, annotation,
       sum(if(color = 'None', 0, pixels))::BIGINT AS colored_pixels,
       sum(if(color = 'None', pixels, 0))::BIGINT AS transparent_pixels,
       colored_pixels / nullif(transparent_pixels, 0) AS color_ratio
FROM ({IMAGE_METADATA_JOIN})
GROUP BY origin, annotation
"""

RANKED_COLORS = f"""
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY pixels DESC, color)::INTEGER AS pos,
       100 * pixels / sum(pixels) OVER (PARTITION BY origin) AS share_pct
FROM ({IMAGE_METADATA_JOIN})
WHERE color <> 'None'
"""

IMAGES_MOST_COLORED = f"""
SELECT row_number() OVER (ORDER BY colored_pixels DESC, origin)::INTEGER AS pos,
       origin, annotation, colored_pixels
FROM ({IMAGE_COVERAGE})
QUALIFY pos <= 4
"""

IMAGES_LOWEST_COLOR_RATIO = f"""
SELECT row_number() OVER (ORDER BY color_ratio NULLS LAST, origin)::INTEGER AS pos, *
FROM ({IMAGE_COVERAGE})
QUALIFY pos <= 5
"""

IMAGE_TOP_COLORS = f"""
SELECT origin, pos, color, pixels, share_pct
FROM ({RANKED_COLORS})
WHERE annotation = 'flag: Finland' AND pos <= 3
"""

IMAGE_SIGNATURE_COUNT = f"""
SELECT count(*) AS images
FROM (SELECT list(color ORDER BY pos) AS colors FROM ({RANKED_COLORS}) GROUP BY origin)
WHERE colors[:3] = ['Blue', 'Yellow', 'Black']
"""

IMAGES_TOP_BY_COLOR = f"""
SELECT row_number() OVER (ORDER BY pixels DESC, origin)::INTEGER AS pos,
       origin, annotation, pixels AS red_pixels
FROM ({IMAGE_METADATA_JOIN})
WHERE color = 'Red' AND image_group = 'activities'
QUALIFY pos <= 5
"""

GROUP_COLOR_PROFILE = f"""
SELECT image_group, color, count(*) AS images, sum(r.pixels)::BIGINT AS pixels,
       100 * sum(r.pixels) / sum(sum(r.pixels)) OVER (PARTITION BY image_group) AS share_pct,
       count(*) FILTER (pos = 1) AS leading_images
FROM ({RANKED_COLORS}) r
GROUP BY image_group, color
"""

BITMAP_COLOR_REPORT = f"""
SELECT 'most_colored' AS question, pos, origin AS file_name, annotation, NULL::VARCHAR AS color,
       colored_pixels::DOUBLE AS amount
FROM ({IMAGES_MOST_COLORED})
UNION ALL SELECT 'lowest_ratio', pos, origin, annotation, NULL, color_ratio
FROM ({IMAGES_LOWEST_COLOR_RATIO})
UNION ALL SELECT 'flag_colors', pos, origin, 'flag: Finland', color, share_pct
FROM ({IMAGE_TOP_COLORS})
UNION ALL SELECT 'blue_yellow_black', 1, NULL, NULL, NULL, images FROM ({IMAGE_SIGNATURE_COUNT})
UNION ALL SELECT 'most_red', pos, origin, annotation, NULL, red_pixels FROM ({IMAGES_TOP_BY_COLOR})
"""

EXACT_SHADE_COUNTS = f"""
SELECT pixel_hex[1:6] AS shade_hex, count(*) AS pixels
FROM ({IMAGE_PIXELS})
WHERE pixel_hex[7:8] >= '80'
GROUP BY ALL
"""

IMAGE_INVENTORY = r"""
SELECT collection, regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '') AS image_key,
       octet_length(content)::INTEGER AS stored_bytes
FROM (
    SELECT 'image_files', file_name, file_bytes FROM image_files
    UNION ALL SELECT 'image_bitmaps', origin, pixel_data FROM image_bitmaps
) images(collection, path, content)
"""
