"""Reference SQL for the `dashboard` queries."""

from camtally.queries.common_sql import (
    ARRIVAL_NO,
    DATED,
    EVENT_DATE,
    EVENT_HOUR,
    EVENT_TIME,
    FIELDS,
    FIRST_VALID,
    IS_LATE,
    IS_ON_TIME,
    IS_VALID,
    LAG_MICROS,
    DEDUPLICATED,
    named,
)

PANELS = f"""
WITH kept AS {named(FIRST_VALID)}
SELECT 'day' AS panel, CAST({EVENT_DATE} AS VARCHAR) AS label, count(*) AS n_rows
FROM kept GROUP BY 2
UNION ALL SELECT 'item', item_name, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'location', geographical_location, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'quality', 'unique', count(*) FROM kept
UNION ALL SELECT 'quality', 'late', count(*) FROM kept WHERE {IS_LATE}
UNION ALL SELECT 'quality', 'invalid', count(*) FROM detection_feed WHERE NOT {IS_VALID}
UNION ALL SELECT 'quality', 'duplicate', count(*)
          FROM (FROM detection_feed WHERE {IS_VALID} QUALIFY {ARRIVAL_NO} > 1)
"""

HOURLY_COUNTS = f"""
SELECT {EVENT_HOUR} AS hour_start, geographical_location_oid, item_name, count(*) AS n_detections
FROM {DATED} GROUP BY ALL
"""

_DAY = "event_date, geographical_location_oid"

DAILY_SUMMARY = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY {_DAY}, item_name) AS of_item,
              count(*) OVER (PARTITION BY {_DAY}, hour_no) AS of_hour
    FROM (SELECT *, CAST(hour({EVENT_TIME}) AS INTEGER) AS hour_no FROM {DATED}))
SELECT {_DAY}, count(*) AS n_detections, count(DISTINCT item_name) AS n_items,
       count(DISTINCT video_camera_oid) AS n_cameras,
       first(item_name ORDER BY of_item DESC, item_name) FILTER (item_name IS NOT NULL) AS top_item,
       first(hour_no ORDER BY of_hour DESC, hour_no) AS peak_hour
FROM counted GROUP BY {_DAY}
"""

VOLUME_SURGES = f"""
SELECT geographical_location_oid, event_date, n_detections,
       list_sort(list(n_detections) OVER w)[count(*) OVER w // 2 + 1] AS median_count, top_item
FROM ({DAILY_SUMMARY}) WINDOW w AS (PARTITION BY geographical_location_oid)
QUALIFY n_detections > 3 * median_count
"""

VOLUME_TREND = f"""
WITH counts AS (SELECT {EVENT_HOUR} AS counted_hour, count(*) AS n FROM {DATED} GROUP BY ALL),
hours AS (SELECT day + to_hours(unnest(range(24))) AS hour_start
          FROM (SELECT DISTINCT CAST(counted_hour AS DATE) AS day FROM counts))
SELECT hour_start,
       coalesce((SELECT n FROM counts WHERE counted_hour = hour_start), 0) AS n_detections,
       coalesce((SELECT sum(n) FROM counts
                 WHERE counted_hour BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start), 0) / 24
           AS moving_mean_24h,
       coalesce((SELECT n FROM counts WHERE counted_hour = hour_start - INTERVAL 168 HOUR), 0)
           AS n_week_earlier
FROM hours
"""

GEO_BREAKDOWN = f"""
SELECT geographical_location, count(*) AS n_detections, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT geographical_location_oid) AS n_location_ids,
       count(DISTINCT video_camera_oid) AS n_cameras, count(DISTINCT item_name) AS n_items
FROM {named(DEDUPLICATED)} GROUP BY geographical_location
"""

CUBE_COUNTS = f"""
SELECT CAST(grouping(geographical_location_oid, item_name, event_date) AS INTEGER) AS rolled_up,
       geographical_location_oid, item_name, event_date, count(*) AS n_detections,
       count(DISTINCT video_camera_oid) AS n_cameras
FROM (SELECT *, {EVENT_DATE} AS event_date FROM {DEDUPLICATED})
GROUP BY CUBE (geographical_location_oid, item_name, event_date) HAVING count(*) > 0
"""

WEEK_PEDESTRIAN_COUNTS = f"""
SELECT geographical_location_oid, geographical_location,
       CAST(hour({EVENT_TIME}) AS INTEGER) AS hour_of_day, count(*) AS n_detections
FROM {named(DATED)}
WHERE item_name = 'pedestrian' AND event_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
GROUP BY ALL
"""

RECENT_EVENTS = f"""
SELECT * FROM (
    SELECT {FIELDS}, geographical_location,
           (SELECT max(epoch_us(ingested_at)) // 1000000 FROM detection_feed) - timestamp_detected
               AS age_seconds
    FROM {named(FIRST_VALID)})
WHERE age_seconds BETWEEN 0 AND 3599
"""

PANELS_OF_ON_TIME_ROWS = f"""
WITH processed AS (
    SELECT *, {ARRIVAL_NO} > 1 AS is_duplicate, {LAG_MICROS} AS lag_us,
           (SELECT max(epoch_us(ingested_at)) FROM detection_feed) - epoch_us({EVENT_TIME})
               AS age_us
    FROM {named("detection_feed")} WHERE {IS_ON_TIME})
SELECT panel, label, count(*) FILTER (NOT is_duplicate) AS n_detections,
       count(*) FILTER (is_duplicate) AS n_duplicates, n_duplicates / count(*) AS duplicate_rate,
       max(lag_us) / 1000000 AS max_lag_s
FROM (SELECT 'hour' AS panel, strftime({EVENT_TIME}, '%Y-%m-%d %H') AS label, * FROM processed
      UNION ALL SELECT 'location', geographical_location, * FROM processed
      UNION ALL SELECT 'recent', geographical_location, * FROM processed
                WHERE age_us >= 0 AND age_us < 3600000000)
GROUP BY 1, 2
"""
