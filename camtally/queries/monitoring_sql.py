"""Reference SQL for the queries in `monitoring`."""

from camtally.queries.common_sql import (
    ARRIVAL_NO,
    INGEST_DATE,
    INGESTED,
    IS_DATED,
    IS_LATE,
    IS_VALID,
    LAG_MICROS,
    PUBLISHED,
)

HOURLY_EVENT_LAG = f"""
SELECT hour_start, count(*) AS n_rows, avg(micros) / 1e6 AS mean_lag_s,
       list_sort(list(micros))[count(*) // 2 + 1] / 1e6 AS median_lag_s,
       list_sort(list(micros))[(95 * count(*) + 99) // 100] / 1e6 AS p95_lag_s,
       max(micros) / 1e6 AS max_lag_s, count(*) FILTER (micros > 120000000) AS n_late
FROM (SELECT date_trunc('hour', {INGESTED}) AS hour_start, {LAG_MICROS} AS micros
      FROM detection_feed WHERE {IS_DATED})
GROUP BY hour_start
"""

LAG_ALERTS = f"""
WITH lagging AS (
    SELECT date_trunc('minute', {INGESTED}) AS minute_start, count(*) AS n,
           max(epoch_us(ingested_at) - epoch_us(published_at)) AS longest
    FROM detection_feed GROUP BY 1
    HAVING sum(epoch_us(ingested_at) - epoch_us(published_at)) > count(*) * 120000000),
starts AS (
    SELECT *, lag(minute_start) OVER (ORDER BY minute_start)
                  IS DISTINCT FROM minute_start - INTERVAL 1 MINUTE AS is_start
    FROM lagging)
SELECT min(minute_start) AS alert_start, max(minute_start) + INTERVAL 1 MINUTE AS alert_end,
       CAST(sum(n) AS BIGINT) AS n_deliveries, max(longest) / 1e6 AS max_wait_s
FROM (SELECT *, count(*) FILTER (is_start) OVER (ORDER BY minute_start) AS run FROM starts)
GROUP BY run
"""

BACKLOG = f"""
WITH times AS (SELECT {PUBLISHED} AS published, {INGESTED} AS ingested FROM detection_feed),
minutes AS (
    SELECT date_trunc('minute', moment) AS minute_start,
           count(*) FILTER (is_publication) AS n_published,
           count(*) FILTER (NOT is_publication) AS n_ingested
    FROM (SELECT published AS moment, true AS is_publication FROM times
          UNION ALL SELECT ingested, false FROM times)
    GROUP BY 1)
SELECT minute_start, n_published, n_ingested, count(published) AS n_waiting,
       (epoch_us(minute_start) + 60000000 - epoch_us(min(published))) / 1e6 AS oldest_wait_s
FROM minutes LEFT JOIN times
  ON published < minute_start + INTERVAL 1 MINUTE AND ingested >= minute_start + INTERVAL 1 MINUTE
GROUP BY minute_start, n_published, n_ingested
"""

ROWS_BEHIND_WATERMARK = f"""
SELECT *, watermark - timestamp_detected AS seconds_behind
FROM (SELECT delivery_id, detection_oid, timestamp_detected,
             max(CASE WHEN {LAG_MICROS} >= 0 THEN timestamp_detected END) OVER (
                 ORDER BY ingested_at, delivery_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120 AS watermark
      FROM detection_feed WHERE {IS_DATED})
WHERE timestamp_detected < watermark
"""

LATENESS_TRADEOFF = f"""
WITH valid AS (
    SELECT detection_oid, {LAG_MICROS} AS lag_us,
           epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER (
               PARTITION BY detection_oid ORDER BY ingested_at, delivery_id) AS gap_us
    FROM detection_feed WHERE {IS_VALID}),
ids AS (SELECT min(lag_us) AS best_us FROM valid GROUP BY detection_oid)
SELECT limit_s, (SELECT count(*) FROM valid) AS n_rows,
       (SELECT count(*) FROM valid WHERE lag_us > limit_s * 1e6) AS n_late,
       (SELECT count(*) FROM ids WHERE best_us > limit_s * 1e6) AS n_lost,
       (SELECT count(*) FROM valid WHERE gap_us > limit_s * 1e6) AS n_slipped
FROM (SELECT unnest([10, 30, 60, 120, 300, 600, 3600, 86400]) AS limit_s)
"""

CAMERA_SCORECARD = f"""
SELECT video_camera_oid, count(*) AS n_deliveries, count(*) FILTER (NOT {IS_VALID}) AS n_invalid,
       count(*) FILTER (is_copy) AS n_duplicates, count(*) FILTER ({IS_LATE}) AS n_late,
       count(DISTINCT geographical_location_oid) AS n_locations,
       count(*) FILTER (is_copy) / count(*) AS duplicate_rate
FROM (SELECT *, {ARRIVAL_NO} > 1 AS is_copy FROM detection_feed) GROUP BY video_camera_oid
"""

CAMERA_SILENCES = f"""
WITH gaps AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY video_camera_oid ORDER BY silent_from) AS resumed
    FROM (SELECT DISTINCT video_camera_oid, {PUBLISHED} AS silent_from
          FROM detection_feed WHERE video_camera_oid IS NOT NULL))
SELECT video_camera_oid, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS gap_s,
       resumed IS NULL AS still_silent
FROM (SELECT *, coalesce(resumed, (SELECT max({PUBLISHED}) FROM detection_feed)) AS silent_until
      FROM gaps)
WHERE silent_until > silent_from + INTERVAL 24 HOUR
"""

DAY_COVERAGE = f"""
WITH counts AS (SELECT geographical_location_oid, {INGEST_DATE} AS ingest_date, count(*) AS n
                FROM detection_feed GROUP BY ALL),
grid AS (
    SELECT geographical_location_oid,
           unnest((SELECT list(DISTINCT ingest_date) FROM counts)) AS ingest_date
    FROM (SELECT DISTINCT geographical_location_oid FROM locations)
    WHERE geographical_location_oid IS NOT NULL)
SELECT g.geographical_location_oid, g.ingest_date,
       coalesce(max(c.n) FILTER (c.ingest_date = g.ingest_date), 0) AS n_deliveries,
       max(c.ingest_date) AS last_active_date
FROM grid g LEFT JOIN counts c
  ON c.geographical_location_oid = g.geographical_location_oid AND c.ingest_date <= g.ingest_date
GROUP BY g.geographical_location_oid, g.ingest_date
"""
