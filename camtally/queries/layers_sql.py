"""Reference SQL for the queries in `layers`."""

from camtally.queries.common_sql import (
    ARRIVAL_NO,
    EVENT_DATE,
    EVENT_HOUR,
    FIELDS,
    FIRST_ON_TIME,
    FIRST_VALID,
    INGEST_DATE,
    INGESTED,
    IS_LATE,
    IS_ON_TIME,
    IS_VALID,
    DEDUPLICATED,
    named,
)

PROCESSED_AS_STORED = f"""
SELECT delivery_id, {FIELDS}, geographical_location, {INGESTED} AS ingested_at,
       {ARRIVAL_NO} > 1 AS is_duplicate, {EVENT_DATE} AS event_date
FROM {named("detection_feed")} WHERE {IS_VALID}
"""

PROCESSED_TABLE = f"SELECT * EXCLUDE (ingested_at) FROM ({PROCESSED_AS_STORED})"

ENRICHED_BY_REFRESH = f"""
SELECT {FIELDS}, geographical_location, {EVENT_DATE} AS event_date,
       CASE WHEN age_us >= 86400000000 THEN 1 WHEN age_us >= 300000000 THEN 2 ELSE 3 END
           AS refresh_no
FROM (SELECT *, (SELECT max(epoch_us(ingested_at)) FROM detection_feed) - epoch_us(ingested_at)
                    AS age_us
      FROM {named(FIRST_VALID)})
"""

REPLAYED_TABLE = f"""
SELECT geographical_location_oid, video_camera_oid, detection_oid,
       CASE WHEN replayed THEN translate(trim(item_name, ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ELSE item_name END AS item_name,
       timestamp_detected, replayed
FROM (SELECT *, {INGEST_DATE} >= (SELECT max({INGEST_DATE}) - 6 FROM detection_feed) AS replayed
      FROM {FIRST_VALID})
"""

RAW_PURGE = f"""
SELECT ingest_date, age_days, age_days >= 7 AS is_purged, n AS n_before,
       CASE WHEN age_days >= 7 THEN 0 ELSE n END AS n_after
FROM (SELECT *, CAST(max(ingest_date) OVER () - ingest_date AS INTEGER) AS age_days
      FROM (SELECT {INGEST_DATE} AS ingest_date, count(*) AS n FROM detection_feed GROUP BY 1))
"""

STORAGE_TIERS = f"""
SELECT event_date, age_days,
       CASE WHEN age_days < 30 THEN 'hot' WHEN age_days < 365 THEN 'cold'
            WHEN age_days >= 365 THEN 'expired' ELSE 'undated' END AS tier,
       n_rows, CASE WHEN age_days >= 365 THEN 0 ELSE n_rows END AS n_stored
FROM (SELECT *, CAST(DATE '2025-04-07' - event_date AS INTEGER) AS age_days
      FROM (SELECT {EVENT_DATE} AS event_date, count(*) AS n_rows FROM detections GROUP BY 1))
"""

MERGED_DETECTIONS = f"""
WITH target AS {DEDUPLICATED}, source AS (SELECT {FIELDS} FROM {FIRST_VALID}),
taken AS (
    SELECT *, 'inserted' AS merge_action FROM source ANTI JOIN target USING (detection_oid)
    UNION ALL
    SELECT *, 'updated' FROM source
    SEMI JOIN (FROM target WHERE NOT {IS_VALID}) USING (detection_oid))
SELECT * FROM taken
UNION ALL
SELECT *, 'unchanged' FROM target ANTI JOIN taken USING (detection_oid)
"""

CORRECTED_HOURLY_COUNTS = f"""
WITH counted AS (
    SELECT *, true AS on_time FROM {FIRST_ON_TIME}
    UNION ALL
    SELECT *, false FROM {FIRST_VALID} ANTI JOIN {FIRST_ON_TIME} USING (detection_oid))
SELECT {EVENT_HOUR} AS hour_start, geographical_location_oid,
       count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_recovered,
       count(*) AS n_detections,
       CASE WHEN bool_and(NOT on_time) THEN 'inserted' WHEN bool_and(on_time) THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM counted GROUP BY 1, 2
"""

REPLAYED_LAYERS = f"""
WITH processed AS (
    SELECT delivery_id, geographical_location_oid, video_camera_oid, detection_oid,
           CASE WHEN replayed THEN translate(trim(item_name, ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               ELSE item_name END AS item_name,
           timestamp_detected, geographical_location, {ARRIVAL_NO} > 1 AS is_duplicate,
           {EVENT_DATE} AS event_date
    FROM (SELECT *, {INGEST_DATE} >= max({INGEST_DATE}) OVER () - 6 AS replayed
          FROM {named("detection_feed")})
    WHERE {IS_ON_TIME} OR replayed AND {IS_VALID})
SELECT 'processed' AS table_name, * FROM processed
UNION ALL SELECT 'enriched', * FROM processed WHERE NOT is_duplicate
"""

_ALL_LAYER_ROWS = f"""(
    SELECT 'raw' AS table_name, {INGEST_DATE} AS partition_date, * FROM detection_feed
    UNION ALL SELECT 'dead_letter', {INGEST_DATE}, * FROM detection_feed WHERE NOT {IS_VALID}
    UNION ALL SELECT 'late', {INGEST_DATE}, * FROM detection_feed WHERE {IS_LATE}
    UNION ALL SELECT 'processed', {EVENT_DATE}, * FROM detection_feed WHERE {IS_ON_TIME}
    UNION ALL SELECT 'enriched', {EVENT_DATE}, * FROM {FIRST_ON_TIME})"""

LAYER_CONTENTS = f"""
SELECT table_name, partition_date, count(*) AS n_rows, count(DISTINCT detection_oid) AS n_ids,
       max({INGESTED}) AS last_ingested_at
FROM {_ALL_LAYER_ROWS} WHERE table_name IN ('raw', 'processed', 'enriched') GROUP BY 1, 2
"""

TIERS_BY_RUN = f"""
SELECT *, CASE WHEN tier = 'expired' THEN 0 ELSE n_before END AS n_after
FROM (SELECT as_of_date, table_name, partition_date,
             CAST(as_of_date - partition_date AS INTEGER) AS age_days,
             CASE WHEN age_days < 7 THEN 'hot'
                  WHEN table_name NOT IN ('processed', 'enriched') OR age_days >= 365 THEN 'expired'
                  WHEN age_days < 30 THEN 'hot' ELSE 'cold' END AS tier, n_before
      FROM (SELECT table_name, partition_date, count(*) AS n_before,
                   unnest(CAST(['2025-04-10', '2025-05-05', '2026-04-05'] AS DATE[])) AS as_of_date
            FROM {_ALL_LAYER_ROWS} GROUP BY 1, 2))
QUALIFY lag(tier, 1, 'hot') OVER (PARTITION BY table_name, partition_date ORDER BY as_of_date)
    <> 'expired'
"""
