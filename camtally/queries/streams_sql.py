"""Reference SQL for the deterministic `streams` queries after the full feed is processed."""

from camtally.queries.common_sql import (
    ARRIVAL_NO,
    EVENT_DATE,
    EVENT_HOUR,
    EVENT_TIME,
    FIELDS,
    FIRST_ON_TIME,
    INGEST_DATE,
    INGESTED,
    IS_DATED,
    IS_ON_TIME,
    PUBLISHED,
    named,
    join_name_as_of_sql,
    rank_items_sql,
)
from camtally.queries.files_sql import DECODED_MESSAGES

ENRICHED_TABLE = f"""
SELECT {FIELDS}, geographical_location, {INGESTED} AS ingested_at, {EVENT_DATE} AS event_date
FROM {named(FIRST_ON_TIME)}
"""

RAW_TABLE = f"""
SELECT delivery_id, {PUBLISHED} AS published_at, {INGESTED} AS ingested_at, {FIELDS},
       {ARRIVAL_NO} > 1 AS is_duplicate, {INGEST_DATE} AS ingest_date
FROM detection_feed
"""

ON_TIME_DETECTIONS = f"SELECT {FIELDS} FROM {FIRST_ON_TIME}"

ON_TIME_DETECTIONS_BY_HORIZON = f"""
SELECT {FIELDS}, {INGESTED} AS ingested_at
FROM (SELECT *, floor(epoch(ingested_at) / (7 * 86400)) AS period_no
      FROM detection_feed WHERE {IS_ON_TIME})
QUALIFY (period_no - lag(period_no) OVER (
    PARTITION BY detection_oid ORDER BY ingested_at, delivery_id) <= 1) IS NOT TRUE
"""

NAMES_AT_INGEST_TIME = f"""
SELECT delivery_id, detection_oid, geographical_location_oid, version_at, geographical_location
FROM {join_name_as_of_sql("detection_feed", "epoch_us(ingested_at)")}
"""

LOCATION_COUNTS = f"""
SELECT geographical_location_oid, geographical_location, count(*) AS n_detections,
       max({EVENT_TIME}) AS last_detected_at
FROM {named(FIRST_ON_TIME)} GROUP BY ALL
"""

HOURLY_COUNTS = f"""
SELECT {EVENT_HOUR} AS hour_start, geographical_location_oid, item_name, count(*) AS n_detections
FROM {FIRST_ON_TIME} GROUP BY ALL
"""

TOP_ITEMS = f"""
SELECT geographical_location_oid, geographical_location, item_rank, item_name, n_detections
FROM {named(rank_items_sql(FIRST_ON_TIME))} WHERE item_rank <= 10
"""

DUPLICATE_RATES = f"""
SELECT *, n_duplicates / n_deliveries AS duplicate_rate,
       20 * n_duplicates >= n_deliveries AS over_limit
FROM (SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS n_deliveries,
             count(*) FILTER (is_duplicate) AS n_duplicates
      FROM ({RAW_TABLE}) GROUP BY 1)
"""

DELIVERY_TOTALS = f"""
SELECT geographical_location_oid, count(*) AS n_deliveries,
       count(DISTINCT detection_oid) AS n_detections, max({INGESTED}) AS last_ingested_at
FROM detection_feed GROUP BY ALL
"""

MESSAGE_OUTCOMES = f"""
WITH valid AS (SELECT *, published_at AS ingested_at FROM ({DECODED_MESSAGES}) WHERE {IS_DATED}),
judged AS (
    SELECT *, {IS_ON_TIME} AS on_time,
           row_number() OVER (PARTITION BY detection_oid, on_time ORDER BY published_at, message_id)
               AS arrival_no
    FROM {named("valid")})
SELECT message_id,
       CASE WHEN on_time IS NULL THEN 'dead_letter' WHEN NOT on_time THEN 'late'
            WHEN arrival_no = 1 THEN 'unique' ELSE 'duplicate' END AS outcome,
       {FIELDS}, CASE WHEN on_time THEN geographical_location END AS geographical_location
FROM (SELECT DISTINCT message_id FROM detection_messages) LEFT JOIN judged USING (message_id)
"""
