"""Reference SQL for the queries in `locations`."""

from camtally.queries.common_sql import (
    FIELDS,
    DEDUPLICATED,
    VERSION_ENTRIES,
    latest_entries_sql,
    named,
    join_name_as_of_sql,
)

CURRENT_NAMES = f"SELECT geographical_location_oid, geographical_location FROM {latest_entries_sql()}"

NAMED_DETECTIONS = f"SELECT {FIELDS}, geographical_location FROM {named('detections')}"

UNKNOWN_LOCATIONS = f"""
SELECT geographical_location_oid, count(*) AS n_rows, count(DISTINCT detection_oid) AS n_detections,
       count(DISTINCT video_camera_oid) AS n_cameras, min(timestamp_detected) AS first_detected,
       max(timestamp_detected) AS last_detected
FROM {named("detections")} WHERE NOT is_known GROUP BY ALL
"""

NAMES_AT_DETECTION_TIME = f"""
SELECT detection_oid, geographical_location_oid, timestamp_detected, version_at,
       geographical_location
FROM {join_name_as_of_sql(DEDUPLICATED, "CAST(timestamp_detected AS HUGEINT) * 1000000")}
"""

NAME_HISTORY = f"""
WITH entries AS (SELECT geographical_location_oid AS id, geographical_location AS name,
                        make_timestamp(epoch_us(version_at)) AS published FROM {VERSION_ENTRIES}),
states AS (
    SELECT i.id, v.published, e.name, e.published IS NOT NULL AS is_listed
    FROM (SELECT DISTINCT id FROM entries) i
    JOIN (SELECT DISTINCT published FROM entries) v ON true
    LEFT JOIN entries e ON e.id IS NOT DISTINCT FROM i.id AND e.published = v.published),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY published)
    QUALIFY is_listed IS DISTINCT FROM lag(is_listed) OVER w
         OR name IS DISTINCT FROM lag(name) OVER w)
SELECT id AS geographical_location_oid, published AS valid_from,
       lead(published) OVER w AS valid_to, name AS geographical_location,
       lead(published) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY id ORDER BY published) QUALIFY is_listed
"""


def _names_at_version_sql(recency_rank: int) -> str:
    version_sql = f"""(FROM location_versions
        QUALIFY dense_rank() OVER (ORDER BY version_at DESC) = {recency_rank})"""
    counts_sql = "(SELECT geographical_location_oid, count(*) AS n_rows FROM detections GROUP BY ALL)"
    return named(counts_sql, version_sql)


ROLLBACK_CHANGES = f"""
SELECT b.geographical_location_oid, b.geographical_location AS name_before,
       a.geographical_location AS name_after, b.n_rows
FROM {_names_at_version_sql(1)} b JOIN {_names_at_version_sql(2)} a
  ON a.geographical_location_oid IS NOT DISTINCT FROM b.geographical_location_oid
WHERE a.geographical_location IS DISTINCT FROM b.geographical_location
  AND (SELECT count(DISTINCT version_at) FROM location_versions) > 1
"""
