"""Reference SQL for the `duplicates` queries."""

from camtally.model import CAMERA, DETECTED, ITEM, LOCATION
from camtally.queries.common_sql import FIELDS, DEDUPLICATED

UNIQUE_DETECTIONS = f"SELECT * FROM {DEDUPLICATED}"

FLAGGED_DETECTIONS = f"""
SELECT *, true AS is_unique FROM {DEDUPLICATED}
UNION ALL
SELECT *, false FROM (SELECT {FIELDS} FROM detections EXCEPT ALL SELECT * FROM {DEDUPLICATED})
"""

_CONFLICTS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in (LOCATION, CAMERA, ITEM, DETECTED)
)

DUPLICATE_IDS = f"""
SELECT detection_oid, count(*) AS n_records, count(*) - 1 AS n_duplicates,
       count(DISTINCT ({FIELDS})) AS n_variants,
       concat_ws(',', {_CONFLICTS}) AS conflicting_columns
FROM detections GROUP BY detection_oid HAVING count(*) > 1
"""

DUPLICATE_SIGHTINGS = """
SELECT video_camera_oid, item_name, timestamp_detected, count(*) AS n_records,
       count(*) - 1 AS n_duplicates, count(DISTINCT detection_oid) AS n_ids,
       min(detection_oid) AS least_detection_oid
FROM detections GROUP BY ALL HAVING count(*) > 1
"""

RECONCILIATION = f"""
WITH a AS (SELECT detection_oid, count(*) AS n, min(geographical_location_oid) AS location
           FROM detections WHERE detection_oid IS NOT NULL GROUP BY ALL),
f AS (SELECT detection_oid, count(*) AS n, min(geographical_location_oid) AS location
      FROM detection_feed WHERE detection_oid IS NOT NULL GROUP BY ALL),
alike AS (SELECT {FIELDS} FROM detections INTERSECT SELECT {FIELDS} FROM detection_feed),
ids AS (
    SELECT least(a.location, f.location) AS geographical_location_oid, a.n AS in_a, f.n AS in_f,
           CASE WHEN f.n IS NULL THEN 'archive_only' WHEN a.n IS NULL THEN 'feed_only'
                WHEN a.detection_oid IN (SELECT detection_oid FROM alike) THEN 'agree'
                ELSE 'differ' END AS status
    FROM a FULL JOIN f ON a.detection_oid = f.detection_oid)
SELECT geographical_location_oid, status, count(*) AS n_ids,
       CAST(coalesce(sum(in_a), 0) AS BIGINT) AS n_archive_rows,
       CAST(coalesce(sum(in_f), 0) AS BIGINT) AS n_feed_rows
FROM ids GROUP BY ALL
"""

CAMERA_GROUPS = """
WITH RECURSIVE reports AS (
    SELECT DISTINCT detection_oid, video_camera_oid AS camera FROM detections
    WHERE video_camera_oid IS NOT NULL),
links AS (SELECT DISTINCT a.camera AS one, b.camera AS other
          FROM reports a JOIN reports b USING (detection_oid)),
reached(camera, other) AS (
    SELECT DISTINCT camera, camera FROM reports
    UNION
    SELECT r.camera, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT camera AS video_camera_oid, min(other) AS group_camera_oid, count(*) AS group_size
FROM reached GROUP BY camera
"""
