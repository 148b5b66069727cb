"""Reference SQL for the queries in `ranking`."""

from camtally.queries.common_sql import (
    DATED,
    IS_VALID,
    DEDUPLICATED,
    deduplicate_sql,
    first_deliveries_sql,
    named,
    rank_items_sql,
)
from camtally.queries.files_sql import CSV_VALIDATION_RESULTS, DECODED_MESSAGES


def _top_items_sql(detections: str) -> str:
    return f"""
SELECT geographical_location, item_rank, item_name FROM {named(rank_items_sql(deduplicate_sql(detections)))}
WHERE item_rank <= 10 AND geographical_location IS NOT NULL AND item_name IS NOT NULL
"""


TOP_ITEMS = _top_items_sql("detections")
TOP_ITEMS_FROM_CSV = _top_items_sql(
    f"(FROM ({CSV_VALIDATION_RESULTS}) WHERE status = 'ok')"
)
TOP_ITEMS_FROM_JSON = _top_items_sql(f"({DECODED_MESSAGES})")

_VALID_DETECTIONS = f"(FROM detections WHERE {IS_VALID})"
_VALID_LOCATIONS = """(FROM locations
    WHERE geographical_location_oid IS NOT NULL AND geographical_location IS NOT NULL)"""

TOP_ITEMS_FROM_VALID_ROWS = f"""
SELECT geographical_location_oid, geographical_location, item_rank, item_name, n_detections
FROM {named(rank_items_sql(deduplicate_sql(_VALID_DETECTIONS)), _VALID_LOCATIONS)} WHERE item_rank <= 10
"""

DAILY_TOP_ITEMS = f"""
SELECT event_date, geographical_location_oid, item_rank, item_name, n_detections
FROM {rank_items_sql(DATED, "event_date, geographical_location_oid")} WHERE item_rank <= 10
"""

TOP_ITEMS_WITH_FEED = f"""
WITH counted AS (
    SELECT geographical_location_oid, item_name, false AS is_new FROM {DEDUPLICATED}
    UNION ALL
    SELECT geographical_location_oid, item_name, true
    FROM {first_deliveries_sql("detection_oid IS NOT NULL")} ANTI JOIN detections USING (detection_oid))
SELECT geographical_location_oid,
       CAST(row_number() OVER (PARTITION BY geographical_location_oid
           ORDER BY count(*) DESC, item_name NULLS LAST) AS INTEGER) AS item_rank,
       item_name, count(*) AS n_detections, count(*) FILTER (is_new) AS n_new
FROM counted GROUP BY geographical_location_oid, item_name QUALIFY item_rank <= 10
"""

ALL_ITEM_RANKS = f"""
SELECT geographical_location_oid, item_name, n_detections,
       n_detections / sum(n_detections) OVER (PARTITION BY geographical_location_oid) AS share,
       item_rank
FROM {rank_items_sql(DEDUPLICATED)}
"""

TOP_ITEMS_PER_CAMERA = f"""
SELECT geographical_location_oid, video_camera_oid, geographical_location, item_rank, item_name,
       n_detections
FROM {named(rank_items_sql(DEDUPLICATED, "geographical_location_oid, video_camera_oid"))} WHERE item_rank <= 10
"""

TOP_ITEMS_WITH_DUPLICATES = f"""
SELECT geographical_location_oid, item_rank, item_name, n_detections AS n_rows
FROM {rank_items_sql("detections")} WHERE item_rank <= 10
"""

TOP_LOCATIONS = f"""
SELECT item_name, item_rank AS location_rank, geographical_location_oid, geographical_location,
       n_detections
FROM {named(rank_items_sql(DEDUPLICATED, "item_name", "geographical_location_oid"))} WHERE item_rank <= 10
"""

_BY_WEEK = f"(SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week_start FROM {DATED})"

WEEKLY_RANK_CHANGES = f"""
WITH ranks AS {rank_items_sql(_BY_WEEK, "week_start, geographical_location_oid")}
SELECT r.week_start, r.geographical_location_oid, r.item_rank, r.item_name, r.n_detections,
       p.item_rank AS previous_rank, p.item_rank - r.item_rank AS rank_gain
FROM ranks r LEFT JOIN ranks p
  ON p.week_start = r.week_start - 7
 AND p.geographical_location_oid IS NOT DISTINCT FROM r.geographical_location_oid
 AND p.item_name IS NOT DISTINCT FROM r.item_name
WHERE r.item_rank <= 10
"""

RANK_DISTORTION = f"""
SELECT r.geographical_location_oid, r.item_name, r.n_detections AS raw_count,
       r.item_rank AS raw_rank, coalesce(u.n_detections, 0) AS unique_count,
       u.item_rank AS unique_rank
FROM {rank_items_sql("detections")} r LEFT JOIN {rank_items_sql(DEDUPLICATED)} u
  ON u.geographical_location_oid IS NOT DISTINCT FROM r.geographical_location_oid
 AND u.item_name IS NOT DISTINCT FROM r.item_name
WHERE (r.item_rank <= 10 OR u.item_rank <= 10) AND r.item_rank IS DISTINCT FROM u.item_rank
"""
