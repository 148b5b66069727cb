"""Reference SQL for the queries in `skew` that have exact results."""

from camtally.queries.common_sql import DEDUPLICATED

SKEW_PROFILE = f"""
WITH counts AS (
    SELECT geographical_location_oid, count(*) AS n_detections FROM {DEDUPLICATED} GROUP BY ALL)
SELECT *, n_detections / sum(n_detections) OVER () AS share,
       (SELECT list_sort(list(n_detections))[count(*) // 2 + 1] FROM counts) AS median_count,
       n_detections > 3 * (SELECT list_sort(list(n_detections))[count(*) // 2 + 1] FROM counts)
           AS is_skewed
FROM counts
"""

ITEM_COUNTS = f"""
SELECT geographical_location_oid, item_name, count(*) AS n_detections FROM {DEDUPLICATED} GROUP BY ALL
"""
