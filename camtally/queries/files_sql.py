"""Reference SQL for the queries in `files`."""

from camtally.model import CAMERA, DETECTED, DETECTION, DETECTION_FIELDS, ITEM, LOCATION
from camtally.queries.common_sql import (
    FIELDS,
    IS_DATED,
    IS_VALID,
    PUBLISHED,
    DEDUPLICATED,
    named,
    rank_items_sql,
)

_INTEGER_COLUMNS = (LOCATION, CAMERA, DETECTION, DETECTED)

_CSV_FIELDS = r"""(
    SELECT line_id, line_text,
           list_bool_or([starts_with(t, '"') AND NOT regexp_matches(t, '^"(\\.|[^"\\])*"', 's')
                         FOR t IN tokens]) AS is_open,
           [nullif(CASE WHEN starts_with(t, '"') THEN replace(t[2:-2], '\"', '"') ELSE t END, '')
            FOR t IN tokens] AS f
    FROM (SELECT *, regexp_extract_all(
                        line_text || ',', '(?s)("(?:\\.|[^"\\])*"[^,]*|[^,]*),', 1) AS tokens
          FROM detection_csv_lines WHERE line_no <> 1))"""

CSV_AS_TEXT = f"""
SELECT f[1] AS geographical_location_oid, f[2] AS video_camera_oid, f[3] AS detection_oid,
       f[4] AS item_name, f[5] AS timestamp_detected
FROM {_CSV_FIELDS} WHERE trim(line_text, ' ') <> ''
"""

CSV_VALIDATION_RESULTS = f"""
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN TRY_CAST(f[1] AS BIGINT) END AS geographical_location_oid,
       CASE WHEN status = 'ok' THEN TRY_CAST(f[2] AS BIGINT) END AS video_camera_oid,
       CASE WHEN status = 'ok' THEN TRY_CAST(f[3] AS BIGINT) END AS detection_oid,
       CASE WHEN status = 'ok' THEN f[4] END AS item_name,
       CASE WHEN status = 'ok' THEN TRY_CAST(f[5] AS BIGINT) END AS timestamp_detected
FROM (SELECT *, CASE
          WHEN line_text IS NULL OR trim(line_text, ' ') = '' THEN 'blank'
          WHEN len(f) <> 5 OR is_open THEN 'field_count'
          WHEN list_count(f) < 5 THEN 'null_field'
          WHEN list_bool_or([NOT regexp_full_match(x, '[+-]?[0-9]+')
                             OR TRY_CAST(x AS BIGINT) IS NULL
                             FOR x IN [f[1], f[2], f[3], f[5]]]) THEN 'bad_number'
          ELSE 'ok' END AS status
      FROM {_CSV_FIELDS})
"""

_JSON_OBJECT = """CASE WHEN json_valid(payload)
    THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END"""


def _is_integer(value: str) -> str:
    return f"""(json_type({value}) IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(CAST({value} AS VARCHAR) AS BIGINT) IS NOT NULL)"""


_IS_MISSING = " OR ".join(
    f"coalesce(json_type(body, '$.{name}'), 'NULL') = 'NULL'"
    for name in DETECTION_FIELDS
)
_HAS_INTEGERS = " AND ".join(
    _is_integer(f"json_extract(body, '$.{name}')") for name in _INTEGER_COLUMNS
)

_CLASSIFIED_MESSAGES = f"""(
    SELECT *, CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
                   WHEN body IS NULL THEN 'not_object'
                   WHEN {_IS_MISSING} THEN 'missing_field'
                   WHEN NOT ({_HAS_INTEGERS} AND json_type(body, '$.{ITEM}') = 'VARCHAR')
                       THEN 'wrong_type' END AS reason
    FROM (SELECT message_id, {PUBLISHED} AS published_at, payload, {_JSON_OBJECT} AS body,
                 count(*) AS n_deliveries
          FROM detection_messages GROUP BY ALL))"""

DECODED_MESSAGES = f"""
SELECT message_id, published_at,
       TRY_CAST(body ->> 'geographical_location_oid' AS BIGINT) AS geographical_location_oid,
       TRY_CAST(body ->> 'video_camera_oid' AS BIGINT) AS video_camera_oid,
       TRY_CAST(body ->> 'detection_oid' AS BIGINT) AS detection_oid,
       body ->> 'item_name' AS item_name,
       TRY_CAST(body ->> 'timestamp_detected' AS BIGINT) AS timestamp_detected
FROM {_CLASSIFIED_MESSAGES} WHERE reason IS NULL
"""

DEAD_LETTERS = f"""
SELECT message_id, published_at, reason, n_deliveries, payload
FROM {_CLASSIFIED_MESSAGES} WHERE reason IS NOT NULL
"""


def _lenient_integer_sql(field_name: str) -> str:
    return f"""CASE WHEN regexp_full_match(body ->> '{field_name}', '[+-]?[0-9]+')
        THEN TRY_CAST(body ->> '{field_name}' AS BIGINT) END"""


_ISO_SECONDS = rf"""CASE WHEN regexp_full_match(body ->> '{DETECTED}', '\d{{4}}(\D\d\d){{5}}Z')
    THEN epoch_us(try_strptime(body ->> '{DETECTED}', '%Y-%m-%dT%H:%M:%SZ')) // 1000000 END"""

RETRIED_DEAD_LETTERS = f"""
SELECT message_id, published_at,
       {" AND ".join(f"{name} IS NOT NULL" for name in DETECTION_FIELDS)} AS recovered,
       {", ".join(f"CASE WHEN recovered THEN {name} END AS {name}" for name in DETECTION_FIELDS)}
FROM (SELECT *, {", ".join(f"{_lenient_integer_sql(name)} AS {name}" for name in _INTEGER_COLUMNS[:-1])},
             CASE WHEN json_type(body, '$.{ITEM}') = 'VARCHAR' THEN body ->> '{ITEM}' END AS {ITEM},
             coalesce({_lenient_integer_sql(DETECTED)}, {_ISO_SECONDS}) AS {DETECTED}
      FROM {_CLASSIFIED_MESSAGES} WHERE reason IS NOT NULL)
"""

JSON_FIELD_TYPES = f"""
WITH bodies AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, {_JSON_OBJECT} AS body FROM detection_messages),
members AS (
    SELECT m.key, m.value, m.type FROM bodies, json_each(body) m
    QUALIFY row_number() OVER (PARTITION BY row_no, m.key ORDER BY m.id DESC) = 1)
SELECT key AS field_name,
       CASE WHEN {_is_integer("value")} THEN 'integer'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_kind,
       count(*) AS n_rows
FROM members GROUP BY ALL
UNION ALL
SELECT NULL, 'corrupt', count(*) FROM bodies WHERE body IS NULL HAVING count(*) > 0
"""

EXPORT_SUMMARIES = f"""
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, *
FROM (SELECT item_name, count(*) AS n_rows,
             4 * count(*) - {" - ".join(f"count({name})" for name in _INTEGER_COLUMNS)} AS n_null_values,
             min(detection_oid) AS min_detection_oid,
             max(timestamp_detected) AS max_timestamp_detected
      FROM detections GROUP BY item_name)
"""

REJECTED_ROWS = f"""
SELECT {FIELDS}, concat_ws(',',
    CASE WHEN geographical_location_oid IS NULL THEN 'geographical_location_oid' END,
    CASE WHEN video_camera_oid IS NULL THEN 'video_camera_oid' END,
    CASE WHEN detection_oid IS NULL THEN 'detection_oid' END,
    CASE WHEN item_name IS NULL THEN 'item_name' END,
    CASE WHEN ({IS_DATED}) IS NOT TRUE THEN 'timestamp_detected' END) AS bad_columns
FROM detections WHERE NOT {IS_VALID}
"""

INPUT_RULE_COUNTS = f"""
WITH of_detections AS (
    SELECT 'detections' AS table_name, count(*) AS n_checked,
           {", ".join(f"count(*) - count({name}) AS null_{name}" for name in DETECTION_FIELDS)},
           count(*) - count(DISTINCT [detection_oid]) AS repeated_key,
           count(*) FILTER (NOT {IS_DATED}) AS time_range,
           count(*) FILTER (NOT is_known) AS unknown_location
    FROM {named("detections")}),
of_locations AS (
    SELECT 'locations' AS table_name, count(*) AS n_checked,
           count(*) - count(geographical_location_oid) AS null_geographical_location_oid,
           count(*) - count(geographical_location) AS null_geographical_location,
           count(*) - count(DISTINCT [geographical_location_oid]) AS repeated_key,
           count(*) FILTER (trim(geographical_location, ' ') = '') AS blank_name
    FROM locations)
SELECT table_name, rule_name, n_checked, n_failed, n_failed = 0 AS passed
FROM (FROM of_detections UNION ALL BY NAME FROM of_locations)
UNPIVOT (n_failed FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, n_checked))))
"""

OUTPUT_RULE_COUNTS = f"""
WITH top AS (
    SELECT *, list_sort(list(item_rank) OVER location) = range(1, count(*) OVER location + 1)
                  AS in_sequence
    FROM {named(rank_items_sql(DEDUPLICATED))} WHERE item_rank <= 10
    WINDOW location AS (PARTITION BY geographical_location_oid)),
counts AS (
    SELECT count(*) AS n_checked,
           count(*) - count(geographical_location) AS null_name,
           count(*) - count(item_name) AS null_item,
           count(*) FILTER (NOT is_known) AS unknown_location,
           count(*) FILTER (item_rank NOT BETWEEN 1 AND 10) AS rank_range,
           count(*) FILTER (NOT in_sequence) AS rank_sequence,
           count(*) - count(DISTINCT ([geographical_location], item_rank)) AS ambiguous_name
    FROM top)
SELECT rule_name, n_checked, n_failed, n_failed = 0 AS passed
FROM counts UNPIVOT (n_failed FOR rule_name IN (COLUMNS(* EXCLUDE (n_checked))))
"""
