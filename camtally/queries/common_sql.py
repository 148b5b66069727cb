"""DuckDB SQL fragments shared by the reference queries."""

FIELDS = "geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected"

IS_DATED = "timestamp_detected BETWEEN 0 AND 253402300799"
IS_VALID = f"""coalesce(
    geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL
    AND detection_oid IS NOT NULL AND item_name IS NOT NULL AND {IS_DATED}, false)"""

EVENT_MICROS = f"(CASE WHEN {IS_DATED} THEN timestamp_detected END * 1000000)"
EVENT_TIME = f"make_timestamp({EVENT_MICROS})"
EVENT_DATE = f"CAST({EVENT_TIME} AS DATE)"
EVENT_HOUR = f"date_trunc('hour', {EVENT_TIME})"

# Timezone-naive UTC timestamps, independent of the connection's time zone.
INGESTED = "make_timestamp(epoch_us(ingested_at))"
PUBLISHED = "make_timestamp(epoch_us(published_at))"
INGEST_DATE = f"CAST({INGESTED} AS DATE)"

LAG_MICROS = f"(epoch_us(ingested_at) - {EVENT_MICROS})"
IS_ON_TIME = f"({IS_VALID} AND {LAG_MICROS} <= 120000000)"
IS_LATE = f"({IS_VALID} AND {LAG_MICROS} > 120000000)"
ARRIVAL_NO = (
    "row_number() OVER (PARTITION BY detection_oid ORDER BY ingested_at, delivery_id)"
)


def deduplicate_sql(relation: str) -> str:
    return f"""(SELECT {FIELDS} FROM {relation} QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
                 video_camera_oid NULLS LAST, item_name NULLS LAST) = 1)"""


def first_deliveries_sql(condition: str) -> str:
    return f"(SELECT * FROM detection_feed WHERE {condition} QUALIFY {ARRIVAL_NO} = 1)"


def latest_entries_sql(
    lookup_table: str = "locations", keys: str = "geographical_location_oid"
) -> str:
    return f"""(SELECT * FROM {lookup_table}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY entry_id DESC) = 1)"""


def named(relation: str, lookup_table: str = "locations") -> str:
    """Build a lookup join that adds `geographical_location` and `is_known` to `relation`."""
    return f"""(
        SELECT r.*, l.entry_id IS NOT NULL AS is_known,
               CASE WHEN l.entry_id IS NULL THEN 'Unknown' ELSE l.geographical_location END
                   AS geographical_location
        FROM {relation} r LEFT JOIN {latest_entries_sql(lookup_table)} l
          ON r.geographical_location_oid IS NOT DISTINCT FROM l.geographical_location_oid)"""


def join_name_as_of_sql(relation: str, epoch_micros: str) -> str:
    """Build an as-of join that adds the `version_at` and location name valid at `epoch_micros`."""
    return f"""(
        SELECT r.*, make_timestamp(r.version_us) AS version_at,
               CASE WHEN l.entry_id IS NULL THEN 'Unknown' ELSE l.geographical_location END
                   AS geographical_location
        FROM (SELECT *, (SELECT max(us)
                         FROM (SELECT DISTINCT epoch_us(version_at) AS us FROM location_versions)
                         WHERE us <= {epoch_micros}) AS version_us
              FROM {relation}) r
        LEFT JOIN {VERSION_ENTRIES} l
          ON r.version_us = epoch_us(l.version_at)
         AND r.geographical_location_oid IS NOT DISTINCT FROM l.geographical_location_oid)"""


def rank_items_sql(
    relation: str,
    group_by: str = "geographical_location_oid",
    item_column: str = "item_name",
) -> str:
    """Build a subquery that computes `n_detections` and `item_rank` per group and item."""
    return f"""(
        SELECT {group_by}, {item_column}, count(*) AS n_detections,
               CAST(row_number() OVER (PARTITION BY {group_by}
                   ORDER BY count(*) DESC, {item_column} NULLS LAST) AS INTEGER) AS item_rank
        FROM {relation} GROUP BY {group_by}, {item_column})"""


VERSION_ENTRIES = latest_entries_sql(
    "location_versions", "version_at, geographical_location_oid"
)
DEDUPLICATED = deduplicate_sql("detections")
DATED = f"(SELECT *, {EVENT_DATE} AS event_date FROM {DEDUPLICATED} WHERE {IS_DATED})"
FIRST_VALID = first_deliveries_sql(IS_VALID)
FIRST_ON_TIME = first_deliveries_sql(IS_ON_TIME)
