"""Column names, table schemas and service limits for the detection data."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOCATION = "geographical_location_oid"
CAMERA = "video_camera_oid"
DETECTION = "detection_oid"
ITEM = "item_name"
DETECTED = "timestamp_detected"

NAME = "geographical_location"
ENTRY = "entry_id"
VERSION = "version_at"

DELIVERY = "delivery_id"
MESSAGE = "message_id"
PUBLISHED = "published_at"
INGESTED = "ingested_at"

DETECTION_FIELDS = (LOCATION, CAMERA, DETECTION, ITEM, DETECTED)

# Sort keys for deduplicating by detection id. The first row in ascending order is kept.
EVENT_ORDER = (DETECTED, LOCATION, CAMERA, ITEM)
ARRIVAL_ORDER = (INGESTED, DELIVERY)

# A table records each stream's last committed batch, keyed by this prefix plus the stream id.
BATCH_MARKER_PREFIX = "batch_of_"

UNKNOWN_LOCATION = "Unknown"
TOP_X = 10
ALLOWED_LATENESS_S = 120
LAG_ALERT_S = 120
LATENCY_TARGET_S = 60
DUPLICATE_LIMIT_PERCENT = 5
BUS_RETENTION_S = 7 * 86_400

DETECTION_SCHEMA = StructType(
    [
        StructField(LOCATION, LongType()),
        StructField(CAMERA, LongType()),
        StructField(DETECTION, LongType()),
        StructField(ITEM, StringType()),
        StructField(DETECTED, LongType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField(DELIVERY, LongType()),
        StructField(PUBLISHED, TimestampType()),
        StructField(INGESTED, TimestampType()),
        *DETECTION_SCHEMA,
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField(MESSAGE, LongType()),
        StructField(PUBLISHED, TimestampType()),
        StructField("payload", StringType()),
    ]
)

CSV_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line_text", StringType()),
    ]
)

LOCATION_SCHEMA = StructType(
    [
        StructField(ENTRY, LongType()),
        StructField(LOCATION, LongType()),
        StructField(NAME, StringType()),
    ]
)

LOCATION_VERSION_SCHEMA = StructType(
    [
        StructField(ENTRY, LongType()),
        StructField(VERSION, TimestampType()),
        StructField(LOCATION, LongType()),
        StructField(NAME, StringType()),
    ]
)
