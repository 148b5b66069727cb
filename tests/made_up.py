"""Synthetic test data, including deliberately malformed CSV lines and JSON payloads."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from camtally import model

SCHEMAS = {
    "detections": model.DETECTION_SCHEMA,
    "detection_feed": model.FEED_SCHEMA,
    "detection_messages": model.MESSAGE_SCHEMA,
    "detection_csv_lines": model.CSV_LINE_SCHEMA,
    "locations": model.LOCATION_SCHEMA,
    "location_versions": model.LOCATION_VERSION_SCHEMA,
}

SECONDS_PER_DAY = 86_400
MARCH_3 = 1_740_960_000
APRIL_1 = 1_743_465_600
LONG_MAX = 2**63 - 1
CSV_HEADER = ",".join(model.DETECTION_FIELDS)

LABELS = [
    *(
        "pedestrian",
        "pedestrian",
        "pedestrian",
        "car",
        "car",
        "Car",
        " car",
        "car ",
        "bus",
        "van",
    ),
    *(
        None,
        "",
        " ",
        "NULL",
        "van, white",
        'sign "slow"',
        "a\\b",
        "ends\\",
        'x\\"y',
        "two\nlines",
    ),
    *("tab\tbed", "cr\r\nlf", "café", "café", "É", "ｔaxi", "\U0001f6b2", "#1"),
    "long" * 700,
]
EDGE_CASE_TIMESTAMPS = [
    *(None, -1, 0, 253_402_300_799, 253_402_300_800),
    *(APRIL_1 * 1000, LONG_MAX, -LONG_MAX - 1, 1_700_000_000, 2_085_978_496),
]
LOCATION_IDS = [1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 0, -8, 99, LONG_MAX, None]
LOCATION_NAMES = [
    "Harbour",
    "Harbour",
    None,
    "",
    "  ",
    "Unknown",
    ' The "Old" Mill, East ',
    "Köln",
]

CSV_LINES = [
    *(
        None,
        "",
        "   ",
        "\t",
        CSV_HEADER,
        ",,,,",
        "1,2,3,car",
        "1,2,3,car,5,",
        "1,2,3,car,5,6",
    ),
    *(
        '"1","2","4","car","5"',
        '1,2,5,"",5',
        "1,2,6,,5",
        '1,2,7,"a,b",5',
        '1,2,8,"say \\"hi\\"",5',
    ),
    *(
        "001,+2,-9,NULL,0005",
        "1,2,10, car ,5",
        "1, 2,11,car,5",
        "1,2,1e3,car,5",
        "1,2,12.0,car,5",
    ),
    *(
        f"1,2,{LONG_MAX},car,5",
        f"1,2,{LONG_MAX + 1},car,5",
        "n/a,2,13,car,5",
        "1,2,14, ,5",
    ),
    *(
        '1,2,15,6" pipe,5',
        "1,2,16,a\\b,5",
        "#1,2,17,car,5",
        "1,2,١٢,car,5",
        "4,2,18,x,5",
    ),
    f"1,2,{'0' * 30}19,car,-1",
]


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_payload(**overrides) -> str:
    return json.dumps(
        {**dict(zip(model.DETECTION_FIELDS, (1, 2, 3, "car", 5))), **overrides}
    )


ISO_TIMESTAMPS = [
    *("2025-04-10T07:00:00Z", "2024-02-29T23:59:59Z", "1500-01-01T00:00:00Z"),
    *("2025-02-29T07:00:00Z", "2025-04-10T24:00:00Z", "2025-04-10T07:00:60Z"),
    *("2025-04-10 07:00:00Z", "2025-4-10T07:00:00Z"),
]
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "{}",
        "[]",
        "heartbeat",
        f"[{make_payload()}]",
    ),
    *(
        make_payload()[:-1],
        make_payload()[:30],
        make_payload() + " x",
        make_payload() + "}",
        make_payload() + "]",
    ),
    *(
        make_payload() * 2,
        f"{make_payload()},{make_payload()}",
        make_payload().replace('"', "'"),
        f" {make_payload()} ",
    ),
    *(
        make_payload(detection_oid=value)
        for value in ("7", 7.0, 1e30, True, None, [7], LONG_MAX + 1)
    ),
    *(
        make_payload(detection_oid=value)
        for value in (LONG_MAX, -LONG_MAX - 1, 2**70, 10**50)
    ),
    *(
        make_payload(item_name=value)
        for value in (5, None, {"a": 1}, "", "\U0001f6b2\n")
    ),
    *(
        make_payload(detection_oid=value)
        for value in ("+007", "-7", " 7", "7.0", "", str(LONG_MAX + 1))
    ),
    *(make_payload(timestamp_detected=value) for value in ("5", *ISO_TIMESTAMPS)),
    make_payload(detection_oid=20).replace(", ", ",\n"),
    make_payload(
        detection_oid=21,
        Item_Name="other",
        device={"item_name": "lens"},
        box=[],
        on=False,
    ),
    make_payload(detection_oid=22, **{"odd.name": 1.5, "with space": "x" * 16_000}),
    make_payload().replace("item_name", "ITEM_NAME"),
    *(
        make_payload(item_name="}"),
        '{"item_name": "}',
        '{"box": {}',
        f'null, "value": {make_payload()}',
    ),
]


def make_feed_row(
    row_id, ingest_offset, detection_id, event_offset, item="car", location=1, camera=1
):
    """Build a feed row from offsets in seconds after April 1. Publish time equals ingest time."""
    ingest_time = epoch_to_datetime(APRIL_1 + ingest_offset)
    event_time = None if event_offset is None else APRIL_1 + event_offset
    return (
        row_id,
        ingest_time,
        ingest_time,
        location,
        camera,
        detection_id,
        item,
        event_time,
    )


def create_df(spark, table_name: str, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir, tables) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            f"{output_dir}/{table_name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small, low-cardinality tables mixing nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)

    def make_detection(event_time):
        detection_id = rng.choice([None, 7, 7, 7, *[rng.randrange(1_500)] * 8])
        camera = rng.choice([None, 1, 1, 2, 3, 4, *[10 + (detection_id or 0) // 4] * 6])
        event_time = (
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else event_time
        )
        return (
            rng.choice(LOCATION_IDS),
            camera,
            detection_id,
            rng.choice(LABELS),
            event_time,
        )

    day_offsets = [0, 6, 7, 7, 7, 7, 7, 7, 7, 8, 13, 14, 27, 28, 29, 34]
    archive = [
        make_detection(
            MARCH_3
            + rng.choice(day_offsets) * SECONDS_PER_DAY
            + rng.choice([-1, 0, 0, 30, 3_599, 3_600])
        )
        for _ in range(1_200)
    ]
    archive += rng.sample(archive, 100)

    feed = []
    for row_id in rng.sample(range(-100, 5_000), 900):
        midnight = APRIL_1 + rng.choice([0, 1, 2, 3, 5, 8, 9]) * SECONDS_PER_DAY
        ingest_epoch = midnight + rng.choice(range(-300, 1, 10))
        subsecond = timedelta(microseconds=rng.choice([0, 0, 0, 1, 500_000]))
        lag = rng.choice(
            [
                0,
                1,
                1,
                10,
                119,
                120,
                120,
                121,
                600,
                3_600,
                2 * SECONDS_PER_DAY,
                -1,
                -SECONDS_PER_DAY,
            ]
        )
        queue_delay = rng.choice([0, 0, 60, 120, 121, 240, 500, -70])
        timestamps = (
            epoch_to_datetime(ingest_epoch - queue_delay),
            epoch_to_datetime(ingest_epoch) + subsecond,
        )
        feed.append((row_id, *timestamps, *make_detection(ingest_epoch - lag)))
    archive += [row[3:] for row in feed[:200]]

    valid_lines = [
        f"{rng.randrange(9)},2,{rng.randrange(100, 200)},"
        f"item{rng.randrange(14)},{rng.randrange(12)}"
        for _ in range(200)
    ]
    raw_lines = [*CSV_LINES, *valid_lines, *CSV_LINES[:12]]
    csv_rows = [(-1, "a.csv", 1, CSV_HEADER), (-2, "b.csv", 1, None)]
    csv_rows += [
        (n, "ab"[n % 2] + ".csv", 2 + n // 2, line) for n, line in enumerate(raw_lines)
    ]

    archive_payloads = [
        make_payload(**dict(zip(model.DETECTION_FIELDS, row))) for row in archive[:200]
    ]
    payloads = [*PAYLOADS, *archive_payloads]
    messages = [
        (n, epoch_to_datetime(APRIL_1 + rng.randrange(30) * SECONDS_PER_DAY), payload)
        for n, payload in enumerate(payloads)
    ]
    for n, row in enumerate(feed[:300], len(payloads)):
        messages.append(
            (n, row[2], make_payload(**dict(zip(model.DETECTION_FIELDS, row[3:]))))
        )
    messages += rng.choices(messages, k=60)

    def make_lookup_rows():
        location_ids = rng.choices([None, 0, 1, 2, 3, 4, 5, 6, 7, -8, 50], k=16)
        return [(location, rng.choice(LOCATION_NAMES)) for location in location_ids]

    version_timestamps = [
        epoch_to_datetime(MARCH_3 + 6 * SECONDS_PER_DAY),
        epoch_to_datetime(MARCH_3 + 7 * SECONDS_PER_DAY + 0.5),
        epoch_to_datetime(MARCH_3 + 14 * SECONDS_PER_DAY),
    ]
    version_timestamps += [
        epoch_to_datetime(APRIL_1 + SECONDS_PER_DAY - 100),
        epoch_to_datetime(APRIL_1 + 5 * SECONDS_PER_DAY),
        epoch_to_datetime(APRIL_1 + 8 * SECONDS_PER_DAY - 100.5),
    ]
    version_rows = [
        (ts, *entry) for ts in version_timestamps for entry in make_lookup_rows()
    ]
    rng.shuffle(version_rows)
    return {
        "detections": archive,
        "detection_feed": feed,
        "detection_messages": messages,
        "detection_csv_lines": csv_rows,
        "locations": [
            (-n, *entry)
            for n, entry in enumerate([*enumerate(LOCATION_NAMES), *make_lookup_rows()])
        ],
        "location_versions": [(n, *entry) for n, entry in enumerate(version_rows)],
    }
