import re
import time
from collections import defaultdict
from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from camtally.model import (
    DELIVERY,
    DETECTION,
    FEED_SCHEMA,
    ITEM,
    MESSAGE,
    NAME,
    PUBLISHED,
)
from camtally.operators import joins
from camtally.plans.live_dashboard import LiveDashboard
from camtally.queries import files_sql, streams, streams_sql
from camtally.session import configured
from camtally.sources.dataset import DataFolder
from camtally.streaming import counts, landing, state
from camtally.streaming.health import (
    HealthMonitor,
    get_checkpoint_age_s,
    build_health_report,
)
from camtally.streaming.job import read_file_stream
from camtally.streaming.playback import Playback
from tests.compare import assert_matches_sql, collect_multiset, fetch_sql_rows, stop_at
from tests.made_up import (
    APRIL_1,
    SECONDS_PER_DAY,
    SCHEMAS,
    epoch_to_datetime,
    make_feed_row,
    create_df,
    make_payload,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the input directory and runs a job to completion."""

    def run_job(job, rows, table="detection_feed", probe=lambda stream_df: stream_df):
        if rows:
            create_df(spark, table, rows).write.mode("append").parquet(
                f"{tmp_path}/inbox"
            )
        stream_df = read_file_stream(spark, f"{tmp_path}/inbox", SCHEMAS[table])
        query = job.start(probe(stream_df), interval=None)
        query.awaitTermination()
        return query

    return run_job


@pytest.mark.parametrize("batches", [1, 7])
def test_raw_landing_is_independent_of_batch_count(spark, awkward_dir, folder, batches):
    job = landing.RawLanding(spark, folder)
    Playback(DataFolder(spark, awkward_dir).feed(), batches=batches).run(job)
    assert job.raw.version == batches
    assert_matches_sql(job.raw.read(), streams_sql.RAW_TABLE, awkward_dir)


@pytest.mark.parametrize("batches", [1, 7])
@pytest.mark.parametrize(
    "query, sql",
    [
        (streams.stream_three_layer_job, streams_sql.ENRICHED_TABLE),
        (streams.stream_bus_to_layers_job, streams_sql.MESSAGE_OUTCOMES),
        (streams.stream_message_ingest, files_sql.DECODED_MESSAGES),
        (streams.stream_watermark_dedup, streams_sql.ON_TIME_DETECTIONS),
        (streams.stream_bounded_dedup, streams_sql.ON_TIME_DETECTIONS_BY_HORIZON),
        (streams.stream_location_counts, streams_sql.LOCATION_COUNTS),
        (streams.stream_hourly_counts, streams_sql.HOURLY_COUNTS),
        (streams.stream_top_items, streams_sql.TOP_ITEMS),
        (streams.stream_duplicate_rate, streams_sql.DUPLICATE_RATES),
        (streams.stream_restart_exactly_once, streams_sql.DELIVERY_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_results_are_independent_of_batch_count(
    spark, awkward_dir, monkeypatch, query, sql, batches
):
    monkeypatch.setattr("camtally.streaming.playback.MIN_BATCHES", batches)
    monkeypatch.setattr("camtally.streaming.job.MERGE_EVERY", 3)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize("shift_ms", [0, -5_000])
def test_restart_with_clock_skew_does_not_duplicate_rows(
    spark, tmp_path, deliver, shift_ms
):
    job = landing.UniqueDetectionStream(spark, str(tmp_path))
    deliver(job, [make_feed_row(1, 0, 1, 0)])
    with stop_at(job.detections, "publish"):
        deliver(job, [make_feed_row(2, 1, 1, 1), make_feed_row(3, 1, 2, 1)])

    first_offset_file, second_offset_file = (
        tmp_path / f"checkpoint/offsets/{batch_id}" for batch_id in (0, 1)
    )
    timestamp_pattern = re.compile(r'(?<="batchTimestampMs":)\d+')
    shifted_timestamp_ms = (
        int(timestamp_pattern.search(first_offset_file.read_text())[0]) + shift_ms
    )
    second_offset_file.write_text(
        timestamp_pattern.sub(str(shifted_timestamp_ms), second_offset_file.read_text())
    )
    second_offset_file.with_name(".1.crc").unlink(missing_ok=True)
    deliver(job, [])
    assert collect_multiset(job.detections.read(), DETECTION) == {(1,): 1, (2,): 1}


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, awkward_dir, folder
):
    job = landing.RawLanding(spark, folder)
    stream_df = Playback(DataFolder(spark, awkward_dir).feed(), batches=1).stream
    query = job.start(stream_df, interval=None, state_partitions=3)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_flags_duplicates_above_broadcast_threshold(
    spark, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    job = landing.RawLanding(spark, folder)
    Playback(DataFolder(spark, awkward_dir).feed(), batches=2).run(job)
    assert_matches_sql(job.raw.read(), streams_sql.RAW_TABLE, awkward_dir)


def test_cache_loss_does_not_change_batch_output(
    spark, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr(state, "cached", nullcontext)
    job = landing.RawLanding(spark, folder)
    Playback(DataFolder(spark, awkward_dir).feed(), batches=2).run(job)
    assert_matches_sql(job.raw.read(), streams_sql.RAW_TABLE, awkward_dir)


def test_injected_failure_occurs_after_write_with_input_remaining(
    spark, awkward_dir, tmp_path
):
    feed_df = DataFolder(spark, awkward_dir).feed()
    job = counts.DeliveryTotals(spark, str(tmp_path))
    Playback(feed_df).run_until_failure(job)
    assert job.totals.version == 2
    assert [path.name for path in tmp_path.glob("checkpoint/commits/[0-9]")] == ["0"]
    assert (
        0 < job.totals.read().groupBy().sum("n_deliveries").first()[0] < feed_df.count()
    )


def test_all_layers_recover_from_failure_between_table_commits(spark, folder, deliver):
    def create_job():
        locations_df = create_df(spark, "locations", [(1, 1, "Quay")])
        return landing.ThreeLayerJob(spark, folder, lambda: locations_df)

    deliver(
        create_job(),
        [
            make_feed_row(1, 0, 1, 0),
            make_feed_row(2, 121, 2, 0),
            make_feed_row(3, 121, 3, 9_999 * SECONDS_PER_DAY),
        ],
    )
    failing_job = create_job()
    with stop_at(failing_job.layers.enriched, "publish"):
        rows = [
            make_feed_row(4, 200, 1, 80),
            make_feed_row(5, 200, 2, 199),
            make_feed_row(6, 200, 4, None),
        ]
        deliver(failing_job, rows)
    dashboard = LiveDashboard(spark, f"{folder}/dashboard")
    dashboard.refresh(create_job().layers)
    location_panel_df = dashboard.panels().filter("panel = 'location'")
    assert collect_multiset(location_panel_df, "n_detections", "n_duplicates") == {
        (2, 0): 1
    }
    deliver(create_job(), [])

    layers = create_job().layers
    expected_flags = {1: False, 2: False, 3: False, 4: True, 5: True, 6: False}
    assert collect_multiset(layers.raw.read(), DELIVERY, "is_duplicate") == {
        row: 1 for row in expected_flags.items()
    }
    processed = collect_multiset(layers.processed.read(), DELIVERY, "is_duplicate")
    assert processed == {(1, False): 1, (3, False): 1, (4, True): 1, (5, False): 1}
    assert collect_multiset(layers.enriched.read(), DETECTION, NAME) == {
        (n, "Quay"): 1 for n in (1, 2, 3)
    }
    assert collect_multiset(layers.late.read(), DELIVERY) == {(2,): 1}
    dead_letters = collect_multiset(layers.dead_letters.read(), DELIVERY, "reason")
    assert dead_letters == {(6, "null_timestamp_detected"): 1}


def test_deduplicates_across_batches_and_counts_late_rows(spark, folder, deliver):
    batches = [
        [
            make_feed_row(2, 0, 1, 0, "second"),
            make_feed_row(1, 0, 1, 0, "first"),
            make_feed_row(3, 120.000001, 2, 0),
        ],
        [
            make_feed_row(4, 90 * SECONDS_PER_DAY, 1, 90 * SECONDS_PER_DAY),
            make_feed_row(5, 90 * SECONDS_PER_DAY, 3, 0),
        ],
        [make_feed_row(0, -5, 1, -5, "out of order")],
    ]
    for rows in batches:
        job = landing.UniqueDetectionStream(spark, folder)
        deliver(job, rows)
    assert collect_multiset(job.detections.read(), DETECTION, ITEM) == {(1, "first"): 1}
    assert landing.UniqueDetectionStream(spark, folder).n_dropped_late == 2


def test_dedup_horizon_evicts_expired_ids(spark, folder, deliver):
    arrivals = [
        (0, 1),
        (60, 1),
        (SECONDS_PER_DAY, 2),
        (SECONDS_PER_DAY + 1, 3),
        (SECONDS_PER_DAY + 2, 1),
    ]
    for delivery_id, (offset_s, detection_id) in enumerate(arrivals):
        job = landing.RawLanding(spark, folder, horizon_s=120)
        deliver(job, [make_feed_row(delivery_id, offset_s, detection_id, offset_s)])
    assert collect_multiset(job.raw.read().filter("is_duplicate"), DELIVERY) == {
        (1,): 1
    }


def test_row_behind_watermark_is_kept_and_reported(spark, folder, deliver):
    job = landing.UniqueDetectionStream(spark, folder, horizon_s=120)
    for row_id, offset_s in enumerate([SECONDS_PER_DAY, SECONDS_PER_DAY + 1, 0]):
        with HealthMonitor(job) as monitor:
            deliver(
                job,
                [make_feed_row(row_id, offset_s, row_id, offset_s)],
                probe=monitor.probe,
            )
    assert collect_multiset(job.detections.read(), DETECTION) == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }
    behind_watermark_df = build_health_report(spark, folder).filter(
        "n_behind_watermark > 0"
    )
    assert collect_multiset(behind_watermark_df, "batch_id") == {(2,): 1}


def test_delayed_rows_are_counted_once_with_dedup_horizon(spark, folder, deliver):
    def create_job():
        return counts.DuplicateRate(spark, folder, horizon_s=120)

    for row_id, offset_s in enumerate([0, SECONDS_PER_DAY, SECONDS_PER_DAY + 1]):
        deliver(create_job(), [make_feed_row(row_id, offset_s, row_id, offset_s)])
    # Three rows share a new ID and one repeats an evicted ID. The batch fails and is replayed.
    delayed_rows = [
        *(make_feed_row(10 + n, n, 7, 0) for n in range(3)),
        make_feed_row(20, 5, 0, 0),
    ]
    failing_job = create_job()
    with stop_at(failing_job.metrics, "publish"):
        deliver(failing_job, delayed_rows)
    deliver(
        create_job(),
        [
            make_feed_row(21, 9, 7, 0),
            make_feed_row(22, 9, 8, 0),
            make_feed_row(23, SECONDS_PER_DAY + 2, 2, SECONDS_PER_DAY),
        ],
    )
    assert collect_multiset(create_job().read(), "n_deliveries", "n_duplicates") == {
        (7, 4): 1,
        (3, 1): 1,
    }


def test_redelivered_file_does_not_duplicate_detections(spark, folder, deliver):
    job = landing.UniqueDetectionStream(spark, folder)
    for _ in range(2):
        deliver(job, [make_feed_row(1, 0, 1, 0)])
    assert collect_multiset(job.detections.read(), DETECTION) == {(1,): 1}


def test_dedup_horizon_bounds_state_size(spark, folder, deliver):
    row_tracking_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    job = counts.LocationCounts(spark, folder, horizon_s=120)
    state_sizes = []
    for day in range(4):
        rows = [
            make_feed_row(n, day * SECONDS_PER_DAY, n, day * SECONDS_PER_DAY)
            for n in range(10 * day, 10 * day + 10)
        ]
        with configured(spark, row_tracking_conf):
            state_sizes.append(
                deliver(job, rows).lastProgress.stateOperators[0].numRowsTotal
            )
    assert state_sizes == [20, 40, 40, 40]
    assert collect_multiset(job.counts.read(), "n_detections") == {(40,): 1}


def test_bounded_dedup_reemits_id_only_after_horizon(spark, data_dir):
    ingest_times_by_id = defaultdict(list)
    for row in (
        streams.stream_bounded_dedup(spark, data_dir).orderBy("ingested_at").collect()
    ):
        ingest_times_by_id[row.detection_oid].append(row.ingested_at)
    assert set(ingest_times_by_id) == {
        row[2] for row in fetch_sql_rows(streams_sql.ON_TIME_DETECTIONS, data_dir)
    }
    for times in ingest_times_by_id.values():
        assert all(
            later - earlier >= timedelta(7) for earlier, later in zip(times, times[1:])
        )


def test_message_ingest_deduplicates_across_batches_and_keeps_late_messages(
    spark, folder, deliver
):
    # The truncated payload is synthetic test data.
    valid = (1, epoch_to_datetime(APRIL_1), make_payload())
    malformed = (2, epoch_to_datetime(APRIL_1), "{cut")
    late = (3, epoch_to_datetime(0), make_payload())
    newer_messages = [
        (n, epoch_to_datetime(APRIL_1 + 30 * SECONDS_PER_DAY), make_payload())
        for n in (4, 5)
    ]
    for rows in (
        [valid, valid, malformed],
        newer_messages[:1],
        newer_messages[1:],
        [valid, malformed, late],
    ):
        job = landing.MessageIngest(spark, folder)
        deliver(job, rows, "detection_messages")
    assert collect_multiset(job.tables.landed.read(), MESSAGE) == {
        (n,): 1 for n in (1, 3, 4, 5)
    }
    assert collect_multiset(job.tables.dead_letters.read(), "reason", "payload") == {
        ("not_object", "{cut"): 1
    }


def test_each_bus_message_is_routed_to_one_table_after_restart(
    spark, awkward_dir, folder
):
    dataset = DataFolder(spark, awkward_dir)
    playback = Playback(
        dataset.messages(), PUBLISHED, MESSAGE, batches=1, redeliver_last=True
    )
    failing_job = landing.ThreeLayerMessageJob(spark, folder, dataset.locations)
    with stop_at(failing_job.layers.late, "publish"):
        playback.run(failing_job)
    job = landing.ThreeLayerMessageJob(spark, folder, dataset.locations)
    playback.run(job)
    assert_matches_sql(job.outcomes(), streams_sql.MESSAGE_OUTCOMES, awkward_dir)
    source_messages = collect_multiset(
        dataset.messages().distinct(), MESSAGE, "payload"
    )
    assert (
        collect_multiset(job.layers.raw.read(), DELIVERY, "payload") == source_messages
    )
    assert (
        collect_multiset(job.layers.dead_letters.read(), DELIVERY, "payload")
        <= source_messages
    )
    assert (None,) not in collect_multiset(job.layers.dead_letters.read(), "reason")


def test_new_lookup_version_applies_only_to_later_rows(spark, folder, deliver):
    location_versions = [(1, epoch_to_datetime(0), 1, "Quay")]
    job = landing.VersionedLookupEnrichment(
        spark, folder, lambda: create_df(spark, "location_versions", location_versions)
    )
    deliver(job, [make_feed_row(1, 10, 1, 0)])
    location_versions.append((2, epoch_to_datetime(APRIL_1 + 20), 1, "Pier"))
    deliver(job, [make_feed_row(2, 19, 2, 0), make_feed_row(3, 20, 3, 0)])
    assert set(collect_multiset(job.named.read(), DELIVERY, NAME)) == {
        (1, "Quay"),
        (2, "Quay"),
        (3, "Pier"),
    }


def test_new_top_item_replaces_stale_rank(spark, folder, deliver):
    job = counts.TopItems(
        spark, folder, lambda: create_df(spark, "locations", []), top_x=1
    )
    deliver(
        job,
        [
            make_feed_row(n, 0, n, 0, item)
            for n, item in enumerate(["bus", "bus", "van"])
        ],
    )
    assert collect_multiset(job.ranking.read(), ITEM, "n_detections") == {("bus", 2): 1}
    initial_folders = job.counts.folders()
    deliver(job, [make_feed_row(n, 1, n, 0, "van") for n in (3, 4)])
    assert collect_multiset(job.ranking.read(), ITEM, "n_detections") == {("van", 3): 1}
    assert set(initial_folders) < set(job.counts.folders())


def test_batch_rewrites_only_affected_hourly_partitions(spark, folder, deliver):
    job = counts.HourlyCounts(spark, folder)
    deliver(job, [make_feed_row(1, 0, 1, 0), make_feed_row(2, 3_600, 2, 3_600)])
    first_hour_folders = job.counts.folders([APRIL_1])
    resumed_job = counts.HourlyCounts(spark, folder, partition_hours=24)
    deliver(resumed_job, [make_feed_row(3, 3_700, 3, 3_700)])
    assert (
        first_hour_folders
        and resumed_job.counts.folders([APRIL_1]) == first_hour_folders
    )
    assert [row.n_detections for row in sorted(resumed_job.read().collect())] == [1, 2]


def test_new_checkpoint_is_not_treated_as_replay(spark, folder):
    for run_id in range(2):
        job = counts.DeliveryTotals(spark, folder)
        job.checkpoint = f"{folder}/checkpoint-{run_id}"
        Playback(
            create_df(
                spark, "detection_feed", [make_feed_row(run_id, run_id, run_id, 0)]
            )
        ).run(job)
    assert collect_multiset(job.totals.read(), "n_deliveries") == {(2,): 1}
    assert not any("checkpoint" in key for key in job.totals.notes)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_health_alerts(spark, folder, deliver):
    job = landing.RawLanding(spark, folder)
    assert get_checkpoint_age_s(spark, folder) is None
    assert collect_multiset(
        build_health_report(spark, folder), "batch_id", "checkpoint_alert"
    ) == {(None, True): 1}
    five_minutes_ago = time.time() - 300 - APRIL_1
    with HealthMonitor(job) as monitor:
        deliver(job, [make_feed_row(1, five_minutes_ago, 1, 0)], probe=monitor.probe)
    (batch_health,) = build_health_report(spark, folder).collect()
    assert batch_health.n_rows == 1 and 300 < batch_health.max_latency_s < 400
    assert (
        batch_health.meets_target,
        batch_health.lag_alert,
        batch_health.checkpoint_alert,
    ) == (False, True, False)
    assert (
        build_health_report(spark, folder, now=time.time() + 600)
        .first()
        .checkpoint_alert
    )
    assert job.raw.read().columns[: len(FEED_SCHEMA)] == FEED_SCHEMA.names


def test_batch_read_twice_is_logged_once(spark, folder, deliver):
    job = landing.VersionedLookupEnrichment(
        spark, folder, lambda: create_df(spark, "location_versions", [])
    )
    with HealthMonitor(job) as monitor:
        deliver(job, [make_feed_row(1, 0, 1, 0)], probe=monitor.probe)
    assert collect_multiset(build_health_report(spark, folder), "n_rows") == {(1,): 1}


def test_live_health_accounts_for_every_row(spark, data_dir):
    report = streams.stream_live_health(spark, data_dir).collect()
    assert (
        sum(row.n_rows for row in report) == DataFolder(spark, data_dir).feed().count()
    )
    assert all(0 < row.mean_latency_s <= row.max_latency_s + 0.001 for row in report)


def test_batch_latency_excludes_time_before_file_arrival(spark, awkward_dir):
    report = sorted(
        streams.stream_live_health(spark, awkward_dir, batch_rows=250).collect()
    )
    assert len(report) == 4
    for earlier_batch, batch in zip(report, report[2:]):
        assert (
            batch.max_latency_s
            < (batch.finished_at - earlier_batch.finished_at).total_seconds()
        )


def test_playback_writes_few_files_for_small_batches_and_cleans_inbox(
    spark, folder, tmp_path_factory
):
    shared_dir = tmp_path_factory.mktemp("played")
    inbox_file_counts = []

    class LocationCountsSpy(counts.LocationCounts):
        def write(self, df, batch):
            inbox_file_counts.append(
                len(list(shared_dir.glob("playback-*/inbox/*/*.parquet")))
            )
            super().write(df, batch)

    feed_df = create_df(
        spark, "detection_feed", [make_feed_row(n, n, n % 70, n) for n in range(100)]
    )
    job = LocationCountsSpy(spark, folder)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        with mock.patch(
            "camtally.sources.workspace.shared_folder", return_value=str(shared_dir)
        ):
            Playback(feed_df.repartition(4), batches=5).run(job)
    assert inbox_file_counts == [1, 2, 2, 2, 2]
    assert collect_multiset(job.counts.read(), "n_detections") == {(70,): 1}


def test_live_health_caps_state_partitions_at_core_count(spark, awkward_dir, folder):
    n_cores = spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.sql.shuffle.partitions": str(3 * n_cores)}):
        with mock.patch.object(streams, "new_folder", return_value=folder):
            streams.stream_live_health(spark, awkward_dir)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * n_cores)
    assert len(list(Path(folder).glob("checkpoint/state/0/[0-9]*"))) == n_cores
