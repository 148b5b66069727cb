"""Feed monitoring metrics: lag, backlog, late data and camera health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from camtally.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_to,
)
from camtally.functions.detections import (
    ingest_date,
    ingest_hour,
    has_valid_event_time,
    is_late,
    is_valid,
    lag_micros,
)
from camtally.model import (
    ALLOWED_LATENESS_S,
    ARRIVAL_ORDER,
    CAMERA,
    DELIVERY,
    DETECTED,
    DETECTION,
    INGESTED,
    LAG_ALERT_S,
    LOCATION,
    PUBLISHED,
)
from camtally.operators.ordered import (
    order_statistics,
    range_partition_id,
    add_running_aggregate,
    upper_median_position,
)
from camtally.operators.ranking import count_rows
from camtally.plans.common import deduplicate_deliveries
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import materialize

LATENESS_LIMITS_S = (10, 30, 60, 120, 300, 600, 3_600, 86_400)


def compute_hourly_event_lag(
    feed: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Compute event-to-ingestion lag statistics per ingestion hour. Percentiles are exact."""
    lag = col("lag")
    lags = feed.filter(has_valid_event_time()).select(
        ingest_hour(), lag_micros().alias("lag")
    )
    totals = lags.groupBy("hour_start").agg(
        count("*").alias("n_rows"),
        (F.sum(lag.cast("decimal(20, 0)")).cast("double") / count("*")).alias("mean"),
        F.max(lag).alias("max"),
        count_if(lag > allowed_lateness_s * MICROS_PER_SECOND).alias("n_late"),
    )
    positions = {
        "median": upper_median_position,
        "p95": lambda size: call_function("div", size * 95 + 99, lit(100)),
    }
    percentiles = order_statistics(
        lags, ["hour_start"], "lag", floor_to(lag, MICROS_PER_SECOND), positions
    )
    lag_columns = [
        (col(name) / MICROS_PER_SECOND).alias(f"{name}_lag_s")
        for name in ("mean", "median", "p95", "max")
    ]
    return totals.join(percentiles, "hour_start").select(
        "hour_start", "n_rows", *lag_columns, "n_late"
    )


def build_processing_lag_alerts(
    feed: DataFrame, threshold_s: int = LAG_ALERT_S
) -> DataFrame:
    """Return one alert per run of consecutive minutes with mean processing lag above `threshold_s`."""
    processing_lag = unix_micros(INGESTED) - unix_micros(PUBLISHED)
    lagging_minutes = (
        feed.groupBy(
            floor_to(unix_seconds(INGESTED), SECONDS_PER_MINUTE).alias("minute")
        )
        .agg(
            count("*").alias("n"),
            F.max(processing_lag).alias("max_wait"),
            F.sum(
                (processing_lag - threshold_s * MICROS_PER_SECOND).cast(
                    "decimal(20, 0)"
                )
            ).alias("excess"),
        )
        .filter("excess > 0")
    )
    # The unpartitioned window sorts only lagging minutes: at most half a million small rows a year.
    run_id = (
        col("minute")
        - row_number().over(Window.orderBy("minute")).cast("long") * SECONDS_PER_MINUTE
    )
    return (
        lagging_minutes.withColumn("run", run_id)
        .groupBy("run")
        .agg(
            timestamp_seconds(F.min("minute")).alias("alert_start"),
            timestamp_seconds(F.max("minute") + SECONDS_PER_MINUTE).alias("alert_end"),
            F.sum("n").alias("n_deliveries"),
            (F.max("max_wait") / MICROS_PER_SECOND).alias("max_wait_s"),
        )
        .drop("run")
    )


def compute_backlog(feed: DataFrame) -> DataFrame:
    """Compute the bus backlog and oldest message age at the end of each active minute.

    A queued message contributes +1 in its publish minute and -1 in its ingestion minute. The
    backlog is the running sum, which avoids exploding each message into one row per minute.
    """
    published, ingested = (
        floor_to(unix_seconds(name), SECONDS_PER_MINUTE)
        for name in (PUBLISHED, INGESTED)
    )
    is_dequeue = col("leaves") == 1
    minute = col("minute")
    backlog_delta = when(isnull("waiting_since"), 0).when(is_dequeue, -1).otherwise(1)
    minute_stats = (
        feed.select(
            posexplode(array(published, ingested)).alias("leaves", "minute"),
            when(published < ingested, unix_micros(PUBLISHED)).alias("waiting_since"),
        )
        .groupBy("minute")
        .agg(
            count_if(~is_dequeue).alias("n_published"),
            count_if(is_dequeue).alias("n_ingested"),
            F.sum(backlog_delta).alias("change"),
            F.min(when(is_dequeue, col("waiting_since"))).alias("oldest_leaving"),
        )
    )
    # These unpartitioned windows hold one small row per minute, regardless of message volume.
    cumulative_window = Window.orderBy(minute).rowsBetween(Window.unboundedPreceding, 0)
    lookahead_window = Window.orderBy(minute.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_waiting = F.sum("change").over(cumulative_window)
    oldest_wait = (minute + SECONDS_PER_MINUTE) * MICROS_PER_SECOND - F.min(
        "oldest_leaving"
    ).over(lookahead_window)
    return minute_stats.select(
        timestamp_seconds(minute).alias("minute_start"),
        "n_published",
        "n_ingested",
        n_waiting.alias("n_waiting"),
        when(n_waiting > 0, oldest_wait / MICROS_PER_SECOND).alias("oldest_wait_s"),
    )


def find_rows_behind_watermark(
    feed: DataFrame, delay_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Return the deliveries that would be late under an event-time watermark advanced per row.

    The watermark is the maximum event time seen so far minus `delay_s`, ignoring rows dated after
    their ingestion time. Only the first arrival for each event-time second can advance it, and only
    rows whose lag exceeds the delay can fall behind it, so only those two small sets are sorted.
    """
    deliveries = feed.filter(has_valid_event_time()).select(
        *ARRIVAL_ORDER, DETECTION, DETECTED
    )
    ingested_s = unix_seconds(INGESTED)
    first_arrivals = (
        deliveries.filter(col(DETECTED) <= ingested_s)
        .groupBy(col(DETECTED).alias("moves_to"))
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
        .select("first.*", "moves_to")
    )
    late_candidates = deliveries.filter(col(DETECTED) < ingested_s - delay_s)
    events = materialize(
        late_candidates.unionByName(first_arrivals, allowMissingColumns=True)
    )
    sort_key = struct(unix_micros(INGESTED), DELIVERY)
    partition_id = range_partition_id(
        events, sort_key, 2 * get_shuffle_partitions(feed.sparkSession)
    )
    watermark = col("newest") - delay_s
    return (
        add_running_aggregate(
            events, "newest", "max", col("moves_to"), partition_id, ARRIVAL_ORDER
        )
        .filter(col(DETECTED) < watermark)
        .select(
            DELIVERY,
            DETECTION,
            DETECTED,
            watermark.alias("watermark"),
            (watermark - col(DETECTED)).alias("seconds_behind"),
        )
    )


def evaluate_lateness_limits(
    feed: DataFrame, limits_s: Sequence[int] = LATENESS_LIMITS_S
) -> DataFrame:
    """Count dropped late rows, lost detections and missed duplicates for each candidate limit.

    A duplicate is missed if it arrives more than the limit after the previous row with its id. No
    such gap fits in a time bucket as wide as the smallest limit, so rows are pre-aggregated by
    bucket. A stuck id (a hot key) then has one row per bucket, regardless of its delivery count.
    """
    ingested_micros = unix_micros(INGESTED)
    lag = lag_micros()
    limits = {limit: limit * MICROS_PER_SECOND for limit in limits_s}
    buckets = (
        feed.filter(is_valid())
        .groupBy(
            DETECTION,
            floor_to(ingested_micros, max(min(limits.values()), 1)).alias("slot"),
        )
        .agg(
            count("*").alias("n"),
            F.min(ingested_micros).alias("first"),
            F.max(ingested_micros).alias("last"),
            F.min(lag).alias("least_lag"),
            *(
                count_if(lag > micros).alias(f"late_{limit}")
                for limit, micros in limits.items()
            ),
        )
    )
    detection_window = Window.partitionBy(DETECTION)
    gap = col("first") - F.lag("last").over(detection_window.orderBy("slot"))
    min_lag = when(gap.isNull(), F.min("least_lag").over(detection_window))
    metrics = [
        struct(
            lit(limit).alias("limit_s"),
            zeroifnull(F.sum("n")).alias("n_rows"),
            zeroifnull(F.sum(f"late_{limit}")).alias("n_late"),
            count_if(col("best_lag") > micros).alias("n_lost"),
            count_if(col("gap") > micros).alias("n_slipped"),
        )
        for limit, micros in limits.items()
    ]
    return (
        buckets.withColumns({"gap": gap, "best_lag": min_lag})
        .agg(array(*metrics).alias("outcomes"))
        .select(inline("outcomes"))
    )


def build_camera_scorecard(feed: DataFrame) -> DataFrame:
    """Count invalid, duplicate and late deliveries per camera.

    The duplicate count is a camera's total deliveries minus those retained by deduplication.
    """
    totals = feed.groupBy(CAMERA).agg(
        count("*").alias("n_deliveries"),
        count_if(~is_valid()).alias("n_invalid"),
        count_if(is_late()).alias("n_late"),
        count_distinct(LOCATION).alias("n_locations"),
    )
    unique_counts = count_rows(
        deduplicate_deliveries(feed), [col(CAMERA).alias("sender")], "n_first"
    )
    n_duplicates = col("n_deliveries") - zeroifnull("n_first")
    return totals.join(
        unique_counts, col(CAMERA).eqNullSafe(col("sender")), "left"
    ).select(
        CAMERA,
        "n_deliveries",
        "n_invalid",
        n_duplicates.alias("n_duplicates"),
        "n_late",
        "n_locations",
        (n_duplicates / col("n_deliveries")).alias("duplicate_rate"),
    )


def find_camera_inactivity_gaps(
    feed: DataFrame, threshold_s: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find each camera's publishing gaps longer than `threshold_s`, up to the feed's latest message.

    Such a gap cannot fit in a time bucket of that width, so only the first and last publish times
    per camera and bucket are sorted.
    """
    bucket = floor_to(unix_seconds(PUBLISHED), threshold_s).alias("slot")
    next_published = lead("first").over(Window.partitionBy(CAMERA).orderBy("slot"))
    gap = unix_micros("silent_until") - unix_micros("silent_from")
    return (
        feed.filter(isnotnull(CAMERA))
        .groupBy(CAMERA, bucket)
        .agg(F.min(PUBLISHED).alias("first"), F.max(PUBLISHED).alias("silent_from"))
        .withColumn("next", next_published)
        .withColumn(
            "silent_until", coalesce("next", feed.agg(F.max(PUBLISHED)).scalar())
        )
        .filter(gap > threshold_s * MICROS_PER_SECOND)
        .select(
            CAMERA,
            "silent_from",
            "silent_until",
            (gap / MICROS_PER_SECOND).alias("gap_s"),
            isnull("next").alias("still_silent"),
        )
    )


def compute_daily_location_coverage(feed: DataFrame, locations: DataFrame) -> DataFrame:
    """Count deliveries for each listed location and ingestion date in the feed, including zeros.

    The dates are collected into a small array and exploded per location to avoid a cross join.
    """
    date_column = "ingest_date"
    calendar = (
        feed.select(ingest_date()).distinct().agg(collect_list(date_column)).scalar()
    )
    date_spine = (
        locations.select(LOCATION)
        .dropna()
        .distinct()
        .select(LOCATION, calendar.alias("days"))
        .select(LOCATION, explode("days").alias(date_column))
    )
    counts = count_rows(feed, [LOCATION, ingest_date()], "n")
    active_date = when(isnotnull("n"), col(date_column))
    cumulative_window = Window.partitionBy(LOCATION).orderBy(date_column)
    return date_spine.join(counts, [LOCATION, date_column], "left").select(
        LOCATION,
        date_column,
        zeroifnull("n").alias("n_deliveries"),
        F.max(active_date).over(cumulative_window).alias("last_active_date"),
    )
