"""The config-driven top-items job, from input files to output files."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from camtally.config import JobConfig
from camtally.model import UNKNOWN_LOCATION
from camtally.operators import skew
from camtally.operators.dedup import keep_first_with_count
from camtally.operators.joins import latest_per_key, look_up
from camtally.operators.quality import enforce_schema
from camtally.operators.ranking import count_rows, rank_top_items
from camtally.session import cached, run_concurrently
from camtally.sources.decoding import REASON
from camtally.sources.files import LINE, FILE_POSITION, Source

_DUPLICATE_KEY = "repeated"


def run_top_items(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Read, deduplicate, count, rank, join location names and write. Returns the written rows.

    With a skew policy, skewed groups are detected by sampling, then counted and ranked in salted
    buckets; the result is the same. No rows are dropped silently. The audit directory receives

    * `repeated_keys`: every duplicate key with its row count,
    * `withheld`: ranked rows that violate the non-null output schema,
    * `unusable_<input>`: CSV or JSON lines that do not match the declared schema.
    """
    with ExitStack() as stack:
        detections = _read_valid_rows(
            spark, config, config.detections, "detection_data", stack
        )
        locations = _read_valid_rows(
            spark, config, config.locations, "location_data", stack
        )
        counts = stack.enter_context(
            cached(_count_deduplicated(detections, config, stack))
        )
        enriched = stack.enter_context(
            cached(
                _join_location_names(_rank_top_items(counts, config), locations, config)
            )
        )
        accepted, rejected = enforce_schema(enriched, config.schemas["output"])
        duplicate_keys = counts.filter(isnotnull(_DUPLICATE_KEY)).select(
            f"{_DUPLICATE_KEY}.*"
        )

        config.output.write(accepted)
        run_concurrently(
            spark,
            lambda: config.audit("withheld").write(rejected),
            lambda: config.audit("repeated_keys").write(duplicate_keys),
        )
    return config.output.read_back(spark, config.schemas["output"])


def _read_valid_rows(
    spark: SparkSession,
    config: JobConfig,
    source: Source,
    dataset: str,
    stack: ExitStack,
) -> DataFrame:
    df = source.read_declared(spark, config.schemas[dataset])
    if not source.is_text:
        return df
    df = stack.enter_context(cached(df))
    malformed = df.filter(isnotnull(REASON)).select(
        f"{FILE_POSITION}.file_path", LINE, REASON
    )
    config.audit(f"unusable_{dataset}").write(malformed)
    return df.filter(isnull(REASON))


def _count_deduplicated(
    detections: DataFrame, config: JobConfig, stack: ExitStack
) -> DataFrame:
    """Count deduplicated rows per group and item.

    Each duplicate key gets its own output row, so the ranking and the duplicate report share a
    single scan and shuffle of the input.
    """
    ranking, policy = config.ranking, config.skew
    dedup_keys = ranking.dedup_columns
    df = detections.select(*ranking.input_columns)
    deduped = keep_first_with_count(df, dedup_keys, ranking.copy_order)
    n_records = col("n_records")
    duplicate_info = when(
        n_records > 1,
        struct(*dedup_keys, n_records, (n_records - 1).alias("n_duplicates")),
    )
    group_by = [*ranking.counted_columns, duplicate_info.alias(_DUPLICATE_KEY)]
    if policy:
        profile = skew.profile_sampled_skew(df, ranking, policy)
        skewed_groups = stack.enter_context(cached(profile.filter(skew.SKEWED)))
        if skewed_groups.count():
            group_columns = ranking.group_columns
            deduped = skew.salt_skewed_groups(
                deduped, skewed_groups, group_columns, policy.salt_factor, dedup_keys
            )
            group_by += [skew.SKEWED, skew.BUCKET]
    return count_rows(deduped, group_by)


def _rank_top_items(partial_counts: DataFrame, config: JobConfig) -> DataFrame:
    ranking = config.ranking
    if skew.BUCKET in partial_counts.columns:
        return skew.rank_salted_counts(partial_counts, ranking, config.skew.salt_factor)
    counts = skew.merge_bucket_counts(partial_counts, ranking.counted_columns)
    return rank_top_items(
        counts, ranking.group_columns, ranking.rank_column, ranking.top_x
    )


def _join_location_names(
    ranked: DataFrame, locations: DataFrame, config: JobConfig
) -> DataFrame:
    lookup = config.lookup
    order_column = lookup.order_column or FILE_POSITION
    entries = locations.select(lookup.key, lookup.name, order_column)
    latest_names = latest_per_key(entries, [lookup.key], order_column)
    return look_up(
        ranked,
        latest_names,
        [lookup.key],
        {lookup.name: UNKNOWN_LOCATION},
        lookup.strategy,
    )
