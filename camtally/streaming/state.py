"""Detect duplicates across micro-batches using Spark's state store.

The state holds a running delivery count per key. A key is new if that count does not exceed its
count in the current batch. This is independent of wall-clock time, so retries are deterministic.
Each batch looks up only its own keys, and partial aggregation reduces hot keys before the shuffle.

By default, keys are retained indefinitely. With `horizon_s`, ingestion time is bucketed into
periods of that length, and each delivery is checked against its own period and the previous one.
A watermark evicts older periods to bound the state. The trade-off is that a duplicate arriving more
than one to two horizons after the previous delivery is treated as new. Deliveries whose period has
already been evicted are checked against a persisted ledger instead, so they are neither dropped nor
exempt from deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    lit,
    struct,
    unix_seconds,
    when,
    window,
)

from camtally.functions.clock import floor_to
from camtally.functions.detections import ingest_date
from camtally.functions.rules import any_of
from camtally.model import ARRIVAL_ORDER, DELIVERY, DETECTION, INGESTED
from camtally.operators.joins import look_up, prefilter_by_ids
from camtally.session import cached
from camtally.sources.tables import SnapshotTable
from camtally.streaming.job import Batch, StreamJob

_PERIOD = "_period"
_MARKER = "_is_marker"
_EVALUATED = "_is_judged"


class DuplicateFlagger:
    """Flag duplicates in a job's stream instead of dropping them.

    `scopes` maps each flag column to a predicate selecting the rows it deduplicates. The
    deduplication key is the detection ID plus `group_cols`. Only keys are shuffled: the stateful
    aggregation emits marker rows alongside the deliveries, and the few duplicated keys are joined
    back to the deliveries.
    """

    def __init__(
        self,
        job: StreamJob,
        scopes: Mapping[str, Column],
        horizon_s: int | None = None,
        group_cols: Sequence[str] = (),
    ):
        self.scopes = scopes
        self.horizon_s = horizon_s
        self.ledger = SnapshotTable(job.spark, f"{job.folder}/ledger", "ingest_date")
        self._keys = [*group_cols, DETECTION, _PERIOD]
        self._is_member = any_of(scopes.values())
        self._is_repeated = any_of(col(f"_n_{flag}") > 1 for flag in scopes)

    def add_markers(self, stream_df: DataFrame) -> DataFrame:
        """Union the stream with marker rows that hold the running delivery counts per key."""
        count_exprs = [
            count_if(in_scope).alias(f"_n_{flag}")
            for flag, in_scope in self.scopes.items()
        ]
        in_scope_df = stream_df.filter(self._is_member)
        keys = self._keys[:-1]
        if self.horizon_s:
            horizon = f"{self.horizon_s} seconds"
            window_duration = f"{2 * self.horizon_s} seconds"
            period = floor_to(unix_seconds(INGESTED), self.horizon_s)
            markers_df = (
                in_scope_df.withWatermark(INGESTED, horizon)
                .groupBy(
                    *keys,
                    window(
                        INGESTED, windowDuration=window_duration, slideDuration=horizon
                    ),
                )
                .agg(*count_exprs)
                .withColumn(_PERIOD, unix_seconds("window.end") - self.horizon_s)
                .drop("window")
            )
        else:
            period = lit(0).cast("long")
            duplicate_keys_df = (
                in_scope_df.groupBy(*keys).agg(*count_exprs).filter(self._is_repeated)
            )
            markers_df = duplicate_keys_df.withColumn(_PERIOD, period)
        deliveries_df = stream_df.withColumns({_PERIOD: period, _MARKER: lit(False)})
        markers_df = markers_df.withColumn(_MARKER, lit(True))
        return deliveries_df.unionByName(markers_df, allowMissingColumns=True)

    @contextmanager
    def resolved(self, batch_df: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Cache a micro-batch from `add_markers` and yield its deliveries with duplicate flags.

        Each flag is valid only for rows within its scope.
        """
        count_cols = [f"_n_{flag}" for flag in self.scopes]
        with ExitStack() as stack:
            batch_df = stack.enter_context(cached(batch_df))
            markers_df = batch_df.filter(_MARKER).select(*self._keys, *count_cols)
            deliveries_df = batch_df.filter(~col(_MARKER)).drop(_MARKER, *count_cols)
            in_scope_df = deliveries_df.filter(self._is_member)
            n_duplicate_keys, min_state_period, min_period = batch_df.agg(
                count_if(self._is_repeated),
                F.min(when(col(_MARKER), col(_PERIOD))),
                F.min(when(~col(_MARKER) & self._is_member, col(_PERIOD))),
            ).first()

            lookup_bytes = n_duplicate_keys * len(markers_df.columns) * 8
            duplicate_keys_df = markers_df.filter(self._is_repeated)
            with_counts_df = look_up(
                in_scope_df, duplicate_keys_df, self._keys, lookup_bytes=lookup_bytes
            )
            first_ids_df = self._firsts(
                with_counts_df.filter(self._is_repeated), counts_batch=True
            )
            if self.horizon_s and min_period != min_state_period:
                in_state = (col(_PERIOD) >= lit(min_state_period)).eqNullSafe(True)
                delayed_df = self._with_ledger_counts(
                    in_scope_df.filter(~in_state), min_period, batch
                )
                first_ids_df, lookup_bytes = (
                    first_ids_df.union(self._firsts(delayed_df, counts_batch=False)),
                    None,
                )
            first_ids_df = stack.enter_context(cached(first_ids_df))

            flag_exprs = [
                (col(_EVALUATED) & ~equal_null(f"_first_{flag}", DELIVERY)).alias(flag)
                for flag in self.scopes
            ]
            joined_df = look_up(
                deliveries_df,
                first_ids_df,
                self._keys,
                {_EVALUATED: False},
                lookup_bytes=lookup_bytes,
            )
            if self.horizon_s:
                self._record(in_scope_df, batch)
            yield joined_df.select(*deliveries_df.drop(_PERIOD).columns, *flag_exprs)

    @contextmanager
    def originals(
        self, batch_df: DataFrame, batch: Batch, flag: str
    ) -> Iterator[DataFrame]:
        """Yield the deduplicated deliveries in `flag`'s scope for a micro-batch from `add_markers`.

        Without a horizon, this is a single aggregation with no cache or join, so read the result
        only once.
        """
        if self.horizon_s:
            with self.resolved(batch_df, batch) as flagged_df:
                yield flagged_df.filter(self.scopes[flag] & ~col(flag)).drop(
                    *self.scopes
                )
            return
        columns = batch_df.drop(
            _MARKER, _PERIOD, *(f"_n_{name}" for name in self.scopes)
        ).columns
        keys = self._keys[:-1]
        in_scope = ~col(_MARKER) & self.scopes[flag]
        value_cols = [name for name in columns if name not in (*keys, *ARRIVAL_ORDER)]
        per_key_df = batch_df.groupBy(*keys).agg(
            F.min(when(in_scope, struct(*ARRIVAL_ORDER, *value_cols))).alias("_first"),
            # No marker is emitted for a key seen only once, so default its count to 1.
            (coalesce(F.max(f"_n_{flag}"), lit(1)) == count_if(in_scope)).alias(
                "_is_new"
            ),
        )
        yield per_key_df.filter("_is_new").select(*keys, "_first.*").select(*columns)

    def _firsts(self, with_counts_df: DataFrame, counts_batch: bool) -> DataFrame:
        """Return the first delivery ID per key and flag, or null if a prior batch had the key."""
        first_id_exprs = []
        for flag, in_scope in self.scopes.items():
            is_new = F.max(f"_n_{flag}") == (count_if(in_scope) if counts_batch else 0)
            first_id = F.min(when(in_scope, struct(*ARRIVAL_ORDER)))[DELIVERY]
            first_id_exprs.append(when(is_new, first_id).alias(f"_first_{flag}"))
        return with_counts_df.groupBy(*self._keys).agg(
            *first_id_exprs, lit(True).alias(_EVALUATED)
        )

    def _record(self, in_scope_df: DataFrame, batch: Batch) -> None:
        count_exprs = [
            count_if(in_scope).alias(f"_n_{flag}")
            for flag, in_scope in self.scopes.items()
        ]
        counts_df = in_scope_df.groupBy(*self._keys, ingest_date()).agg(*count_exprs)
        batch.append(self.ledger, counts_df.withColumn("batch", lit(batch.name)))

    def _with_ledger_counts(
        self, delayed_df: DataFrame, min_period: int, batch: Batch
    ) -> DataFrame:
        """Add each key's counts from earlier batches, starting one period before the row's own."""
        count_cols = [f"_n_{flag}" for flag in self.scopes]
        counts_df = delayed_df.select(
            *self._keys, *(lit(0).alias(name) for name in count_cols)
        )
        if self.ledger.exists:
            start_date = datetime.fromtimestamp(min_period - self.horizon_s, UTC).date()
            ledger_df = self.ledger.read(
                day for day in self.ledger.dates() if day >= start_date
            )
            ledger_df = prefilter_by_ids(
                ledger_df.filter(col("batch") != batch.name), delayed_df, DETECTION
            )
            counts_df = counts_df.union(ledger_df.select(*counts_df.columns))
        window_spec = (
            Window.partitionBy(*self._keys[:-1])
            .orderBy(desc(_PERIOD))
            .rangeBetween(Window.unboundedPreceding, self.horizon_s)
        )
        total_exprs = (
            F.sum(F.sum(name)).over(window_spec).alias(name) for name in count_cols
        )
        return look_up(
            delayed_df, counts_df.groupBy(*self._keys).agg(*total_exprs), self._keys
        )
