"""Streaming job that emits each user's early activity once, as soon as their observation window closes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortvalue.columns import (
    DAYS_SINCE_SIGNUP,
    EARLY_REVENUE,
    EVENT_NAME,
    RECEIVED_AT,
    REVENUE,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.functions.activity import count_active_days, day_bitmask
from cohortvalue.operators.window import in_window, with_days_since_signup
from cohortvalue.session import run_concurrently
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources.batches import BATCH_COL, BatchTable
from cohortvalue.streaming.arrivals import (
    DIGEST_COL,
    deduplicate_stream,
    parse_events_with_digest,
)
from cohortvalue.streaming.job import StreamJob

_EVENT_COUNT_COL = "event_count"
_MASK_COL = "mask"
_LAST_CLOSED_SIGNUP = "last_closed_signup"


class ClosedWindowsJob(StreamJob):
    """Appends a window once the stream passes its closing midnight, and routes late events to a side table.

    Every distinct event from days 0 to 14 is either aggregated into its window or written to the late-events table.
    Regardless of delivery order, an event is aggregated if it was received before that midnight and its window has
    not been appended yet. ``grace_days`` delays closing windows to allow for a partly lagging source. ``remember``
    bounds the deduplication state, as in ``deduplicate_stream``.
    """

    needs_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: FeatureSpec = DEFAULT_SPEC,
        grace_days: int = 0,
        remember: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.grace_days = grace_days
        self.remember = remember
        self.windows = BatchTable(spark, f"{folder}/windows")
        self.set_aside = BatchTable(spark, f"{folder}/late_events")
        self.open = BatchTable(spark, f"{folder}/open_windows", self._still_open)
        self._closed_before = ""

    def writers(self, rows: DataFrame) -> Mapping[str, DataStreamWriter]:
        window_events = with_days_since_signup(parse_events_with_digest(rows)).filter(
            in_window(self.spec)
        )
        events = deduplicate_stream(window_events, remember=self.remember).drop(
            DIGEST_COL
        )
        return {"windows": events.writeStream.foreachBatch(self._advance)}

    def result(self) -> DataFrame:
        return self.windows.read()

    def late_events(self) -> DataFrame:
        """Return the events that were received after their window ended, or delivered after it was appended."""
        return self.set_aside.read()

    def _advance(self, events: DataFrame, batch_id: int) -> None:
        self._closed_before = self.open.note_before(batch_id).get(
            _LAST_CLOSED_SIGNUP, ""
        )
        is_on_time = (
            F.datediff(RECEIVED_AT, SIGNUP_DATE) < self.spec.window_days
        ) & ~_is_window_closed(self._closed_before)
        mask = F.when(
            F.col(EVENT_NAME).isNotNull(), day_bitmask(F.col(DAYS_SINCE_SIGNUP))
        ).otherwise(0)
        try:
            signup_cutoff = F.date_sub(
                F.max(RECEIVED_AT).cast("date"), self.spec.window_days + self.grace_days
            )
            last_closed_signup = max(
                self._closed_before,
                events.persist().agg(signup_cutoff.cast("string")).first()[0] or "",
            )
            on_time_df = events.filter(is_on_time).withColumns(
                {
                    _EVENT_COUNT_COL: F.lit(1),
                    _MASK_COL: mask,
                    EARLY_REVENUE: F.col(REVENUE),
                }
            )
            late_df = events.filter(~is_on_time.eqNullSafe(True))
            writes = [
                partial(
                    self.open.write, _aggregate_window_totals(on_time_df), batch_id
                ),
                partial(self.set_aside.write, late_df, batch_id),
            ]
            run_concurrently(self.spark, writes)
        finally:
            events.unpersist()
        self.open.write_note(batch_id, {_LAST_CLOSED_SIGNUP: last_closed_signup})

        newly_closed_df = _aggregate_window_totals(
            self.open.entries().filter(
                _is_window_closed(last_closed_signup)
                & ~_is_window_closed(self._closed_before)
            )
        )
        active_days = count_active_days(F.col(_MASK_COL), 1, self.spec.last_day).alias(
            self.spec.total_days
        )
        self.windows.write(
            newly_closed_df.select(
                USER_ID, SIGNUP_DATE, _EVENT_COUNT_COL, active_days, EARLY_REVENUE
            ),
            batch_id,
        )

    def _still_open(self, entries: DataFrame) -> DataFrame:
        return _aggregate_window_totals(
            entries.filter(~_is_window_closed(self._closed_before)),
            F.max(BATCH_COL).alias(BATCH_COL),
        )


def _is_window_closed(last_closed_signup: str) -> Column:
    """Return whether the signup date is on or before ``last_closed_signup``, which is empty until a window closes."""
    return (
        F.col(SIGNUP_DATE) < F.date_add(F.lit(last_closed_signup).cast("date"), 1)
        if last_closed_signup
        else F.lit(False)
    )


def _aggregate_window_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    aggs = [
        F.sum(_EVENT_COUNT_COL).alias(_EVENT_COUNT_COL),
        F.bit_or(_MASK_COL).alias(_MASK_COL),
        F.sum(EARLY_REVENUE).alias(EARLY_REVENUE),
    ]
    return df.groupBy(USER_ID, SIGNUP_DATE).agg(*aggs, *extra_aggs)
