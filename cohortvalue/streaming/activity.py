"""Incremental feature computation from event batches, without reprocessing earlier events."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import COUNTRY, EVENT_DATE, LABEL, SIGNUP_DATE, USER_ID
from cohortvalue.operators.features import (
    build_features_from_activity,
    summary_merge_aggregates,
    compute_partial_summaries,
)
from cohortvalue.operators.lookup import MAX_BROADCAST_BYTES, estimate_row_bytes
from cohortvalue.operators.window import in_window, with_days_since_signup
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources.batches import BATCH_COL, COMPACTION_INTERVAL, BatchTable

NUM_BUCKETS = 16

_LATEST_EVENT_DATE_COL = "latest_event_date"
_SOURCE_COL = "source"
_BUCKET_COL = "bucket"


@dataclass(frozen=True)
class FeatureChanges:
    """The current features of the users affected by a batch, and every signup date recorded for those users."""

    features: DataFrame
    touched: DataFrame


class ActivityStore:
    """Stores activity summaries per batch, user and signup date, including for users who are not yet mature.

    Summaries are hash-partitioned by user ID, so a batch reads only the buckets of the users it affects, and finds
    newly mature users with a date filter that is pushed down to the scan. The first batch fixes the number of buckets.
    The log's latest event date is tracked in the batch metadata. Events outside any feature window only contribute to
    that date, so each batch aggregates them into a single row with a null user ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        labelled: bool,
        spec: FeatureSpec = DEFAULT_SPEC,
        compact_every: int = COMPACTION_INTERVAL,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.labelled = labelled
        self.spec = spec
        self.buckets = buckets
        self.table = BatchTable(
            spark, path, self._condense, compact_every, part_by=_BUCKET_COL
        )
        self._sources: Mapping[str, dict] = {}

    def add(
        self,
        events_df: DataFrame,
        batch_id: int,
        source: str | None = None,
        *,
        everyone: bool = False,
    ) -> FeatureChanges:
        """Ingest cleaned events and return the users whose activity or maturity changed, or all users if ``everyone``.

        Without a ``source``, the events must be new. With one, they replace all earlier data from that source.
        """
        metadata = {"buckets": self.buckets, "sources": {}} | self.table.note_before(
            batch_id
        )
        self._sources, source_name = metadata["sources"], source or ""
        self.table.write(
            self._summaries(events_df, source_name, metadata["buckets"]), batch_id
        )
        batch_df = self.table.entries(batch=batch_id)
        batch_max_date = (
            batch_df.agg(F.max(_LATEST_EVENT_DATE_COL).cast("string")).first()[0] or ""
        )
        prev_state = self._sources.get(source_name) if source is None else None
        merged_state = (
            {
                "since": prev_state["since"],
                "latest": max(prev_state["latest"], batch_max_date),
            }
            if prev_state
            else None
        )
        source_states = {
            **self._sources,
            source_name: merged_state or {"since": batch_id, "latest": batch_max_date},
        }
        self.table.write_note(batch_id, metadata | {"sources": source_states})

        is_mature = self._is_mature(batch_df, source_states)
        if everyone or not self._sources:
            summaries_df = self.table.entries()
        else:
            affected_dfs = [batch_df]
            if source in self._sources:
                affected_dfs.append(
                    self.table.entries().filter(F.col(_SOURCE_COL) == source)
                )
            if _max_event_date(source_states) != _max_event_date(self._sources):
                was_mature = self._is_mature(batch_df, self._sources)
                affected_dfs.append(
                    self.table.entries().filter(
                        (is_mature & ~was_mature) | (was_mature & ~is_mature)
                    )
                )
            summaries_df = self._summaries_of(
                reduce(DataFrame.union, affected_dfs)
                .select(USER_ID, _BUCKET_COL)
                .dropna()
            )
        activity_df = (
            summaries_df.filter(is_mature & _is_current_version(source_states))
            .groupBy(USER_ID)
            .agg(*summary_merge_aggregates(self.spec))
        )
        affected_users_df = (
            summaries_df.select(USER_ID, F.col(SIGNUP_DATE).cast("date"))
            .dropna()
            .distinct()
        )
        return FeatureChanges(
            build_features_from_activity(activity_df, self.spec), affected_users_df
        )

    def _summaries(self, events_df: DataFrame, source: str, buckets: int) -> DataFrame:
        key_cols = [
            name
            for name in (USER_ID, SIGNUP_DATE, COUNTRY, LABEL)
            if name in events_df.columns
        ]
        masked_df = with_days_since_signup(events_df).withColumns(
            {name: F.when(in_window(self.spec), F.col(name)) for name in key_cols}
        )
        max_date = F.max(EVENT_DATE).alias(_LATEST_EVENT_DATE_COL)
        summaries_df = compute_partial_summaries(
            masked_df, self.spec, labelled=self.labelled, extra=[max_date]
        ).drop(COUNTRY, LABEL)
        return summaries_df.withColumns(
            {
                _SOURCE_COL: F.lit(source),
                _BUCKET_COL: F.pmod(F.xxhash64(USER_ID), F.lit(buckets)),
            }
        )

    def _summaries_of(self, users_df: DataFrame) -> DataFrame:
        """Return all summaries for the given users. A small user set is broadcast to avoid shuffling other summaries."""
        bytes_by_bucket = dict(
            users_df.groupBy(_BUCKET_COL)
            .agg(F.sum(estimate_row_bytes(users_df)))
            .collect()
        )
        lookup_df = (
            F.broadcast(users_df)
            if sum(bytes_by_bucket.values()) <= MAX_BROADCAST_BYTES
            else users_df
        )
        return self.table.entries(parts=bytes_by_bucket).join(
            lookup_df, USER_ID, "left_semi"
        )

    def _is_mature(
        self, entries_df: DataFrame, source_states: Mapping[str, dict]
    ) -> Column:
        if not _max_event_date(source_states):
            return F.lit(False)
        signup_cutoff = datetime.fromisoformat(
            _max_event_date(source_states)
        ) - timedelta(self.spec.window_days)
        return F.col(SIGNUP_DATE) <= F.lit(signup_cutoff.isoformat()).cast(
            entries_df.schema[SIGNUP_DATE].dataType
        )

    def _condense(self, entries_df: DataFrame) -> DataFrame:
        max_date = F.max(_LATEST_EVENT_DATE_COL).alias(_LATEST_EVENT_DATE_COL)
        max_batch_id = F.max(BATCH_COL).alias(BATCH_COL)
        grouped = entries_df.filter(_is_current_version(self._sources)).groupBy(
            USER_ID, SIGNUP_DATE, _SOURCE_COL, _BUCKET_COL
        )
        return grouped.agg(max_date, *summary_merge_aggregates(self.spec), max_batch_id)


def _max_event_date(source_states: Mapping[str, dict]) -> str:
    """Return the latest event date across all sources as a string, or an empty string if there is none."""
    return max((state["latest"] for state in source_states.values()), default="")


def _is_current_version(source_states: Mapping[str, dict]) -> Column:
    """Build a predicate for summaries that have not been superseded by a later delivery from the same source."""
    first_batch_by_source = F.map_from_arrays(
        F.lit(list(source_states)),
        F.lit([state["since"] for state in source_states.values()]),
    )
    return F.col(BATCH_COL) >= first_batch_by_source[F.col(_SOURCE_COL)]
