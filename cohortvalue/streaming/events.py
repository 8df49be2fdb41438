"""Jobs on the live event stream. Results include late events and do not depend on arrival order or batch boundaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortvalue.columns import (
    COUNTRY,
    DAYS_SINCE_SIGNUP,
    EVENT_DATE,
    EVENT_NAME,
    REVENUE,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.functions.identity import row_digest
from cohortvalue.operators.cleaning import clean_events_without_dedup
from cohortvalue.operators.cohorts import (
    ACTIVE_BY_DAY,
    COHORT_SIZE,
    build_retention_grid,
)
from cohortvalue.operators.window import (
    in_window,
    is_mature,
    latest_event_date,
    with_days_since_signup,
)
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources.batches import KeyedTable
from cohortvalue.streaming.activity import ActivityStore
from cohortvalue.streaming.arrivals import (
    DIGEST_COL,
    deduplicate_stream,
    parse_events_with_digest,
)
from cohortvalue.streaming.job import StreamJob


class CleanLog(StreamJob):
    """Appends deduplicated events to a clean, typed log. ``remember`` is the state TTL; see ``deduplicate_stream``."""

    def __init__(
        self, spark: SparkSession, folder: str, remember: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.remember = remember

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        events_df = deduplicate_stream(
            parse_events_with_digest(stream_df), remember=self.remember
        ).drop(DIGEST_COL)
        return {
            "events": events_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/events"
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/events")


class LiveFeaturesJob(StreamJob):
    """Upserts scoring features for the users who have new activity or become mature in each batch.

    ``remember`` is the state TTL; see ``deduplicate_stream``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: FeatureSpec = DEFAULT_SPEC,
        remember: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.remember = remember
        self.table = KeyedTable(spark, f"{folder}/user_features", [USER_ID])

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        activity_store = ActivityStore(
            self.spark, f"{self.folder}/activity", labelled=False, spec=self.spec
        )
        events_df = parse_events_with_digest(stream_df).select(
            DIGEST_COL, USER_ID, EVENT_DATE, SIGNUP_DATE, EVENT_NAME, COUNTRY, REVENUE
        )

        def upsert_features(batch_df: DataFrame, batch_id: int) -> None:
            self.table.write(activity_store.add(batch_df, batch_id).features, batch_id)

        return {
            "features": deduplicate_stream(
                events_df, remember=self.remember
            ).writeStream.foreachBatch(upsert_features)
        }

    def result(self) -> DataFrame:
        return self.table.read()


class DailyEventRevenue(StreamJob):
    """Upserts the event count, distinct user count and revenue per event date and name.

    Streaming does not support distinct aggregations, so each event is exploded into an event record and a user record
    for that date and name. Both go through ``deduplicate_stream``, after which plain counts and sums are exact. A late
    event may repeat a user at any time, so the deduplication state never expires.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/daily_revenue", [EVENT_DATE, EVENT_NAME]
        )

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        group_cols = self.table.keys
        events_df = parse_events_with_digest(stream_df).dropna(subset=group_cols)
        user_digest = row_digest(
            events_df.schema[name] for name in (*group_cols, USER_ID)
        )
        records_df = events_df.select(
            *group_cols,
            REVENUE,
            F.posexplode(F.array(F.col(DIGEST_COL), user_digest)).alias(
                "kind", DIGEST_COL
            ),
        )
        is_event = F.col("kind") == 0
        totals_df = (
            deduplicate_stream(records_df)
            .groupBy(*group_cols)
            .agg(
                F.count_if(is_event).alias("event_count"),
                F.count_if(~is_event).alias("total_users"),
                F.sum(F.when(is_event, F.col(REVENUE))).alias("total_revenue"),
            )
        )
        return {
            "days": totals_df.writeStream.outputMode("update").foreachBatch(
                self.table.write
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


class LiveRetention(StreamJob):
    """Upserts each cohort's size and daily active users. The retention grid includes only mature cohorts.

    Each in-window event emits a cohort membership record and a daily activity record for its user. Every event also
    emits an event date record, which tracks the log's latest date in a row with a null cohort. Records are
    deduplicated before counting, and the state never expires, since users would otherwise be double-counted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeatureSpec = DEFAULT_SPEC
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.table = KeyedTable(spark, f"{folder}/cohort_counts", [SIGNUP_DATE])

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        events_df = clean_events_without_dedup(stream_df, labelled=False)
        record_cols = [USER_ID, SIGNUP_DATE, DAYS_SINCE_SIGNUP, EVENT_DATE]

        def build_record(*populated_cols: str) -> Column:
            return F.struct(
                *(
                    F.when(F.lit(name in populated_cols), F.col(name)).alias(name)
                    for name in record_cols
                )
            )

        in_window_records = F.array(
            build_record(EVENT_DATE),
            build_record(USER_ID, SIGNUP_DATE),
            build_record(USER_ID, SIGNUP_DATE, DAYS_SINCE_SIGNUP),
        )
        records = F.when(in_window(self.spec), in_window_records).otherwise(
            F.array(build_record(EVENT_DATE))
        )
        records_df = with_days_since_signup(events_df).select(F.inline(records))
        counts_df = (
            deduplicate_stream(records_df, record_cols)
            .groupBy(SIGNUP_DATE)
            .agg(
                F.count_if(
                    F.col(USER_ID).isNotNull() & F.col(DAYS_SINCE_SIGNUP).isNull()
                ).alias(COHORT_SIZE),
                F.array(
                    *(
                        F.count_if(F.col(DAYS_SINCE_SIGNUP) == day)
                        for day in range(self.spec.window_days)
                    )
                ).alias(ACTIVE_BY_DAY),
                F.max(EVENT_DATE).alias(EVENT_DATE),
            )
        )
        return {
            "cohorts": counts_df.writeStream.outputMode("update").foreachBatch(
                self.table.write
            )
        }

    def result(self) -> DataFrame:
        counts_df = self.table.read()
        return build_retention_grid(
            counts_df.filter(is_mature(latest_event_date(counts_df), self.spec))
        )
