"""Incremental jobs that merge a growing event log into stored tables. Each run's result matches a full rebuild.

A delivery is one calendar month of ``received_at``. Duplicates of an event share that timestamp, so each delivery can
be deduplicated independently, without per-event state. The log may contain the full history or only the latest
deliveries, as long as every month in it is complete. If a month's distinct rows have changed in any way, they replace
the previous delivery for that month.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import (
    COHORT_PREDICTION,
    COUNTRY,
    EVENT_DATE,
    EVENT_NAME,
    LABEL,
    PREDICTION,
    RECEIVED_AT,
    REVENUE,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.models.bundle import ModelBundle, get_latest_version
from cohortvalue.operators.cohorts import cohort_forecast
from cohortvalue.plans.scoring import COHORT_TABLE, USER_TABLE
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec
from cohortvalue.sources import files
from cohortvalue.sources.batches import KeyedTable
from cohortvalue.sources.tables import (
    InputError,
    read_event_log,
    overwrite_table,
    create_local_df,
)
from cohortvalue.sources.workspace import stage_table
from cohortvalue.streaming.activity import ActivityStore, FeatureChanges
from cohortvalue.streaming.arrivals import DIGEST_COL, parse_events_with_digest

FEATURE_TABLE = "user_features"

_MONTH_COL = "delivery_month"
_MANIFEST_FILE = "receipt.json"

logger = logging.getLogger(__name__)


@dataclass
class StoreManifest:
    """The committed state of a store: its batch count, the feature spec and model version used, and per-month
    fingerprints of the input files and of their distinct rows."""

    spec: str
    batches: int = 0
    version: str | None = None
    files: dict[str, str] = field(default_factory=dict)
    rows: dict[str, str] = field(default_factory=dict)
    serial: int = 0

    @classmethod
    def newest(
        cls, spark: SparkSession, store_path: str, spec: FeatureSpec
    ) -> StoreManifest:
        latest_dir = next(
            files.list_committed_dirs(spark, f"{store_path}/receipts", _MANIFEST_FILE),
            None,
        )
        if latest_dir is None:
            return cls(repr(spec))
        manifest = cls(
            **json.loads(
                files.read_text(
                    spark, f"{store_path}/receipts/{latest_dir}/{_MANIFEST_FILE}"
                )
            )
        )
        if manifest.spec != repr(spec):
            raise InputError(
                f"{store_path} was built for other features, {manifest.spec}; refresh into a new store"
            )
        return manifest

    def file(self, spark: SparkSession, store_path: str) -> None:
        self.serial += 1
        files.write_text(
            spark,
            f"{store_path}/receipts/{self.serial:012d}/{_MANIFEST_FILE}",
            json.dumps(asdict(self)),
        )


def refresh_features(
    spark: SparkSession,
    log_path: str,
    store_path: str,
    *,
    labelled: bool = True,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally update the feature table under ``store_path`` from the log and return it."""
    feature_table = KeyedTable(
        spark, f"{store_path}/{FEATURE_TABLE}", [USER_ID, SIGNUP_DATE]
    )

    def write_batch(changes: FeatureChanges, batch_id: int) -> None:
        feature_table.replace(changes.touched, changes.features, batch_id)

    _merge_monthly_batches(
        spark, log_path, store_path, write_batch, labelled=labelled, spec=spec
    )
    return feature_table.read()


def refresh_predictions(
    spark: SparkSession, model_path: str, log_path: str, store_path: str
) -> DataFrame:
    """Score the changed or newly mature users of each delivery, update their cohorts, and return the user table.

    If the bundle has a newer version than the one that scored the stored users, all of them are rescored from their
    stored activity summaries, so the tables never mix predictions from two models.
    """
    version = get_latest_version(spark, model_path)
    model = ModelBundle.load(spark, model_path, version).model
    predictions = KeyedTable(
        spark, f"{store_path}/{USER_TABLE}", [USER_ID, SIGNUP_DATE]
    )
    cohort_means = KeyedTable(spark, f"{store_path}/cohort_means", [SIGNUP_DATE])

    def write_batch(changes: FeatureChanges, batch_id: int) -> None:
        scored_df = model.transform(changes.features).select(
            USER_ID, COUNTRY, SIGNUP_DATE, PREDICTION
        )
        predictions.replace(changes.touched, scored_df, batch_id)
        changed_cohorts = [
            row.asDict()
            for row in predictions.entries(batch=batch_id)
            .select(SIGNUP_DATE)
            .distinct()
            .collect()
        ]
        cohort_users = predictions.read().filter(
            F.col(SIGNUP_DATE).isin([cohort[SIGNUP_DATE] for cohort in changed_cohorts])
        )
        forecast = cohort_forecast(cohort_users).select(SIGNUP_DATE, COHORT_PREDICTION)
        cohort_means.replace(
            create_local_df(spark, changed_cohorts, f"{SIGNUP_DATE} date"),
            forecast,
            batch_id,
        )
        overwrite_table(cohort_means.read(), f"{store_path}/{COHORT_TABLE}")

    _merge_monthly_batches(
        spark,
        log_path,
        store_path,
        write_batch,
        labelled=False,
        spec=model.settings.spec,
        version=version,
    )
    return predictions.read()


def _merge_monthly_batches(
    spark: SparkSession,
    log_path: str,
    store_path: str,
    write_batch: Callable[[FeatureChanges, int], None],
    *,
    labelled: bool,
    spec: FeatureSpec,
    version: str | None = None,
) -> None:
    """Merge each new or changed month as a separate batch, and commit the manifest after ``write_batch`` completes."""
    raw_df = read_event_log(spark, log_path, labelled=labelled, needs=[RECEIVED_AT])
    activity_store = ActivityStore(
        spark, f"{store_path}/activity", labelled=labelled, spec=spec
    )
    manifest = StoreManifest.newest(spark, store_path, spec)
    changed_months = {
        month: fingerprint
        for month, fingerprint in _compute_file_fingerprints(raw_df).items()
        if fingerprint != manifest.files.get(month)
    }

    def is_stale() -> bool:
        return manifest.version != version or activity_store.table.holds(
            manifest.batches
        )

    def merge_batch(events: DataFrame, month: str | None) -> None:
        write_batch(
            activity_store.add(
                events, manifest.batches, month, everyone=manifest.version != version
            ),
            manifest.batches,
        )
        manifest.batches, manifest.version = manifest.batches + 1, version
        logger.info("Merged %s into %s", month or "no new events", store_path)

    if not changed_months and not is_stale():
        return
    events, row_fingerprints = _load_deduplicated_events(
        raw_df, list(changed_months), labelled=labelled
    )
    for month in sorted(changed_months):
        if row_fingerprints.get(month, "") != manifest.rows.get(month):
            merge_batch(events.filter(F.col(_MONTH_COL) == month), month)
        manifest.files[month], manifest.rows[month] = changed_months[
            month
        ], row_fingerprints.get(month, "")
        manifest.file(spark, store_path)
    if is_stale():
        merge_batch(events.filter(F.lit(False)), None)
        manifest.file(spark, store_path)


def _with_delivery_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH_COL, F.trunc(RECEIVED_AT, "month").cast("string"))


def _compute_monthly_fingerprints(df: DataFrame, *columns: str) -> dict[str, str]:
    """Return an order-independent fingerprint of each month's rows, which must be distinct."""
    return dict(
        df.groupBy(_MONTH_COL)
        .agg(F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(*columns))))
        .collect()
    )


def _compute_file_fingerprints(raw_df: DataFrame) -> dict[str, str]:
    """Fingerprint each month's source files with a single-column scan, so that unchanged months can be skipped."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{name}" for name in ("path", "size", "modification_time"))
    )
    file_row_counts = (
        _with_delivery_month(raw_df.select(RECEIVED_AT, file_hash.alias("file")))
        .groupBy(_MONTH_COL, "file")
        .count()
    )
    fingerprints = _compute_monthly_fingerprints(file_row_counts, "file", "count")
    if None in fingerprints:
        raise InputError(
            f"Some rows have no {RECEIVED_AT} and so belong to no delivery"
        )
    return fingerprints


def _load_deduplicated_events(
    raw_df: DataFrame, months: list[str], *, labelled: bool
) -> tuple[DataFrame, dict[str, str]]:
    """Return the deduplicated events of ``months``, read once with predicate pushdown, and their fingerprints."""
    month_filter = F.lit(False)
    for month in months:
        month_start = F.lit(month).cast("timestamp_ntz")
        month_filter |= (F.col(RECEIVED_AT) >= month_start) & (
            F.col(RECEIVED_AT) < month_start + F.expr("INTERVAL 1 MONTH")
        )
    columns = [
        DIGEST_COL,
        USER_ID,
        EVENT_DATE,
        SIGNUP_DATE,
        EVENT_NAME,
        COUNTRY,
        REVENUE,
        _MONTH_COL,
    ] + ([LABEL] if labelled else [])
    events = _with_delivery_month(
        parse_events_with_digest(raw_df.filter(month_filter), labelled=labelled)
    ).select(*columns)
    staged_events = stage_table(events.distinct(), "deliveries", [_MONTH_COL])
    return staged_events, _compute_monthly_fingerprints(staged_events, DIGEST_COL)
