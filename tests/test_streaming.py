"""Stopping, crashing and resuming the incremental jobs, with deliveries in awkward orders."""

import os
from datetime import datetime
from functools import partial
from itertools import filterfalse

import pyarrow.parquet as pq
import pytest

from cohortvalue.operators.cleaning import clean_events
from cohortvalue.operators.features import user_features
from cohortvalue.plans.refresh import refresh_features
from cohortvalue.queries import inputs, live
from cohortvalue.session import run_concurrently
from cohortvalue.settings import FeatureSpec
from cohortvalue.sources.batches import KeyedTable
from cohortvalue.sources.schemas import (
    LABEL_REPORTS_SCHEMA,
    LABELLED_EVENTS_SCHEMA,
    UNLABELLED_EVENTS_SCHEMA,
)
from cohortvalue.sources.tables import InputError, create_local_df
from cohortvalue.streaming.activity import ActivityStore
from cohortvalue.streaming.events import (
    CleanLog,
    DailyEventRevenue,
    LiveFeaturesJob,
    LiveRetention,
)
from cohortvalue.streaming.job import read_file_stream
from cohortvalue.streaming.replay import replay_table
from cohortvalue.streaming.users import CurrentLabels
from cohortvalue.streaming.windows import ClosedWindowsJob
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_event, write_rows


def deliver_and_run(job, name, rows, schema=UNLABELLED_EVENTS_SCHEMA):
    """Put a file into the job's inbox, then start the job afresh and let it catch up."""
    write_rows(f"{job.folder}/inbox/{name}.parquet", rows, schema)
    return job.catch_up(read_file_stream(job.spark, f"{job.folder}/inbox", schema))


def read_stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def inject_crash_before_commit(monkeypatch, fatal_batch):
    """Make a job die when it has written a batch but not yet recorded that it did."""
    write = KeyedTable.write

    def failing(table, rows, batch):
        write(table, rows, batch)
        if batch == fatal_batch:
            raise RuntimeError("simulated crash")

    monkeypatch.setattr(KeyedTable, "write", failing)


def test_jobs_resume_on_unordered_and_overlapping_deliveries(
    spark, awkward_dir, tmp_path
):
    def check(kind, sql, table="scoring_events", schema=UNLABELLED_EVENTS_SCHEMA):
        rows = read_stored_rows(awkward_dir, table)
        folder = f"{tmp_path}/{kind.__name__}"
        deliver_and_run(
            kind(spark, folder), "first", rows[: len(rows) * 2 // 3], schema
        )
        assert_matches_sql(
            deliver_and_run(
                kind(spark, folder), "second", rows[len(rows) // 3 :], schema
            ),
            sql,
            awkward_dir,
        )

    run_concurrently(
        spark,
        [
            partial(check, CleanLog, live.STREAM_CLEAN_EVENTS_SQL),
            partial(check, DailyEventRevenue, live.STREAM_DAILY_EVENT_REVENUE_SQL),
            partial(check, LiveRetention, live.STREAM_COHORT_RETENTION_SQL),
            partial(
                check,
                CurrentLabels,
                live.MERGE_SETTLED_LABELS_SQL,
                "settled_labels",
                LABEL_REPORTS_SCHEMA,
            ),
        ],
    )


def test_live_features_survive_a_crash_between_writing_and_committing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = read_stored_rows(awkward_dir, "scoring_events")
    job = LiveFeaturesJob(spark, str(tmp_path))
    deliver_and_run(job, "first", rows[:500])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        inject_crash_before_commit(patch, 1)
        deliver_and_run(job, "second", rows[500:1000])
    assert_matches_sql(
        deliver_and_run(job, "third", rows[1000:]),
        live.STREAM_USER_FEATURES_SQL,
        awkward_dir,
    )


def test_a_window_closes_exactly_at_its_midnight_and_later_events_are_set_aside(
    spark, tmp_path
):
    job = ClosedWindowsJob(spark, str(tmp_path))
    last_moment = datetime(2024, 3, 15, 23, 59, 59, 999999)
    midnight = datetime(2024, 3, 16)
    punctual = make_event(1, "03-01", "03-15", revenue=2.0, received_at=last_moment)
    before_signup = make_event(1, "03-01", "03-02", received_at=datetime(2024, 1, 1))
    assert deliver_and_run(
        job, "first", [before_signup, punctual, make_event(2, "03-02", "03-03")]
    ).isEmpty()

    late = make_event(1, "03-01", "03-10", revenue=50.0, received_at=midnight)
    closed = deliver_and_run(
        job, "second", [punctual, punctual | {"revenue": 3.0}, late, late]
    )
    assert_same_rows(closed.drop("first_event_date"), [(1, 3, 2, 5.0)])
    assert_same_rows(job.late_events().select("user_id", "revenue"), [(1, 50.0)])


@pytest.mark.parametrize(
    "grace_days, first_window, set_aside",
    [(0, (1, 1, 1, 0.0), [(1, 7.0)]), (1, (1, 2, 2, 7.0), [])],
)
def test_deliveries_swapped_across_midnight_lose_no_event(
    spark, tmp_path, grace_days, first_window, set_aside
):
    """Both delayed events were received on time. Only user 1's window ends at that midnight."""
    job = ClosedWindowsJob(spark, str(tmp_path), grace_days=grace_days)
    job.open.compact_every = 1
    before = datetime(2024, 3, 15, 23, 59, 59)
    after = datetime(2024, 3, 16, 0, 0, 1)
    deliver_and_run(
        job,
        "overtaking",
        [
            make_event(1, "03-01", "03-02"),
            make_event(2, "03-12", "03-16", received_at=after),
        ],
    )
    delayed = [
        make_event(1, "03-01", "03-15", revenue=7.0),
        make_event(2, "03-12", "03-15", revenue=50.0),
    ]
    deliver_and_run(
        job, "delayed", [row | {"received_at": before} for row in delayed * 2]
    )
    closed = deliver_and_run(job, "much later", [make_event(3, "05-01", "05-01")])
    assert_same_rows(closed.drop("first_event_date"), [first_window, (2, 2, 2, 50.0)])
    assert_same_rows(job.late_events().select("user_id", "revenue"), set_aside)


@pytest.mark.parametrize("kind", [DailyEventRevenue, LiveRetention])
def test_jobs_that_count_distinct_users_cannot_be_told_to_forget(spark, tmp_path, kind):
    with pytest.raises(TypeError, match="remember"):
        kind(spark, str(tmp_path), remember="1 day")


def test_micro_batches_are_bounded_in_bytes_and_still_take_every_row(
    spark, awkward_dir, tmp_path
):
    reports = inputs.settled_labels(spark, awkward_dir)
    size = os.path.getsize(f"{awkward_dir}/settled_labels.parquet")
    replayed = replay_table(
        reports,
        CurrentLabels(spark, f"{tmp_path}/replayed"),
        "settled_at",
        batch_bytes=size // 5,
    )
    assert_matches_sql(replayed, live.MERGE_SETTLED_LABELS_SQL, awkward_dir)
    assert len(list(tmp_path.glob("replayed/labels/*"))) >= 4

    backlog = read_file_stream(
        spark, f"{tmp_path}/replayed/inbox", LABEL_REPORTS_SCHEMA, batch_bytes=1
    )
    assert_same_rows(
        CurrentLabels(spark, f"{tmp_path}/backlog").catch_up(backlog), replayed
    )
    assert len(list(tmp_path.glob("backlog/labels/*"))) >= 4


def test_bounded_memory_drops_recent_copies_but_no_old_event(spark, tmp_path):
    job = CleanLog(spark, str(tmp_path), remember="1 hour")
    recent = make_event(1, "06-01", "06-01")
    deliver_and_run(job, "first", [recent])
    assert_same_rows(
        deliver_and_run(
            job, "second", [recent, make_event(2, "01-01", "01-01")]
        ).select("user_id"),
        [(1,), (2,)],
    )


def test_a_file_written_long_ago_still_counts_when_it_arrives(spark, tmp_path):
    job = CleanLog(spark, str(tmp_path))
    deliver_and_run(job, "first", [make_event(1, "06-01", "06-01")])
    os.utime(
        write_rows(
            tmp_path / "inbox" / "old.parquet",
            [make_event(2, "01-01", "01-01")],
            UNLABELLED_EVENTS_SCHEMA,
        ),
        (1, 1),
    )
    assert deliver_and_run(job, "third", [make_event(3, "06-01", "06-01")]).count() == 3


def test_an_interrupted_replay_resumes_without_counting_anyone_twice(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        inject_crash_before_commit(patch, 1)
        live.stream_cohort_predictions(spark, awkward_dir, str(tmp_path))
    resumed = live.stream_cohort_predictions(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed, live.STREAM_COHORT_PREDICTIONS_SQL, awkward_dir)
    assert len(list((tmp_path / "cohorts").iterdir())) == 3


def test_replaying_an_empty_table_gives_an_empty_result(spark, tmp_path):
    assert replay_table(
        create_local_df(spark, [], LABEL_REPORTS_SCHEMA),
        CurrentLabels(spark, str(tmp_path)),
        "settled_at",
    ).isEmpty()


def test_the_ledger_returns_only_changed_and_newly_mature_users(spark, tmp_path):
    ledger = ActivityStore(spark, str(tmp_path), labelled=False, compact_every=1)

    def add(batch, *rows):
        events = clean_events(
            create_local_df(spark, rows, UNLABELLED_EVENTS_SCHEMA), labelled=False
        )
        return dict(
            ledger.add(events, batch)
            .features.select("user_id", "paywall_freq")
            .collect()
        )

    assert add(0, make_event(9, "01-01", "01-01", event_date="unknown")) == {}
    assert add(
        1,
        make_event(1, "01-01", "01-02"),
        make_event(2, "01-01", "01-01"),
        make_event(3, "01-10", "01-16"),
    ) == {1: 1, 2: 1}
    assert add(2, make_event(1, "01-01", "01-03"), make_event(3, "01-10", "01-17")) == {
        1: 2
    }
    assert add(3, make_event(2, "01-01", "01-25")) == {3: 2}


def test_a_refresh_resumes_takes_late_and_grown_months_and_then_rests(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = read_stored_rows(awkward_dir, "app_events")
    log = tmp_path / "log"
    store = tmp_path / "store"

    def comes_first(row):
        return datetime(2024, 1, 1) <= row["received_at"] < datetime(2024, 2, 10)

    def files_of(pattern):
        return {path: path.stat().st_mtime_ns for path in store.rglob(pattern)}

    write_rows(log / "first.parquet", filter(comes_first, rows), LABELLED_EVENTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        inject_crash_before_commit(patch, 1)
        refresh_features(spark, str(log), str(store))
    january = files_of("*000-changes/*")
    refresh_features(spark, str(log), str(store))

    write_rows(
        log / "second.parquet", filterfalse(comes_first, rows), LABELLED_EVENTS_SCHEMA
    )
    assert_matches_sql(
        refresh_features(spark, str(log), str(store)),
        live.REFRESH_USER_FEATURES_SQL,
        awkward_dir,
    )
    assert january and files_of("*000-changes/*") == january
    everything = files_of("*")
    refresh_features(spark, str(log), str(store))
    assert files_of("*") == everything


def test_a_small_batch_reads_only_the_bucket_of_its_user(spark, tmp_path):
    ledger = ActivityStore(spark, str(tmp_path), labelled=False)

    def add(batch, rows):
        return ledger.add(
            clean_events(
                create_local_df(spark, rows, UNLABELLED_EVENTS_SCHEMA), labelled=False
            ),
            batch,
        ).features

    add(
        0,
        [
            *(make_event(user, "01-01", "01-02") for user in range(200)),
            make_event(0, "01-01", "03-01"),
        ],
    )
    # Every other bucket is corrupted on purpose, so that reading it would fail.
    others = [
        path
        for path in tmp_path.rglob("*.parquet")
        if 7 not in pq.read_table(path)["user_id"].to_pylist()
    ]
    for path in others:
        path.write_bytes(b"unreadable")
    assert len(others) == ledger.buckets - 1
    assert_same_rows(
        add(1, [make_event(7, "01-01", "01-03")]).select("user_id", "paywall_freq"),
        [(7, 2)],
    )


def test_a_refresh_equals_a_full_build_after_repeated_and_corrected_months(
    spark, tmp_path
):
    log, store = tmp_path / "log", tmp_path / "store"

    def deliver_month(name, *rows):
        write_rows(log / f"{name}.parquet", rows, LABELLED_EVENTS_SCHEMA)
        refreshed = refresh_features(spark, str(log), str(store))
        assert_same_rows(
            refreshed, user_features(spark.read.parquet(str(log)), labelled=True)
        )
        return dict(refreshed.select("user_id", "two_week_revenue").collect()), len(
            list(store.glob("activity/*"))
        )

    january = [
        make_event(1, "01-01", "01-02", revenue=1.0),
        make_event(2, "01-25", "01-26", revenue=2.0),
    ]
    assert deliver_month("january", *january) == ({1: 1.0}, 1)
    february = [
        make_event(2, "01-25", "02-01", revenue=3.0),
        make_event(3, "02-20", "02-20"),
    ]
    assert deliver_month("february", *february) == ({1: 1.0, 2: 5.0}, 2)
    assert deliver_month("january again", *january[::-1]) == ({1: 1.0, 2: 5.0}, 2)

    corrected = [january[0] | {"revenue": 99.0}, january[1]]
    write_rows(log / "january again.parquet", corrected, LABELLED_EVENTS_SCHEMA)
    assert deliver_month("january", *corrected) == ({1: 99.0, 2: 5.0}, 3)
    # Without its latest event, the log no longer reaches far enough for user 2 to be mature.
    assert deliver_month("february", february[0]) == ({1: 99.0}, 4)

    with pytest.raises(InputError, match="built for other features"):
        refresh_features(spark, str(log), str(store), spec=FeatureSpec(last_day=20))
    with pytest.raises(InputError, match="belong to no delivery"):
        deliver_month("undated", january[0] | {"received_at": None})
