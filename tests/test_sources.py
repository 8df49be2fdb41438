from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from cohortvalue.sources import files, workspace
from cohortvalue.sources.batches import BatchTable, KeyedTable
from cohortvalue.sources.schemas import LABELLED_EVENTS_SCHEMA, UNLABELLED_EVENTS_SCHEMA
from cohortvalue.sources.tables import (
    InputError,
    read_event_log,
    create_local_df,
    write_table,
)
from tests.compare import assert_same_rows
from tests.samples import make_event, write_rows


def event_schema_without(*names):
    return StructType(
        [field for field in LABELLED_EVENTS_SCHEMA if field.name not in names]
    )


def make_key_value_df(spark, **values):
    return create_local_df(
        spark,
        ({"key": key, "value": value} for key, value in values.items()),
        "key string, value long",
    )


def test_missing_and_empty_logs_raise_clear_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_event_log(spark, str(tmp_path / "nowhere"), labelled=True)
    with pytest.raises(InputError, match="is empty"):
        read_event_log(spark, str(tmp_path), labelled=True)
    with pytest.raises(InputError, match="is empty"):
        read_event_log(
            spark,
            write_rows(tmp_path / "log", [], LABELLED_EVENTS_SCHEMA),
            labelled=True,
        )


def test_error_lists_all_missing_columns(spark, tmp_path):
    path = write_rows(
        tmp_path / "log",
        [make_event(1, "01-01", "01-01")],
        event_schema_without("country", "first_year_revenue"),
    )
    with pytest.raises(InputError, match="country, first_year_revenue"):
        read_event_log(spark, path, labelled=True)


def test_optional_columns_are_required_only_on_request(spark, tmp_path):
    path = write_rows(
        tmp_path / "log",
        [make_event(1, "01-01", "01-01")],
        event_schema_without("received_at", "details"),
    )
    assert (
        read_event_log(spark, path, labelled=True).columns
        == LABELLED_EVENTS_SCHEMA.names[:-2]
    )
    with pytest.raises(InputError, match="received_at"):
        read_event_log(spark, path, labelled=True, needs=["received_at"])


def test_rejects_column_type_mismatch(spark, tmp_path):
    schema = event_schema_without("revenue").add("revenue", "string")
    path = write_rows(
        tmp_path / "log", [make_event(1, "01-01", "01-01", revenue="9.99")], schema
    )
    with pytest.raises(InputError, match="revenue as string, not double"):
        read_event_log(spark, path, labelled=True)


def test_extra_columns_follow_schema_columns(spark, tmp_path):
    path = write_rows(
        tmp_path / "log", [make_event(1, "01-01", "01-01")], LABELLED_EVENTS_SCHEMA
    )
    assert read_event_log(spark, path, labelled=False).columns == [
        *UNLABELLED_EVENTS_SCHEMA.names,
        "first_year_revenue",
    ]


def test_reads_parquet_written_by_pandas(spark, tmp_path):
    events_pdf = pd.DataFrame(
        [make_event(1, "01-01", "01-03", revenue=1.0)] * 3, index=[9, 2, 7]
    )
    events_pdf["event_date"] = pd.to_datetime(events_pdf.event_date) + pd.Timedelta(
        hours=24, nanoseconds=-1
    )
    events_pdf.to_parquet(tmp_path / "log")
    (row,) = (
        read_event_log(spark, str(tmp_path / "log"), labelled=True).distinct().collect()
    )
    assert (row.event_date, row.received_at) == (
        datetime(2024, 1, 3, 23, 59, 59, 999999),
        datetime(2024, 1, 3, 12),
    )

    events_pdf.assign(event_date=20240103).to_parquet(tmp_path / "numbers")
    with pytest.raises(Exception, match="20240103 is not a time"):
        read_event_log(spark, str(tmp_path / "numbers"), labelled=True).collect()


def test_write_table_overwrites_all_partitions(spark, tmp_path):
    write_table(
        make_key_value_df(spark, a=1, b=2),
        str(tmp_path / "table"),
        partition_by=["key"],
    )
    assert_same_rows(
        write_table(
            make_key_value_df(spark, a=3), str(tmp_path / "table"), partition_by=["key"]
        ),
        [("a", 3)],
    )


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(make_key_value_df(spark, a=1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        workspace.ensure_checkpoint_dir(session)
        == session.sparkContext.folder
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(make_fake_session(master, {}))


def test_local_mode_reuses_temp_checkpoint_dir(monkeypatch):
    session = make_fake_session("local[*]", {})
    created_dirs = []
    monkeypatch.setattr(
        files, "make_temporary_folder", lambda _, path: created_dirs.append(path)
    )
    assert (
        [workspace.ensure_checkpoint_dir(session)]
        == [workspace.ensure_checkpoint_dir(session)]
        == created_dirs
    )


def test_make_temporary_folder_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_upserts_survive_compaction_and_batch_retry(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_id, values in [
        (0, {"a": 1, "b": 1}),
        (1, {"b": 2}),
        (2, {"c": 3}),
        (3, {"a": 9, "z": 9}),
        (3, {"a": 4}),
    ]:
        table.write(make_key_value_df(spark, **values), batch_id)
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), ["key"]).read(), [("a", 4), ("b", 2), ("c", 3)]
    )
    assert [path.rsplit("/")[-1] for path in table.obsolete_folders()] == [
        f"{n:012d}-changes" for n in (2, 1, 0)
    ]
    with pytest.raises(ValueError, match="later than batch 2"):
        table.write(make_key_value_df(spark, a=0), 2)


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(make_key_value_df(spark, a=1), 0)
    write_rows(
        tmp_path / f"{1:012d}-changes" / "part-0.parquet",
        [{"key": "b", "value": 2}],
        make_key_value_df(spark).schema,
    )
    assert_same_rows(table.read(), [("a", 1)])
    table.write(make_key_value_df(spark, c=3), 1)
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])


def test_table_deletes_its_own_obsolete_dirs_after_next_snapshot(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).write(
        make_key_value_df(spark, earlier=0), 0
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_id in range(1, 6):
        table.write(make_key_value_df(spark, latest=batch_id), batch_id)
    remaining_dirs = sorted(path.name[11:] for path in tmp_path.iterdir())
    assert remaining_dirs == [
        "0-changes",
        "2-snapshot",
        "3-changes",
        "4-changes",
        "4-snapshot",
        "5-changes",
    ]
    assert_same_rows(table.read(), [("earlier", 0), ("latest", 5)])
