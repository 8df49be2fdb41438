"""Test schema validation of incoming feature files in the streaming scoring job."""

from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortvalue.columns import SCORE_COLUMNS
from cohortvalue.streaming import users
from cohortvalue.streaming.replay import MIN_DELIVERIES, replay_table


@pytest.mark.parametrize(
    "feature, footers", [("if(id % 2 = 0, 1, NULL)", 0), ("int(NULL)", MIN_DELIVERIES)]
)
def test_reads_footer_once_and_only_for_files_without_complete_rows(
    spark, tmp_path, monkeypatch, feature, footers
):
    access_log = tmp_path / "opened"
    access_log.touch()

    def read_schema_spy(path, filesystem):
        with access_log.open("a") as log_file:
            print(path, file=log_file)
        return pq.read_schema(path, filesystem=filesystem)

    model = Mock(settings=Mock(stored_features=("a",)))
    model.transform = lambda df: df.withColumns(dict.fromkeys(SCORE_COLUMNS, F.lit(0)))
    monkeypatch.setattr(users.ModelBundle, "load", lambda *_: Mock(model=model))
    monkeypatch.setattr(users, "pq", SimpleNamespace(read_schema=read_schema_spy))
    features_df = spark.range(90, numPartitions=1).selectExpr(
        "id AS user_id", f"{feature} AS a"
    )
    assert (
        replay_table(
            features_df,
            users.LiveScoringJob(spark, f"{tmp_path}/job", f"{tmp_path}/model"),
        ).count()
        == 90
    )
    paths = access_log.read_text().splitlines()
    assert len(paths) == len(set(paths)) == footers
