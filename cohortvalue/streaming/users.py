"""Streaming jobs over user-level rows: feature scoring, cohort forecasts and label upserts."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortvalue.columns import SCORE_COLUMNS, SIGNUP_DATE, USER_ID
from cohortvalue.models.bundle import ModelBundle
from cohortvalue.operators.cohorts import cohort_forecast
from cohortvalue.operators.labels import current_labels
from cohortvalue.sources.batches import BatchTable, KeyedTable
from cohortvalue.sources.tables import require_columns
from cohortvalue.streaming.job import StreamJob

_FILE_COL = "_file"


class LiveScoringJob(StreamJob):
    """Scores incoming feature files with a saved model and appends one prediction per row."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.model = ModelBundle.load(spark, model_path).model
        self.table = BatchTable(spark, f"{folder}/predictions")

    def writers(self, rows: DataFrame) -> Mapping[str, DataStreamWriter]:
        require_columns(
            rows.columns, self.model.settings.stored_features, "The feature stream"
        )
        with_file_path = rows.withColumn(_FILE_COL, F.col("_metadata.file_path"))
        return {"predictions": with_file_path.writeStream.foreachBatch(self._score)}

    def _score(self, users: DataFrame, batch: int) -> None:
        self._require_features(users)
        self.table.write(self.model.transform(users).select(*SCORE_COLUMNS), batch)

    def _require_features(self, users: DataFrame) -> None:
        """Validate that every source file in the micro-batch has the required feature columns.

        A stream reads a missing column as nulls, so check the Parquet footer of each file that has no complete row.
        """
        features = self.model.settings.stored_features
        is_complete = F.size(F.array_compact(F.array(*features))) == len(features)
        files_to_check = (
            users.groupBy(_FILE_COL)
            .agg(F.bool_or(is_complete).alias("complete"))
            .filter(~F.col("complete"))
        )

        @F.arrow_udf("array<string>")
        def read_column_names(uris: pa.Array) -> pa.Array:
            locations = (
                FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                for uri in uris.to_pylist()
            )
            column_names = [
                pq.read_schema(path, filesystem=fs).names for fs, path in locations
            ]
            return pa.array(column_names, pa.list_(pa.string()))

        # Mark the UDF nondeterministic, or Spark pushes the filter below the aggregation and reads a footer per row.
        file_schemas = files_to_check.select(
            _FILE_COL,
            read_column_names.asNondeterministic()(_FILE_COL).alias("columns"),
        )
        if invalid_file := file_schemas.filter(
            F.size(F.array_except(F.lit(list(features)), "columns")) > 0
        ).first():
            require_columns(invalid_file["columns"], features, invalid_file[_FILE_COL])

    def result(self) -> DataFrame:
        return self.table.read()


class LiveCohortForecastJob(StreamJob):
    """Upserts each cohort's user count and mean predicted value from a stream of user predictions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/cohorts", [SIGNUP_DATE])

    def writers(self, rows: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "cohorts": cohort_forecast(rows)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.write)
        }

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentLabels(StreamJob):
    """Upserts each user's current label from billing reports. An older report never replaces a newer one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/labels", [USER_ID])

    def writers(self, rows: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "labels": current_labels(rows)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.write)
        }

    def result(self) -> DataFrame:
        return self.table.read()
