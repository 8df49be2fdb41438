"""Parquet readers with schema validation, and table writers."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortvalue.columns import (
    EVENT_DATE,
    RECEIVED_AT,
    SETTLED_AT,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.functions.dates import timestamp_from_nanoseconds
from cohortvalue.session import run_concurrently
from cohortvalue.settings import PRODUCTION_SETTINGS, ModelSettings
from cohortvalue.sources import files, schemas

SUCCESS_MARKER = "_SUCCESS"

# Index columns written by pandas. Reading them would make every row distinct and defeat deduplication.
_PANDAS_INDEX_PREFIX = "__index_level_"
# Matches what an interrupted write can leave behind: data files, partition directories and metadata.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-|\.?_|\.spark-|\w+=")
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class InputError(ValueError):
    """Raised when an input is unusable: it is empty, is missing a column or has too few users in some group."""


def require_columns(
    available: Collection[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``InputError`` listing all required columns that are missing, if any."""
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{input_name} lacks required columns: {', '.join(missing)}")


def require_non_empty(rows: DataFrame, input_name: str) -> DataFrame:
    """Return ``rows``, or raise ``InputError`` if it is empty."""
    if rows.isEmpty():
        raise InputError(f"{input_name} is empty")
    return rows


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_cols: Collection[str] = (),
) -> DataFrame:
    """Read Parquet with a declared schema, after validating it against the stored schema.

    Spark would fill a missing column with nulls; this raises unless it is in ``optional_cols``. Undeclared columns
    follow the declared ones. String user IDs, other numeric widths and natively typed dates are accepted.
    """
    stored_fields = {
        field.name: field
        for field in read_parquet_schema(spark, path)
        if not field.name.startswith(_PANDAS_INDEX_PREFIX)
    }
    require_columns(
        stored_fields,
        [name for name in schema.names if name not in optional_cols],
        path,
    )
    read_fields, casts = [], {}
    for expected_field in schema:
        stored_field = stored_fields.pop(expected_field.name, None)
        if stored_field and stored_field.dataType == expected_field.dataType:
            read_fields.append(expected_field)
        elif stored_field:
            read_fields.append(stored_field)
            casts[expected_field.name] = _cast_column(
                expected_field, stored_field.dataType, path
            )
    df = spark.read.schema(StructType([*read_fields, *stored_fields.values()])).parquet(
        path
    )
    return df.withColumns(casts) if casts else df


def read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read a table's schema from its Parquet footers."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"{path} does not exist") from None
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise InputError(f"{path} is empty") from None
        raise


def _cast_column(
    expected_field: StructField, stored_type: DataType, path: str
) -> Column:
    """Coerce a column whose stored type differs from the declared type, or raise if the types are incompatible."""
    name = expected_field.name
    expected_type = expected_field.dataType
    column = F.col(expected_field.name)
    if name in (EVENT_DATE, SIGNUP_DATE, RECEIVED_AT, SETTLED_AT):
        if isinstance(
            stored_type, DateType | TimestampType | TimestampNTZType | LongType
        ):
            time_col = (
                timestamp_from_nanoseconds(column)
                if isinstance(stored_type, LongType)
                else column
            )
            return (
                time_col
                if isinstance(expected_type, StringType)
                else time_col.cast(expected_type)
            )
    elif isinstance(stored_type, NumericType):
        return (
            column.cast(expected_type)
            if isinstance(expected_type, DoubleType | StringType)
            else column
        )
    elif name == USER_ID and isinstance(stored_type, StringType):
        return column
    raise InputError(
        f"{path} stores {name} as {stored_type.simpleString()}, not {expected_type.simpleString()}"
    )


def read_event_log(
    spark: SparkSession, path: str, *, labelled: bool, needs: Collection[str] = ()
) -> DataFrame:
    """Read a raw event log, which must not be empty. ``needs`` lists optional columns to treat as required."""
    schema = (
        schemas.LABELLED_EVENTS_SCHEMA if labelled else schemas.UNLABELLED_EVENTS_SCHEMA
    )
    optional_cols = [
        name for name in schemas.OPTIONAL_EVENT_COLUMNS if name not in needs
    ]
    return require_non_empty(read_table(spark, path, schema, optional_cols), path)


def read_users(
    spark: SparkSession,
    path: str,
    *,
    labelled: bool,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Read a user feature table, which must contain at least the features that the model requires."""
    schema = schemas.build_user_schema(
        labelled=labelled, spec=settings.spec, features=settings.stored_features
    )
    return read_table(spark, path, schema)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, overwriting any existing table, and return a DataFrame that reads the result."""
    overwrite_table(rows, path, partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write Parquet, overwriting previous Spark output. Other content raises an error, as the path is likely wrong."""
    is_committed = files.exists(rows.sparkSession, f"{path}/{SUCCESS_MARKER}")
    if not is_committed and not all(
        map(_SPARK_OUTPUT_PATTERN.match, files.list_names(rows.sparkSession, path))
    ):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark, so it is not replaced"
        )
    rows.write.mode("overwrite").options(**_WRITE_OPTIONS, **options).partitionBy(
        *partition_by
    ).parquet(path)


def write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Compute independent reports concurrently, write each to ``folder/<name>``, and return the written tables."""

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            report_builders,
            run_concurrently(
                spark, [partial(write_report, name) for name in report_builders]
            ),
        )
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow makes it a local relation, with no Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
