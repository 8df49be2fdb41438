"""Helpers for running the reference SQL that defines a corpus query's expected result."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = connection.sql(sql)
        return pa.Table.from_pylist(
            [dict(zip(result.columns, row)) for row in result.fetchall()]
        )


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds
