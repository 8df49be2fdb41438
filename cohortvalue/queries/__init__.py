"""Predefined reports and jobs. Each query takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the Parquet tables described in ``inputs``. Queries that write data do so to ``output``,
which defaults to a path specific to the data directory under ``spark.cohortvalue.output.dir``. Reruns overwrite it.

Queries that can be expressed in SQL have a DuckDB reference statement next to them. The tests compare the two results.
"""
