"""Typed reads of the input tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  Reads always use the explicit schema from
:mod:`leaseline.schemas`; a store table that does not exist reads as empty, so a
first run over an empty store works.  Any other missing table is an error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leaseline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its schema; only a store table may be missing, and is then empty."""
    schema = schemas.TABLES[name]
    if name in schemas.STORE_TABLES:
        return read_parquet_or_empty(spark, table_path(data_dir, name), schema)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
