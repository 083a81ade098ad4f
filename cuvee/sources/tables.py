"""Reading the stored tables.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``). Reads
go through the DataFrame reader so that filters and column pruning reach the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One stored table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Load a table from files (``fmt``) or JDBC (``fmt='jdbc'``, ``options`` with url/dbtable)
    and name its columns positionally when ``columns`` is given."""
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(source)
    return df.toDF(*columns) if columns else df
