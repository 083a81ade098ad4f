"""Dense ordinal numbering of a DataFrame in a given order, without one-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.session import work_dir


def with_ordinal(df: DataFrame, order: list, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, … following ``order`` (any order if it is empty).

    The rows are range-partitioned and sorted, then materialized with a reliable
    checkpoint so that the per-partition row counts stay valid; the counts (one
    per partition) give each partition its offset. Nothing is gathered into a
    single task.
    """
    spark: SparkSession = df.sparkSession
    work_dir(spark)
    sorted_df = ((df.orderBy(*order) if order else df)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .withColumn("_pid", F.spark_partition_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("n"), F.min("_mid").alias("m0")).collect()
    offsets, acc = [], start
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], acc, r["m0"]))
        acc += r["n"]
    off = spark.createDataFrame(offsets, T.StructType([
        T.StructField("_pid", T.IntegerType()), T.StructField("_off", T.LongType()),
        T.StructField("_m0", T.LongType())]))
    return (sorted_df.join(F.broadcast(off), "_pid")
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_m0"))
            .drop("_pid", "_mid", "_off", "_m0"))
