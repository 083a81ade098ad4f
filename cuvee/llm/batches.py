"""Shared plumbing: passing whole texts to Python in bounded Arrow batches, and hash samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.session import ship_package

#: Rows per Arrow batch. Texts can be long, so batches hold fewer rows than Spark's default.
ROWS_PER_BATCH = 1000


def map_batches(df: DataFrame, fn: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``fn`` to column lists of each Arrow batch of ``df``; it returns the columns of ``schema``.

    Rows keep their partitioning; one batch is in memory at a time. A column ``row`` of ``df`` is not
    passed to ``fn`` but returned as it is; ``fn`` must then keep the rows' order and number.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    fields = arrow_schema(schema)
    carried = [f for f in df.schema.fields if f.name == "row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = fn({name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names) if name != "row"})
                columns = [pa.array(out[f.name], f.type) for f in fields]
                rest = [batch.column(f.name) for f in carried]
                yield pa.RecordBatch.from_arrays([*columns, *rest], names=[*fields.names, *("row" for _ in carried)])

    return df.mapInArrow(run, T.StructType([*T.StructType.fromDDL(schema).fields, *carried]))


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
                "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
                "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
                "array<string>": pa.list_(pa.string())}


def carry(columns: list[str] | None) -> list[Column]:
    """The column ``row`` that takes ``columns`` through ``map_batches``, or nothing."""
    return [F.struct(*columns).alias("row")] if columns else []


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a ``name type, …`` schema."""
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (f.split() for f in schema.split(", "))])


def hash_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    Only for fitting models: the choice is the same on every run and needs no shuffle.
    """
    total = df.count()
    if total <= rows:
        return df
    # The whole range of the hash is used, so that the share may be as small as it takes.
    sample = df.where(F.xxhash64(key) < int(2**64 * rows / total) - 2**63)
    if sample.isEmpty():
        raise ValueError("no row was sampled from a table with rows; sample by a key with many values")
    return sample


def text_remainder(key: str, divisor: int) -> Column:
    """CRC-32 of a key written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor
