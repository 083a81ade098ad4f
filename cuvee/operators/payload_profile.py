"""What stored API payloads consist of: one row per JSON path and type.

A renamed or retyped field of an API shows up here as a new path, instead of turning into NULLs downstream.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.session import ship_package


class _Number(str):
    """A JSON number as it was written; numbers are only counted."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_DECODER = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)


def value_types(body: str | None) -> Counter:
    """How often each (path, type) occurs in a JSON text; only ``("$", "invalid")`` if it isn't one JSON value."""
    try:
        todo = [("$", _DECODER.decode(body or ""))]
    except (ValueError, RecursionError):
        return Counter([("$", "invalid")])
    found: Counter = Counter()
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            kind = "object"
            todo += [(f"{path}.{key}", v) for key, v in value.items()]
        elif isinstance(value, list):
            kind = "array"
            todo += [(f"{path}[]", v) for v in value]
        elif value is None:
            kind = "null"
        else:
            kind = {_Number: "number", str: "string", bool: "boolean"}[type(value)]
        found[path, kind] += 1
    return found


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each batch of (body, seen), so that only paths leave the task, not values."""
    for batch in batches:
        totals: dict = defaultdict(lambda: [0, 0, None, None])
        for body, seen in zip(batch.column("body").to_pylist(), batch.column("seen").to_pylist()):
            for key, count in value_types(body).items():
                total = totals[key]
                total[0] += count
                total[1] += 1
                if seen is not None:
                    total[2] = seen if total[2] is None else min(total[2], seen)
                    total[3] = seen if total[3] is None else max(total[3], seen)
        seen_type = batch.column("seen").type
        columns = [*zip(*totals)] + [*zip(*totals.values())] if totals else [[]] * 6
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), seen_type, seen_type]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["path", "type", "occurrences", "bodies", "first_seen", "last_seen"])


def profile_payloads(tables: dict[str, DataFrame], body: str = "body", seen: str = "fetched_at") -> DataFrame:
    """(source, path, type, occurrences, bodies, first_seen, last_seen) of the payloads of named tables.

    ``$`` is a whole body; members of objects add ``.key`` and array elements ``[]``. Types are object, array,
    string, number, boolean, null, and invalid for bodies that are NULL or not one JSON value (or nested deeper
    than Python's parser goes). Every row of a table counts once under ``$``.
    """
    out = None
    for source, table in tables.items():
        ship_package(table.sparkSession)
        rows = table.select(F.col(body).alias("body"), F.col(seen).alias("seen"))
        when = rows.schema["seen"].dataType
        schema = T.StructType([*T.StructType.fromDDL("path string, type string, occurrences long, bodies long").fields,
                               T.StructField("first_seen", when), T.StructField("last_seen", when)])
        found = rows.mapInArrow(_profile_batches, schema).withColumn("source", F.lit(source))
        out = found if out is None else out.unionByName(found)
    return out.groupBy("source", "path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("bodies").alias("bodies"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
