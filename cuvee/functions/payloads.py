"""Reading JSON payloads with an explicit schema, strictly by type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_json(column: str) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser stops at the end of the first value, so the text is read as the only item of a list.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit("]")))
    return listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()


def _loose(t: T.DataType) -> T.DataType:
    """The schema with every text field left as it was sent."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_loose(t.elementType))
    if isinstance(t, T.MapType):
        return T.MapType(t.keyType, _loose(t.valueType))
    return T.VariantType() if isinstance(t, T.StringType) else t


def _texts(value: Column, t: T.DataType, printed: tuple[str, ...], name: str = "") -> Column:
    if isinstance(t, T.StructType):
        fields = [_texts(value.getField(f.name), f.dataType, printed, f.name).alias(f.name) for f in t.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(t, T.ArrayType):
        return F.transform(value, lambda x: _texts(x, t.elementType, printed))
    if isinstance(t, T.MapType):
        return F.transform_values(value, lambda _, x: _texts(x, t.valueType, printed))
    if not isinstance(t, T.StringType):
        return value
    kind = F.schema_of_variant(value)
    fits = kind.rlike(r"^(STRING|BIGINT|DECIMAL.*|DOUBLE)$") if name in printed else kind == "STRING"
    return F.when(fits, F.try_variant_get(value, "$", "string"))


def read_json(body: Column, schema: T.StructType, printed: tuple[str, ...] = ()) -> Column:
    """``from_json`` whose text fields hold JSON strings only: numbers, lists and objects give NULL there.

    Fields named in ``printed`` also accept a number, as its text.
    """
    # The one-item list gives the parsed value a name, so that it is not parsed again for each field.
    return F.get(F.transform(F.array(F.from_json(body, _loose(schema))), lambda x: _texts(x, schema, printed)), 0)
