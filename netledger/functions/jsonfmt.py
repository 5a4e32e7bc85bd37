"""Canonical JSON text built from typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netledger.functions.hashing import python_json_escapes, rfc3339, sorted_map


def key_sorted(c: Column, dtype: T.DataType) -> Column:
    """Rebuild a value so that to_json writes object keys in sorted order.

    Structs get their fields sorted, maps their entries, timestamps become RFC 3339 text.
    """
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        rebuilt = F.struct(*[key_sorted(c[f.name], f.dataType).alias(f.name) for f in fields])
        return F.when(c.isNotNull(), rebuilt)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: key_sorted(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return sorted_map(c)
    if isinstance(dtype, T.TimestampType):
        return rfc3339(c)
    return c


def canonical_json(c: Column, dtype: T.DataType) -> Column:
    """Compact JSON with sorted keys, absent (null) fields omitted, non-ASCII kept as is."""
    return python_json_escapes(F.to_json(key_sorted(c, dtype)))


# Up to the next separator outside a string: brackets and numbers, at most one string, brackets.
BEFORE_SEPARATOR = r'([^",:]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+")?+[^",:]*+)([,:])'


def spaced_json(text: Column) -> Column:
    """Compact JSON with one space after each comma and colon between values."""
    return F.regexp_replace(text, BEFORE_SEPARATOR, "$1$2 ")


def target_json(t: Column) -> Column:
    """Canonical text of one scan target: keys labels, type, value; nulls omitted."""
    return python_json_escapes(F.to_json(F.struct(
        sorted_map(t["labels"]).alias("labels"), t["type"].alias("type"), t["value"].alias("value"))))
